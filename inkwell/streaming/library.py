"""Keep every user's library current from the stream of library edits.

The stream first settles which copy of a redelivered edit counts, by state per
edit id.  Each micro-batch logs the edits that it changes under its batch id
(overwritten on a retry), then rebuilds the libraries of the buckets of users
whose edits changed, from the log of these buckets, and replaces these parts of
the library table.  Late edits thus take their place in the order of their event
times, removed entries leave the table, and a restart resumes at the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators.dedupe import EDIT_ORDER
from inkwell.operators.personalize import current_library
from inkwell.streaming.deliveries import counted_copies
from inkwell.sources.parts import read_parts, replace_parts

LIBRARY = "user_id bigint, manga_id string, added timestamp, bucket int"


def start_library_stream(edits: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, buckets: int = 32):
    """Start the query that keeps the library table in ``out_dir``; returns the ``StreamingQuery``.

    ``buckets`` is fixed by the first start; a batch reads and rewrites whole buckets of users.
    """
    spark = edits.sparkSession
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")

    def sink(batch: DataFrame, batch_id: int) -> None:
        own = f"{out_dir}/edits/batch_id={batch_id}"
        batch.withColumn("bucket", bucket).sortWithinPartitions("bucket").write.mode("overwrite").parquet(own)
        changed = [r[0] for r in spark.read.schema("bucket int").parquet(own).distinct().collect()]
        if batch_id and not changed:
            return
        log = spark.read.parquet(f"{out_dir}/edits").where(F.col("bucket").isin(changed) & (F.col("batch_id") <= batch_id))
        copies = [c for c in log.columns if c not in ("edit_id", "user_id", "batch_id")]
        current = (log.groupBy("edit_id", "user_id").agg(F.max_by(F.struct(*copies), F.col("batch_id").cast("long")).alias("copy"))
                   .select("edit_id", "user_id", "copy.*").where("counts"))
        replace_parts(current_library(current).withColumn("bucket", bucket),
                      spark.createDataFrame([(b,) for b in changed], "bucket int"), f"{out_dir}/library")

    changes = counted_copies(edits, "edit_id", EDIT_ORDER, home="user_id")
    writer = changes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_library(spark: SparkSession, out_dir: str) -> DataFrame:
    """The library table: ``user_id``, ``manga_id`` and ``added``."""
    return read_parts(spark, LIBRARY, f"{out_dir}/library").drop("bucket")
