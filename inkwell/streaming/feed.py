"""Five-minute feed snapshots maintained from the stream of chapter uploads.

State per update id settles which copy of a redelivered update counts.  Each
micro-batch logs the updates that it changes under its batch id (overwritten on a
retry).  Two small tables hold, for every day, its latest updated items and the
list that it starts with.  A day is computed anew only if its own updates changed,
those withdrawn from it included, or if its starting list did; late rows thus
revise the snapshots they belong to, and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators.dedupe import UPDATE_ORDER
from inkwell.operators.personalize import bucket_lists, day_snapshots, latest_items, starting_lists
from inkwell.session import settled
from inkwell.streaming.deliveries import counted_copies
from inkwell.sources.parts import read_parts, replace_parts

SNAPSHOTS = "bucket_start timestamp, rank int, manga_id string, last_update timestamp, day date"
LISTS = "manga_id string, ts timestamp, day date"


def start_feed_stream(updates: DataFrame, out_dir: str, checkpoint: str, n: int = 100,
                      available_now: bool = True, lang: str = "en"):
    """Start the query that keeps the snapshot table in ``out_dir``; returns the ``StreamingQuery``."""
    spark = updates.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        own = f"{out_dir}/updates/batch_id={batch_id}"
        batch.sortWithinPartitions("day").write.mode("overwrite").parquet(own)
        touched = spark.read.schema("day date").parquet(own).distinct()
        if batch_id and touched.isEmpty():
            return
        log = spark.read.parquet(f"{out_dir}/updates").where(F.col("batch_id") <= batch_id)
        copies = ["translated_language", "manga_id", "updated_at", "counts"]

        def lists_of(days: DataFrame) -> DataFrame:
            """The bucket lists of some days, from the updates that count now."""
            rows = log.join(F.broadcast(days), "day", "left_semi").groupBy("update_id", "day").agg(
                F.max_by(F.struct(*copies), F.col("batch_id").cast("long")).alias("copy")).select("copy.*")
            return bucket_lists(rows.where(F.col("counts") & (F.col("translated_language") == lang)), n)

        local = settled(lists_of(touched), "bucket-lists")
        replace_parts(latest_items(local, ["day"], n), touched, f"{out_dir}/day-lists")
        starts = settled(starting_lists(read_parts(spark, LISTS, f"{out_dir}/day-lists"), n), "starting-lists")
        stale = touched
        if batch_id:
            known = read_parts(spark, LISTS, f"{out_dir}/starts")
            columns = ["day", "manga_id", "ts"]
            moved = starts.select(columns).exceptAll(known.select(columns)).union(known.select(columns).exceptAll(starts.select(columns)))
            more = settled(moved.select("day").distinct().join(touched, "day", "left_anti"), "stale-days")
            if not more.isEmpty():
                stale, local = touched.union(more), local.unionByName(lists_of(more))
        begin = starts.join(F.broadcast(stale), "day", "left_semi")
        replace_parts(day_snapshots(local, begin, n).withColumn("day", F.to_date("bucket_start")), stale, f"{out_dir}/snapshots")
        # Last, so that a repeated batch finds the same days.
        replace_parts(begin, stale, f"{out_dir}/starts")

    changes = counted_copies(updates.withColumn("day", F.to_date("updated_at")), "update_id", UPDATE_ORDER, home="day")
    writer = changes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_parts(spark, SNAPSHOTS, f"{out_dir}/snapshots").drop("day")
