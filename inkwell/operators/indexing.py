"""Dense integer indices over a distributed key column.

``StringIndexer`` gathers every label on the driver.  Here the keys are
range-partitioned and sorted, each partition counts its rows, and a
partition's first index is the sum of the counts before it (one tiny
aggregate).  The index of a row is that offset plus its position in the
partition, so nothing item-sized leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_index(df: DataFrame, order: list[Column], index_col: str = "idx",
                partitions: int | None = None) -> DataFrame:
    """Add ``index_col`` = 0, 1, 2 ... following ``order`` (which must be a total order)."""
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    sorted_df = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = sorted_df.persist()
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    # Row position inside its partition: the low 33 bits of the monotonic id.
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = (sorted_df.join(F.broadcast(offsets), "_pid")
                    .withColumn(index_col, (F.coalesce(F.col("_off"), F.lit(0)) + pos).cast("bigint"))
                    .drop("_pid", "_mid", "_off"))
    return out


def index_by_frequency(df: DataFrame, key: str, index_col: str = "idx",
                       count_col: str = "n") -> DataFrame:
    """``(key, n, idx)``: keys by row count, most frequent first, ties by key."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return dense_index(counts, [F.col(count_col).desc(), F.col(key)], index_col)
