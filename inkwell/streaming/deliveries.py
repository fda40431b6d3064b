"""The one copy that counts of rows that a stream may deliver several times.

A row's key names it across deliveries.  If copies differ, the one that arrived
first counts, and it can turn up in the stream after another.  State per key
holds the copy that counts; a batch passes on only keys that it delivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counted_copies(rows: DataFrame, key: str, order: list[str], home: str) -> DataFrame:
    """The copy that counts of every ``key`` in a batch of the stream ``rows``.

    Copies are compared by the columns ``order``, nulls last, and the smallest
    counts.  Returns ``key``, the columns ``order``, the column ``home`` and
    ``counts``: true for that copy, and false for every other ``home`` that
    copies of the key have named, where none of them counts any longer.
    """
    parts = [part for c in order for part in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))]
    chosen = rows.select(key, F.struct(F.struct(*parts).alias("place"), home).alias("copy"), home).groupBy(key).agg(
        F.min("copy").alias("copy"), F.collect_set(home).alias("homes"))
    return chosen.select(key, "copy", F.explode("homes").alias("home")).select(
        key, *[F.col("copy.place").getField(c).alias(c) for c in order if c != home], F.col("home").alias(home),
        (F.col("home") == F.col("copy").getField(home)).alias("counts"))
