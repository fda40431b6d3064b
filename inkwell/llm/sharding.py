"""Shards of nearly equal size that keep equal texts together.

Texts are ordered by a hash; equal texts form one atomic group.  The smallest
capacity that lets the ordered groups fill the shards is found by binary
search, each capacity checked greedily.  Only sums over hash ranges reach the
driver: first 4096 ranges, then finer ones where a cut may fall, until the cuts
lie between single groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from inkwell.llm.tables import stored, table

FIRST_BITS = 12
MORE_BITS = 8
# Rows of a shard are numbered in this many cells side by side.
CELLS = 1024


class _Ranges:
    """Ordered hash ranges with their sizes; a range of several groups can be divided further."""

    def __init__(self, rows: list[tuple[int, int, int, int]]) -> None:
        rows.sort()
        self.low = np.array([r[0] for r in rows], np.int64)
        self.high = np.array([r[1] for r in rows], np.int64)
        self.bits = np.array([r[3] for r in rows], np.int64)
        self.ends = np.concatenate([[0], np.cumsum(np.array([r[2] for r in rows], np.int64))])
        self.open = self.low != self.high

    def reach(self, start: int, capacity: int, anywhere: bool) -> int:
        """How far one shard gets from ``start``; with ``anywhere``, open ranges can be cut at any size."""
        goal = start + capacity
        at = int(np.searchsorted(self.ends, goal, side="right")) - 1
        if at >= len(self.open):
            return int(self.ends[-1])
        return goal if anywhere and self.open[at] else max(start, int(self.ends[at]))

    def cuts(self, capacity: int, shards: int, anywhere: bool) -> list[int]:
        """Greedy ends of the shards."""
        out, at = [], 0
        for _ in range(shards):
            at = self.reach(at, capacity, anywhere)
            out.append(at)
        return out

    def smallest(self, shards: int, anywhere: bool) -> int:
        """The smallest capacity whose greedy shards hold everything."""
        total = int(self.ends[-1])
        low, high = -(-total // shards), total
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, shards, anywhere)[-1] == total:
                high = middle
            else:
                low = middle + 1
        return low

    def unsettled(self, low: int, high: int, shards: int) -> np.ndarray:
        """Open ranges in which a greedy cut can fall for a capacity from ``low`` to ``high``."""
        out = np.zeros(len(self.open), bool)
        for least, most in zip(self.cuts(low, shards, False), self.cuts(high, shards, True)):
            out |= (self.ends[1:] > least) & (self.ends[:-1] <= most)
        return np.flatnonzero(out & self.open)

    def even_cuts(self, capacity: int, shards: int) -> list[int]:
        """First hash of each shard but the first: as even as the capacity and the rest allow."""
        total = int(self.ends[-1])
        # From where on the last shards can hold the rest.
        needed = [total]
        for _ in range(shards - 1):
            at = int(np.searchsorted(self.ends, needed[-1] - capacity))
            needed.append(int(self.ends[at]))
        cuts, at = [], 0
        for left in range(shards - 1, 0, -1):
            fits = self.ends[(self.ends >= max(at, needed[left])) & (self.ends <= at + capacity)]
            at = int(fits[np.abs(fits - (at + (total - at) / (left + 1))).argmin()])
            place = int(np.searchsorted(self.ends, at))
            cuts.append(int(self.low[place]) if place < len(self.low) else None)
        return cuts


def minimax_cuts(sizes: DataFrame, shards: int) -> list[int | None]:
    """Where to cut the groups of ``sizes`` (``key`` long, ``size`` long), ordered by key.

    Returns the first key of each shard but the first, None for shards past the
    last group.  No other way to cut the order has a smaller largest shard.
    """
    def sums(rows: DataFrame, bits: int) -> list[tuple[int, int, int, int]]:
        return [(r[1], r[2], r[3], bits) for r in rows.groupBy(F.shiftright("key", 64 - bits)).agg(
            F.min("key"), F.max("key"), F.sum("size")).collect()]

    rows = sums(sizes, FIRST_BITS)
    while rows:
        ranges = _Ranges(rows)
        low, high = ranges.smallest(shards, True), ranges.smallest(shards, False)
        divide = ranges.unsettled(low, high, shards)
        if low == high or not len(divide):
            return ranges.even_cuts(high, shards)
        chosen = set(divide.tolist())
        rows = [r for i, r in enumerate(rows) if i not in chosen]
        for bits in sorted(set(ranges.bits[divide].tolist())):
            prefixes = [int(ranges.low[i]) >> (64 - bits) for i in divide if ranges.bits[i] == bits]
            rows += sums(sizes.where(F.shiftright("key", 64 - bits).isin(prefixes)), min(64, bits + MORE_BITS))
    return [None] * (shards - 1)


def _numbered(rows: DataFrame, by: str, order: str) -> DataFrame:
    """Add ``slot``, gapless from 0 within ``by``, counting side by side in cells."""
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(order), F.lit(CELLS)).cast("int"))
    before = Window.partitionBy(by).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    # At most CELLS rows for each shard.
    cells = rows.groupBy(by, "_cell").count().select(
        by, "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(by, "_cell").orderBy(order)) - 1
    return rows.withColumn("_place", place).join(F.broadcast(cells), [by, "_cell"]) \
        .withColumn("slot", (F.col("_place") + F.col("_before")).cast("long")).drop("_cell", "_place", "_before")


def _shard(key: Column, cuts: list[int | None]) -> Column:
    out = F.lit(0)
    for cut in cuts:
        if cut is not None:
            out = out + (key >= F.lit(cut)).cast("int")
    return out


def shard_by_size(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal bytes, equal texts to the same one.

    ``docs`` needs ``doc_id`` and ``text``; a document's size is its UTF-8
    bytes plus one, a null text counting as empty.  Returns ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``, its place in the
    shard.  Equal texts are one group that is never divided, so one that holds
    much of the input fills a shard alone; repeated rows are such copies.  A
    null ``doc_id`` is dealt like any other.
    """
    if shards < 1:
        raise ValueError("there is at least one shard")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = stored(docs.select(F.col("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "sizes")
    cuts = minimax_cuts(sized.select("key", "size"), shards)
    return _numbered(sized.withColumn("shard", _shard(F.col("key"), cuts)).drop("key"), "shard", "doc_id") \
        .select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return shard_by_size(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
