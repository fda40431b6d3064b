"""Near-duplicate documents: min-hash signatures joined by Hamming distance.

Every distinct word-shingle set gets a signature of ``POSITIONS`` 16-bit
min-hashes.  Two sets of Jaccard similarity s differ in about (1 - s) of the
positions, so similar sets lie within a fixed Hamming distance.  The signature
is split into chunks; by the pigeonhole principle two signatures within the
distance agree in some chunk but for ``CHUNK_ERRORS`` positions.  Each chunk is
indexed once for every choice of positions left out, which finds all pairs
within the distance.  Pairs are confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.components import components
from inkwell.llm.tables import split_by_ids, stored, table
from inkwell.llm.words import mix, pieces_of, shingles, word_hashes

POSITIONS = 64
CHUNK_ERRORS = 1
# Shingles and min-hashes in a block of documents; larger groups are split, and a task holds at most two blocks.
BLOCK_SHINGLES = 1 << 19
_draw = np.random.default_rng(20)
_FACTORS = _draw.integers(0, 1 << 31, POSITIONS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _draw.integers(0, 1 << 32, POSITIONS).astype(np.uint32)


def max_distance(similarity: float) -> int:
    """Signature distance that a pair of this similarity exceeds once in over 10,000 cases."""
    spread = math.sqrt(POSITIONS * similarity * (1 - similarity))
    return min(POSITIONS - 1, int(POSITIONS * (1 - similarity) + 4 * spread))


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``n``-word shingles of each text, A-Z lower-cased.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words, or null, has none.
    """
    words, offsets = word_hashes(texts, lower=True)
    grams = shingles(words, n)
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= n:
            sets.append(np.unique(grams[start:end - n + 1]))
        else:
            sets.append(shingles(words[start:end], end - start) if end > start else words[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit min-hashes for each set; no set may be empty."""
    if not sets:
        return np.empty((0, POSITIONS), np.uint16)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), POSITIONS), np.uint16)
    for k in range(POSITIONS):
        least = np.minimum.reduceat(values * _FACTORS[k] + _OFFSETS[k], starts)
        out[:, k] = mix(least.astype(np.uint64)) & np.uint64(0xFFFF)
    return out


def _sketch(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text"):
            sets = shingle_sets(batch.column("text"), n)
            filled = [i for i, s in enumerate(sets) if len(s)]
            rows = [None] * len(sets)
            for i, row in zip(filled, signatures([sets[i] for i in filled])):
                rows[i] = row.tobytes()
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(rows, pa.binary())],
                ["doc_id", "n_shingles", "digest", "signature"])
    return run


def chunk_keys(signature: np.ndarray, distance: int) -> np.ndarray:
    """Index keys of each signature: every chunk, with every choice of positions left out."""
    bounds = np.linspace(0, POSITIONS, distance // (CHUNK_ERRORS + 1) + 2).astype(int)
    keys = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        for masked in combinations(range(low, high), min(CHUNK_ERRORS, high - low)):
            key = np.full(len(signature), len(keys) + 1, np.uint64)
            for k in set(range(low, high)).difference(masked):
                key = mix(key * np.uint64(0x10001) + signature[:, k])
            keys.append(key)
    return np.stack(keys, 1).view(np.int64)


def _index(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
                keys = chunk_keys(signature.reshape(batch.num_rows, POSITIONS), distance)
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * keys.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                    ["doc_id", "keys"])
    return run


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray], labels: np.ndarray, sides: np.ndarray,
                    percent: int, distance: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of different sides, fewer than there are sets.

    A pair is compared if its signatures lie within ``distance``, its ``sides``
    differ and no earlier link or label joins the two.
    """
    signature = signatures(sets)
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marks = np.zeros(codes.max() + 1, bool)
    _, labels = np.unique(labels, return_inverse=True)
    found = []
    for i in range(len(sets) - 1):
        rest = np.flatnonzero((labels[i + 1:] != labels[i]) & (sides[i + 1:] != sides[i])) + i + 1
        rest = rest[(signature[rest] != signature[i]).sum(1) <= distance]
        if not len(rest):
            continue
        marks[codes[starts[i]:starts[i] + sizes[i]]] = True
        for j in rest:
            if labels[i] != labels[j]:
                common = np.count_nonzero(marks[codes[starts[j]:starts[j] + sizes[j]]])
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    found.append((int(ids[i]), int(ids[j])))
                    labels[labels == labels[j]] = labels[i]
        marks[codes[starts[i]:starts[i] + sizes[i]]] = False
    return found


def _confirm(n: int, percent: int, distance: int):
    def run(group: pa.Table) -> pa.Table:
        links = []
        if group.num_rows > 1:
            group = group.combine_chunks()
            links = confirmed_links(
                group.column("doc_id").to_numpy(), shingle_sets(group.column("text").chunk(0), n),
                group.column("label").to_numpy(), group.column("side").to_numpy(), percent, distance)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})
    return run


def _blocks(weight: str) -> Column:
    return F.ceil(F.col(weight) / BLOCK_SHINGLES).cast("int")


def _block_pairs(members: DataFrame) -> DataFrame:
    """Deal the documents of split groups so that any two not yet joined or compared meet.

    ``members`` has ``leader``, ``part``, ``doc_id``, ``label`` and ``weight``.
    The documents of a group's largest label are joined already, so they have
    blocks of their own, which meet only the blocks of the other documents.
    """
    labels = members.groupBy("leader", "label").agg(F.sum("weight").alias("weight"))
    sizes = (labels.groupBy("leader").agg(F.max_by("label", F.struct("weight", "label")).alias("largest"),
                                          F.max("weight").alias("joined"), F.sum("weight").alias("total"))
             .where("total > joined").withColumn("others", F.col("total") - F.col("joined"))
             .select("leader", "largest", _blocks("joined").alias("joined"), _blocks("others").alias("others")))
    code, joined = F.xxhash64("doc_id"), F.col("label") == F.col("largest")
    dealt = members.join(sizes, "leader").withColumn("block", F.when(
        joined, F.col("others") + F.pmod(code, F.col("joined"))).otherwise(F.pmod(code, F.col("others"))).cast("int"))
    last = F.when(joined, F.col("others")).otherwise(F.col("others") + F.col("joined")) - 1
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    # Documents of one part were compared with each other when the group was split.
    return dealt.select("leader", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                        "doc_id", "label", F.when(F.col("block") == F.col("other"), F.col("part"))
                        .otherwise(F.col("block")).cast("long").alias("side"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by similar word-shingle sets.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are left
    alone.  Two documents are linked if their sets of distinct ``words``-word
    shingles have a Jaccard similarity of at least ``percent`` in a hundred.
    Returns a row for each input row: ``doc_id``, ``n_shingles`` (the set's
    size), ``component_id`` (the smallest ``doc_id`` reachable over links,
    itself included) and ``kept`` (whether it is that document).

    Texts that are null or without words have no shingles and are linked with
    nothing.  Repeated rows are copies of each other.  A row with a null
    ``doc_id`` belongs to no group: its ``component_id`` is null and it is kept.

    Equal sets are joined first and stand for one another.  Sets that share an
    index key meet at the smallest document of that key.  A meeting too large
    for one task is split into parts; sets that no part has joined are then
    compared two blocks at a time, so no task grows with the meeting.
    """
    distance = max_distance(percent / 100)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(
        _sketch(words), "doc_id long, n_shingles long, digest binary, signature binary"), "signatures")
    named = sketches.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    distinct = stored(named.groupBy("digest").agg(
        F.min_by(F.struct("doc_id", "signature", "n_shingles"), "doc_id").alias("first"))
        .select("digest", "first.*"), "distinct-sets")
    keys = (distinct.select("doc_id", "signature")
            .mapInArrow(_index(distance), "doc_id long, keys array<long>")
            .select("doc_id", F.explode("keys").alias("key")))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")) \
        .where("leader < last").select("key", "leader")
    members = keys.join(shared, "key").select("leader", "doc_id").distinct()
    members = stored(members.join(distinct.select("doc_id", "n_shingles"), "doc_id"), "candidates")
    members = members.withColumn("weight", F.col("n_shingles") + POSITIONS)
    parts = members.groupBy("leader").agg(F.sum("weight").alias("total")).select("leader", _blocks("total").alias("parts"))
    members = members.join(parts, "leader").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))

    def compare(rows: DataFrame) -> DataFrame:
        texts = split_by_ids(docs, rows)[0].dropDuplicates(["doc_id"])
        return rows.join(texts, "doc_id").groupBy("leader", "low", "high").applyInArrow(
            _confirm(words, percent, distance), "a long, b long")

    links = stored(compare(members.select("leader", F.col("part").alias("low"), F.col("part").alias("high"), "doc_id",
                                          F.col("doc_id").alias("label"), F.col("doc_id").alias("side"))), "similar")
    labels = components(links)
    split = members.where("parts > 1")
    if not split.isEmpty():
        split = split.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
            .withColumn("label", F.coalesce("component", "doc_id"))
        labels = components(links.union(compare(_block_pairs(split))))
    groups = distinct.select("digest", F.col("doc_id").alias("id")).join(labels, "id", "left") \
        .select("digest", F.coalesce("component", "id").alias("group_id"))
    return (sketches.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(),
                                                   F.coalesce("group_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingle sets are at least 80% alike."""
    return near_duplicates(table(spark, data_dir, "documents"), words=2)
