"""Lines that many documents repeat, kept in an index that can also forget.

The index counts for every line how many documents hold it, exactly, and knows
the smallest of them, which may keep the line.  Cuckoo filters, one for each
shard of the lines, hold those that at least two documents share.  Most lines of
a corpus occur in one document only and end at the filter; only lines that it
may hold are looked up in the counts.  Documents can be added and removed at any
time: removing them gives the index, and so the cleaned texts, that there would
be without them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.llm import cuckoo
from inkwell.llm.tables import split_by_ids, stored, table
from inkwell.llm.words import pieces_of

# Shorter lines, in characters, are never counted.
LEAST_LENGTH = 10
# A shard holds about so many lines, but there are always enough shards for many tasks.
SHARD_LINES = 1 << 14
LEAST_SHARDS = 256
# At most so many lines are held by more than one in so many of all documents' lines.
COMMON_LINES = 4096
_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class LineIndex:
    """The state of an index; every change gives a new one.

    ``lines`` has the distinct lines of each document (``doc_id``, ``line``, a
    digest), ``counts`` has ``line``, ``documents`` and ``first_doc``, and
    ``filters`` has a cuckoo filter for each ``shard``.
    """

    lines: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def line_digests(text: str | None) -> list[bytes | None]:
    """A digest of each line, the same for lines that differ in outer white space or in the case of A-Z.

    Lines of fewer than ``LEAST_LENGTH`` characters have none.
    """
    bare = [line.strip(_SPACE) for line in (text or "").split("\n")]
    return [hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= LEAST_LENGTH else None
            for line in bare]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces_of(batches, "text"):
        found = [list({d for d in line_digests(text) if d}) for text in batch.column("text").to_pylist()]
        ids = np.repeat(np.arange(len(found)), [len(f) for f in found])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(ids)), pa.array([d for f in found for d in f], pa.binary())],
            ["doc_id", "line"])


def _document_lines(docs: DataFrame) -> DataFrame:
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .where("doc_id IS NOT NULL").mapInArrow(_digests, "doc_id long, line binary"))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int").alias("shard")


def _hashes(lines: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(lines.to_pylist()), np.uint64)[::2]


def _filter_of(state: pa.Table) -> np.ndarray | None:
    if not state.num_rows:
        return None
    return np.frombuffer(state.column("slots")[0].as_py(), np.uint16).reshape(-1, state.column("width")[0].as_py())


def _refill(changes: pa.Table, state: pa.Table) -> pa.Table:
    """A shard's filter after lines have become shared, or are no longer."""
    slots, shard = _filter_of(state), (changes if changes.num_rows else state).column("shard")[0]
    if changes.num_rows:
        shared = changes.column("shared").to_numpy()
        hashes = _hashes(changes.column("line"))
        if slots is None:
            slots = cuckoo.new_filter(len(hashes))
        slots = cuckoo.add(cuckoo.remove(slots, hashes[~shared]), hashes[shared])
    return pa.table({"shard": pa.array([shard.as_py()], pa.int32()), "width": pa.array([slots.shape[1]], pa.int32()),
                     "slots": pa.array([slots.tobytes()], pa.binary())})


_FILTER = "shard int, width int, slots binary"


def _refilled(filters: DataFrame, shards: int, counts: DataFrame) -> DataFrame:
    """Bring the filters in line with ``counts``, which also has each line's count ``before``."""
    changes = counts.where("(documents >= 2) <> (before >= 2)").select(
        _shard(shards), "line", (F.col("documents") >= 2).alias("shared"))
    return stored(changes.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_refill, _FILTER), "line-filters")


def add_documents(docs: DataFrame, index: LineIndex | None = None) -> LineIndex:
    """An index that also counts the lines of ``docs`` (``doc_id``, integer, and ``text``).

    Repeated rows, and rows that the index has already, change nothing; several
    texts under one ``doc_id`` are one document.  Rows without a ``doc_id`` and
    null texts hold no lines.
    """
    lines = _document_lines(docs).distinct()
    if index is not None:
        lines = lines.join(index.lines, ["doc_id", "line"], "left_anti")
    lines = stored(lines, "document-lines")
    counts = lines.groupBy("line").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc")) \
        .withColumn("before", F.lit(0).cast("long"))
    if index is None:
        counts = stored(counts, "line-counts")
        shards = LEAST_SHARDS + counts.count() // SHARD_LINES
        filters = docs.sparkSession.createDataFrame([], _FILTER)
    else:
        known = index.counts.withColumn("before", F.col("documents"))
        counts = stored(counts.unionByName(known).groupBy("line").agg(
            F.sum("documents").alias("documents"), F.min("first_doc").alias("first_doc"), F.sum("before").alias("before")),
            "line-counts")
        lines, shards, filters = lines.unionByName(index.lines), index.shards, index.filters
    return LineIndex(lines, counts.drop("before"), _refilled(filters, shards, counts), shards)


def remove_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index without the documents whose ``doc_id`` is in ``ids``; unknown ids change nothing."""
    ids = ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    gone = stored(index.lines.join(ids, "doc_id", "left_semi"), "removed-lines")
    lines = stored(index.lines.join(ids, "doc_id", "left_anti"), "document-lines")
    fewer = gone.groupBy("line").agg(F.count("*").alias("fewer"), F.min("doc_id").alias("least"))
    changed = stored(index.counts.join(fewer, "line", "left").select(
        "line", F.col("documents").alias("before"), (F.col("documents") - F.coalesce("fewer", F.lit(0))).alias("documents"),
        F.when(F.col("least").isNull() | (F.col("least") > F.col("first_doc")), F.col("first_doc")).alias("first_doc")),
        "line-counts")
    # Lines that have lost their first document pass to the next.
    orphans = changed.where("first_doc IS NULL AND documents > 0").select("line")
    heirs = split_by_ids(lines, orphans, "line")[0].groupBy("line").agg(F.min("doc_id").alias("heir"))
    counts = stored(changed.where("documents > 0").join(heirs, "line", "left").select(
        "line", "documents", F.coalesce("first_doc", "heir").alias("first_doc")), "line-counts")
    return LineIndex(lines, counts, _refilled(index.filters, index.shards, changed), index.shards)


def _probe(lines: pa.Table, state: pa.Table) -> pa.Table:
    """The lines that the shard's filter may hold."""
    slots = _filter_of(state)
    lines = lines.select(["doc_id", "line"])
    if slots is None or not lines.num_rows:
        return lines.slice(0, 0)
    return lines.filter(pa.array(cuckoo.may_hold(slots, _hashes(lines.column("line")))))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces_of(batches, "text"):
        texts, counts, dropped = [], [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
            lines = (text or "").split("\n")
            counts.append(len(lines))
            if gone:
                gone = set(gone)
                lines = [line for line, digest in zip(lines, line_digests(text)) if digest not in gone]
                text = "\n".join(lines)
            texts.append(text)
            dropped.append(counts[-1] - len(lines))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
            ["row", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Take from each text the lines that a document with a smaller ``doc_id`` holds too.

    ``docs`` are documents of the index.  Lines count as equal if they differ
    only in white space at their ends or in the case of A-Z.  Lines of fewer than
    ``LEAST_LENGTH`` characters stay, and so do all lines of the smallest
    document that holds them, repeated ones too.

    Returns the columns of ``docs`` with the remaining ``text``, then ``n_lines``,
    the lines before, and ``n_dropped`` (input columns of these two names give
    way).  A text is cut at line feeds, so an empty text is one empty line; a
    null text counts like it and stays null.  Rows without a ``doc_id`` stay whole.
    """
    docs = docs.drop("n_lines", "n_dropped")
    total = index.counts.agg(F.sum("documents")).first()[0] or 0
    # No more than COMMON_LINES lines can be this frequent, so they are small enough to broadcast.
    common = index.counts.where(F.col("documents") >= max(2, -(-total // COMMON_LINES)))
    lines = _document_lines(docs).join(F.broadcast(common.select("line", "first_doc")), "line", "left")
    lines = stored(lines.where("first_doc IS NULL OR first_doc < doc_id"), "probed-lines")
    suspects = (lines.where("first_doc IS NULL").select(_shard(index.shards), "doc_id", "line").groupBy("shard")
                .cogroup(index.filters.groupBy("shard")).applyInArrow(_probe, "doc_id long, line binary"))
    shared = suspects.join(index.counts.where("documents >= 2"), "line").where("first_doc < doc_id")
    gone = stored(lines.where("first_doc IS NOT NULL").select("doc_id", "line").union(shared.select("doc_id", "line"))
                  .groupBy("doc_id").agg(F.collect_set("line").alias("gone")), "dropped-lines")

    rest = [name for name in docs.columns if name != "text"]
    rows = lambda part: part.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct(*rest).alias("row"),
                                    F.col("text").cast("string").alias("text"))
    touched, others = split_by_ids(docs, gone)
    both = rows(touched).join(gone, "doc_id", "left").drop("doc_id").unionByName(
        rows(others).drop("doc_id").withColumn("gone", F.lit(None).cast("array<binary>")))
    schema = T.StructType([both.schema["row"], both.schema["text"]]).add("n_lines", "long").add("n_dropped", "long")
    return both.mapInArrow(_without_lines, schema).select(
        *["text" if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns],
        "n_lines", "n_dropped")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of all documents and a digest of what is left of each."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs, add_documents(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
