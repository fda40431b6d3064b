"""Exact removal of word passages that occur earlier in the corpus.

A passage of ``window`` words contains a whole block of every partition of its
text into blocks of half that length.  So the blocks of all texts, which do not
overlap, are indexed, and every rolling window of that length probes the index.
Around each hit the passages are extended to their full length and compared in
document order, which leaves the maximal runs of words seen before.

Hashes travel as packed arrays, one row for many words, dealt out by hash:
a task holds the distinct hashes of its share and streams all others past them,
so a passage that fills a third of the corpus costs no more memory than a rare one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.tables import split_by_ids, stored, table
from inkwell.llm.words import pieces_of, shingles, within, word_hashes

# Text whose blocks make the index of one task, and whose passages one task compares.
INDEX_BYTES = 16 << 20
PASSAGE_BYTES = 64 << 20
# Of larger corpora, a task takes several parts in turn.
MOST_TASKS = 1 << 15

_BLOCKS, _OWN, _ROLLING = range(3)
_PACKED = "part int, kind int, first_id long, docs binary, counts binary, hashes binary, starts binary"
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _halves(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that a hash is dealt to, and the other 32 bits, which tell hashes of a part apart."""
    return hashes.astype(np.uint32) % np.uint32(parts), (hashes >> np.uint64(32)).astype(np.uint32)


def _packed(kind: int, part: np.ndarray, values: np.ndarray, doc: np.ndarray, ids: np.ndarray,
            starts: np.ndarray | None = None) -> Iterator[dict]:
    """One row for each part, its values in the order given, with run lengths of the documents."""
    order = np.argsort(part, kind="stable")
    part, values, doc = part[order], values[order], doc[order]
    starts = None if starts is None else starts[order]
    bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for low, high in zip(bounds[:-1], bounds[1:]):
        runs = np.flatnonzero(np.diff(doc[low:high], prepend=-1))
        yield {"part": int(part[low]), "kind": kind, "first_id": int(ids[doc[low], 0]),
               "docs": ids[doc[low:high][runs]].tobytes(),
               "counts": np.diff(runs, append=high - low).astype(np.int32).tobytes(),
               "hashes": values[low:high].tobytes(),
               "starts": None if starts is None else starts[low:high].astype(np.int32).tobytes()}


_PACKED_ARROW = pa.schema([("part", pa.int32()), ("kind", pa.int32()), ("first_id", pa.int64()),
                           ("docs", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary()),
                           ("starts", pa.binary())])


def _anchors(window: int, parts: int):
    """Blocks and rolling windows of every text of at least ``window`` words."""
    block = window // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text"):
            words, offsets = word_hashes(batch.column("text"))
            grams = shingles(words, block)
            lengths = np.diff(offsets)
            doc = np.repeat(np.arange(batch.num_rows), lengths)[:len(grams)]
            at = np.flatnonzero(within(offsets, block, len(grams)) & (lengths[doc] >= window))
            doc, (part, value) = doc[at], _halves(grams[at], parts)
            own = (at - offsets[doc]) % block == 0
            ids = batch.column("doc_id").to_numpy().reshape(-1, 1)
            _, first, count = np.unique(part[own].astype(np.uint64) << np.uint64(32) | value[own],
                                        return_index=True, return_counts=True)
            twice = np.concatenate([first, first[count > 1]])
            rows = [*_packed(_BLOCKS, part[own][twice], value[own][twice], np.zeros(len(twice), int), ids),
                    *_packed(_OWN, part[own], value[own], doc[own], ids),
                    *_packed(_ROLLING, part[~own], value[~own], doc[~own], ids)]
            yield pa.RecordBatch.from_pylist(rows, _PACKED_ARROW)
    return run


def _contains(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which windows of which document equal a block elsewhere; rows come by part, blocks first."""
    part, blocks, index, repeated = None, [], None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part:
                part, blocks, index = row["part"], [], None
            values = np.frombuffer(row["hashes"], np.uint32)
            if row["kind"] == _BLOCKS:
                blocks.append(values)
                continue
            if index is None:
                index, count = np.unique(np.concatenate(blocks or [values[:0]]), return_counts=True)
                repeated, blocks = index[count > 1], []
            hit = _contains(repeated if row["kind"] == _OWN else index, values)
            if hit.any():
                run = np.repeat(np.arange(len(row["docs"]) // 8), np.frombuffer(row["counts"], np.int32))
                found = np.unique(run[hit].astype(np.uint64) << np.uint64(32) | values[hit])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["docs"], np.int64)[found >> np.uint64(32)]),
                     pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64) | part << 32)], ["doc_id", "anchor"])


def _passages(window: int, parts: int, passage_parts: int):
    """Hashes of all whole passages around hits; rows come by document, its hits before its text."""
    block = window // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, last = np.empty(0, np.uint64), None
        for batch in pieces_of(batches, "text"):
            lists = batch.column("anchors")
            known = np.unique(np.concatenate([before, lists.flatten().to_numpy().view(np.uint64)]))
            tail = lists.drop_null()
            before = tail[-1].values.to_numpy().view(np.uint64) if len(tail) else before
            ids = np.stack([batch.column(c).to_numpy() for c in ("doc_id", "text_hash")], 1)
            fresh = (np.diff(ids, axis=0, prepend=ids[:1] if last is None else last) != 0).any(1)
            fresh[0] |= last is None
            last = ids[-1:]
            rows, ids = batch.filter(pa.array(fresh)), ids[fresh]
            words, offsets = word_hashes(rows.column("text"))
            grams, whole = shingles(words, block), shingles(words, window)
            if not len(whole):
                continue
            part, value = _halves(grams, parts)
            hit = _contains(known, part.astype(np.uint64) << np.uint64(32) | value)
            total = np.concatenate([[0], np.cumsum(hit)])
            near = total[window - block + 1:] > total[:-(window - block + 1)]
            at = np.flatnonzero(near[:len(whole)] & within(offsets, window, len(whole)))
            doc = np.repeat(np.arange(len(ids)), np.diff(offsets))[at]
            share = (whole[at] % np.uint64(passage_parts)).astype(np.uint32)
            yield pa.RecordBatch.from_pylist(
                list(_packed(0, share, whole[at], doc, ids, at - offsets[doc])), _PACKED_ARROW)
    return run


class _Seen:
    """A growing set of hashes, as sorted arrays of which each is over twice as long as the next."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, values: np.ndarray) -> np.ndarray:
        """Add the values in order; returns whether each was there before its turn."""
        distinct, first = np.unique(values, return_index=True)
        known = np.zeros(len(distinct), bool)
        for level in self.levels:
            known |= _contains(level, distinct)
        new = distinct[~known]
        before = np.ones(len(values), bool)
        before[first[~known]] = False
        while self.levels and len(self.levels[-1]) <= 2 * len(new):
            new = np.sort(np.concatenate([self.levels.pop(), new]))
        self.levels.append(new)
        return before


def _seen_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts of passages that occur earlier; rows come by part and in document order."""
    part, seen = None, _Seen()
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part:
                part, seen = row["part"], _Seen()
            repeated = seen.add(np.frombuffer(row["hashes"], np.uint64))
            if repeated.any():
                ids = np.frombuffer(row["docs"], np.int64).reshape(-1, 2)
                run = np.repeat(np.arange(len(ids)), np.frombuffer(row["counts"], np.int32))[repeated]
                starts = np.frombuffer(row["starts"], np.int32)[repeated]
                bounds = np.flatnonzero(np.diff(run, prepend=-1, append=-1))
                ids = ids[run[bounds[:-1]]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[:, 0]), pa.array(ids[:, 1]),
                     pa.array([starts[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                    ["doc_id", "text_hash", "starts"])


def cut_words(text: str, starts: np.ndarray, window: int) -> tuple[str, int, int]:
    """The text without the words of the given passages; its words before, and how many went."""
    data = text.encode()
    spans = np.array([m.span() for m in _WORD.finditer(data)]).reshape(-1, 2)
    edge = np.zeros(len(spans) + 1, int)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    gone = np.cumsum(edge)[:-1] > 0
    begins = np.append(spans[:, 0], len(data))
    turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    kept, at = [], 0
    for low, high in zip(turns[::2], turns[1::2]):
        kept.append(data[at:begins[low]])
        at = begins[high]
    return b"".join([*kept, data[at:]]).decode(), len(spans), int(gone.sum())


def _apply(window: int, passages: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text"):
            texts, counts, removed = [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column(passages).to_pylist()):
                if starts:
                    text, count, gone = cut_words(text, np.frombuffer(b"".join(starts), np.int32), window)
                else:
                    count, gone = len((text or "").encode().split()), 0
                texts.append(text)
                counts.append(count)
                removed.append(gone)
            names = [name for name in batch.schema.names if name != passages]
            columns = {name: batch.column(name) for name in names} | {
                "text": pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut passages of ``window`` or more words that occur earlier in the corpus.

    ``docs`` needs ``doc_id`` (integer) and ``text``.  Words are what white
    space separates.  A word goes if it lies in ``window`` consecutive words of
    one text whose sequence also starts earlier: in a smaller ``doc_id``, or
    further up in the same text.  Passages are judged on the input, not on what
    is left.  Returns all columns of ``docs`` with the remaining ``text``, and
    ``n_words`` and ``n_removed`` (input columns of these two names give way).

    A null text stays null with no words.  A row with a null ``doc_id`` is
    compared with nothing and stays whole.  Repeated rows are one document,
    listed as often as it occurs; different texts under one ``doc_id`` come in
    the order of a hash.
    """
    if window < 2:
        raise ValueError("a passage has at least two words")
    docs = docs.drop("n_words", "n_removed")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, passage_parts = total // INDEX_BYTES + 8, total // PASSAGE_BYTES + 8

    anchors = (texts.mapInArrow(_anchors(window, parts), _PACKED).select("part", "kind", "docs", "counts", "hashes")
               .repartition(min(parts, MOST_TASKS), "part").sortWithinPartitions("part", "kind")
               .mapInArrow(_hits, "doc_id long, anchor long"))
    hits = stored(anchors.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")), "repeated-blocks")
    no_hash, no_text = F.lit(None).cast("long"), F.lit(None).cast("string")
    both = hits.select("doc_id", no_hash.alias("text_hash"), no_text.alias("text"), "anchors").unionByName(
        split_by_ids(texts, hits)[0].select("doc_id", F.xxhash64("text").alias("text_hash"), "text",
                                            F.lit(None).cast("array<long>").alias("anchors")))
    passages = (both.repartitionByRange(min(passage_parts, MOST_TASKS), "doc_id").sortWithinPartitions("doc_id", "text_hash")
                .withColumn("text_hash", F.coalesce("text_hash", F.lit(0)))
                .mapInArrow(_passages(window, parts, passage_parts), _PACKED)
                .drop("kind").repartition(min(passage_parts, MOST_TASKS), "part").sortWithinPartitions("part", "first_id"))
    gone = stored(passages.mapInArrow(_seen_before, "doc_id long, text_hash long, starts binary")
                  .groupBy("doc_id", "text_hash").agg(F.collect_list("starts").alias("starts")), "repeated-passages")
    touched, others = split_by_ids(docs, gone)
    own_id, own_hash, passages = (max(docs.columns, key=len) + end for end in ("_id", "_hash", "_starts"))
    touched = touched.join(gone.toDF(own_id, own_hash, passages),
                           (F.col("doc_id") == F.col(own_id)) & (F.xxhash64("text") == F.col(own_hash)), "left")
    everything = touched.select(*docs.columns, passages).unionByName(
        others.withColumn(passages, F.lit(None).cast("array<binary>")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return everything.mapInArrow(_apply(window, passages), f"{schema}, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the words of 20-word passages that occur earlier, as counts and a digest."""
    kept = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"), window=20)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
