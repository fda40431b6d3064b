"""Ranked full-text search by best positions in impact lists.

Each query term has a list of the documents that hold it, highest impact first.
A query reads its lists from the top.  Every document met there is looked up in
all other lists at once, and its places in them count as seen too.  The best
position of a list is the last one before the first unseen place; a document not
met so far can score no more than the impacts at the best positions add up to.
Reading stops once that sum lies below the k-th best score found.

Documents are dealt to blocks of bounded size and each block answers every query
for itself; the best of all blocks are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.llm.tables import stored, table
from inkwell.llm.words import NOT_ALPHANUMERIC, pieces_of, word_hashes

# Terms fall into this many codes; a bit for each tells tasks which terms are asked for, however many queries there are.
TERM_CODES = 1 << 20
BLOCK_DOCUMENTS = 8192
BLOCK_QUERIES = 1024
# Places read from each list at first; every further step reads twice as many.
FIRST_STEP = 16


def _term_counts(asked: np.ndarray | None):
    """Term counts of each text: all of its terms, or those whose code is ``asked`` for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text"):
            terms, offsets = word_hashes(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
            lengths = np.diff(offsets)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            if asked is not None:
                wanted = asked[terms % np.uint64(TERM_CODES)]
                terms, owner = terms[wanted], owner[wanted]
            order = np.lexsort((terms, owner))
            terms, owner = terms[order], owner[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            ends = pa.array(np.searchsorted(owner[first], np.arange(len(lengths) + 1)).astype(np.int32))
            counts = np.diff(first, append=len(terms))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lengths), pa.ListArray.from_arrays(ends, pa.array(terms[first].view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(counts))], ["id", "length", "terms", "counts"])
    return run


def _counted(rows: DataFrame, key: str, asked: np.ndarray | None = None) -> DataFrame:
    """``id``, ``length`` (terms with repeats), and distinct ``terms`` with their ``counts``, for rows with an id."""
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return rows.where("id IS NOT NULL").mapInArrow(
        _term_counts(asked), "id long, length long, terms array<long>, counts array<long>")


class ImpactLists:
    """The impact lists of one block of documents.

    ``starts`` bounds each term's list in ``docs`` and ``impacts``; ``keys``
    and ``places`` tell where in its list a term has a document.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray) -> None:
        order = np.lexsort((docs, -impacts, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        self.terms, self.starts = np.unique(terms[order], return_index=True)
        self.starts = np.append(self.starts, len(terms))
        self.width = int(docs.max(initial=0)) + 1
        keys = np.repeat(np.arange(len(self.terms)), np.diff(self.starts)) * self.width + self.docs
        self.places = np.argsort(keys, kind="stable")
        self.keys = keys[self.places]

    def look_up(self, lists: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each of ``lists`` (columns) has each of ``docs`` (rows), and whether it has."""
        keys = lists * self.width + docs[:, None]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.places[at], self.keys[at] == keys

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents that may be among the ``k`` best for the weighted terms, and their scores.

        None that scores as much as the k-th is left out.
        """
        lists = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        here = (self.terms[lists] == terms) & (weights > 0)
        lists, weights = lists[here], weights[here]
        low, high = self.starts[lists], self.starts[lists + 1]
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        # Places of all lists, one list after the other.
        shift = np.cumsum(high - low) - (high - low)
        seen = np.zeros(int((high - low).sum()) + 1, bool)
        met = np.zeros(self.width, bool)
        depth, step = 0, FIRST_STEP
        while len(lists) and depth < (high - low).max():
            read = [self.docs[a + depth:min(a + depth + step, b)] for a, b in zip(low.tolist(), high.tolist())]
            new = np.unique(np.concatenate(read))
            new = new[~met[new]]
            met[new] = True
            places, held = self.look_up(lists, new)
            seen[(places - low + shift)[held]] = True
            found = np.concatenate([found, new])
            scores = np.concatenate([scores, (np.where(held, self.impacts[places], 0) * weights).sum(1)])
            depth, step = depth + step, step * 2
            unseen = np.flatnonzero(~seen)
            position = unseen[np.searchsorted(unseen, shift)] - shift - 1
            # A document not met is in no list that was seen to its end.
            bound = np.where(position + 1 < high - low, self.impacts[np.minimum(low + position, high - 1)], 0)
            if len(scores) >= k and (bound * weights).sum() < np.partition(scores, -k)[-k]:
                break
        return found, scores


def _answer(k: int):
    def run(docs: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], []]
        if docs.num_rows and queries.num_rows:
            ids = docs.column("id").to_numpy()
            terms, impacts = docs.column("terms").combine_chunks(), docs.column("impacts").combine_chunks()
            owner = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
            lists = ImpactLists(terms.flatten().to_numpy(), owner, impacts.flatten().to_numpy())
            for query, own in zip(queries.column("id").to_pylist(), queries.column("weights").to_pylist()):
                found, scores = lists.best(np.array([t["term"] for t in own], np.int64),
                                           np.array([t["weight"] for t in own], np.int64), k)
                top = np.lexsort((ids[found], -scores))[:k]
                out[0].append(np.full(len(top), query, np.int64))
                out[1].append(ids[found[top]])
                out[2].append(scores[top])
        columns = [np.concatenate([np.empty(0, np.int64), *column]) for column in out]
        return pa.table(dict(zip(["item_id", "doc_id", "score"], map(pa.array, columns))))
    return run


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` that match each query best.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and
    ``text``; ids are integers.  Terms are runs of ASCII letters and digits and
    of all characters beyond ASCII, with A-Z lower-cased.  A term held by few
    documents weighs more, and repeats in one document count less and less, in
    long documents even less (Okapi weighting in whole numbers).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, above 0;
    equal scores are ranked by ``doc_id``.  Null and empty texts have no terms:
    such documents are never found and such queries find nothing.  Rows without
    an id take no part.  Repeated rows of ``docs`` are documents of their own;
    of queries with one id, the text that is smallest counts.
    """
    queries = queries.groupBy("item_id").agg(F.min("text").alias("text"))
    queries = stored(_counted(queries, "item_id").select(
        "id", F.explode(F.arrays_zip("terms", "counts")).alias("t")).select("id", "t.*"), "query-terms")
    code = F.col("terms").bitwiseAND(TERM_CODES - 1)
    asked = np.zeros(TERM_CODES, bool)
    asked[queries.select(code.alias("code")).distinct().toArrow().column("code").to_numpy()] = True

    texts = stored(_counted(docs, "doc_id", asked), "term-counts")
    held, words = texts.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    if not held:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    frequency = texts.select(F.explode("terms").alias("terms")).groupBy("terms").agg(F.count("*").alias("held"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * held + 2) / (2 * F.col("held") + 1)))
    blocks = -(-held // BLOCK_DOCUMENTS)
    turns = queries.agg(F.count_distinct("id")).first()[0] // BLOCK_QUERIES + 1
    turn = F.pmod(F.xxhash64("id"), F.lit(turns)).alias("turn")
    every = lambda count, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1))).alias(name)
    queries = stored(queries.join(frequency, "terms").groupBy("id").agg(F.collect_list(
        F.struct(F.col("terms").alias("term"), (weight * F.col("counts")).alias("weight"))).alias("weights")), "queries")
    asked_of = queries.select("id", "weights", turn, every(blocks, "block"))

    # Decimals hold the product for any corpus.
    norm = F.expr(f"25 + (CAST(length AS DECIMAL(18,0)) * CAST({75 * held} AS DECIMAL(20,0))) div CAST({words} AS DECIMAL(20,0))")
    texts = texts.where("size(terms) > 0").withColumn("norm", norm).select(
        "id", "terms", F.expr("transform(counts, c -> (1000000000 * c) div (1000 * c + 8 * norm))").alias("impacts"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), every(turns, "turn"))
    found = texts.groupBy("block", "turn").cogroup(asked_of.groupBy("block", "turn")).applyInArrow(
        _answer(k), "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.where("score > 0").select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents closest in wording to each benchmark item."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
