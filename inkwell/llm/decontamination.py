"""Benchmark items that occur in documents, whole but for a few edited words.

An item with an error budget of k words is split into k + 1 pieces, of which
one must be intact in every occurrence.  Documents are searched for exact
pieces, and around each the item is aligned with Myers' bit-parallel edit
distance, over words instead of letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.tables import table
from inkwell.llm.words import NOT_ALPHANUMERIC, pieces_of, shingles, within, word_hashes

# Words of an item for each word that may differ.
WORDS_PER_ERROR = 6
# Shorter items must be found word for word.
LEAST_EDITED = 8
# Words at the start of a piece that are looked up; only items of fewer words have shorter pieces.
PROBE = 4
# Item text held by every task at once; larger benchmarks take several passes.
ITEM_BYTES = 32 << 20


def edit_distance(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """The least edit distance of the pattern to any stretch of the text, and where the first such ends."""
    masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down = full, 0
    distance = best = len(pattern)
    end = 0
    for j, symbol in enumerate(text, 1):
        equal = masks.get(symbol, 0)
        zero = ((equal & up) + up ^ up) | equal | down
        right, left = down | ~(zero | up) & full, up & zero
        if right & top:
            distance += 1
        elif left & top:
            distance -= 1
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(zero | right) & full, right & zero
        if distance < best:
            best, end = distance, j
    return best, end


def error_budget(words: int) -> int:
    """How many words of an item of this length may differ."""
    return words // WORDS_PER_ERROR if words >= LEAST_EDITED else 0


class _Items:
    """Word hashes of benchmark items, and indexes of their pieces by first words."""

    def __init__(self, ids: list, texts: list[str]) -> None:
        hashes, offsets = word_hashes(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
        self.ids, self.words = [], []
        pieces: dict[int, list] = {}
        for item, low, high in zip(ids, offsets[:-1], offsets[1:]):
            if high > low:
                words, probe = hashes[low:high], min(PROBE, int(high - low))
                bounds = np.linspace(0, len(words), error_budget(len(words)) + 2).astype(int)
                for a, b in zip(bounds[:-1], bounds[1:]):
                    pieces.setdefault(probe, []).append(
                        (int(shingles(words[a:a + probe], probe)[0]), len(self.ids), int(a), int(b)))
                self.ids.append(item)
                self.words.append(words)
        # For each number of words looked up: their sorted hashes, a coarse table of these, and the pieces.
        self.indexes = []
        for probe, own in pieces.items():
            own.sort()
            probes, coarse = np.array([p[0] for p in own], np.uint64), np.zeros(1 << 20, bool)
            coarse[probes >> np.uint64(44)] = True
            self.indexes.append((probe, probes, coarse, [p[1:] for p in own]))

    def find(self, words: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """For (text, item): errors, first word and number of words of its best occurrence."""
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for index in self.indexes:
            self._find(words, offsets, found, *index)
        return found

    def _find(self, words: np.ndarray, offsets: np.ndarray, found: dict, probe: int, probes: np.ndarray,
              coarse: np.ndarray, pieces: list[tuple[int, int, int]]) -> None:
        grams = shingles(words, probe)
        at = np.flatnonzero(coarse[grams >> np.uint64(44)] & within(offsets, probe, len(grams)))
        first = np.searchsorted(probes, grams[at])
        last = np.searchsorted(probes, grams[at], side="right")
        at, first, last = at[last > first], first[last > first], last[last > first]
        doc = np.searchsorted(offsets, at, side="right") - 1
        checked: dict[tuple[int, int], int] = {}
        for place, d, low, high in zip(at.tolist(), doc.tolist(), first.tolist(), last.tolist()):
            for item, a, b in pieces[low:high]:
                own = self.words[item]
                budget = error_budget(len(own))
                # Pieces of one occurrence need one alignment.
                if checked.get((d, item)) == place - a \
                        or place - a + b > offsets[d + 1] or not np.array_equal(words[place:place + b - a], own[a:b]):
                    continue
                checked[d, item] = place - a
                start = max(int(offsets[d]), place - a - budget)
                text = words[start:min(int(offsets[d + 1]), place - a + len(own) + budget)].tolist()
                errors, end = edit_distance(own.tolist(), text)
                if errors <= budget and errors < found.get((d, item), (budget + 1,))[0]:
                    length = edit_distance(own[::-1].tolist(), text[:end][::-1])[1]
                    found[d, item] = (errors, start + end - length - int(offsets[d]), length)


def _search(items: _Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text"):
            found = items.find(*word_hashes(batch.column("text"), NOT_ALPHANUMERIC, lower=True))
            if found:
                docs = batch.column("doc_id").take(pa.array([d for d, _ in found]))
                rest = list(zip(*found.values()))
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array([items.ids[i] for _, i in found], pa.int64()),
                     *(pa.array(column, pa.int32()) for column in rest)],
                    ["doc_id", "item_id", "errors", "first_word", "n_words"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which benchmark items each document holds.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` (both
    integers) and ``text``.  Words are runs of letters, digits and non-ASCII
    characters, without regard to A-Z's case.  An item matches if its words
    stand in the document with at most one in ``WORDS_PER_ERROR`` inserted, left out
    or replaced; items of fewer than ``LEAST_EDITED`` words match only word for word.  Returns a row for each pair: ``doc_id``, ``item_id``, and of the best
    occurrence ``errors``, ``first_word`` (from 0) and ``n_words``.

    Items without words, null ones included, match nothing, nor do null or empty
    documents.  Repeated rows match each by
    itself.  The items go to every task, at most ``ITEM_BYTES`` of them in a pass.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL")
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = None
    for turn in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).collect()
        found = docs.mapInArrow(_search(_Items([r[0] for r in rows], [r[1] for r in rows])),
                                "doc_id long, item_id long, errors int, first_word int, n_words int")
        out = found if out is None else out.union(found)
    return out


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
