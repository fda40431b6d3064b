"""A toxicity classifier from confirmed toxic examples and unlabelled text.

Few toxic texts are ever marked, so the texts without a mark cannot pass for
harmless ones.  Non-negative positive-unlabelled learning estimates the risk
on harmless text as that on all text less the toxic share of it, which the class
prior gives, and never lets the difference fall below zero.  The classifier is
a sparse linear one over the words that a text holds and the stems they begin with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.tables import table
from inkwell.llm.words import NOT_ALPHANUMERIC, cut, mix, pieces_of, release_memory

# Examples that the training takes at most, whatever the input.
MOST_TOXIC = 4096
MOST_UNLABELLED = 8192
# Bytes of the word beginnings that count as features beside whole words.
STEMS = (4, 5, 6)
# A feature counts again when a text holds it this often.
LEVELS = (1, 3, 9)
STEPS = 200
# Strength of the L1 penalty, before the number of toxic examples scales it.
PENALTY = 1.2
SECOND_PENALTY = 0.05


@dataclass
class Classifier:
    """Weights of hashed features at each level, by hash; a text scores the sigmoid of their sum and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        coarse = np.zeros(1 << 16, bool)
        coarse[self.features >> 16] = True
        found = []
        for features, doc in _features(texts):
            at = np.flatnonzero(coarse[features >> 16])
            place = np.searchsorted(self.features, features[at])
            same = np.append(self.features, 0)[place] == features[at]
            found.append(doc[at[same]] * len(self.features) + place[same])
        both, count = np.unique(np.concatenate(found), return_counts=True)
        doc, place = np.divmod(both, max(1, len(self.features)))
        total = self.bias + sum(np.bincount(doc, self.weights[place, k] * (count >= least), len(texts))
                                for k, least in enumerate(LEVELS))
        return 1 / (1 + np.exp(-total))


def _hash(values: np.ndarray) -> np.ndarray:
    """30 bits of a hash; the two lowest are left free for the level."""
    return (values >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFFC)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features and the text of each: first all words, then their stems of each length."""
    data, starts, hashes, offsets = cut(texts, NOT_ALPHANUMERIC, lower=True)
    doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
    yield _hash(hashes), doc
    codes = np.arange(256, dtype=np.uint8)
    codes[list(NOT_ALPHANUMERIC)] = 0
    codes[65:91] = np.arange(97, 123)
    ends = np.append(starts[1:], len(data))
    stem = np.zeros(len(starts), np.uint64)
    for k in range(max(STEMS)):
        inside = starts + k < ends
        inside[inside] = codes[data[starts[inside] + k]] > 0
        starts, ends, doc = starts[inside], ends[inside], doc[inside]
        stem = stem[inside] << np.uint64(8) | codes[data[starts + k]]
        if k + 1 in STEMS:
            yield _hash(mix(stem + np.uint64((k + 1) << 56))), doc


def feature_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct features of each text, each with the number of every level that it reaches."""
    features, docs = (np.concatenate(x) for x in zip(*_features(texts)))
    both, count = np.unique(docs.astype(np.uint64) << np.uint64(32) | features, return_counts=True)
    doc = both >> np.uint64(32)
    features = both.astype(np.uint32)
    levels = [(doc[count >= least], features[count >= least] | np.uint32(k)) for k, least in enumerate(LEVELS)]
    doc, leveled = (np.concatenate(x) for x in zip(*levels))
    order = np.argsort(doc, kind="stable")
    bounds = np.searchsorted(doc[order], np.arange(len(texts) + 1))
    return [leveled[order[a:b]] for a, b in zip(bounds[:-1], bounds[1:])]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces_of(batches, "text"):
        sets = [x.tobytes() for x in feature_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(sets, pa.binary())], ["toxic", "features"])


def _descend(rows: list[tuple[np.ndarray, np.ndarray, int]], w: np.ndarray, bias: float, prior: float,
             penalty: float) -> tuple[np.ndarray, float]:
    """Accelerated proximal steps over (example, feature) pairs of toxic and unlabelled texts."""
    ahead, ahead_bias, momentum, rate = w, bias, 1.0, 0.5

    def slope(part: tuple[np.ndarray, np.ndarray, int], values: np.ndarray) -> tuple[np.ndarray, float]:
        return np.bincount(part[1], values[part[0]], len(w)) / part[2], values.mean()

    for _ in range(STEPS):
        p, u = (1 / (1 + np.exp(-(np.bincount(row, ahead[place], n) + ahead_bias))) for row, place, n in rows)
        # Logistic losses: toxic as toxic, toxic as harmless, all as harmless.
        missed, feared, alarm = slope(rows[0], p - 1), slope(rows[0], p), slope(rows[1], u)
        harmless = -np.log1p(-u.clip(max=1 - 1e-12)).mean() + prior * np.log1p(-p.clip(max=1 - 1e-12)).mean()
        sign = 1 if harmless >= 0 else -1
        step, new_bias = (prior * missed[k] + sign * (alarm[k] - prior * feared[k]) for k in range(2))
        new = ahead - rate * step
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
        new_bias = ahead_bias - rate * new_bias
        after = (1 + math.sqrt(1 + 4 * momentum * momentum)) / 2
        ahead = new + (momentum - 1) / after * (new - w)
        ahead_bias = new_bias + (momentum - 1) / after * (new_bias - bias)
        w, bias, momentum = new, new_bias, after
    return w, bias


def _known_places(known: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Where the features that are known stand among the sorted ``known``."""
    at = np.searchsorted(known, features)
    inside = at < len(known)
    at, features = at[inside], features[inside]
    return at[known[at] == features].astype(np.int32)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Classifier:
    """Minimise the non-negative risk by proximal gradient steps with an L1 penalty.

    Each example is what ``feature_sets`` gives for a text.
    """
    if not toxic or not unlabelled:
        return Classifier(np.empty(0, np.uint32), np.empty((0, len(LEVELS))), math.log(prior / (1 - prior)))
    known, counts = np.unique(np.concatenate(toxic), return_counts=True)
    known, counts = known[counts >= 3], counts[counts >= 3]
    rows, shares = [], []
    for examples in (toxic, unlabelled):
        # One text at a time, as most features are unknown and never needed together.
        places = [_known_places(known, x) for x in examples]
        row = np.repeat(np.arange(len(examples), dtype=np.int32), list(map(len, places)))
        place = np.concatenate(places)
        rows.append((row, place, len(examples)))
        shares.append(np.bincount(place, minlength=len(known)) / len(examples))
    # Features about as common in toxic texts as in all get no weight; leave them out.
    spread = np.sqrt((shares[1] + 1 / len(unlabelled)) * (1 / len(toxic) + 1 / len(unlabelled)))
    telling = np.abs(shares[0] - shares[1]) > 3 * spread
    column = np.cumsum(telling, dtype=np.int32) - np.int32(1)
    rows = [(row[telling[place]], column[place[telling[place]]], n) for row, place, n in rows]
    chosen = known[telling]
    strength = PENALTY * prior / math.sqrt(len(toxic))
    w, bias = _descend(rows, np.zeros(len(chosen)), math.log(prior / (1 - prior)), prior, strength)
    # The penalty has picked the features; with less of it, their weights reach full size.
    picked = w != 0
    column = np.cumsum(picked, dtype=np.int32) - np.int32(1)
    rows = [(row[picked[place]], column[place[picked[place]]], n) for row, place, n in rows]
    w, bias = _descend(rows, w[picked], bias, prior, strength * SECOND_PENALTY)
    chosen = chosen[picked]
    features, row = np.unique(chosen & np.uint32(0xFFFFFFFC), return_inverse=True)
    weights = np.zeros((len(features), len(LEVELS)))
    weights[row, (chosen & np.uint32(3)).astype(int)] = w
    return Classifier(features, weights, float(bias))


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit a classifier on documents marked ``toxic`` and on documents at large.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or null).  The class prior is the
    toxic share of the marked rows.  At most about ``MOST_TOXIC`` toxic documents
    and ``MOST_UNLABELLED`` others are read, picked by a hash of their id.
    """
    marked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, toxic = marked.agg(F.count("*"), F.sum("toxic")).first()
    size = docs.count()
    share = lambda most, of: F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, most / max(1, of)))
    examples = F.broadcast(marked.where("toxic = 1").where(share(MOST_TOXIC, toxic or 0)).select("doc_id"))
    sample = docs.select("doc_id", "text").join(examples, "doc_id", "left_semi").withColumn("toxic", F.lit(1)) \
        .unionByName(docs.select("doc_id", "text").where(share(MOST_UNLABELLED, size)).withColumn("toxic", F.lit(0)))
    rows = sample.select("toxic", "text").mapInArrow(_examples, "toxic int, features binary").toArrow()
    sets = [[np.frombuffer(x.as_buffer(), np.uint32) for x in rows.filter(pc.field("toxic") == k).column("features")] for k in (1, 0)]
    del rows
    prior = (toxic or 0) / max(1, total)
    classifier = fit(*sets, min(max(prior, 1e-4), 1 - 1e-4))
    del sets
    release_memory()
    return classifier


def _score(classifier: Classifier):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text"):
            rest = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict(rest | {"score": pa.array(classifier.score(batch.column("text")))})
    return run


def toxicity_scores(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Score every text from 0 to 1, higher for likelier toxic: ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``; texts that are null or empty get
    the score of a text that says nothing, and equal texts get equal scores.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _score(classifier), "doc_id long, score double")


def fold(doc_id: str = "doc_id"):
    """Which of five folds a document belongs to; fold 0 is held out from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels outside fold 0."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    classifier = train(docs.where(fold() != 0), labels.where(fold() != 0))
    return toxicity_scores(docs, classifier).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
