"""Document quality from the text and from the site that it comes from.

A classifier gives each document's own evidence.  Sites say more: their mean
evidence is estimated level by level, for hosts and then for paths within a host,
each shrunk toward the level above by as much as its few documents demand.  How far
to shrink is read off the spread between sites (empirical Bayes), and a
document's own evidence is then weighed against that of its path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.tables import stored, table
from inkwell.llm.words import cut, pieces_of

# Labelled documents that the classifier is fitted on at most, about.
MOST_LABELLED = 20_000
_CLASSES = [bytes(range(97, 123)), bytes(range(65, 91)), bytes(range(48, 58)), b" \t", b"\r\n", b".,;:!?'\"()-",
            bytes(range(128, 256))]


def text_measures(texts: pa.Array) -> np.ndarray:
    """For each text: shares of character classes, word lengths, repetition and size; zeros for an empty one."""
    data, _, hashes, offsets = cut(texts)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    out = [np.zeros(len(texts))]
    kinds = np.zeros(256, np.uint8)
    for k, members in enumerate(_CLASSES, 1):
        kinds[list(members)] = k
    kind = kinds[data]
    for k in range(len(_CLASSES) + 1):
        total = np.concatenate([[0], np.cumsum(kind == k, dtype=np.int32)])
        out.append((total[ends] - total[ends - sizes]) / np.maximum(sizes, 1))
    words = np.diff(offsets)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(offsets[:-1], offsets[1:])])
    out += [np.log1p(words) / 10, sizes / np.maximum(words, 1) / 20, distinct / np.maximum(words, 1)]
    return np.stack(out[1:], 1) * (words > 0)[:, None]


def _spread(measures: np.ndarray) -> np.ndarray:
    """The measures with their squares, so that a middle value can be best."""
    return np.concatenate([measures, measures ** 2, np.sqrt(measures)], 1)


def fit(measures: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton steps; returns centre, scale and weights with the bias last."""
    x = _spread(measures)
    centre, scale = x.mean(0), x.std(0) + 1e-6
    x = np.concatenate([(x - centre) / scale, np.ones((len(x), 1))], 1)
    w = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - good) + w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
    return centre, scale, w


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces_of(batches, "text"):
        yield pa.RecordBatch.from_arrays(
            [batch.column("quality"), pa.array(list(text_measures(batch.column("text"))))], ["quality", "measures"])


def _evidence(model: tuple[np.ndarray, np.ndarray, np.ndarray]):
    centre, scale, w = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text"):
            x = (_spread(text_measures(batch.column("text"))) - centre) / scale
            score = 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("host"), batch.column("path"),
                                              pa.array(score)], ["doc_id", "host", "path", "evidence"])
    return run


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the document classifier on at most about ``MOST_LABELLED`` labelled documents, picked by a hash."""
    marked = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, MOST_LABELLED / max(1, marked.count()))
    picked = F.broadcast(marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))))
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select(F.col("quality").cast("int").alias("quality"), "text") \
        .mapInArrow(_measured, "quality int, measures array<double>").collect()
    if not rows:
        measures = text_measures(pa.array([""]))
        return fit(measures, np.full(1, 0.5))
    return fit(np.array([r["measures"] for r in rows]), np.array([r["quality"] for r in rows], float))


def _weight(groups: DataFrame, above: str) -> float:
    """Documents that the level above counts for, from the spread of group means around it."""
    count, inner, between = groups.where("n > 1").agg(
        F.sum("n"), F.sum(F.col("n") * F.col("variance")) / F.sum("n"),
        F.sum(F.col("n") * (F.col("mean") - F.col(above)) ** 2 - F.col("variance")) / F.sum("n")).first()
    if not count or inner is None:
        return 1.0
    return min(1e6, max(1e-3, inner / max(between, 1e-9)))


def site_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """Combine each document's evidence with its host's and path's.

    ``docs`` needs ``doc_id`` (integer), ``text``, ``host`` and ``path`` (a part of
    the host).  Returns a row for each document: ``doc_id``, ``evidence`` (the
    classifier's probability), ``host_quality``, ``path_quality`` (shrunken means)
    and ``quality``, all from 0 to 1.

    Null hosts form one site, as do null paths within a host.  Null and empty
    texts get the classifier's value for a text without words; repeated rows each
    count.  Sites are summed up before they are joined, so one that holds most
    documents is no burden.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(F.col("host").cast("string"), F.lit("")).alias("host"),
                        F.coalesce(F.col("path").cast("string"), F.lit("")).alias("path"))
    scored = stored(known.mapInArrow(_evidence(model), "doc_id long, host string, path string, evidence double"), "evidence")
    summed = lambda *by: scored.groupBy(*by).agg(F.count("*").alias("n"), F.avg("evidence").alias("mean"),
                                                 F.var_pop("evidence").alias("variance"))
    overall = scored.agg(F.avg("evidence")).first()[0] or 0.5
    hosts = stored(summed("host").withColumn("overall", F.lit(overall)), "hosts")
    weight = _weight(hosts, "overall")
    shrunk = lambda above, weight: (F.col("n") * F.col("mean") + weight * F.col(above)) / (F.col("n") + weight)
    hosts = hosts.select("host", shrunk("overall", weight).alias("host_quality"))
    paths = stored(summed("host", "path").join(hosts, "host"), "paths")
    paths = paths.select("host", "path", "host_quality",
                         shrunk("host_quality", _weight(paths, "host_quality")).alias("path_quality"))
    odds = lambda p: F.log(F.greatest(p, F.lit(1e-6)) / F.greatest(1 - p, F.lit(1e-6)))
    # The classifier already starts from the overall mean; the path replaces that start.
    total = odds(F.col("evidence")) + odds(F.col("path_quality")) - math.log(
        max(overall, 1e-6) / max(1 - overall, 1e-6))
    return scored.join(paths, ["host", "path"]).select(
        "doc_id", "evidence", "host_quality", "path_quality", (1 / (1 + F.exp(-total))).alias("quality"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Each page's visible text with its site: ``page_id``, ``text``, ``host`` and ``path``.

    Scripts, styles, comments and tags give way to spaces; an unclosed one reaches to
    the end.  ``path`` is the first folder of the URL's path, empty for pages at the
    top.  A null or unreadable URL has neither host nor path; null html has no text.
    """
    hidden = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^>]*(?:>|\z)"
    part = lambda name: F.try_parse_url(F.col("url"), F.lit(name))
    return pages.select("page_id", F.regexp_replace("html", hidden, " ").alias("text"),
                        F.lower(part("HOST")).alias("host"), F.regexp_extract(part("PATH"), "^/([^/]+)/", 1).alias("path"))


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all web pages from their text, host and first folder; learnt from the labelled documents."""
    model = train(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    sites = page_texts(table(spark, data_dir, "pages")).withColumnRenamed("page_id", "doc_id")
    return site_quality(sites, model).withColumnRenamed("doc_id", "page_id").withColumn("kept", F.col("quality") >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; a document's host is its source, and the languages are paths there."""
    docs = table(spark, data_dir, "documents")
    sites = docs.select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    return site_quality(sites, train(docs, table(spark, data_dir, "labels"))).withColumn("kept", F.col("quality") >= 0.5)
