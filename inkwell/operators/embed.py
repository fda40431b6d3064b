"""Item embeddings from tag baskets: bag of tags, tf-idf, LSI, mean tag
vectors and PCA.

Vocabulary-sized objects (document frequencies, tag vectors, the t x t Gram
matrix, LSI components) are small: they are aggregated on the executors and
brought to the driver or attached to rows as one map.  Item-sized data
never leaves the executors; per-item work is array arithmetic on each row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions import vectors as V
from inkwell.operators.indexing import dense_index
from inkwell.session import ship_package


def document_frequency(baskets: DataFrame) -> DataFrame:
    """``(tag, df)``: baskets containing each tag."""
    return (baskets.select(F.explode("tags").alias("tag"))
                   .groupBy("tag").agg(F.count(F.lit(1)).alias("df")))


def bag_of_tags(baskets: DataFrame) -> DataFrame:
    """Tag dictionary and item-tag incidence in long form:
    ``(manga_id, tag, tag_idx, df, count)``; tag_idx 0 is the commonest tag."""
    dictionary = dense_index(document_frequency(baskets),
                             [F.col("df").desc(), F.col("tag")], "tag_idx")
    return (baskets.select("manga_id", F.explode("tags").alias("tag"))
                   .join(dictionary, "tag")
                   .select("manga_id", "tag", F.col("tag_idx").cast("int"), "df",
                           F.lit(1).cast("bigint").alias("count")))


def _vocab_map(df: DataFrame, key: str, value: str):
    """A one-row scalar subquery holding ``map(key -> value)`` over a
    vocabulary-sized table."""
    return df.select(F.map_from_entries(F.collect_list(F.struct(key, value)))).scalar()


def tfidf_arrays(baskets: DataFrame) -> DataFrame:
    """``(manga_id, tags, weights)``: unit-length tf-idf with unsmoothed idf.

    ``w = ln(N / df)``; each item's weights are divided by their Euclidean
    norm (all-zero weights stay zero).  N and the df map are scalar
    subqueries, so the per-item work needs no join or shuffle.
    """
    n = baskets.select(F.count(F.lit(1)).cast("double")).scalar()
    dfs = _vocab_map(document_frequency(baskets), "tag", "df")
    b = baskets.withColumn("_df", dfs).withColumn("_n", n)
    w = F.transform("tags", lambda t: F.log(F.col("_n") / F.element_at(F.col("_df"), t)))
    b = b.withColumn("_w", w)
    nrm = F.sqrt(F.aggregate("_w", F.lit(0.0), lambda s, x: s + x * x))
    weights = F.when(nrm > 0, V.divided(F.col("_w"), nrm)).otherwise(
        F.transform("_w", lambda x: F.lit(0.0)))
    return b.select("manga_id", "tags", weights.alias("weights"))


def tfidf(baskets: DataFrame) -> DataFrame:
    """``(manga_id, tag, value)`` in long form."""
    a = tfidf_arrays(baskets)
    return a.select("manga_id", F.explode(F.arrays_zip("tags", "weights")).alias("z")).select(
        "manga_id", F.col("z.tags").alias("tag"), F.col("z.weights").alias("value"))


def gram_sparse(weights: DataFrame) -> pd.DataFrame:
    """``XᵀX`` of a sparse item-by-tag matrix, as a pandas frame (tag_i, tag_j, v).

    Each item emits the products of its own (few) weights; a partial
    aggregate sums them, so the result is vocabulary-squared in size.
    """
    z = weights.select(F.arrays_zip("tags", "weights").alias("z"))
    prods = z.select(F.explode("z").alias("a"), "z").select(
        "a", F.explode("z").alias("b"))
    g = (prods.groupBy(F.col("a.tags").alias("ti"), F.col("b.tags").alias("tj"))
              .agg(F.sum(F.col("a.weights") * F.col("b.weights")).alias("v")))
    return g.toPandas()


def _signed(vecs: np.ndarray) -> np.ndarray:
    """Flip each column so its entry of largest absolute value is positive."""
    out = vecs.copy()
    for j in range(out.shape[1]):
        col = out[:, j]
        i = int(np.argmax(np.abs(col)))
        if col[i] < 0:
            out[:, j] = -col
    return out


def lsi_components(weights: DataFrame, dim: int = 16) -> tuple[list[str], np.ndarray, np.ndarray]:
    """``(tags, V, singular values)``: top right singular vectors of the tf-idf
    matrix from the exact Gram matrix (tags in ascending name order)."""
    g = gram_sparse(weights)
    tags = sorted(set(g["ti"]) | set(g["tj"]))
    pos = {t: i for i, t in enumerate(tags)}
    m = np.zeros((len(tags), len(tags)))
    m[g["ti"].map(pos).to_numpy(), g["tj"].map(pos).to_numpy()] = g["v"].to_numpy()
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(-vals, kind="stable")
    d = min(dim, len(tags))
    top = order[:d]
    comps = _signed(vecs[:, top])
    sv = np.sqrt(np.clip(vals[top], 0, None))
    return tags, comps, sv


def components_frame(spark: SparkSession, tags: list[str], comps: np.ndarray) -> DataFrame:
    """``(tag, loadings array<double>)`` from a components matrix."""
    rows = [(t, [float(x) for x in comps[i]]) for i, t in enumerate(tags)]
    return spark.createDataFrame(rows, "tag string, loadings array<double>")


def project(weights: DataFrame, comp_df: DataFrame, dim: int) -> DataFrame:
    """``(manga_id, emb)`` = Σ_tag weight · V[tag], per item, with V attached
    as a vocabulary-sized map."""
    vm = _vocab_map(comp_df, "tag", "loadings")
    b = weights.withColumn("_v", vm)
    z = F.arrays_zip("tags", "weights")
    emb = F.aggregate(z, V.zeros(dim), lambda acc, e: F.zip_with(
        acc, F.coalesce(F.try_element_at(F.col("_v"), e["tags"]), V.zeros(dim)),
        lambda a, l: a + l * e["weights"]))
    return b.select("manga_id", emb.alias("emb"))


def lsi_embedding(baskets: DataFrame, dim: int = 16) -> tuple[DataFrame, DataFrame]:
    """``(embedding, components)``: ``emb = x·V`` per basket item, unscaled."""
    w = tfidf_arrays(baskets).persist()
    tags, comps, _ = lsi_components(w, dim)
    comp_df = components_frame(baskets.sparkSession, tags, comps)
    return project(w, comp_df, comps.shape[1]), comp_df


def lsi_topics(comp_df: DataFrame, topics: int = 10, terms: int = 3) -> DataFrame:
    """The ``terms`` tags of largest absolute loading per component."""
    from pyspark.sql import Window
    ex = comp_df.select("tag", F.posexplode("loadings").alias("topic", "loading"))
    ex = ex.where(F.col("topic") < topics)
    w = Window.partitionBy("topic").orderBy(F.abs("loading").desc(), F.col("tag"))
    return (ex.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= terms)
              .select(F.col("topic").cast("int"), F.col("rank").cast("int"), "tag", "loading"))


def vocabulary(baskets: DataFrame) -> DataFrame:
    """``(tag, idx)``: distinct basket tags in ascending binary order from 0."""
    tags = baskets.select(F.explode("tags").alias("tag")).distinct()
    return dense_index(tags, [F.col("tag")], "idx")


def stand_in_tag_vectors(baskets: DataFrame, embeddings: DataFrame, dim: int = 16) -> DataFrame:
    """``(tag, emb)``: tag i (in name order) takes the first ``dim`` values of
    the embedding row with ``vec_id = i``; tags without such a row are absent."""
    vocab = vocabulary(baskets)
    e = embeddings.select(F.col("vec_id").alias("idx"),
                          V.prefix(V.to_double(F.col("embedding")), dim).alias("emb"))
    return vocab.join(e, "idx").select("tag", "emb")


def mean_vectors(baskets: DataFrame, tag_vectors: DataFrame, dim: int = 16) -> DataFrame:
    """``(manga_id, emb)``: element-wise mean of the vectors of each item's tags;
    tags without a vector are skipped; items with none are absent."""
    vm = _vocab_map(tag_vectors, "tag", "emb")
    b = baskets.withColumn("_v", vm)
    known = F.filter("tags", lambda t: F.try_element_at(F.col("_v"), t).isNotNull())
    b = b.withColumn("_k", known).where(F.size("_k") > 0)
    total = F.aggregate("_k", V.zeros(dim), lambda acc, t: V.add(acc, F.try_element_at(F.col("_v"), t)))
    return b.select("manga_id", F.transform(total, lambda x: x / F.size("_k")).alias("emb"))


GRAM_SCHEMA = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
                            T.StructField("v", T.DoubleType()), T.StructField("n", T.LongType())])


def moments(vectors: DataFrame, col: str, dim: int) -> tuple[int, np.ndarray, np.ndarray]:
    """``(n, Σx, Σxxᵀ)`` of a dense vector column, summed per partition with
    numpy (``mapInPandas``) and then across partitions."""
    def part(it):
        s = np.zeros(dim)
        q = np.zeros((dim, dim))
        n = 0
        for pdf in it:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf[col].to_numpy()).astype(float)
            s += x.sum(axis=0)
            q += x.T @ x
            n += len(x)
        rows = [(i, j, float(q[i, j]), n) for i in range(dim) for j in range(dim)]
        rows += [(i, -1, float(s[i]), n) for i in range(dim)]
        rows += [(-1, -1, float(n), n)]
        yield pd.DataFrame(rows, columns=["i", "j", "v", "n"])

    ship_package(vectors.sparkSession)
    parts = vectors.select(col).mapInPandas(part, GRAM_SCHEMA)
    agg = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    n = 0
    s = np.zeros(dim)
    q = np.zeros((dim, dim))
    for i, j, v in agg[["i", "j", "v"]].itertuples(index=False):
        if i < 0:
            n = int(round(v))
        elif j < 0:
            s[i] = v
        else:
            q[i, j] = v
    return n, s, q


def pca_projection(vectors: DataFrame, col: str = "emb", dims: int = 2,
                   id_col: str = "manga_id") -> DataFrame:
    """Centred PCA coordinates ``x, y[, z]`` (axes signed so their largest entry is positive)."""
    first = vectors.select(F.size(col)).first()
    dim = int(first[0]) if first else 0
    n, s, q = moments(vectors, col, dim)
    mu = s / max(n, 1)
    cov = (q - n * np.outer(mu, mu)) / max(n - 1, 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")[:dims]
    axes = _signed(vecs[:, order])
    names = ["x", "y", "z"][:dims]
    centred = F.zip_with(F.col(col), F.array(*[F.lit(float(m)) for m in mu]), lambda a, b: a - b)
    out = [id_col]
    for k, name in enumerate(names):
        ax = F.array(*[F.lit(float(a)) for a in axes[:, k]])
        out.append(V.dot(centred, ax).alias(name))
    return vectors.select(*out)


WGRAM_SCHEMA = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
                             T.StructField("v", T.DoubleType())])


def weighted_gram(df: DataFrame, vec_col: str, weight_col: str | None, dim: int,
                  invert_weight: bool = False) -> np.ndarray:
    """``Σ_rows w · x xᵀ`` of a dense vector column (``w = 1`` without a weight
    column, ``1/w`` with ``invert_weight``), summed per partition with numpy
    and across partitions by a ``dim²``-row aggregate."""
    src, wcol = vec_col, weight_col
    cols = [src] + ([wcol] if wcol else [])

    def part(it):
        acc = np.zeros((dim, dim))
        for pdf in it:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf[src].to_numpy()).astype(float)
            if wcol:
                w = pdf[wcol].to_numpy().astype(float)
                w = 1.0 / w if invert_weight else w
                acc += (x * w[:, None]).T @ x
            else:
                acc += x.T @ x
        yield pd.DataFrame([(i, j, float(acc[i, j])) for i in range(dim) for j in range(dim)
                            if acc[i, j] != 0.0], columns=["i", "j", "v"])

    ship_package(df.sparkSession)
    agg = (df.select(*cols).mapInPandas(part, WGRAM_SCHEMA)
             .groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas())
    out = np.zeros((dim, dim))
    if len(agg):
        out[agg["i"].to_numpy(), agg["j"].to_numpy()] = agg["v"].to_numpy()
    return out
