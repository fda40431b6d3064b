"""Tag-embedding and neighbour jobs: tf-idf, LSI, stand-in tag vectors, PCA,
exact and approximate nearest neighbours, the LSI item recommender and the
label queries built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.functions import vectors as V
from inkwell.operators import catalog as cat
from inkwell.operators import embed as ops
from inkwell.operators import neighbors as nn
from inkwell.plans import inputs
from inkwell.plans.catalog import BASKETS_CTE
from inkwell.plans.current_records_sql import CURRENT_MANGA, with_ctes
from inkwell.session import settled, work_dir
from inkwell.sources import sinks
from inkwell.sources.entities import load


def tag_bag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag dictionary and item-tag incidence matrix in long form."""
    return ops.bag_of_tags(inputs.baskets(spark, data_dir))


DF_CTE = """dfq AS (SELECT tag, count(*) AS df FROM (SELECT unnest(tags) AS tag FROM bk) GROUP BY tag)"""

TAG_BAG_MATRIX_SQL = with_ctes(CURRENT_MANGA, BASKETS_CTE, DF_CTE) + """
SELECT manga_id, tag, CAST(d.tag_idx AS INTEGER) AS tag_idx, d.df, CAST(1 AS BIGINT) AS count
FROM (SELECT manga_id, unnest(tags) AS tag FROM bk)
JOIN (SELECT tag, df, row_number() OVER (ORDER BY df DESC, tag) - 1 AS tag_idx FROM dfq) d USING (tag)"""


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length tf-idf weight of each item's tags (unsmoothed idf)."""
    return ops.tfidf(inputs.baskets(spark, data_dir))


TFIDF_VECTORS_SQL = with_ctes(CURRENT_MANGA, BASKETS_CTE, DF_CTE) + """
, w AS (SELECT manga_id, tag, ln((SELECT count(*) FROM bk) / df) AS w
        FROM (SELECT manga_id, unnest(tags) AS tag FROM bk) JOIN dfq USING (tag))
SELECT manga_id, tag, CASE WHEN sqrt(sum(w * w) OVER (PARTITION BY manga_id)) > 0
       THEN w / sqrt(sum(w * w) OVER (PARTITION BY manga_id)) ELSE 0 END AS value
FROM w""".replace("\n, w AS", ", w AS")


def _lsi(spark: SparkSession, data_dir: str, dim: int = 16):
    return ops.lsi_embedding(inputs.baskets(spark, data_dir), dim)


def lsi_embedding(spark: SparkSession, data_dir: str, dim: int = 16) -> DataFrame:
    """Sixteen-dimensional LSI item vectors from the exact tf-idf Gram matrix."""
    return _lsi(spark, data_dir, dim)[0]


def lsi_topics(spark: SparkSession, data_dir: str, topics: int = 10, terms: int = 3) -> DataFrame:
    """Strongest tags of each LSI component."""
    return ops.lsi_topics(_lsi(spark, data_dir)[1], topics, terms)


def _tag_vectors(spark: SparkSession, data_dir: str, baskets: DataFrame | None = None) -> DataFrame:
    b = baskets if baskets is not None else inputs.baskets(spark, data_dir)
    return ops.stand_in_tag_vectors(b, load(spark, data_dir, "embeddings"))


def mean_tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's mean stand-in tag vector."""
    b = inputs.baskets(spark, data_dir)
    return ops.mean_vectors(b, _tag_vectors(spark, data_dir, b))


TAG_VECTORS_CTE = """tv AS (
  SELECT v.tag, list_transform(e.embedding[1:16], lambda x: CAST(x AS DOUBLE)) AS emb
  FROM (SELECT tag, row_number() OVER (ORDER BY tag) - 1 AS idx
        FROM (SELECT DISTINCT unnest(tags) AS tag FROM bk)) v
  JOIN embeddings e ON e.vec_id = v.idx)"""

MEAN_VECTORS_CTE = """mv AS (
  SELECT manga_id, list(avg_v ORDER BY dim) AS emb FROM (
    SELECT manga_id, dim, avg(val) AS avg_v FROM (
      SELECT b.manga_id, unnest(tv.emb) AS val, unnest(range(1, 17)) AS dim
      FROM (SELECT manga_id, unnest(tags) AS tag FROM bk) b JOIN tv USING (tag))
    GROUP BY manga_id, dim) GROUP BY manga_id)"""

MEAN_TAG_VECTORS_SQL = with_ctes(CURRENT_MANGA, BASKETS_CTE, TAG_VECTORS_CTE, MEAN_VECTORS_CTE) + \
    "SELECT manga_id, emb FROM mv"


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-dimensional centred PCA coordinates of the mean tag vectors."""
    return ops.pca_projection(mean_tag_vectors(spark, data_dir), "emb", 2, "manga_id")


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "embeddings").select("vec_id", "embedding")


def knn_exact(spark: SparkSession, data_dir: str, k: int = 10, metric: str = "cosine",
              include_self: bool = True) -> DataFrame:
    """Exact k nearest neighbours of every embedding row."""
    res = nn.knn(_embeddings(spark, data_dir), k, metric, include_self, "vec_id", "embedding")
    return res.select(F.col("qid").alias("vec_id"), "rank", F.col("rid").alias("rec_id"), "distance")


KNN_EXACT_SQL = """
WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
d AS (SELECT a.vec_id, b.vec_id AS rec_id, 1 - list_cosine_similarity(a.v, b.v) AS distance
      FROM e a, e b
      WHERE list_dot_product(a.v, a.v) > 0 AND list_dot_product(b.v, b.v) > 0)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, rec_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY round(distance, 9), rec_id) AS rank FROM d)
WHERE rank <= 10"""


def knn_approx(spark: SparkSession, data_dir: str, k: int = 10, metric: str = "cosine",
               include_self: bool = True, seed: int = 7) -> DataFrame:
    """Approximate k nearest neighbours (hyperplane buckets plus refinement)."""
    res = nn.knn_approx(_embeddings(spark, data_dir), k, metric, include_self, "vec_id",
                        "embedding", seed=seed)
    return res.select(F.col("qid").alias("vec_id"), "rank", F.col("rid").alias("rec_id"), "distance")


def _named(recs: DataFrame, info: DataFrame) -> DataFrame:
    names = info.select("id", "name")
    rn = info.select(F.col("id").alias("rec_id"), F.col("name").alias("rec_name"))
    return (recs.join(names, "id", "left").join(rn, "rec_id", "left")
                .select("id", "rank", "rec_id", "distance", "name", "rec_name"))


def lsi_recommendations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``(id, rank, rec_id, distance)`` by cosine over LSI vectors."""
    emb = lsi_embedding(spark, data_dir)
    res = nn.knn(emb, k, "cosine", True, "manga_id", "emb")
    return res.select(F.col("qid").alias("id"), "rank", F.col("rid").alias("rec_id"), "distance")


def recommend_manga_lsi(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The LSI item job: embed, find each item's k most similar items, name
    them; write the embedding table, the named table and per-item documents."""
    out = work_dir(spark, "lsi-recs")
    baskets = inputs.baskets(spark, data_dir)
    emb, _ = ops.lsi_embedding(baskets, 16)
    emb = emb.persist()
    res = nn.knn(emb, k, "cosine", True, "manga_id", "emb")
    recs = res.select(F.col("qid").alias("id"), "rank", F.col("rid").alias("rec_id"), "distance")
    sinks.write_table(recs, f"{out}/neighbors")
    recs = spark.read.parquet(f"{out}/neighbors")
    table = (baskets.withColumnRenamed("manga_id", "id")
                    .join(emb.withColumnRenamed("manga_id", "id"), "id")
                    .join(nn.collect_neighbors(recs.select(
                        F.col("id").alias("qid"), "rank", F.col("rec_id").alias("rid"),
                        "distance")), "id", "left"))
    sinks.write_table(table, f"{out}/embedding")
    named = _named(recs, inputs.info(spark, data_dir))
    sinks.write_table(named, f"{out}/recommendations", json_copy=True)
    named = spark.read.parquet(f"{out}/recommendations")
    sinks.write_per_key(sinks.per_key_documents(named, "id", ["rank"]), f"{out}/docs", "id")
    return named


def similar_tags(spark: SparkSession, data_dir: str, k: int = 5, same_group: bool = False) -> DataFrame:
    """Nearest tags to each tag by cosine of the stand-in tag vectors."""
    items = inputs.items(spark, data_dir)
    tv = _tag_vectors(spark, data_dir, cat.item_baskets(items))
    groups = (cat.tag_assignments(items).where(F.col("tag_name").isNotNull())
                 .groupBy(F.col("tag_name").alias("tag")).agg(F.min("tag_group").alias("grp")))
    v = nn.prepare(tv, "tag", "emb", "cosine").join(groups.withColumnRenamed("tag", "id"), "id", "left")
    v = v.withColumn("grp", F.coalesce("grp", F.lit("")))
    part = nn.block_topk(v, v, k, "cosine", False, ["grp"] if same_group else None)
    res = nn.merge_topk(part, k)
    return res.select(F.col("qid").alias("tag"), "rank", F.col("rid").alias("similar_tag"),
                      (1.0 - F.col("distance")).alias("similarity"))


def nearest_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's closest genre tag by cosine, and how many items each genre gathers."""
    items = inputs.items(spark, data_dir)
    b = cat.item_baskets(items)
    tv = _tag_vectors(spark, data_dir, b)
    genres = (cat.tag_assignments(items).where(F.col("tag_group") == "genre")
                 .select(F.col("tag_name").alias("tag")).distinct())
    gv = tv.join(genres, "tag")
    iv = ops.mean_vectors(b, tv)
    res = nn.knn(iv, 1, "cosine", True, "manga_id", "emb",
                 corpus=gv.withColumnRenamed("tag", "manga_id"))
    res = res.select(F.col("qid").alias("manga_id"), F.col("rid").alias("genre"),
                     (1.0 - F.col("distance")).alias("similarity"))
    return res.withColumn("genre_items", F.count(F.lit(1)).over(Window.partitionBy("genre")))


def secondary_tag(spark: SparkSession, data_dir: str, primary: str | None = None,
                  k_tags: int = 5) -> DataFrame:
    """Label items of a primary tag with the commonest other tag among their
    LSI neighbours; winners outside the ``k_tags`` commonest become Other.
    By default the primary tag is the genre carried by the most items."""
    items = inputs.items(spark, data_dir)
    baskets = cat.item_baskets(items).persist()
    recs = lsi_recommendations(spark, data_dir)
    if primary is None:
        counts = cat.tag_counts(items).where(F.col("tag_group") == "genre")
        primary_col = (counts.orderBy(F.col("n").desc(), F.col("tag_name")).limit(1)
                             .select("tag_name").scalar())
    else:
        primary_col = F.lit(primary)
    return _secondary(baskets, recs, primary_col, k_tags)


def _secondary(baskets: DataFrame, recs: DataFrame, primary, k_tags: int) -> DataFrame:
    b = baskets.withColumn("_p", primary)
    chosen = b.where(F.array_contains("tags", F.col("_p"))).select(
        F.col("manga_id").alias("id"), "_p")
    nb = baskets.select(F.col("manga_id").alias("rec_id"), F.col("tags").alias("rtags"))
    votes = (recs.join(chosen, "id").join(nb, "rec_id")
                 .select("id", F.explode(F.array_except("rtags", F.array(F.col("_p")))).alias("tag")))
    counts = votes.groupBy("id", "tag").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("id").orderBy(F.col("c").desc(), F.col("tag"))
    # Read twice below; written first, the neighbours are searched only once.
    mode = settled(counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("id", "tag"), "commonest-tags")
    pop = (mode.groupBy("tag").agg(F.count(F.lit(1)).alias("m"))
               .orderBy(F.col("m").desc(), F.col("tag")).limit(k_tags)
               .select(F.collect_list("tag")).scalar())
    out = chosen.join(mode, "id", "left").withColumn("_pop", pop)
    sec = (F.when(F.col("tag").isNull(), F.lit(None).cast("string"))
            .when(F.array_contains(F.col("_pop"), F.col("tag")), F.col("tag"))
            .otherwise(F.lit("Other")))
    return out.select(F.col("id").alias("manga_id"), sec.alias("secondary"))


def lsh_neighbors(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                  seed: int = 11) -> DataFrame:
    """Pairs of items whose tag sets lie within a Jaccard distance threshold."""
    return nn.minhash_pairs(inputs.baskets(spark, data_dir), threshold, seed)
