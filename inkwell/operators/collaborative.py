"""Group-item ratings and alternating least squares (MLlib ALS)."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.operators.indexing import index_by_frequency
from inkwell.session import settled


def interaction_ratings(chapters: DataFrame, scale: str = "log") -> DataFrame:
    """``(group_id, manga_id, pages, rating)`` with rating ``ln(1 + pages)``
    (or the raw page sum with ``scale='raw'``); null pages count as 0."""
    r = (chapters.where(F.col("group_id").isNotNull() & F.col("manga_id").isNotNull())
                 .groupBy("group_id", "manga_id")
                 .agg(F.sum(F.coalesce("pages", F.lit(0))).cast("bigint").alias("pages")))
    rating = F.log1p(F.col("pages").cast("double")) if scale == "log" else F.col("pages").cast("double")
    return r.withColumn("rating", rating)


def index_ids(ratings: DataFrame) -> DataFrame:
    """``(kind, key, idx, n)`` for groups and items, most frequent first."""
    g = index_by_frequency(ratings, "group_id").select(
        F.lit("group").alias("kind"), F.col("group_id").alias("key"), "idx", "n")
    m = index_by_frequency(ratings, "manga_id").select(
        F.lit("manga").alias("kind"), F.col("manga_id").alias("key"), "idx", "n")
    return g.unionByName(m)


def fit_als(ratings: DataFrame, index: DataFrame, rank: int = 10, max_iter: int = 10,
            reg_param: float = 0.1, seed: int = 42) -> tuple[ALSModel, DataFrame]:
    """Explicit, non-negative ALS on indexed ratings.  Returns the model and
    the indexed training rows (``user``, ``item``, ``rating``)."""
    gi = index.where(F.col("kind") == "group").select(F.col("key").alias("group_id"),
                                                      F.col("idx").cast("int").alias("user"))
    mi = index.where(F.col("kind") == "manga").select(F.col("key").alias("manga_id"),
                                                      F.col("idx").cast("int").alias("item"))
    train = ratings.join(gi, "group_id").join(mi, "manga_id").select("user", "item", "rating",
                                                                     "group_id", "manga_id")
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, nonnegative=True,
              implicitPrefs=False, userCol="user", itemCol="item", ratingCol="rating",
              coldStartStrategy="drop", seed=seed)
    return als.fit(train), train


def rating_rmse(predictions: DataFrame, label: str = "rating",
                prediction: str = "prediction") -> DataFrame:
    """One-row RMSE of any predictions table."""
    return predictions.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"))


def recommend_for_groups(model: ALSModel, index: DataFrame, names: DataFrame, k: int = 20,
                         train: DataFrame | None = None, exclude_seen: bool = False) -> DataFrame:
    """Top-k items per group with predicted rating and both names.

    ``recommendForAllUsers`` scores blocks of user and item factors and
    keeps a bounded top-k per user, so no user-item matrix is materialised.
    With ``exclude_seen``, the top ``k + s`` items are scored, where ``s`` is
    the largest number of items any group rated; removing seen items from
    that list leaves the exact top-k of unseen items.
    """
    extra = 0
    if exclude_seen and train is not None:
        extra = train.groupBy("user").count().agg(F.max("count")).first()[0] or 0
    recs = model.recommendForAllUsers(k + extra)
    gi = index.where(F.col("kind") == "group").select(F.col("key").alias("group_id"),
                                                      F.col("idx").cast("int").alias("user"))
    mi = index.where(F.col("kind") == "manga").select(F.col("key").alias("manga_id"),
                                                      F.col("idx").cast("int").alias("item"))
    flat = recs.select("user", F.explode("recommendations").alias("r")).select(
        "user", F.col("r.item").alias("item"), F.col("r.rating").alias("rating"))
    flat = flat.join(gi, "user").join(mi, "item")
    if exclude_seen and train is not None:
        flat = flat.join(train.select("user", "item"), ["user", "item"], "left_anti")
    w = Window.partitionBy("group_id").orderBy(F.col("rating").desc(), F.col("manga_id"))
    top = flat.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    # Read twice below; written first, they are derived from the chapters only once.
    names = settled(names.select("group_id", "group_name", "manga_id", "manga_name"), "group-item-names")
    gn = names.select("group_id", "group_name").distinct()
    mn = names.select("manga_id", "manga_name").distinct()
    return (top.join(gn, "group_id").join(mn, "manga_id")
               .select("group_id", "rank", "manga_id", F.col("rating").cast("float").alias("rating"),
                       "group_name", "manga_name"))


def recommendation_audit(recs: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Per rated group: distinct recommended items, how many it already rated,
    and whether it got fewer than ``k``; a group without any counts 0."""
    seen = ratings.select("group_id", "manga_id", F.lit(True).alias("_seen"))
    counts = (recs.join(seen, ["group_id", "manga_id"], "left").groupBy("group_id")
                  .agg(F.count_distinct("manga_id").alias("distinct_recs"),
                       F.count_if(F.col("_seen").isNotNull()).alias("already_rated")))
    return (ratings.select("group_id").distinct().join(counts, "group_id", "left")
                   .fillna(0, ["distinct_recs", "already_rated"])
                   .withColumn("fewer_than_k", F.col("distinct_recs") < k))
