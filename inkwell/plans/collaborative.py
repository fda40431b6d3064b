"""Group-item jobs: ratings, id indices, ALS recommendations and their audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import catalog as cat
from inkwell.operators import collaborative as ops
from inkwell.plans import inputs
from inkwell.plans.current_records_sql import CHAPTER_FIRST, CURRENT_CHAPTER, with_ctes
from inkwell.session import work_dir
from inkwell.sources import sinks


def group_manga_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + pages) per group and item."""
    return ops.interaction_ratings(inputs.releases(spark, data_dir))


RATINGS_CTE = """ra AS (
  SELECT group_id, manga_id, CAST(sum(coalesce(pages, 0)) AS BIGINT) AS pages,
         ln(1 + sum(coalesce(pages, 0))) AS rating
  FROM cf WHERE group_id IS NOT NULL AND manga_id IS NOT NULL GROUP BY group_id, manga_id)"""

GROUP_MANGA_RATINGS_SQL = with_ctes(CURRENT_CHAPTER, CHAPTER_FIRST, RATINGS_CTE) + "SELECT * FROM ra"


def index_group_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense indices of group and item keys, most frequent first."""
    return ops.index_ids(group_manga_ratings(spark, data_dir))


INDEX_GROUP_IDS_SQL = with_ctes(CURRENT_CHAPTER, CHAPTER_FIRST, RATINGS_CTE) + """
SELECT 'group' AS kind, group_id AS key,
       CAST(row_number() OVER (ORDER BY count(*) DESC, group_id) - 1 AS BIGINT) AS idx, count(*) AS n
FROM ra GROUP BY group_id
UNION ALL
SELECT 'manga', manga_id, CAST(row_number() OVER (ORDER BY count(*) DESC, manga_id) - 1 AS BIGINT),
       count(*) FROM ra GROUP BY manga_id"""


def _fit(spark: SparkSession, data_dir: str, seed: int = 42):
    ratings = group_manga_ratings(spark, data_dir).persist()
    index = ops.index_ids(ratings).persist()
    model, train = ops.fit_als(ratings, index, seed=seed)
    return ratings, index, model, train


def recommend_groups_als(spark: SparkSession, data_dir: str, k: int = 20,
                         exclude_seen: bool = False, seed: int = 42) -> DataFrame:
    """The group-item job: fit ALS on all ratings, report training RMSE, write
    the top-k table and one JSON document per group."""
    ratings, index, model, train = _fit(spark, data_dir, seed)
    out = work_dir(spark, "group-recs")
    rmse = ops.rating_rmse(model.transform(train))
    sinks.write_table(rmse, f"{out}/training_rmse", json_copy=True)
    names = inputs.stats(spark, data_dir)
    recs = ops.recommend_for_groups(model, index, names, k, train, exclude_seen)
    sinks.write_table(recs, f"{out}/recommendations", json_copy=True)
    recs = spark.read.parquet(f"{out}/recommendations")
    sinks.write_per_key(sinks.per_key_documents(recs, "group_id", ["rank"]), f"{out}/docs",
                        "group_id")
    return recs


def recommendation_audit(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Groups with fewer than k distinct recommendations, and how many of their
    recommendations they already rated."""
    ratings, index, model, train = _fit(spark, data_dir)
    recs = ops.recommend_for_groups(model, index, inputs.stats(spark, data_dir), 20, train)
    return ops.recommendation_audit(recs, ratings, k)
