"""Profiling jobs: tag profiles, distributions, freshness and coverage audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import catalog as cat
from inkwell.operators import profile as ops
from inkwell.operators.dedupe import latest_per_id
from inkwell.operators.normalize import good_entities
from inkwell.plans import inputs
from inkwell.plans.catalog import BASKETS_CTE, TAG_ASSIGNMENTS_CTE
from inkwell.plans.current_records_sql import (
    CATALOG_CTES, CURRENT_CHAPTER, CURRENT_GROUP, CURRENT_MANGA, MANGA_INFO, first_rel, ts,
    with_ctes)
from inkwell.sources.entities import load


def tag_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments per tag, per tag group and in total, with in-group ranks."""
    return ops.tag_group_profile(inputs.items(spark, data_dir))


TAG_GROUP_PROFILE_SQL = with_ctes(CURRENT_MANGA, TAG_ASSIGNMENTS_CTE) + """
SELECT tag_group, tag_name, count(*) AS assignments, count(DISTINCT tag_name) AS distinct_tags,
       CASE WHEN grouping(tag_group, tag_name) = 0 THEN CAST(row_number() OVER (
         PARTITION BY tag_group, grouping(tag_group, tag_name)
         ORDER BY count(*) DESC, tag_name) AS INTEGER) END AS rank_in_group
FROM ta GROUP BY ROLLUP (tag_group, tag_name)"""


def tag_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag's share of all tag assignments."""
    return ops.tag_support(inputs.items(spark, data_dir))


TAG_SUPPORT_SQL = with_ctes(CURRENT_MANGA, TAG_ASSIGNMENTS_CTE) + """
SELECT tag_group, tag_name, count(*) AS count, count(*) / sum(count(*)) OVER () AS support
FROM ta GROUP BY tag_group, tag_name"""


def count_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of chapters, pages, tags per item and items per tag."""
    items = inputs.items(spark, data_dir)
    t = cat.preferred_titles(items)
    st = cat.group_item_stats(inputs.groups(spark, data_dir), inputs.releases(spark, data_dir), t)
    info = cat.item_info(items, st, t)
    return ops.count_histograms(info, cat.item_baskets(items), cat.tag_counts(items))


def _hist_sql(values_cte: str, bins_expr: str = "bins") -> str:
    return f"""
{values_cte},
lims AS (SELECT measure, scale, min(v) AS lo, max(v) AS hi, any_value(bins) AS bins
         FROM vals WHERE v IS NOT NULL GROUP BY measure, scale),
b AS (SELECT measure, scale, lo, hi, bins, unnest(range(1, bins + 1)) AS bin FROM lims),
c AS (SELECT vals.measure, vals.scale,
             CASE WHEN hi > lo THEN least(floor((v - lo) / ((hi - lo) / lims.bins) + 1e-9) + 1, lims.bins)
                  ELSE 1 END AS bin, count(*) AS n
      FROM vals JOIN lims USING (measure, scale) WHERE v IS NOT NULL GROUP BY ALL)
SELECT b.measure, b.scale, CAST(b.bin AS INTEGER) AS bin,
       lo + (b.bin - 1) * ((hi - lo) / bins) AS lower, lo + b.bin * ((hi - lo) / bins) AS upper,
       coalesce(c.n, 0) AS count
FROM b LEFT JOIN c ON b.measure = c.measure AND b.scale = c.scale AND b.bin = c.bin"""


COUNT_HISTOGRAMS_SQL = with_ctes(*CATALOG_CTES, MANGA_INFO, TAG_ASSIGNMENTS_CTE, BASKETS_CTE)[:-1] + \
    "," + _hist_sql("""vals AS (
  SELECT 'chapter_count' AS measure, 'raw' AS scale, CAST(chapter_count AS DOUBLE) AS v, 20 AS bins FROM mi
  UNION ALL SELECT 'chapter_count', 'log', ln(chapter_count + 1), 20 FROM mi
  UNION ALL SELECT 'page_count', 'raw', CAST(page_count AS DOUBLE), 20 FROM mi
  UNION ALL SELECT 'page_count', 'log', ln(page_count + 1), 20 FROM mi
  UNION ALL SELECT 'tags_per_item', 'raw', CAST(len(tags) AS DOUBLE), 10 FROM bk
  UNION ALL SELECT 'tags_per_item', 'log', ln(len(tags)), 10 FROM bk
  UNION ALL SELECT 'items_per_tag', 'raw', CAST(n AS DOUBLE), 20
            FROM (SELECT count(*) AS n FROM ta GROUP BY tag_group, tag_name)
  UNION ALL SELECT 'items_per_tag', 'log', ln(n), 20
            FROM (SELECT count(*) AS n FROM ta GROUP BY tag_group, tag_name))""").replace("WITH ", "WITH ", 1)


def last_chapter_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of ln(last chapter + 1) for items with an uploaded chapter."""
    return ops.last_chapter_histogram(inputs.items(spark, data_dir))


LAST_CHAPTER_HISTOGRAM_SQL = with_ctes(CURRENT_MANGA)[:-1] + "," + _hist_sql("""vals AS (
  SELECT 'last_chapter' AS measure, 'log' AS scale, ln(greatest(x, 0) + 1) AS v, 20 AS bins
  FROM (SELECT CAST(attributes.lastChapter AS DOUBLE) AS x FROM mc
        WHERE attributes.latestUploadedChapter IS NOT NULL
          AND regexp_full_match(attributes.lastChapter, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
  WHERE x < 400)""").replace(
    "SELECT b.measure, b.scale, CAST(b.bin AS INTEGER) AS bin,", "SELECT CAST(b.bin AS INTEGER) AS bin,")


def chapter_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, deviation, min, quartiles and max of chapters and pages per item."""
    return ops.describe_counts(inputs.info(spark, data_dir))


CHAPTER_COUNT_SUMMARY_SQL = with_ctes(*CATALOG_CTES, MANGA_INFO) + " UNION ALL ".join(
    f"""SELECT '{c}' AS measure, count({c}) AS n, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1,
       quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3,
       CAST(max({c}) AS DOUBLE) AS max FROM mi WHERE {c} IS NOT NULL"""
    for c in ("chapter_count", "page_count"))


def version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of item versions and of relationship types."""
    cur = {n: latest_per_id(good_entities(load(spark, data_dir, n)))
           for n in ("manga", "chapter", "scan_group")}
    return ops.version_counts(cur["manga"], cur["chapter"], cur["scan_group"])


VERSION_COUNTS_SQL = with_ctes(CURRENT_MANGA, CURRENT_CHAPTER, CURRENT_GROUP) + """
SELECT 'manga_version' AS measure, CAST(attributes.version AS VARCHAR) AS value, count(*) AS n
FROM mc GROUP BY 2
UNION ALL
SELECT 'chapter_relationship_type', r.type, count(*) FROM (SELECT unnest(relationships) AS r FROM cc) GROUP BY 2
UNION ALL
SELECT 'group_relationship_type', r.type, count(*) FROM (SELECT unnest(relationships) AS r FROM gc) GROUP BY 2"""


def creation_timeline(spark: SparkSession, data_dir: str, since: str | None = None) -> DataFrame:
    """Items created per UTC day and month, busiest first."""
    return ops.creation_timeline(inputs.items(spark, data_dir), since)


CREATION_TIMELINE_SQL = with_ctes(CURRENT_MANGA) + f"""
, d AS (SELECT CAST({ts('attributes.createdAt')} AS DATE) AS day FROM mc
        WHERE {ts('attributes.createdAt')} IS NOT NULL)
SELECT grain, period_start, n,
       CAST(row_number() OVER (PARTITION BY grain ORDER BY n DESC, period_start) AS INTEGER) AS rank_in_grain
FROM (SELECT 'day' AS grain, day AS period_start, count(*) AS n FROM d GROUP BY day
      UNION ALL
      SELECT 'month', CAST(date_trunc('month', day) AS DATE), count(*) FROM d GROUP BY 2)""".replace(
    "\n, d AS", ", d AS").replace(")\n, d", "), d")


def stale_records(spark: SparkSession, data_dir: str, max_version: int = 5,
                  before: str = "2021-06-01") -> DataFrame:
    """Total items against low-version items created before a cut-off."""
    return ops.stale_records(inputs.items(spark, data_dir), max_version, before)


STALE_RECORDS_SQL = with_ctes(CURRENT_MANGA) + f"""
SELECT count(*) AS total,
  count(*) FILTER (WHERE attributes.version < 5
                   AND CAST({ts('attributes.createdAt')} AS DATE) < DATE '2021-06-01') AS stale,
  count(*) FILTER (WHERE attributes.version = 1
                   AND CAST({ts('attributes.createdAt')} AS DATE) < DATE '2021-06-01') AS stale_v1,
  stale / count(*) AS share
FROM mc"""


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per translation language: items and chapters available."""
    return ops.translation_coverage(inputs.chapters(spark, data_dir))


TRANSLATION_COVERAGE_SQL = with_ctes(CURRENT_CHAPTER) + f"""
SELECT coalesce(attributes.translatedLanguage, 'unknown') AS language,
       count(DISTINCT {first_rel('relationships', 'manga')}) AS manga_count, count(*) AS chapter_count
FROM cc GROUP BY 1"""


def groups_per_manga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct translation groups per item."""
    return ops.groups_per_item(latest_per_id(good_entities(load(spark, data_dir, "chapter"))))


GROUPS_PER_MANGA_SQL = with_ctes(CURRENT_CHAPTER) + f"""
SELECT manga_id, count(DISTINCT g) AS group_count, count(DISTINCT g) > 1 AS multi FROM (
  SELECT {first_rel('relationships', 'manga')} AS manga_id,
         unnest(list_transform(list_filter(relationships, lambda r: r.type = 'scanlation_group'),
                               lambda r: r.id)) AS g
  FROM cc) WHERE manga_id IS NOT NULL AND g IS NOT NULL GROUP BY manga_id"""


def completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of missing names, descriptions, tags; blank names; tags with links."""
    items = inputs.items(spark, data_dir)
    t = cat.preferred_titles(items)
    st = cat.group_item_stats(inputs.groups(spark, data_dir), inputs.releases(spark, data_dir), t)
    return ops.completeness_audit(cat.item_info(items, st, t), items)


COMPLETENESS_AUDIT_SQL = with_ctes(*CATALOG_CTES, MANGA_INFO) + """
SELECT 'null_name' AS "check", count(*) FILTER (WHERE name IS NULL) AS n FROM mi
UNION ALL SELECT 'null_description', count(*) FILTER (WHERE description IS NULL) FROM mi
UNION ALL SELECT 'null_tags', count(*) FILTER (WHERE tags IS NULL) FROM mi
UNION ALL SELECT 'empty_name', count(*) FILTER (WHERE name IS NOT NULL
                 AND regexp_full_match(name, '[\\s\\p{Z}]*')) FROM mi
UNION ALL SELECT 'tags_with_relationships', count(*) FROM (
  SELECT unnest(attributes.tags) AS t FROM mc) WHERE len(t.relationships) > 0
UNION ALL SELECT 'items', count(*) FROM mi"""
