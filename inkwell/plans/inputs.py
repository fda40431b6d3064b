"""Shared input stages of the jobs: current entity records and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.operators import catalog, normalize
from inkwell.sources.entities import load


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load(spark, root, name)


def items(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_items(load(spark, root, "manga"))


def chapters(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_chapters(load(spark, root, "chapter"))


def releases(spark: SparkSession, root: str) -> DataFrame:
    """Of all current chapters, the item, the group and the pages."""
    return normalize.normalize_chapters(load(spark, root, "chapter"), ["manga_id", "group_id", "pages"])


def groups(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_groups(load(spark, root, "scan_group"))


def titles(spark: SparkSession, root: str, item_df: DataFrame | None = None) -> DataFrame:
    it = item_df if item_df is not None else items(spark, root)
    return catalog.preferred_titles(it)


def stats(spark: SparkSession, root: str, item_df: DataFrame | None = None) -> DataFrame:
    it = item_df if item_df is not None else items(spark, root)
    return catalog.group_item_stats(groups(spark, root), releases(spark, root),
                                    catalog.preferred_titles(it))


def info(spark: SparkSession, root: str) -> DataFrame:
    it = items(spark, root)
    t = catalog.preferred_titles(it)
    st = catalog.group_item_stats(groups(spark, root), releases(spark, root), t)
    return catalog.item_info(it, st, t)


def baskets(spark: SparkSession, root: str, tag_group: str | None = None) -> DataFrame:
    return catalog.item_baskets(normalize.item_tags(load(spark, root, "manga")), tag_group)
