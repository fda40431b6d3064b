"""Catalog tables: language ranks, display titles, group-item statistics,
group and item tables, tag baskets.

Inputs are the normalised tables of ``inkwell.operators.normalize``.
Aggregations run before joins, so only group-item pairs (not chapters) are
joined to the small dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.sources.schemas import TAG_GROUPS


def language_rank(items: DataFrame) -> DataFrame:
    """``(lang, title_count, rank)``: languages by number of items titled in them.

    Ties go to the smaller language code.  The aggregate holds one row per
    language code, so the global ranking window is tiny.
    """
    counts = (items.select(F.explode(F.map_keys("title")).alias("lang"))
                   .groupBy("lang").agg(F.count(F.lit(1)).alias("title_count")))
    w = Window.orderBy(F.col("title_count").desc(), F.col("lang"))
    return counts.withColumn("rank", F.row_number().over(w))


def preferred_titles(items: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """``(manga_id, lang, name, description)``: each item's title in its best-ranked
    language and the description in that same language (or null).

    The language ranks are one small map evaluated once as a scalar
    subquery, so picking the language is a per-row expression with no join.
    """
    ranks = ranks if ranks is not None else language_rank(items)
    rank_map = ranks.select(
        F.map_from_entries(F.collect_list(F.struct("lang", "rank")))).scalar()
    best = F.array_min(F.transform(
        F.map_keys("title"),
        lambda k: F.struct(F.coalesce(F.try_element_at(F.col("_ranks"), k),
                                      F.lit(1 << 30)).alias("r"),
                           k.alias("k"))))
    out = (items.where(F.size(F.coalesce(F.map_keys("title"), F.array())) > 0)
                .withColumn("_ranks", rank_map)
                .withColumn("lang", best["k"]))
    return out.select(
        F.col("id").alias("manga_id"), "lang",
        F.try_element_at("title", F.col("lang")).alias("name"),
        F.try_element_at(F.col("description"), F.col("lang")).alias("description"))


def group_item_stats(groups: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Per group and item: names, title language, chapters and summed pages.

    Chapters are aggregated first (partial aggregation absorbs the hot
    group), then the pair table is joined to the group and title tables.
    """
    per_pair = (chapters.where(F.col("group_id").isNotNull() & F.col("manga_id").isNotNull())
                        .groupBy("group_id", "manga_id")
                        .agg(F.count("id").alias("chapter_count"),
                             F.sum("pages").alias("page_count")))
    g = groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    t = titles.select("manga_id", F.col("name").alias("manga_name"), "lang")
    return (per_pair.join(g, "group_id").join(t, "manga_id")
                    .select("group_id", "manga_id", "group_name", "manga_name", "lang",
                            "chapter_count", "page_count"))


def group_summary(stats: DataFrame) -> DataFrame:
    """Per group: distinct items, total chapters and total pages."""
    # (group_id, manga_id) is the key of ``stats``, so counting rows counts items.
    return (stats.groupBy("group_id", "group_name")
                 .agg(F.count("manga_id").alias("manga_count"),
                      F.sum("chapter_count").alias("total_chapters"),
                      F.sum("page_count").alias("total_pages")))


def tag_structs(tags_col: str = "tags"):
    """``array<struct<group,name>>`` from raw tag elements, order and repeats kept;
    null when there are no tags."""
    arr = F.transform(F.col(tags_col), lambda t: F.struct(
        t["attributes"]["group"].alias("group"), t["attributes"]["name"]["en"].alias("name")))
    return F.when(F.size(F.coalesce(F.col(tags_col), F.array())) > 0, arr)


def item_info(items: DataFrame, stats: DataFrame, titles: DataFrame) -> DataFrame:
    """The item table: attributes, display name, tags and the maxima of chapter
    and page counts over the item's groups (taken separately)."""
    maxima = (stats.groupBy("manga_id")
                   .agg(F.max("chapter_count").alias("chapter_count"),
                        F.max("page_count").alias("page_count"))
                   .withColumnRenamed("manga_id", "id"))
    names = titles.select(F.col("manga_id").alias("id"), "name", "description")
    base = items.select(
        "id", "created_at", "updated_at", "available_languages", "original_language",
        "demographic", "status", "year", "content_rating",
        tag_structs("tags").alias("tags"))
    return (base.join(maxima, "id", "left").join(names, "id", "left")
                .select("id", "created_at", "updated_at", "available_languages",
                        "original_language", "demographic", "status", "year",
                        "content_rating", "chapter_count", "page_count", "name",
                        "description", "tags"))


def item_info_slim(info: DataFrame) -> DataFrame:
    return info.select("id", "name", "created_at", "chapter_count", "page_count")


def group_info(groups: DataFrame) -> DataFrame:
    return groups.select("id", "name", "created_at", "updated_at", "description", "inactive")


def flatten_tags(items: DataFrame) -> DataFrame:
    """One row per item and tag element, with its position."""
    ex = items.select(F.col("id").alias("manga_id"), F.posexplode("tags").alias("position", "t"))
    return ex.select("manga_id", F.col("position").cast("int").alias("position"),
                     F.col("t.id").alias("tag_id"),
                     F.col("t.attributes.group").alias("tag_group"),
                     F.col("t.attributes.name.en").alias("tag_name"))


def item_baskets(items: DataFrame, tag_group: str | None = None) -> DataFrame:
    """``(manga_id, tags)``: the sorted distinct English tag names of each item,
    optionally of one tag group.  Items without a matching tag are absent.

    Pure array functions: no explode and no shuffle.
    """
    if tag_group is not None and tag_group not in TAG_GROUPS:
        raise ValueError(f"unknown tag group {tag_group!r}; expected one of {TAG_GROUPS}")
    tags = F.coalesce(F.col("tags"), F.array())
    if tag_group is not None:
        tags = F.filter(tags, lambda t: t["attributes"]["group"] == F.lit(tag_group))
    names = F.filter(F.transform(tags, lambda t: t["attributes"]["name"]["en"]),
                     lambda n: n.isNotNull())
    basket = F.array_sort(F.array_distinct(names))
    return (items.select(F.col("id").alias("manga_id"), basket.alias("tags"))
                 .where(F.size("tags") > 0))


def tag_assignments(items: DataFrame) -> DataFrame:
    """Distinct ``(manga_id, tag_group, tag_name)`` triples."""
    triples = F.array_distinct(F.transform(
        F.coalesce(F.col("tags"), F.array()),
        lambda t: F.struct(t["attributes"]["group"].alias("tag_group"),
                           t["attributes"]["name"]["en"].alias("tag_name"))))
    return (items.select(F.col("id").alias("manga_id"), F.explode(triples).alias("t"))
                 .select("manga_id", "t.tag_group", "t.tag_name"))


def tag_counts(items: DataFrame) -> DataFrame:
    """Distinct items per ``(tag_group, tag_name)``."""
    return (tag_assignments(items).groupBy("tag_group", "tag_name")
                                  .agg(F.count(F.lit(1)).alias("n")))


def browse_pages(stats: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """One page of each group's items, most chapters first.

    The ``position <= page*size`` filter lets Spark insert a per-group limit
    before the shuffle, so even the busiest group sends only a page's worth
    of rows per task.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    w = Window.partitionBy("group_id").orderBy(
        F.col("chapter_count").desc(), F.col("manga_name"), F.col("manga_id"))
    lo, hi = (page - 1) * size + 1, page * size
    return (stats.withColumn("position", F.row_number().over(w))
                 .where((F.col("position") <= hi) & (F.col("position") >= lo))
                 .select("group_id", "position", "manga_id", "manga_name",
                         "chapter_count", "page_count"))
