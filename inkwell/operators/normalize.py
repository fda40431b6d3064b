"""Raw entities to clean tables: maps for language objects, pivoted relationships,
typed timestamps, one record per id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.maps import merge_maps, struct_to_map
from inkwell.functions.relationships import count_of_type, first_of_type
from inkwell.functions.times import parse_instant
from inkwell.operators.dedupe import latest_per_id
from inkwell.sources import schemas


def bad_entities(raw: DataFrame, reason_checks: dict | None = None) -> DataFrame:
    """Rows whose id or attributes did not parse, with a reason."""
    reason = (F.when(F.col("id").isNull() | (F.trim(F.col("id")) == ""), F.lit("unparseable id"))
               .when(F.col("attributes").isNull(), F.lit("unparseable attributes")))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def good_entities(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("id").isNotNull() & (F.trim(F.col("id")) != "")
                     & F.col("attributes").isNotNull())


def normalize_items(raw: DataFrame) -> DataFrame:
    """Current item records with language objects as maps and typed dates.

    Keeps every attribute the catalog needs downstream; ``ingest_columns``
    picks the published item-table columns.
    """
    items = latest_per_id(good_entities(raw))
    a = F.col("attributes")
    t = schemas.MANGA["attributes"].dataType
    return items.select(
        "id",
        F.col("relationships"),
        struct_to_map(a["title"], t["title"].dataType).alias("title"),
        merge_maps(a["altTitles"], t["altTitles"].dataType).alias("alt_titles"),
        struct_to_map(a["description"], t["description"].dataType).alias("description"),
        struct_to_map(a["links"], t["links"].dataType).alias("links"),
        a["tags"].alias("tags"),
        a["availableTranslatedLanguages"].alias("available_languages"),
        a["originalLanguage"].alias("original_language"),
        a["contentRating"].alias("content_rating"),
        a["publicationDemographic"].alias("demographic"),
        a["state"].alias("state"),
        a["status"].alias("status"),
        a["lastChapter"].alias("last_chapter"),
        a["lastVolume"].alias("last_volume"),
        a["latestUploadedChapter"].alias("latest_uploaded_chapter"),
        parse_instant(a["createdAt"]).alias("created_at"),
        parse_instant(a["updatedAt"]).alias("updated_at"),
        a["version"].alias("version"),
        a["year"].alias("year"),
    )


def item_tags(raw: DataFrame) -> DataFrame:
    """``(id, tags)`` of the current item records, each tag with its group and English name alone.

    Nothing else of a record is shuffled.
    """
    def named(tag: Column) -> Column:
        a = tag["attributes"]
        return F.struct(F.struct(a["group"].alias("group"), F.struct(a["name"]["en"].alias("en")).alias("name")).alias("attributes"))

    return latest_per_id(good_entities(raw), kept=[F.transform("attributes.tags", named).alias("tags")])


ITEM_TABLE_COLUMNS = ["id", "title", "alt_titles", "description", "links", "tags",
                      "original_language", "content_rating", "status", "created_at",
                      "updated_at", "version", "year"]


def normalize_chapters(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current chapter records with item, group and uploader ids pivoted out.

    Besides the id, only ``columns`` are returned if given; the others are then never shuffled.
    """
    a = F.col("attributes")
    r = F.col("relationships")
    kept = {
        "manga_id": first_of_type(r, "manga"),
        "group_id": first_of_type(r, "scanlation_group"),
        "user_id": first_of_type(r, "user"),
        "chapter": a["chapter"],
        "volume": a["volume"],
        "title": a["title"],
        "translated_language": a["translatedLanguage"],
        "external_url": a["externalUrl"],
        "pages": a["pages"],
        "version": a["version"],
        "created_at": parse_instant(a["createdAt"]),
        "updated_at": parse_instant(a["updatedAt"]),
        "publish_at": parse_instant(a["publishAt"]),
        "readable_at": parse_instant(a["readableAt"]),
    }
    return latest_per_id(good_entities(raw), kept=[kept[c].alias(c) for c in columns or kept])


def normalize_groups(raw: DataFrame) -> DataFrame:
    """Current translation-group records."""
    g = latest_per_id(good_entities(raw))
    a = F.col("attributes")
    r = F.col("relationships")
    return g.select(
        "id",
        a["name"].alias("name"),
        a["description"].alias("description"),
        F.coalesce(F.transform(F.filter(a["altNames"], lambda x: x["en"].isNotNull()),
                               lambda x: x["en"]),
                   F.array().cast("array<string>")).alias("alt_names"),
        a["focusedLanguages"].alias("focused_languages"),
        a["inactive"].alias("inactive"),
        a["official"].alias("official"),
        a["verified"].alias("verified"),
        parse_instant(a["createdAt"]).alias("created_at"),
        parse_instant(a["updatedAt"]).alias("updated_at"),
        a["version"].alias("version"),
        count_of_type(r, "member").cast("bigint").alias("member_count"),
        first_of_type(r, "leader").alias("leader_id"),
    )


def relationship_edges(items_raw: DataFrame, chapters_raw: DataFrame,
                       groups_raw: DataFrame) -> DataFrame:
    """Every relationship element of every current record as one edge row."""
    def edges(df: DataFrame, kind: str, with_related: bool) -> DataFrame:
        cur = latest_per_id(good_entities(df))
        out = cur.select(F.col("id").alias("source_id"),
                         F.posexplode("relationships").alias("position", "r"))
        return out.select(
            F.lit(kind).alias("source_kind"), "source_id",
            F.col("position").cast("int").alias("position"),
            F.col("r.id").alias("related_id"), F.col("r.type").alias("type"),
            (F.col("r.related") if with_related else F.lit(None).cast("string")).alias("related"))

    return (edges(items_raw, "manga", True)
            .unionByName(edges(chapters_raw, "chapter", False))
            .unionByName(edges(groups_raw, "scanlation_group", False)))


def group_alt_names(groups_raw: DataFrame) -> DataFrame:
    """One row per non-null English alias of each current group."""
    g = latest_per_id(good_entities(groups_raw))
    cnt = F.size(F.filter(F.col("attributes.altNames"), lambda x: x["en"].isNotNull()))
    ex = g.select(F.col("id").alias("group_id"), cnt.cast("bigint").alias("alias_count"),
                  F.posexplode("attributes.altNames").alias("position", "a"))
    return (ex.where(F.col("a.en").isNotNull())
              .select("group_id", F.col("position").cast("int").alias("position"),
                      F.col("a.en").alias("alias"), "alias_count",
                      (F.col("alias_count") > 1).alias("many")))
