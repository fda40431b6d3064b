"""Catalog jobs: ingest raw entities, derive the catalog tables, publish them.

Each job reads ``<data_dir>/<table>.parquet``.  Jobs that publish files
write them under a fresh folder from ``inkwell.session.work_dir`` and
return what they wrote, read back, so the result equals the files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.relationships import first_of_type
from inkwell.functions.times import parse_instant
from inkwell.operators import catalog as ops
from inkwell.operators import normalize
from inkwell.plans import inputs
from inkwell.plans.current_records_sql import (
    CATALOG_CTES, CURRENT_CHAPTER, CURRENT_GROUP, CURRENT_MANGA, LANGUAGE_RANK, MANGA_INFO,
    PREFERRED_TITLES, first_rel, ts, with_ctes)
from inkwell.plans.ingest_sql import INGEST_CHAPTERS_SQL, INGEST_GROUPS_SQL, INGEST_MANGA_SQL
from inkwell.session import publish, settled, table_dir, work_dir
from inkwell.sources import sinks
from inkwell.sources.entities import load, read_dump
from inkwell.sources.parts import read_parts, replace_parts
from inkwell.sources.responses import unwrap_responses


# ---------------------------------------------------------------- ingest

def store_items(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Write the item table: one current record per id, with language maps.

    Rows whose id or attributes do not parse go to ``rejects``; the item
    table is written as parquet with a JSON copy that keeps null fields, and
    published as the current snapshot in place of the previous one.
    """
    out = work_dir(spark, "items")
    sinks.write_table(normalize.bad_entities(raw).select("id", "reason"), f"{out}/rejects")
    table = normalize.normalize_items(raw).select(*normalize.ITEM_TABLE_COLUMNS)
    sinks.write_table(table, f"{out}/manga", json_copy=True)
    publish(spark, "items", out)
    return spark.read.parquet(f"{out}/manga")


def store_chapters(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Write the chapter table with item, group and uploader ids pivoted out.

    Chapters with no item relationship stay in the table (null ``manga_id``)
    and are also listed in ``quarantine`` together with unparseable rows.
    A finished run publishes its tables as the current snapshot, so a stopped
    run never duplicates rows.
    """
    out = work_dir(spark, "chapters")
    sinks.write_table(normalize.normalize_chapters(raw), f"{out}/chapter")
    table = spark.read.parquet(f"{out}/chapter")
    bad = normalize.bad_entities(raw).select("id", "reason")
    no_item = table.where(F.col("manga_id").isNull()).select(
        "id", F.lit("no manga relationship").alias("reason"))
    sinks.write_table(bad.unionByName(no_item), f"{out}/quarantine")
    publish(spark, "chapters", out)
    return table


def store_groups(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Write the group table, one current record per id."""
    out = work_dir(spark, "groups")
    sinks.write_table(normalize.normalize_groups(raw), f"{out}/scan_group")
    publish(spark, "groups", out)
    return spark.read.parquet(f"{out}/scan_group")


def ingest_manga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw items -> item table."""
    return store_items(spark, load(spark, data_dir, "manga"))


def ingest_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw chapters -> chapter table."""
    return store_chapters(spark, load(spark, data_dir, "chapter"))


def ingest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw groups -> group table."""
    return store_groups(spark, load(spark, data_dir, "scan_group"))


# Each kind of entity in a crawl's dump: its declared schema, and what writes its table.
DUMPS = {"manga": ("manga", store_items), "chapter": ("chapter", store_chapters), "group": ("scan_group", store_groups)}


def import_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Load a crawl's JSON lines, ``<dump_dir>/<kind>`` for each kind, into the entity tables.

    Unusable lines are written to the quarantine with their kind and reason.
    Returns a row for each ``kind`` and ``id``: ``version`` and ``updated_at`` of the record kept, and
    ``line_count``, the lines that hold the id.
    """
    quarantine, found, bad = work_dir(spark, "dump-quarantine"), None, None
    for kind, (name, store) in DUMPS.items():
        entities, rejects = read_dump(spark, f"{dump_dir}/{kind}", name)
        entities = settled(entities, "dump-lines")
        store(spark, entities)
        record = F.struct(F.col("attributes.version").alias("version"), parse_instant(F.col("attributes.updatedAt")).alias("updated_at"))
        kept = entities.groupBy("id").agg(F.max(record).alias("kept"), F.count("*").alias("line_count")).select(
            F.lit(kind).alias("kind"), "id", "kept.*", "line_count")
        rejects = rejects.select(F.lit(kind).alias("kind"), "reason", "line")
        found, bad = (kept, rejects) if found is None else (found.union(kept), bad.union(rejects))
    sinks.write_table(bad, quarantine)
    publish(spark, "dump-quarantine", quarantine)
    return found


# ---------------------------------------------------------------- catalog tables

def language_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title languages ranked by the number of items titled in them."""
    return ops.language_rank(inputs.items(spark, data_dir))


LANGUAGE_RANK_SQL = with_ctes(CURRENT_MANGA, LANGUAGE_RANK) + "SELECT lang, title_count, rank FROM lr"


def preferred_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's display name and description in its best-ranked title language."""
    return ops.preferred_titles(inputs.items(spark, data_dir))


PREFERRED_TITLES_SQL = (with_ctes(CURRENT_MANGA, LANGUAGE_RANK, PREFERRED_TITLES)
                        + "SELECT manga_id, lang, name, description FROM pt")


def group_manga_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and item: names, language, chapters and pages released."""
    return inputs.stats(spark, data_dir)


GROUP_MANGA_STATS_SQL = with_ctes(*CATALOG_CTES) + "SELECT * FROM gms"


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: items worked on, total chapters and pages."""
    return ops.group_summary(inputs.stats(spark, data_dir))


GROUP_SUMMARY_SQL = with_ctes(*CATALOG_CTES) + """
SELECT group_id, group_name, count(DISTINCT manga_id) AS manga_count,
       CAST(sum(chapter_count) AS BIGINT) AS total_chapters,
       CAST(sum(page_count) AS BIGINT) AS total_pages
FROM gms GROUP BY group_id, group_name"""


def manga_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item table for the site and the models."""
    return inputs.info(spark, data_dir)


MANGA_INFO_SQL = with_ctes(*CATALOG_CTES, MANGA_INFO) + "SELECT * FROM mi"


def group_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group table for the site."""
    return ops.group_info(inputs.groups(spark, data_dir))


GROUP_INFO_SQL = with_ctes(CURRENT_GROUP) + f"""
SELECT id, attributes.name AS name, {ts('attributes.createdAt')} AS created_at,
       {ts('attributes.updatedAt')} AS updated_at, attributes.description AS description,
       attributes.inactive AS inactive
FROM gc"""


def browse_group_titles(spark: SparkSession, data_dir: str, page: int = 1,
                        size: int = 10) -> DataFrame:
    """One page of every group's items, most chapters first."""
    return ops.browse_pages(inputs.stats(spark, data_dir), page, size)


BROWSE_GROUP_TITLES_SQL = with_ctes(*CATALOG_CTES) + """
SELECT group_id, position, manga_id, manga_name, chapter_count, page_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY group_id
           ORDER BY chapter_count DESC, manga_name, manga_id) AS INTEGER) AS position
  FROM gms) WHERE position BETWEEN 1 AND 10"""


# ---------------------------------------------------------------- publishing

STATS_FIELDS = ["manga_id", "group_id", "group_name", "manga_name", "lang",
                "chapter_count", "page_count"]


def publish_per_key(spark: SparkSession, data_dir: str, compress: bool = True) -> DataFrame:
    """Group-item statistics as one gzip'd JSON document per group, read back."""
    stats = inputs.stats(spark, data_dir).select(*STATS_FIELDS)
    out = work_dir(spark, "per-group")
    docs = sinks.per_key_documents(stats, "group_id", ["manga_id"])
    sinks.write_per_key(docs, out, "group_id", compress=compress)
    return sinks.read_per_key(spark, out, "group_id")


def info_documents(spark: SparkSession, items: DataFrame, groups: DataFrame, out: str, compress: bool = True) -> DataFrame:
    """Write the information of every item and group as one JSON document each.

    A document is an array of one object with the row's columns, nulls left out.
    Files are named by id, in the folders ``manga_info`` and ``group_info`` of
    ``out``.  Returns ``kind``, ``id`` and ``document``.
    """
    form = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    documents = None
    for kind, rows in (("manga_info", items), ("group_info", groups)):
        own = rows.select(F.lit(kind).alias("kind"), "id", F.to_json(F.array(F.struct(*rows.columns)), form).alias("document"))
        documents = own if documents is None else documents.union(own)
    documents = settled(documents, "info-documents")
    for kind in ("manga_info", "group_info"):
        sinks.write_per_key(documents.where(F.col("kind") == kind), f"{out}/{kind}", "id", compress=compress)
    return documents


def publish_info_documents(spark: SparkSession, data_dir: str, compress: bool = True) -> DataFrame:
    """The information page data of all items and groups, served by id; a rerun replaces all documents."""
    out = work_dir(spark, "info")
    documents = info_documents(spark, inputs.info(spark, data_dir), group_info(spark, data_dir), out, compress)
    publish(spark, "info", out)
    return documents


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog job: write every catalog table (parquet plus JSON copies)
    and documents for each group and item; return the slim item table.

    The normalised inputs are persisted once and reused by every output.
    A run writes a fresh folder and, once complete, publishes it as the current
    catalog; readers of the previous one are not disturbed.
    """
    out = work_dir(spark, "catalog")
    items, groups = inputs.items(spark, data_dir).persist(), inputs.groups(spark, data_dir).persist()
    titles = ops.preferred_titles(items)
    stats = ops.group_item_stats(groups, inputs.releases(spark, data_dir), titles)
    sinks.write_table(stats, f"{out}/group_manga", json_copy=True)
    stats = spark.read.parquet(f"{out}/group_manga")
    sinks.write_table(ops.group_summary(stats), f"{out}/group_summary", json_copy=True)
    info = ops.item_info(items, stats, titles)
    sinks.write_table(info, f"{out}/manga_info", json_copy=True)
    info = spark.read.parquet(f"{out}/manga_info")
    sinks.write_table(ops.item_info_slim(info), f"{out}/manga_info_slim", json_copy=True)
    sinks.write_table(ops.group_info(groups), f"{out}/group_info", json_copy=True)
    info_documents(spark, info, spark.read.parquet(f"{out}/group_info"), f"{out}/info_docs")
    sinks.write_per_key(sinks.per_key_documents(stats.select(*STATS_FIELDS), "group_id",
                                                ["manga_id"]),
                        f"{out}/group_manga_docs", "group_id")
    sinks.write_per_key(sinks.per_key_documents(stats.select(*STATS_FIELDS), "manga_id",
                                                ["group_id"]),
                        f"{out}/manga_group_docs", "manga_id")
    items.unpersist()
    groups.unpersist()
    publish(spark, "catalog", out)
    return spark.read.parquet(f"{out}/manga_info_slim")


BUILD_CATALOG_SQL = with_ctes(*CATALOG_CTES, MANGA_INFO) + \
    "SELECT id, name, created_at, chapter_count, page_count FROM mi"


# ---------------------------------------------------------------- tags

def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items per tag group and tag name."""
    return ops.tag_counts(inputs.items(spark, data_dir))


TAG_ASSIGNMENTS_CTE = """ta AS (
  SELECT DISTINCT id AS manga_id, t.attributes."group" AS tag_group, t.attributes.name.en AS tag_name
  FROM (SELECT id, unnest(attributes.tags) AS t FROM mc)
)"""

TAG_COUNTS_SQL = with_ctes(CURRENT_MANGA, TAG_ASSIGNMENTS_CTE) + \
    "SELECT tag_group, tag_name, count(*) AS n FROM ta GROUP BY tag_group, tag_name"


def manga_tag_baskets(spark: SparkSession, data_dir: str, tag_group: str | None = None) -> DataFrame:
    """Sorted distinct tag names per item, optionally of one tag group."""
    return ops.item_baskets(inputs.items(spark, data_dir), tag_group)


BASKETS_CTE = """bk AS (
  SELECT manga_id, list_sort(list_distinct(list(tag_name))) AS tags
  FROM (SELECT id AS manga_id, unnest(attributes.tags).attributes.name.en AS tag_name FROM mc)
  WHERE tag_name IS NOT NULL GROUP BY manga_id
)"""

MANGA_TAG_BASKETS_SQL = with_ctes(CURRENT_MANGA, BASKETS_CTE) + "SELECT manga_id, tags FROM bk"


def flatten_manga_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item and tag element."""
    return ops.flatten_tags(inputs.items(spark, data_dir))


FLATTEN_MANGA_TAGS_SQL = with_ctes(CURRENT_MANGA) + """
SELECT id AS manga_id, CAST(pos - 1 AS INTEGER) AS position, t.id AS tag_id,
       t.attributes."group" AS tag_group, t.attributes.name.en AS tag_name
FROM (SELECT id, unnest(attributes.tags) AS t, unnest(range(1, len(attributes.tags) + 1)) AS pos
      FROM mc)"""


# ---------------------------------------------------------------- relationships

def relationship_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship elements of current items, chapters and groups as edges."""
    return normalize.relationship_edges(load(spark, data_dir, "manga"),
                                        load(spark, data_dir, "chapter"),
                                        load(spark, data_dir, "scan_group"))


RELATIONSHIP_EDGES_SQL = with_ctes(CURRENT_MANGA, CURRENT_CHAPTER, CURRENT_GROUP) + """
SELECT 'manga' AS source_kind, id AS source_id, CAST(p - 1 AS INTEGER) AS position,
       r.id AS related_id, r.type AS type, r.related AS related
FROM (SELECT id, unnest(relationships) AS r, unnest(range(1, len(relationships) + 1)) AS p FROM mc)
UNION ALL
SELECT 'chapter', id, CAST(p - 1 AS INTEGER), r.id, r.type, NULL
FROM (SELECT id, unnest(relationships) AS r, unnest(range(1, len(relationships) + 1)) AS p FROM cc)
UNION ALL
SELECT 'scanlation_group', id, CAST(p - 1 AS INTEGER), r.id, r.type, NULL
FROM (SELECT id, unnest(relationships) AS r, unnest(range(1, len(relationships) + 1)) AS p FROM gc)"""


def group_alt_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per English alias of each group; flags groups with several."""
    return normalize.group_alt_names(load(spark, data_dir, "scan_group"))


GROUP_ALT_NAMES_SQL = with_ctes(CURRENT_GROUP) + """
SELECT group_id, position, alias, alias_count, alias_count > 1 AS many FROM (
  SELECT id AS group_id, CAST(p - 1 AS INTEGER) AS position, a.en AS alias,
         CAST(len(list_filter(attributes.altNames, lambda x: x.en IS NOT NULL)) AS BIGINT) AS alias_count
  FROM (SELECT id, attributes, unnest(attributes.altNames) AS a,
               unnest(range(1, len(attributes.altNames) + 1)) AS p FROM gc))
WHERE alias IS NOT NULL"""


def missing_group_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids referenced by chapters but absent from the group table, with
    the number of distinct chapters naming each: the next lookup crawl."""
    ch = load(spark, data_dir, "chapter")
    known = load(spark, data_dir, "scan_group").select(F.col("id").alias("group_id"))
    refs = (ch.select("id", F.explode("relationships").alias("r"))
              .where((F.col("r.type") == "scanlation_group") & F.col("r.id").isNotNull())
              .select(F.col("r.id").alias("group_id"), "id")
              .distinct())
    return (refs.join(known, "group_id", "left_anti")
                .groupBy("group_id").agg(F.count("id").alias("chapter_count")))


MISSING_GROUP_WORKLIST_SQL = """
SELECT r.id AS group_id, count(DISTINCT c.id) AS chapter_count
FROM (SELECT id, unnest(relationships) AS r FROM chapter) c
WHERE r.type = 'scanlation_group' AND r.id IS NOT NULL
  AND r.id NOT IN (SELECT id FROM scan_group WHERE id IS NOT NULL)
GROUP BY r.id"""


def chapter_page_plan(spark: SparkSession, data_dir: str, page_size: int = 100) -> DataFrame:
    """Offsets of the paged chapter re-crawl: 0, 100, 200 ... below each item's total."""
    ch = load(spark, data_dir, "chapter")
    totals = (ch.select("id", first_of_type(F.col("relationships"), "manga").alias("manga_id"))
                .where(F.col("manga_id").isNotNull())
                .groupBy("manga_id").agg(F.count_distinct("id").alias("total")))
    offsets = F.sequence(F.lit(0).cast("bigint"),
                         F.greatest(F.col("total") - 1, F.lit(0)).cast("bigint"),
                         F.lit(page_size).cast("bigint"))
    return totals.select("manga_id", F.explode(offsets).alias("offset"), "total")


CHAPTER_PAGE_PLAN_SQL = f"""
WITH t AS (
  SELECT {first_rel('relationships', 'manga')} AS manga_id, count(DISTINCT id) AS total
  FROM chapter WHERE {first_rel('relationships', 'manga')} IS NOT NULL GROUP BY 1)
SELECT manga_id, CAST(unnest(range(0, greatest(total, 1), 100)) AS BIGINT) AS "offset", total FROM t"""


# ---------------------------------------------------------------- API responses

STAGED = ("response_id bigint, position int, group_id string, name string, version bigint, updated_at timestamp, "
          "requested_at timestamp, source string")


def unwrap_group_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved group-lookup responses -> one group entity row per returned entity.

    Rejected responses (bad JSON, errors, non-200) are written with their
    status and reason.  Accepted entities go to the staging table of all lookups,
    where they replace those of an earlier run over the same source.
    """
    entities, rejects = unwrap_responses(load(spark, data_dir, "group_responses"))
    sinks.write_table(rejects, f"{work_dir(spark, 'group-responses')}/rejects")
    staging = table_dir(spark, "group-staging")
    source = hashlib.sha256(data_dir.encode()).hexdigest()[:12]
    replace_parts(entities.withColumn("source", F.lit(source)), spark.range(1).select(F.lit(source).alias("source")), staging)
    return read_parts(spark, STAGED, staging).where(F.col("source") == source).drop("source")


UNWRAP_GROUP_RESPONSES_SQL = f"""
WITH ok AS (
  SELECT response_id, requested_at, CAST(body AS JSON) AS j FROM group_responses
  WHERE http_status = 200 AND json_valid(body) AND json_extract_string(body, '$.result') = 'ok'),
ents AS (
  SELECT response_id, requested_at, 0 AS position, j -> '$.data' AS e FROM ok
  WHERE json_type(j -> '$.data') = 'OBJECT'
  UNION ALL
  SELECT response_id, requested_at, CAST(p - 1 AS INTEGER), j -> ('$.data[' || (p - 1) || ']')
  FROM (SELECT *, unnest(range(1, CAST(json_array_length(j -> '$.data') AS BIGINT) + 1)) AS p FROM ok
        WHERE json_type(j -> '$.data') = 'ARRAY'))
SELECT response_id, CAST(position AS INTEGER) AS position, e ->> '$.id' AS group_id,
       e ->> '$.attributes.name' AS name, CAST(e ->> '$.attributes.version' AS BIGINT) AS version,
       {ts("e ->> '$.attributes.updatedAt'")} AS updated_at,
       requested_at AT TIME ZONE 'UTC' AS requested_at
FROM ents"""



def complete_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group table with the groups that lookups returned, and those still missing.

    One record per id is kept: the highest version, then the latest update, the
    crawl's own before a lookup's, and the latest lookup.  Ids that only chapters
    name have ``source`` missing and are written as the next work list.
    """
    crawled = load(spark, data_dir, "scan_group").select(
        F.col("id"), F.col("attributes.name").alias("name"), F.col("attributes.version").alias("version"),
        parse_instant(F.col("attributes.updatedAt")).alias("updated_at"), F.lit("dump").alias("source"))
    looked_up = unwrap_responses(load(spark, data_dir, "group_responses"))[0].where("group_id IS NOT NULL").select(
        F.col("group_id").alias("id"), "name", "version", "updated_at", F.lit("lookup").alias("source"),
        "requested_at", "response_id", "position")
    latest = lambda column: (column.isNull(), -column)
    order = [*latest(F.col("version")), *latest(F.unix_micros("updated_at")), F.col("source"), *latest(F.unix_micros("requested_at")),
             *latest(F.col("response_id")), F.col("position"), F.col("name").isNull(), F.col("name")]
    place = F.struct(*[part.alias(f"p{i}") for i, part in enumerate(order)])
    kept = crawled.unionByName(looked_up, allowMissingColumns=True).groupBy("id").agg(
        F.min_by(F.struct("name", "version", "updated_at", "source"), place).alias("kept")).select("id", "kept.*")
    named = (load(spark, data_dir, "chapter").select(F.col("id").alias("chapter_id"), F.explode("relationships").alias("r"))
             .where("r.type = 'scanlation_group' AND r.id IS NOT NULL").select(F.col("r.id").alias("id"), "chapter_id").distinct()
             .groupBy("id").agg(F.count("*").alias("chapter_count")))
    out = work_dir(spark, "complete-groups")
    groups = kept.join(named, "id", "full").select(
        "id", "name", "version", "updated_at", F.coalesce("source", F.lit("missing")).alias("source"),
        F.coalesce("chapter_count", F.lit(0).cast("long")).alias("chapter_count"))
    groups = spark.read.parquet(sinks.write_table(groups, f"{out}/groups"))
    sinks.write_table(groups.where("source = 'missing'").select("id", "chapter_count"), f"{out}/worklist")
    publish(spark, "complete-groups", out)
    return groups


COMPLETE_GROUPS_SQL = with_ctes("gr AS (" + UNWRAP_GROUP_RESPONSES_SQL + ")") + f"""
SELECT coalesce(k.id, c.id) AS id, k.name, k.version, k.updated_at, coalesce(k.source, 'missing') AS source,
       coalesce(c.n, 0) AS chapter_count
FROM (SELECT DISTINCT ON (id) id, name, version, updated_at, source FROM (
        SELECT id, attributes.name AS name, attributes.version AS version, {ts('attributes.updatedAt')} AS updated_at,
               'dump' AS source, NULL AS requested_at, NULL AS response_id, NULL AS position FROM scan_group
        UNION ALL SELECT group_id, name, version, updated_at, 'lookup', requested_at, response_id, position FROM gr WHERE group_id IS NOT NULL)
      ORDER BY id, version DESC NULLS LAST, updated_at DESC NULLS LAST, source, requested_at DESC, response_id DESC, position, name) k
FULL JOIN (SELECT r.id AS id, count(DISTINCT chapter_id) AS n FROM (SELECT id AS chapter_id, unnest(relationships) AS r FROM chapter)
           WHERE r.type = 'scanlation_group' AND r.id IS NOT NULL GROUP BY 1) c ON c.id = k.id"""
