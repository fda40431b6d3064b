"""DuckDB SQL fragments shared by the reference queries of the jobs.

The reference queries restate each job's result in plain SQL over the raw
tables (registered as views named ``manga``, ``chapter``, ``scan_group`` ...)
so tests can compare the Spark plans against an independent engine.
"""

from __future__ import annotations

from inkwell.sources.schemas import LANGUAGE_CODES


def _entries(expr: str, keys: list[str]) -> str:
    parts = ", ".join(f"{{'k': '{k}', 'v': {expr}.\"{k}\"}}" for k in keys)
    return f"list_filter([{parts}], lambda x: x.v IS NOT NULL)"


TITLE_ENTRIES = _entries("attributes.title", LANGUAGE_CODES)
DESCRIPTION_ENTRIES = _entries("attributes.description", LANGUAGE_CODES)


def current(table: str, alias: str) -> str:
    """CTE ``alias``: one current record per id of a raw entity table."""
    return f"""{alias} AS (
  SELECT * FROM {table}
  WHERE id IS NOT NULL AND trim(id) <> '' AND attributes IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY attributes.version DESC NULLS LAST,
             try_cast(attributes.updatedAt AS TIMESTAMPTZ) DESC NULLS LAST) = 1
)"""


def ts(expr: str) -> str:
    """An ISO-8601 string as a UTC timestamp."""
    return f"(try_cast({expr} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"


def first_rel(rels: str, rel_type: str) -> str:
    return f"(list_filter({rels}, lambda r: r.type = '{rel_type}'))[1].id"


CURRENT_MANGA = current("manga", "mc")
CURRENT_CHAPTER = current("chapter", "cc")
CURRENT_GROUP = current("scan_group", "gc")

LANGUAGE_RANK = f"""lr AS (
  SELECT e.k AS lang, count(*) AS title_count,
         CAST(row_number() OVER (ORDER BY count(*) DESC, e.k) AS INTEGER) AS rank
  FROM (SELECT id, unnest({TITLE_ENTRIES}) AS e FROM mc) GROUP BY e.k
)"""

PREFERRED_TITLES = f"""pt AS (
  SELECT p.manga_id, p.lang, p.name, d.e.v AS description
  FROM (
    SELECT te.id AS manga_id, te.e.k AS lang, te.e.v AS name
    FROM (SELECT id, unnest({TITLE_ENTRIES}) AS e FROM mc) te JOIN lr ON te.e.k = lr.lang
    QUALIFY row_number() OVER (PARTITION BY te.id ORDER BY lr.rank) = 1
  ) p
  LEFT JOIN (SELECT id, unnest({DESCRIPTION_ENTRIES}) AS e FROM mc) d
    ON d.id = p.manga_id AND d.e.k = p.lang
)"""

CHAPTER_FIRST = f"""cf AS (
  SELECT id, {first_rel('relationships', 'manga')} AS manga_id,
         {first_rel('relationships', 'scanlation_group')} AS group_id,
         attributes.pages AS pages, attributes.translatedLanguage AS translated_language
  FROM cc
)"""

GROUP_MANGA_STATS = """gms AS (
  SELECT s.group_id, s.manga_id, gc.attributes.name AS group_name, pt.name AS manga_name,
         pt.lang, s.chapter_count, s.page_count
  FROM (SELECT group_id, manga_id, count(DISTINCT id) AS chapter_count,
               CAST(sum(pages) AS BIGINT) AS page_count
        FROM cf WHERE group_id IS NOT NULL AND manga_id IS NOT NULL
        GROUP BY group_id, manga_id) s
  JOIN gc ON gc.id = s.group_id
  JOIN pt ON pt.manga_id = s.manga_id
)"""

MANGA_INFO = f"""mi AS (
  SELECT mc.id, {ts('mc.attributes.createdAt')} AS created_at,
         {ts('mc.attributes.updatedAt')} AS updated_at,
         mc.attributes.availableTranslatedLanguages AS available_languages,
         mc.attributes.originalLanguage AS original_language,
         mc.attributes.publicationDemographic AS demographic,
         mc.attributes.status AS status, mc.attributes.year AS year,
         mc.attributes.contentRating AS content_rating,
         mx.chapter_count, mx.page_count, pt.name, pt.description,
         CASE WHEN len(mc.attributes.tags) > 0 THEN
           list_transform(mc.attributes.tags,
             lambda t: {{'group': t.attributes."group", 'name': t.attributes.name.en}}) END AS tags
  FROM mc
  LEFT JOIN (SELECT manga_id, max(chapter_count) AS chapter_count, max(page_count) AS page_count
             FROM gms GROUP BY manga_id) mx ON mx.manga_id = mc.id
  LEFT JOIN pt ON pt.manga_id = mc.id
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CATALOG_CTES = (CURRENT_MANGA, CURRENT_CHAPTER, CURRENT_GROUP, LANGUAGE_RANK,
                PREFERRED_TITLES, CHAPTER_FIRST, GROUP_MANGA_STATS)
