"""DuckDB reference SQL of the ingest jobs."""

from __future__ import annotations

from inkwell.plans.current_records_sql import (
    CURRENT_CHAPTER, CURRENT_GROUP, CURRENT_MANGA, _entries, first_rel, ts, with_ctes)
from inkwell.sources.schemas import LANGUAGE_CODES, LINK_KEYS


def _map(expr: str, keys: list[str]) -> str:
    e = _entries(expr, keys)
    return f"CASE WHEN len({e}) > 0 THEN map_from_entries({e}) END"


INGEST_MANGA_SQL = with_ctes(CURRENT_MANGA) + f"""
SELECT id, {_map('attributes.title', LANGUAGE_CODES)} AS title,
  (SELECT CASE WHEN count(*) > 0 THEN map_from_entries(list({{'k': k, 'v': v}})) END FROM (
     SELECT e.k AS k, arg_max(e.v, p) AS v FROM (
       SELECT unnest({_entries('a', LANGUAGE_CODES)}) AS e, p
       FROM (SELECT unnest(attributes.altTitles) AS a,
                    unnest(range(1, len(attributes.altTitles) + 1)) AS p))
     GROUP BY e.k)) AS alt_titles,
  {_map('attributes.description', LANGUAGE_CODES)} AS description,
  {_map('attributes.links', LINK_KEYS)} AS links,
  attributes.tags AS tags, attributes.originalLanguage AS original_language,
  attributes.contentRating AS content_rating, attributes.status AS status,
  {ts('attributes.createdAt')} AS created_at, {ts('attributes.updatedAt')} AS updated_at,
  attributes.version AS version, attributes.year AS year
FROM mc"""

INGEST_CHAPTERS_SQL = with_ctes(CURRENT_CHAPTER) + f"""
SELECT id, {first_rel('relationships', 'manga')} AS manga_id,
  {first_rel('relationships', 'scanlation_group')} AS group_id,
  {first_rel('relationships', 'user')} AS user_id,
  attributes.chapter AS chapter, attributes.volume AS volume, attributes.title AS title,
  attributes.translatedLanguage AS translated_language, attributes.externalUrl AS external_url,
  attributes.pages AS pages, attributes.version AS version,
  {ts('attributes.createdAt')} AS created_at, {ts('attributes.updatedAt')} AS updated_at,
  {ts('attributes.publishAt')} AS publish_at, {ts('attributes.readableAt')} AS readable_at
FROM cc"""

INGEST_GROUPS_SQL = with_ctes(CURRENT_GROUP) + f"""
SELECT id, attributes.name AS name, attributes.description AS description,
  coalesce(list_transform(list_filter(attributes.altNames, lambda x: x.en IS NOT NULL),
                          lambda x: x.en), []) AS alt_names,
  attributes.focusedLanguages AS focused_languages, attributes.inactive AS inactive,
  attributes.official AS official, attributes.verified AS verified,
  {ts('attributes.createdAt')} AS created_at, {ts('attributes.updatedAt')} AS updated_at,
  attributes.version AS version,
  CAST(len(list_filter(relationships, lambda r: r.type = 'member')) AS BIGINT) AS member_count,
  {first_rel('relationships', 'leader')} AS leader_id
FROM gc"""
