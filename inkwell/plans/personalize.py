"""Personalisation jobs: libraries, taste profiles, feeds, affinity, search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import catalog as cat
from inkwell.operators import embed
from inkwell.operators import neighbors as nn
from inkwell.operators import personalize as ops
from inkwell.operators import profile
from inkwell.plans import inputs
from inkwell.plans.catalog import BASKETS_CTE
from inkwell.plans.current_records_sql import CURRENT_MANGA, first_rel, ts, with_ctes
from inkwell.plans.embeddings import MEAN_VECTORS_CTE, TAG_VECTORS_CTE
from inkwell.session import ensure_checkpoint_dir, stream_dir
from inkwell.sources.entities import load
from inkwell.streaming.feed import read_snapshots, start_feed_stream
from inkwell.streaming.library import read_library, start_library_stream
from inkwell.streaming.sources import stream_table


def _library(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.library_state(load(spark, data_dir, "library_edits"))


def library_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's current library from the history of edits."""
    return _library(spark, data_dir)


LIBRARY_CTE = """lib AS (
  SELECT user_id, manga_id, edited_at AS added FROM (
    SELECT *, arg_max(action, (edited_at, edit_id)) OVER p AS last_action,
           max(CASE WHEN action = 'remove' THEN (edited_at, edit_id) END) OVER p AS last_rm
    FROM (SELECT DISTINCT ON (edit_id) * FROM library_edits
          ORDER BY edit_id, received_at, edited_at, user_id, manga_id, action)
    WINDOW p AS (PARTITION BY user_id, manga_id))
  WHERE last_action = 'add'
  QUALIFY row_number() OVER (PARTITION BY user_id, manga_id
            ORDER BY CASE WHEN action = 'add' AND (last_rm IS NULL OR (edited_at, edit_id) > last_rm)
                          THEN 0 ELSE 1 END, edited_at, edit_id) = 1
     AND action = 'add' AND (last_rm IS NULL OR (edited_at, edit_id) > last_rm))"""

LIBRARY_STATE_SQL = "WITH " + LIBRARY_CTE + "\nSELECT user_id, manga_id, added AT TIME ZONE 'UTC' AS added FROM lib"


def library_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The library kept current by a stateful stream over the edit files."""
    out = stream_dir(spark, "library-stream", data_dir)
    ensure_checkpoint_dir(spark)
    q = start_library_stream(stream_table(spark, data_dir, "library_edits"), out, f"{out}/_checkpoint")
    q.awaitTermination()
    return read_library(spark, out)


def _item_vectors(spark: SparkSession, data_dir: str, baskets: DataFrame | None = None) -> DataFrame:
    b = baskets if baskets is not None else inputs.baskets(spark, data_dir)
    tv = embed.stand_in_tag_vectors(b, load(spark, data_dir, "embeddings"))
    return embed.mean_vectors(b, tv)


def profile_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's taste vector: mean of the library items' tag-mean vectors."""
    return ops.profile_vectors(_library(spark, data_dir), _item_vectors(spark, data_dir))


PROFILE_CTE = """pv AS (
  SELECT user_id, list(v ORDER BY dim) AS emb, any_value(n) AS n_items FROM (
    SELECT lib.user_id, d.dim, avg(d.val) AS v, count(*) AS n FROM lib
    JOIN (SELECT manga_id, unnest(emb) AS val, unnest(range(1, 17)) AS dim FROM mv) d USING (manga_id)
    GROUP BY lib.user_id, d.dim) GROUP BY user_id)"""

PROFILE_VECTORS_SQL = with_ctes(CURRENT_MANGA, BASKETS_CTE, TAG_VECTORS_CTE, MEAN_VECTORS_CTE,
                                LIBRARY_CTE, PROFILE_CTE) + "SELECT user_id, emb, n_items FROM pv"


def recent_feed(spark: SparkSession, data_dir: str, lang: str = "en", n: int = 100) -> DataFrame:
    """The latest updated items with chapters and a translation in ``lang``."""
    return ops.recent_feed(inputs.items(spark, data_dir), load(spark, data_dir, "chapter"), lang, n)


FEED_CTE = f"""feed AS (
  SELECT CAST(row_number() OVER (ORDER BY {ts('mc.attributes.updatedAt')} DESC NULLS LAST, mc.id) AS INTEGER) AS rank,
         mc.id, mc.attributes.title.en AS name, mc.attributes.description.en AS description,
         {ts('mc.attributes.updatedAt')} AS updated_at, mc.attributes.originalLanguage AS original_language,
         mc.attributes.latestUploadedChapter AS latest_uploaded_chapter,
         mc.attributes.availableTranslatedLanguages AS available_languages,
         list_transform(mc.attributes.tags,
           lambda t: {{'group': t.attributes."group", 'name': t.attributes.name.en}}) AS tags
  FROM mc
  WHERE list_contains(mc.attributes.availableTranslatedLanguages, 'en')
    AND mc.id IN (SELECT {first_rel('relationships', 'manga')} FROM chapter)
  ORDER BY rank LIMIT 100)"""

RECENT_FEED_SQL = with_ctes(CURRENT_MANGA, FEED_CTE) + "SELECT * FROM feed"


def rerank_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent feed personalised for every user who edited a library."""
    items = inputs.items(spark, data_dir)
    baskets = cat.item_baskets(items)
    iv = _item_vectors(spark, data_dir, baskets).persist()
    lib = _library(spark, data_dir).persist()
    feed = ops.recent_feed(items, load(spark, data_dir, "chapter"))
    users = load(spark, data_dir, "library_edits").select("user_id").distinct()
    return ops.rerank_feed(feed, users, lib, iv, ops.profile_vectors(lib, iv))


RERANK_FEED_SQL = with_ctes(CURRENT_MANGA, BASKETS_CTE, TAG_VECTORS_CTE, MEAN_VECTORS_CTE,
                            LIBRARY_CTE, PROFILE_CTE, FEED_CTE) + """
, rows AS (
  SELECT u.user_id, f.rank AS feed_rank, f.id AS manga_id,
         CASE WHEN pv.emb IS NULL THEN 0.0
              ELSE coalesce(list_cosine_similarity(pv.emb, mv.emb), 0.0) END AS similarity,
         EXISTS (SELECT 1 FROM lib WHERE lib.user_id = u.user_id AND lib.manga_id = f.id) AS in_library
  FROM (SELECT DISTINCT user_id FROM library_edits) u
  CROSS JOIN feed f JOIN mv ON mv.manga_id = f.id
  LEFT JOIN pv ON pv.user_id = u.user_id)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, feed_rank)
       AS INTEGER) AS position, manga_id, similarity, in_library FROM rows""".replace("\n, rows AS", ", rows AS")


def tag_affinity(spark: SparkSession, data_dir: str, group: str = "genre", step: float = 0.0,
                 ignore: tuple[str, ...] = (), normalize: bool = False, log: bool = False) -> DataFrame:
    """Each user's affinity to the well-supported tags of one tag group."""
    items = inputs.items(spark, data_dir)
    baskets = cat.item_baskets(items)
    tv = embed.stand_in_tag_vectors(baskets, load(spark, data_dir, "embeddings")).persist()
    iv = embed.mean_vectors(baskets, tv)
    prof = ops.profile_vectors(_library(spark, data_dir), iv)
    return ops.tag_affinity(prof, tv, profile.tag_support(items), group, step, ignore, normalize, log)


TAG_AFFINITY_SQL = with_ctes(CURRENT_MANGA, BASKETS_CTE, TAG_VECTORS_CTE, MEAN_VECTORS_CTE,
                             LIBRARY_CTE, PROFILE_CTE) + """
, ta AS (SELECT DISTINCT id, t.attributes."group" AS tag_group, t.attributes.name.en AS tag_name
         FROM (SELECT id, unnest(attributes.tags) AS t FROM mc))
, sup AS (SELECT tag_name AS tag, count(*) / sum(count(*)) OVER () AS support, any_value(tag_group) AS g
          FROM ta GROUP BY tag_group, tag_name)
, gs AS (SELECT tag, support FROM sup WHERE g = 'genre')
, cand AS (SELECT gs.tag, tv.emb FROM gs JOIN tv USING (tag)
           WHERE support > (SELECT min(support) FROM gs))
SELECT pv.user_id, cand.tag, list_cosine_similarity(pv.emb, cand.emb) AS affinity
FROM pv CROSS JOIN cand""".replace("\n, ta AS", ", ta AS")

# Search terms used when no list is given: plain words, a typo and the
# empty query (which returns every name).
DEFAULT_QUERIES = ["heart", "witch shop", "promis", "garden of", ""]


def fuzzy_title_search(spark: SparkSession, data_dir: str, queries: list[str] | None = None) -> DataFrame:
    """Typo-tolerant search of item display names."""
    info = inputs.info(spark, data_dir)
    return ops.fuzzy_search(info, DEFAULT_QUERIES if queries is None else queries)


def feed_snapshots(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Five-minute feed snapshots computed in one batch over all updates."""
    return ops.feed_snapshots(load(spark, data_dir, "manga_updates"), n)


def feed_snapshots_stream(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Five-minute feed snapshots maintained by a stream over the update files."""
    out = stream_dir(spark, f"feed-stream-{n}", data_dir)
    q = start_feed_stream(stream_table(spark, data_dir, "manga_updates"), out, f"{out}/_checkpoint", n)
    q.awaitTermination()
    return read_snapshots(spark, out)


FEED_SNAPSHOTS_SQL = """
WITH c AS (SELECT manga_id, updated_at FROM (
             SELECT DISTINCT ON (update_id) * FROM manga_updates
             ORDER BY update_id, received_at, updated_at, manga_id, translated_language, chapter_id)
           WHERE translated_language = 'en'),
b AS (SELECT DISTINCT time_bucket(INTERVAL '5 minutes', updated_at AT TIME ZONE 'UTC') AS bucket_start FROM c),
last AS (SELECT b.bucket_start, c.manga_id, max(c.updated_at) AS last_update
         FROM b JOIN c ON c.updated_at AT TIME ZONE 'UTC' < b.bucket_start + INTERVAL '5 minutes'
         GROUP BY 1, 2)
SELECT bucket_start, CAST(rank AS INTEGER) AS rank, manga_id, last_update AT TIME ZONE 'UTC' AS last_update FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket_start ORDER BY last_update DESC, manga_id) AS rank FROM last)
WHERE rank <= 100"""

FEED_SNAPSHOTS_STREAM_SQL = FEED_SNAPSHOTS_SQL


def personalized_neighbors(spark: SparkSession, data_dir: str, weight: float = 0.5,
                           k: int = 10) -> DataFrame:
    """Nearest items to ``weight · item + (1 − weight) · taste`` for every
    item in every user's library: ``(user_id, manga_id, rank, rec_id, distance)``."""
    items = inputs.items(spark, data_dir)
    iv = _item_vectors(spark, data_dir, cat.item_baskets(items)).persist()
    lib = _library(spark, data_dir)
    prof = ops.profile_vectors(lib, iv).select("user_id", F.col("emb").alias("profile"))
    q = (lib.join(iv, "manga_id").join(prof, "user_id")
            .select(F.concat_ws("\u0001", F.col("user_id").cast("string"), "manga_id").alias("id"),
                    F.zip_with("emb", "profile", lambda a, b: a * weight + b * (1.0 - weight)).alias("emb")))
    res = nn.knn(q, k, "cosine", True, "id", "emb",
                 corpus=iv.select(F.col("manga_id").alias("id"), "emb"))
    parts = F.split("qid", "\u0001")
    return res.select(parts[0].cast("bigint").alias("user_id"), parts[1].alias("manga_id"),
                      "rank", F.col("rid").alias("rec_id"), "distance")
