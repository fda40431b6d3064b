"""Jobs for readers: recommendations from their libraries, and news about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.operators import embed, personalize
from inkwell.operators.dedupe import UPDATE_ORDER, first_delivery
from inkwell.operators.neighbors import nearest_unseen
from inkwell.plans import inputs
from inkwell.plans.current_records_sql import CURRENT_MANGA, LANGUAGE_RANK, PREFERRED_TITLES, with_ctes
from inkwell.plans.personalize import LIBRARY_CTE
from inkwell.session import publish, settled, work_dir
from inkwell.sources import sinks
from inkwell.sources.entities import load


def taste_recommendations(library: DataFrame, vectors: DataFrame, k: int = 20, dim: int = 16) -> DataFrame:
    """The ``k`` items closest to each user's taste that are not in the library.

    ``library`` has ``user_id`` and ``manga_id``; ``vectors`` has ``manga_id`` and
    ``emb``.  The taste is the mean vector of the library's items that have one
    other than zero.  Returns ``user_id``, ``rank``, ``manga_id`` and ``similarity``.
    """
    vectors = vectors.where(F.exists("emb", lambda x: x != 0)).select("manga_id", "emb").persist()
    seen = library.groupBy("user_id").agg(F.collect_set("manga_id").alias("seen"))
    tastes = personalize.profile_vectors(library, vectors, dim).join(seen, "user_id")
    found = nearest_unseen(tastes.withColumnRenamed("user_id", "id"), vectors.withColumnRenamed("manga_id", "id"), k)
    return found.select(F.col("qid").alias("user_id"), "rank", F.col("rid").alias("manga_id"),
                        F.round(1 - F.col("distance"), 9).alias("similarity"))


def recommend_user_manga(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The reader job: write every user's ``k`` items closest to the library's taste, with names."""
    library = personalize.library_state(load(spark, data_dir, "library_edits"))
    vectors = embed.lsi_embedding(inputs.baskets(spark, data_dir), 16)[0]
    names = inputs.titles(spark, data_dir).select("manga_id", "name")
    out = work_dir(spark, "user-recs")
    found = taste_recommendations(library, vectors, k).join(names, "manga_id", "left")
    sinks.write_table(found.select("user_id", "rank", "manga_id", "similarity", "name"), f"{out}/recommendations")
    publish(spark, "user-recs", out)
    return spark.read.parquet(f"{out}/recommendations")


def newer_chapters(library: DataFrame, chapters: DataFrame) -> DataFrame:
    """``(user_id, manga_id, new_chapters, last_update)`` of library entries with chapters later than ``added``.

    ``chapters`` has ``manga_id`` and the time ``at`` of each chapter's latest update.
    Entries and chapters of all items are sorted together, latest first; an entry's
    chapters are those before it.  An item that very many readers keep is spread
    over several parts of this order, and each part needs only the sums of the others.
    """
    times = chapters.where("at IS NOT NULL").groupBy("manga_id", "at").agg(F.count(F.lit(1)).alias("n"))
    events = library.select("manga_id", F.col("added").alias("at"), F.lit(0).cast("long").alias("n"), "user_id").unionByName(
        times, allowMissingColumns=True).where("manga_id IS NOT NULL")
    order = [F.desc("at"), F.col("n") > 0]
    dealt = settled(events.repartitionByRange("manga_id", *order, "user_id").withColumn("part", F.spark_partition_id()), "digest-events")
    item = Window.partitionBy("manga_id")
    earlier = item.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("manga_id", "part").agg(F.sum("n").alias("n"), F.max(F.when(F.col("n") > 0, F.col("at"))).alias("last")).select(
        "manga_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.max("last").over(item).alias("last_update"))
    here = F.sum("n").over(Window.partitionBy("manga_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    entries = dealt.withColumn("here", here).where("n = 0").join(sums, ["manga_id", "part"])
    return entries.select("user_id", "manga_id", (F.col("here") + F.col("before")).alias("new_chapters"), "last_update").where("new_chapters > 0")


def library_release_digest(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    """For every user, the library's items with chapters newer than their place in it.

    A chapter is new if its latest update is.
    """
    updates = first_delivery(load(spark, data_dir, "manga_updates"), "update_id", UPDATE_ORDER)
    chapters = updates.where(F.col("translated_language") == lang).groupBy("manga_id", "chapter_id").agg(F.max("updated_at").alias("at"))
    news = newer_chapters(personalize.library_state(load(spark, data_dir, "library_edits")), chapters)
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("last_update"), "manga_id"))
    names = inputs.titles(spark, data_dir).select("manga_id", "name")
    return news.withColumn("position", place).join(names, "manga_id", "left").select(
        "user_id", "position", "manga_id", "name", "new_chapters", "last_update")


LIBRARY_RELEASE_DIGEST_SQL = with_ctes(CURRENT_MANGA, LANGUAGE_RANK, PREFERRED_TITLES, LIBRARY_CTE) + """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY last_update DESC, manga_id) AS INTEGER) AS position,
       manga_id, pt.name, new_chapters, last_update AT TIME ZONE 'UTC' AS last_update
FROM (SELECT lib.user_id, lib.manga_id, count(DISTINCT u.chapter_id) AS new_chapters, max(u.updated_at) AS last_update
      FROM lib JOIN (SELECT DISTINCT ON (update_id) * FROM manga_updates
                     ORDER BY update_id, received_at, updated_at, manga_id, translated_language, chapter_id) u
        ON u.manga_id = lib.manga_id AND u.translated_language = 'en' AND u.updated_at > lib.added
      GROUP BY ALL) LEFT JOIN pt USING (manga_id)"""
