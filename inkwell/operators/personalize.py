"""Personal libraries, taste profiles and the personalised feed, for all users at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions import vectors as V
from inkwell.functions.text import search_relevance
from inkwell.operators.dedupe import EDIT_ORDER, UPDATE_ORDER, first_delivery
from inkwell.operators.catalog import tag_structs
from inkwell.session import ship_package


def library_state(edits: DataFrame) -> DataFrame:
    """``(user_id, manga_id, added)``: the current library.

    Edits of a pair are ordered by ``(edited_at, edit_id)``; the pair is in
    the library when its last edit is an add, and ``added`` is the first add
    after its last remove.  Redelivered edit ids count once.  One shuffle by
    (user, item): the windows share its partitioning and need no ordering.
    """
    return current_library(first_delivery(edits, "edit_id", EDIT_ORDER))


def current_library(edits: DataFrame) -> DataFrame:
    """``library_state`` of edits that are listed once each."""
    e = edits.withColumn("_k", F.struct("edited_at", "edit_id"))
    pair = Window.partitionBy("user_id", "manga_id")
    e = (e.withColumn("_last", F.max_by("action", "_k").over(pair))
          .withColumn("_rm", F.max(F.when(F.col("action") == "remove", F.col("_k"))).over(pair)))
    after = (F.col("action") == "add") & (F.col("_rm").isNull() | (F.col("_k") > F.col("_rm")))
    e = e.withColumn("_first", F.min(F.when(after, F.col("_k"))).over(pair))
    return (e.where((F.col("_last") == "add") & (F.col("_k") == F.col("_first")))
             .select("user_id", "manga_id", F.col("edited_at").alias("added")))


def profile_vectors(library: DataFrame, item_vectors: DataFrame, dim: int = 16) -> DataFrame:
    """``(user_id, emb, n_items)``: mean of the vectors of the library items
    that have one (each item weighs the same)."""
    j = library.join(item_vectors, "manga_id")
    sums = j.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        *[F.sum(F.col("emb")[i]).alias(f"_s{i}") for i in range(dim)])
    return sums.select("user_id",
                       F.array(*[F.col(f"_s{i}") / F.col("n_items") for i in range(dim)]).alias("emb"),
                       "n_items")


def recent_feed(items: DataFrame, chapters_raw: DataFrame, lang: str = "en", n: int = 100) -> DataFrame:
    """The ``n`` latest updated items that have chapters and a translation in ``lang``."""
    with_ch = (chapters_raw.select(F.get(F.filter("relationships", lambda r: r["type"] == "manga"), 0)
                                   ["id"].alias("id"))
                           .where(F.col("id").isNotNull()))
    eligible = (items.where(F.array_contains(F.col("available_languages"), lang))
                     .join(with_ch, "id", "left_semi"))
    top = eligible.orderBy(F.col("updated_at").desc_nulls_last(), F.col("id")).limit(n)
    tags = F.transform("tags", lambda t: F.struct(t["attributes"]["group"].alias("group"),
                                                  t["attributes"]["name"]["en"].alias("name")))
    w = Window.orderBy(F.col("updated_at").desc_nulls_last(), F.col("id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id",
        F.try_element_at("title", F.lit("en")).alias("name"),
        F.try_element_at("description", F.lit("en")).alias("description"),
        "updated_at", "original_language", "latest_uploaded_chapter", "available_languages",
        tags.alias("tags"))


def rerank_feed(feed: DataFrame, users: DataFrame, library: DataFrame,
                item_vectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every user's feed ordered by cosine to their taste vector.

    The feed is bounded (n rows), so it rides along each user row as one
    array built by a scalar subquery and is exploded there: no join of
    users against items and no shuffle of the feed.
    """
    kept = feed.select(F.col("id").alias("manga_id"), F.col("rank").alias("feed_rank")) \
               .join(item_vectors, "manga_id")
    feed_arr = kept.select(F.array_sort(F.collect_list(
        F.struct("feed_rank", "manga_id", "emb")))).scalar()
    u = users.join(profiles.select("user_id", F.col("emb").alias("profile")), "user_id", "left")
    rows = u.withColumn("_f", feed_arr).select("user_id", "profile", F.explode("_f").alias("f"))
    sim = F.when(F.col("profile").isNull(), F.lit(0.0)).otherwise(
        F.coalesce(V.cosine(F.col("profile"), F.col("f.emb")), F.lit(0.0)))
    rows = rows.select("user_id", F.col("f.manga_id").alias("manga_id"),
                       F.col("f.feed_rank").alias("feed_rank"), sim.alias("similarity"))
    lib = library.select("user_id", "manga_id", F.lit(True).alias("in_library"))
    rows = rows.join(lib, ["user_id", "manga_id"], "left")
    w = Window.partitionBy("user_id").orderBy(F.round("similarity", 9).desc(), F.col("feed_rank"))
    return rows.select("user_id", F.row_number().over(w).cast("int").alias("position"), "manga_id",
                       "similarity", F.coalesce("in_library", F.lit(False)).alias("in_library"))


def tag_affinity(profiles: DataFrame, tag_vectors: DataFrame, support: DataFrame,
                 group: str = "genre", step: float = 0.0, ignore: tuple[str, ...] = (),
                 normalize: bool = False, log: bool = False) -> DataFrame:
    """``(user_id, tag, affinity)``: cosine of each user's profile to the
    well-supported tags of one group (support strictly above
    ``min + step·(max − min)`` of the group's supports)."""
    sup = support.where(F.col("tag_group") == group).select(
        F.col("tag_name").alias("tag"), "support")
    lims = sup.agg(F.min("support").alias("lo"), F.max("support").alias("hi"))
    cut = lims.select(F.col("lo") + F.lit(step) * (F.col("hi") - F.col("lo"))).scalar()
    cand = (sup.withColumn("_cut", cut).where(F.col("support") > F.col("_cut"))
               .join(tag_vectors, "tag"))
    if ignore:
        cand = cand.where(~F.col("tag").isin(list(ignore)))
    tags_arr = cand.select(F.collect_list(F.struct("tag", "emb"))).scalar()
    rows = profiles.withColumn("_t", tags_arr).select("user_id", "emb", F.explode("_t").alias("t"))
    aff = V.cosine(F.col("emb"), F.col("t.emb"))
    if log:
        aff = F.log1p(aff)
    rows = rows.select("user_id", F.col("t.tag").alias("tag"), aff.alias("affinity"))
    if normalize:
        rows = rows.withColumn("affinity", F.col("affinity") /
                               F.sum("affinity").over(Window.partitionBy("user_id")))
    return rows


def fuzzy_search(names: DataFrame, queries: list[str], max_relevance: float = 0.6,
                 id_col: str = "id", name_col: str = "name") -> DataFrame:
    """``(query, manga_id, name, search_relevance)`` for names within the cutoff.

    The query list is small, so it is attached to every name as a literal
    array; the distance is a vectorised pandas UDF over those pairs.
    """
    ship_package(names.sparkSession)
    qarr = F.array(*[F.lit(q) for q in queries]) if queries else F.array().cast("array<string>")
    rows = (names.where(F.col(name_col).isNotNull())
                 .select(F.col(id_col).alias("manga_id"), F.col(name_col).alias("name"),
                         F.explode(qarr).alias("query")))
    # An empty query matches every name, whatever the cutoff.
    blank = F.col("query") == ""
    scored = rows.withColumn("search_relevance", F.when(blank, 1.0).otherwise(
        search_relevance(F.col("query"), F.col("name"))))
    return (scored.where(blank | (F.col("search_relevance") <= max_relevance + 1e-12))
                  .select("query", "manga_id", "name", "search_relevance"))


# ---------------------------------------------------------------- feed snapshots

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("bucket_start", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("manga_id", T.StringType()),
    T.StructField("last_update", T.TimestampType()),
])


def counted_updates(updates: DataFrame, lang: str = "en") -> DataFrame:
    """Redeliveries removed, only updates translated to ``lang``."""
    return (first_delivery(updates, "update_id", UPDATE_ORDER)
                   .where(F.col("translated_language") == lang)
                   .select("manga_id", "updated_at"))


def latest_items(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Per key group: each item's latest ``ts``, then the n latest items (ties by id)."""
    best = df.groupBy(*keys, "manga_id").agg(F.max("ts").alias("ts"))
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc(), F.col("manga_id"))
    return best.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def bucket_lists(counted: DataFrame, n: int, minutes: int = 5) -> DataFrame:
    """``(bucket_start, manga_id, ts, day)``: the n items last updated inside each bucket.

    No other item can enter later snapshots from a bucket.
    """
    start = F.window("updated_at", f"{minutes} minutes")["start"]
    rows = counted.select(start.alias("bucket_start"), "manga_id", F.col("updated_at").alias("ts"))
    return latest_items(rows, ["bucket_start"], n).withColumn("day", F.to_date("bucket_start"))


def starting_lists(day_items: DataFrame, n: int) -> DataFrame:
    """The n items latest updated before each day, from every day's n latest (``day``, ``manga_id``, ``ts``)."""
    day_items = day_items.select("day", F.trunc("day", "month").alias("month"), "manga_id", "ts")
    month_items = latest_items(day_items, ["month"], n)
    months = day_items.select("month").distinct()
    # A month starts from the closing lists of earlier months (months² · n rows) ...
    m_start = latest_items(months.alias("a").join(month_items.alias("b"), F.col("b.month") < F.col("a.month"))
                           .select(F.col("a.month").alias("month"), "b.manga_id", "b.ts"), ["month"], n)
    # ... and a day from its month's start plus earlier days of that month.
    days = day_items.select("day", "month").distinct()
    earlier = (days.alias("a").join(day_items.alias("b"),
                                    (F.col("a.month") == F.col("b.month")) & (F.col("b.day") < F.col("a.day")))
                   .select(F.col("a.day").alias("day"), "b.manga_id", "b.ts"))
    carried = days.join(m_start, "month").select("day", "manga_id", "ts")
    return latest_items(earlier.unionByName(carried), ["day"], n)


def feed_snapshots(updates: DataFrame, n: int = 100, minutes: int = 5, lang: str = "en") -> DataFrame:
    """``(bucket_start, rank, manga_id, last_update)``: for every bucket with a
    counted update, the n items with the latest update before its end.

    Days are processed in parallel: a day's first snapshot needs only the n
    latest items of earlier days, and inside a day each bucket's snapshot is the
    top-n of its local list and the previous snapshot.
    """
    local = bucket_lists(counted_updates(updates, lang), n, minutes)
    return day_snapshots(local, starting_lists(latest_items(local, ["day"], n), n), n)


def day_snapshots(local: DataFrame, start: DataFrame, n: int) -> DataFrame:
    """The snapshots of all days in ``local``, from their bucket lists and starting lists."""
    ship_package(local.sparkSession)

    def run_day(local_pdf, start_pdf):
        import pandas as pd
        cur: dict = {}
        for m, t in zip(start_pdf["s_manga_id"], start_pdf["s_ts"]):
            cur[m] = t
        out = []
        for b, grp in local_pdf.sort_values("l_bucket").groupby("l_bucket", sort=True):
            for m, t in zip(grp["l_manga_id"], grp["l_ts"]):
                if m not in cur or t > cur[m]:
                    cur[m] = t
            ranked = sorted(cur.items(), key=lambda kv: (-kv[1].value, kv[0]))[:n]
            cur = dict(ranked)
            for r, (m, t) in enumerate(ranked, start=1):
                out.append((b, r, m, t))
        return pd.DataFrame(out, columns=["bucket_start", "rank", "manga_id", "last_update"])

    left = local.select(F.col("day").alias("l_day"), F.col("bucket_start").alias("l_bucket"),
                        F.col("manga_id").alias("l_manga_id"), F.col("ts").alias("l_ts"))
    right = start.select(F.col("day").alias("s_day"), F.col("manga_id").alias("s_manga_id"),
                         F.col("ts").alias("s_ts"))
    return (left.groupBy("l_day").cogroup(right.groupBy("s_day"))
                .applyInPandas(run_day, SNAPSHOT_SCHEMA))
