"""Profiling and data-quality summaries over the catalog tables.

All results are small aggregates; the work is partial aggregation on the
executors followed by one narrow exchange per aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.operators.catalog import tag_assignments

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def tag_group_profile(items: DataFrame) -> DataFrame:
    """Assignments per tag, per tag group (subtotal) and overall, with distinct
    tag counts and each tag's rank inside its group."""
    ta = tag_assignments(items)
    rolled = (ta.rollup("tag_group", "tag_name")
                .agg(F.count(F.lit(1)).alias("assignments"),
                     F.count_distinct("tag_name").alias("distinct_tags"),
                     F.grouping_id().alias("_gid")))
    w = Window.partitionBy("tag_group", "_gid").orderBy(F.col("assignments").desc(), "tag_name")
    rank = F.when(F.col("_gid") == 0, F.row_number().over(w))
    return rolled.select("tag_group", "tag_name", "assignments", "distinct_tags",
                         rank.cast("int").alias("rank_in_group"))


def tag_support(items: DataFrame) -> DataFrame:
    """Each tag's share of all tag assignments (supports sum to one)."""
    counts = (tag_assignments(items).groupBy("tag_group", "tag_name")
                                    .agg(F.count(F.lit(1)).alias("count")))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("tag_group", "tag_name", "count",
                         (F.col("count") / total).alias("support"))


def histogram(values: DataFrame, bins: int, measure_cols: tuple[str, str] = ("measure", "scale"),
              value: str = "v") -> DataFrame:
    """Equal-width histogram per ``(measure, scale)`` from ``min`` to ``max``.

    Bin b (from 1) holds ``lower <= v < upper``; the last bin also holds the
    maximum; a value within 1e-9 bin widths below an edge counts as on it,
    so edges hit exactly in exact arithmetic (such as ln 3 on a log scale
    up to ln 9) land in the upper bin whatever the last bit of the log; when all values are equal they all fall in bin 1.  Every bin is
    listed, empty ones with count 0.  ``values`` has columns measure, scale,
    v (and optionally ``bins`` to vary the bin count per measure).
    """
    keys = list(measure_cols)
    v = values.where(F.col(value).isNotNull())
    if "bins" not in v.columns:
        v = v.withColumn("bins", F.lit(bins))
    lims = v.groupBy(*keys).agg(F.min(value).alias("lo"), F.max(value).alias("hi"),
                                F.first("bins").alias("bins"))
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    idx = F.when(F.col("hi") > F.col("lo"),
                 F.least(F.floor((F.col(value) - F.col("lo")) / width + 1e-9) + 1, F.col("bins"))
                 ).otherwise(F.lit(1)).cast("int")
    counts = (v.join(F.broadcast(lims.drop("bins")), keys)
               .withColumn("bin", idx)
               .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count")))
    frame = lims.select(*keys, "lo", "hi", "bins",
                        F.explode(F.sequence(F.lit(1), F.col("bins").cast("int"))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.col("bins")
    return (frame.join(counts, keys + ["bin"], "left")
                 .select(*keys, F.col("bin").cast("int").alias("bin"),
                         (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
                         (F.col("lo") + F.col("bin") * w).alias("upper"),
                         F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def count_histograms(info: DataFrame, baskets: DataFrame, counts: DataFrame) -> DataFrame:
    """Histograms of chapters and pages per item (20 bins), tags per item (10)
    and items per tag (20), raw and logarithmic."""
    def measure(df, col, name, nbins, log_plus_one):
        x = F.col(col).cast("double")
        base = df.select(x.alias("x")).where(F.col("x").isNotNull())
        return (base.select(F.lit(name).alias("measure"), F.lit("raw").alias("scale"),
                            F.col("x").alias("v"), F.lit(nbins).alias("bins"))
                    .unionByName(base.select(F.lit(name).alias("measure"),
                                             F.lit("log").alias("scale"),
                                             (F.log1p("x") if log_plus_one else F.log("x")).alias("v"),
                                             F.lit(nbins).alias("bins"))))
    vals = (measure(info, "chapter_count", "chapter_count", 20, True)
            .unionByName(measure(info, "page_count", "page_count", 20, True))
            .unionByName(measure(baskets.select(F.size("tags").alias("k")), "k",
                                 "tags_per_item", 10, False))
            .unionByName(measure(counts, "n", "items_per_tag", 20, False)))
    return histogram(vals, 20)


def last_chapter_histogram(items: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of ``ln(x + 1)`` of the reported last chapter of items that
    have an uploaded chapter; x below 400, negatives floored at 0."""
    txt = F.col("last_chapter")
    x = F.when(txt.rlike(DECIMAL_TEXT), txt.try_cast("double"))
    vals = (items.where(F.col("latest_uploaded_chapter").isNotNull())
                 .select(x.alias("x")).where(F.col("x").isNotNull() & (F.col("x") < 400))
                 .select(F.lit("last_chapter").alias("measure"), F.lit("log").alias("scale"),
                         F.log1p(F.greatest(F.col("x"), F.lit(0.0))).alias("v")))
    return histogram(vals, bins).select("bin", "lower", "upper", "count")


def describe_counts(info: DataFrame, cols=("chapter_count", "page_count")) -> DataFrame:
    """n, mean, sample deviation, min, exact quartiles and max of each column."""
    parts = []
    for c in cols:
        x = F.col(c).cast("double")
        parts.append(info.where(F.col(c).isNotNull()).agg(
            F.lit(c).alias("measure"), F.count(x).alias("n"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"),
            F.percentile(x, F.lit(0.25)).alias("q1"), F.percentile(x, F.lit(0.5)).alias("median"),
            F.percentile(x, F.lit(0.75)).alias("q3"), F.max(x).alias("max")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("stddev", F.when(F.col("n") >= 2, F.col("stddev")))


def version_counts(items_raw_cur: DataFrame, chapters_cur: DataFrame,
                   groups_cur: DataFrame) -> DataFrame:
    """Frequencies of item versions and of chapter and group relationship types."""
    v = (items_raw_cur.select(F.col("attributes.version").cast("string").alias("value"))
         .groupBy("value").agg(F.count(F.lit(1)).alias("n"))
         .select(F.lit("manga_version").alias("measure"), "value", "n"))

    def rel_types(df, name):
        return (df.select(F.explode("relationships.type").alias("value"))
                  .groupBy("value").agg(F.count(F.lit(1)).alias("n"))
                  .select(F.lit(name).alias("measure"), "value", "n"))

    return (v.unionByName(rel_types(chapters_cur, "chapter_relationship_type"))
             .unionByName(rel_types(groups_cur, "group_relationship_type")))


def creation_timeline(items: DataFrame, since: str | None = None) -> DataFrame:
    """Items created per UTC day and month, ranked busiest first in each grain."""
    it = items.where(F.col("created_at").isNotNull())
    if since is not None:
        it = it.where(F.to_date("created_at") >= F.lit(since).cast("date"))
    day = F.to_date("created_at")
    grains = it.select(F.explode(F.array(
        F.struct(F.lit("day").alias("grain"), day.alias("period_start")),
        F.struct(F.lit("month").alias("grain"),
                 F.trunc(day, "month").alias("period_start")))).alias("g")).select("g.*")
    counts = grains.groupBy("grain", "period_start").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("grain").orderBy(F.col("n").desc(), "period_start")
    return counts.withColumn("rank_in_grain", F.row_number().over(w).cast("int"))


def stale_records(items: DataFrame, max_version: int = 5, before: str = "2021-06-01") -> DataFrame:
    """Total items against low-version items created before a cut-off date."""
    early = F.to_date("created_at") < F.lit(before).cast("date")
    return (items.agg(F.count(F.lit(1)).alias("total"),
                      F.count_if((F.col("version") < max_version) & early).alias("stale"),
                      F.count_if((F.col("version") == 1) & early).alias("stale_v1"))
                 .withColumn("share", F.try_divide(F.col("stale"), F.col("total")).cast("double")))


def translation_coverage(chapters: DataFrame) -> DataFrame:
    """Per translation language: distinct items and chapters."""
    return (chapters.withColumn("language", F.coalesce("translated_language", F.lit("unknown")))
                    .groupBy("language")
                    .agg(F.count_distinct("manga_id").alias("manga_count"),
                         F.count(F.lit(1)).alias("chapter_count")))


def groups_per_item(chapters_cur: DataFrame) -> DataFrame:
    """Distinct groups per item over every group relationship of its chapters."""
    from inkwell.functions.relationships import first_of_type, ids_of_type
    pairs = (chapters_cur.select(first_of_type(F.col("relationships"), "manga").alias("manga_id"),
                                 F.explode(ids_of_type(F.col("relationships"),
                                                       "scanlation_group")).alias("group_id"))
                         .where(F.col("manga_id").isNotNull() & F.col("group_id").isNotNull()))
    return (pairs.groupBy("manga_id").agg(F.count_distinct("group_id").alias("group_count"))
                 .withColumn("multi", F.col("group_count") > 1))


# Unicode separators and ASCII white space: a name made only of these is empty.
BLANK_TEXT = r"^[\s\p{Z}]*$"


def completeness_audit(info: DataFrame, items: DataFrame) -> DataFrame:
    """Missing names, descriptions and tags, blank names, tags with relationships."""
    a = info.agg(
        F.count_if(F.col("name").isNull()).alias("null_name"),
        F.count_if(F.col("description").isNull()).alias("null_description"),
        F.count_if(F.col("tags").isNull()).alias("null_tags"),
        F.count_if(F.col("name").isNotNull() & F.col("name").rlike(BLANK_TEXT)).alias("empty_name"),
        F.count(F.lit(1)).alias("items"))
    b = items.agg(F.sum(F.size(F.filter(F.coalesce("tags", F.array()),
                                        lambda t: F.size(F.coalesce(t["relationships"], F.array())) > 0)))
                  .cast("bigint").alias("tags_with_relationships"))

    def as_rows(df, names):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("n"))
            for c in names])).alias("r")).select("r.*")

    return as_rows(a, ["null_name", "null_description", "null_tags", "empty_name", "items"]) \
        .unionByName(as_rows(b, ["tags_with_relationships"]))
