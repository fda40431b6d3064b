"""Frequent tag sets and association rules (MLlib FP-growth), rule search and
the rule graph."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.operators.indexing import dense_index

ORDER_MEASURES = ("support", "confidence", "lift")


def _model(baskets: DataFrame, min_support: float, min_confidence: float, items: str):
    fp = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(baskets.select(items).where(F.size(items) > 0))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01,
                      items: str = "tags") -> DataFrame:
    """``(items, freq)``: every tag set in at least ``ceil(min_support * N)`` baskets."""
    m = _model(baskets, min_support, 0.0, items)
    return m.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(baskets: DataFrame, min_support: float = 0.01,
                      min_confidence: float = 0.01, items: str = "tags") -> tuple[DataFrame, DataFrame]:
    """``(itemsets, rules)``: single-consequent rules with confidence, lift and support."""
    m = _model(baskets, min_support, min_confidence, items)
    sets = m.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))
    rules = m.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent"),
        F.col("confidence").cast("double"), F.col("lift").cast("double"),
        F.col("support").cast("double"))
    return sets, rules


def search_rules(rules: DataFrame, antecedent_tag: str | None = None,
                 consequent_tag: str | None = None, min_size: int = 1,
                 order_by: str = "lift", n: int = 20) -> DataFrame:
    """Top ``n`` rules mentioning the given tags, strongest first."""
    if order_by not in ORDER_MEASURES:
        raise ValueError(f"order_by must be one of {ORDER_MEASURES}")
    r = rules.where(F.size("antecedent") >= min_size)
    if antecedent_tag is not None:
        r = r.where(F.array_contains("antecedent", antecedent_tag))
    if consequent_tag is not None:
        r = r.where(F.array_contains("consequent", consequent_tag))
    w = Window.orderBy(F.col(order_by).desc(), F.col("confidence").desc(),
                       F.array_join("antecedent", ", "), F.array_join("consequent", ", "))
    # A global top-n: Spark plans this as a per-partition limit and a final
    # merge of n rows per partition.
    top = r.orderBy(F.col(order_by).desc(), F.col("confidence").desc(),
                    F.array_join("antecedent", ", "), F.array_join("consequent", ", ")).limit(n)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "antecedent", "consequent", "confidence", "lift", "support")


def rule_graph(rules: DataFrame) -> DataFrame:
    """Directed edges antecedent label -> consequent label, weighted by
    confidence, with dense node ids in label order and the node and edge totals."""
    edges = rules.select(F.array_join(F.array_sort("antecedent"), ", ").alias("source"),
                         F.element_at("consequent", 1).alias("target"),
                         F.col("confidence").alias("weight"))
    edges = edges.persist()
    labels = (edges.select(F.col("source").alias("label"))
                   .unionByName(edges.select(F.col("target").alias("label"))).distinct())
    nodes = dense_index(labels, [F.col("label")], "node_id")
    node_count = nodes.agg(F.count(F.lit(1)).alias("node_count"))
    edge_count = edges.agg(F.count(F.lit(1)).alias("edge_count"))
    src = nodes.select(F.col("label").alias("source"), F.col("node_id").alias("source_id"))
    dst = nodes.select(F.col("label").alias("target"), F.col("node_id").alias("target_id"))
    return (edges.join(src, "source").join(dst, "target")
                 .withColumn("node_count", node_count.scalar())
                 .withColumn("edge_count", edge_count.scalar())
                 .select("source", "target", "source_id", "target_id", "weight",
                         "node_count", "edge_count"))


def rule_neighbors(edges: DataFrame, labels: list[str]) -> DataFrame:
    """Incoming and outgoing neighbours of the chosen node labels."""
    spark = edges.sparkSession
    chosen = spark.createDataFrame([(x,) for x in labels], "label string")
    out = (edges.join(F.broadcast(chosen), edges["source"] == chosen["label"], "inner")
                .select("label", F.lit("out").alias("direction"),
                        F.col("target").alias("neighbor"), "weight"))
    inc = (edges.join(F.broadcast(chosen), edges["target"] == chosen["label"], "inner")
                .select("label", F.lit("in").alias("direction"),
                        F.col("source").alias("neighbor"), "weight"))
    return out.unionByName(inc)


def best_tag_pairs(pairs: DataFrame) -> DataFrame:
    """Per genre, the most frequent genre partner and theme partner.

    ``pairs`` holds frequent two-tag sets as ``items array<struct<group,name>>``
    and ``freq``.  The candidate table has at most two rows per frequent
    pair, and the per-genre winner is a top-1 window (Spark limits it per
    partition before the shuffle).
    """
    kept = pairs.where(
        F.exists("items", lambda t: t["group"] == "genre")
        & ~F.exists("items", lambda t: t["group"].isin("format", "content")))
    a, b = F.col("items")[0], F.col("items")[1]
    cand = kept.select(F.explode(F.array(
        F.struct(a.alias("g"), b.alias("p")), F.struct(b.alias("g"), a.alias("p")))).alias("c"),
        "freq").where(F.col("c.g.group") == "genre")
    cand = cand.select(F.col("c.g.name").alias("genre"),
                       (F.col("c.p.group") == "theme").alias("is_theme"),
                       F.col("c.p.name").alias("partner"), "freq")
    w = Window.partitionBy("genre", "is_theme").orderBy(F.col("freq").desc(), F.col("partner"))
    return (cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                .select("genre", "is_theme", "partner", F.col("freq").cast("bigint")))


# Separator between tag group and tag name in (group, name) item tokens.
TAG_TOKEN_SEP = "\u001f"


def tag_token_baskets(items: DataFrame) -> DataFrame:
    """``(manga_id, tags)`` with each distinct (group, name) tag as one token."""
    named = F.filter(F.coalesce(F.col("tags"), F.array()),
                     lambda t: t["attributes"]["name"]["en"].isNotNull())
    toks = F.array_sort(F.array_distinct(F.transform(
        named, lambda t: F.concat_ws(TAG_TOKEN_SEP, F.coalesce(t["attributes"]["group"], F.lit("")),
                                     t["attributes"]["name"]["en"]))))
    return items.select(F.col("id").alias("manga_id"), toks.alias("tags")).where(F.size("tags") > 0)


def decode_tag_tokens(col):
    """Tokens back to ``struct<group, name>``."""
    return F.transform(col, lambda x: F.struct(
        F.split(x, TAG_TOKEN_SEP).getItem(0).alias("group"),
        F.split(x, TAG_TOKEN_SEP).getItem(1).alias("name")))


def pair_counts(baskets: DataFrame, items: str = "tags") -> DataFrame:
    """``(items, freq)`` for every two-item set: the number of baskets holding both.

    Each basket lists its own pairs with array functions (bounded by the
    square of the tag vocabulary, not by the data), and a partial aggregate
    counts them.
    """
    b = baskets.select(F.col(items).alias("b"))
    n = F.size("b")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
        lambda i: F.transform(F.sequence(i + 1, F.greatest(n - 1, i + 1)),
                              lambda j: F.array(F.col("b")[i], F.col("b")[j]))))
    return (b.where(n >= 2).select(F.explode(pairs).alias("items"))
             .groupBy("items").agg(F.count(F.lit(1)).alias("freq")))
