"""Tag-rule jobs: frequent tag sets, association rules, rule search and the rule graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import catalog as cat
from inkwell.operators import rules as ops
from inkwell.operators.rulegraph import modularity_communities, spectral_layout
from inkwell.plans import inputs
from inkwell.plans.catalog import BASKETS_CTE
from inkwell.plans.current_records_sql import CURRENT_MANGA, with_ctes
from inkwell.session import work_dir
from inkwell.sources import sinks


def frequent_tag_itemsets(spark: SparkSession, data_dir: str,
                          min_support: float = 0.01) -> DataFrame:
    """Every tag set contained in at least ceil(min_support * N) item baskets."""
    return ops.frequent_itemsets(inputs.baskets(spark, data_dir), min_support)


def _itemsets_sql(min_support: float) -> str:
    return with_ctes(CURRENT_MANGA, BASKETS_CTE) + f""", subs AS (
  SELECT list_filter(tags, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items
  FROM (SELECT tags, unnest(range(1, (CAST(1 AS BIGINT) << len(tags)))) AS m FROM bk))
, fi AS (SELECT items, count(*) AS freq FROM subs GROUP BY items
         HAVING count(*) >= ceil(CAST({min_support} AS DOUBLE) * (SELECT count(*) FROM bk)))
"""


FREQUENT_TAG_ITEMSETS_SQL = _itemsets_sql(0.01).replace("\n, subs", ", subs").replace(
    "\n, fi", ", fi") + "SELECT items, freq FROM fi"

RULES_SQL_BODY = """, n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM bk)
, r AS (SELECT items, freq, c, list_filter(items, lambda x: x <> c) AS antecedent
        FROM (SELECT items, freq, unnest(items) AS c FROM fi WHERE len(items) >= 2))
, rules AS (
  SELECT r.antecedent, [r.c] AS consequent, r.freq / a.freq AS confidence,
         (r.freq / a.freq) / (cf.freq / n.n) AS lift, r.freq / n.n AS support
  FROM r JOIN fi a ON a.items = r.antecedent JOIN fi cf ON cf.items = [r.c], n
  WHERE r.freq / a.freq >= 0.01)
"""

MINE_TAG_RULES_SQL = (FREQUENT_TAG_ITEMSETS_SQL.replace("SELECT items, freq FROM fi", "")
                      + RULES_SQL_BODY
                      + "SELECT antecedent, consequent, confidence, lift, support FROM rules")


def mine_tag_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                   min_confidence: float = 0.01) -> DataFrame:
    """The tag-rules job: write the frequent sets and the rules (parquet and
    JSON copies) and return the rules."""
    out = work_dir(spark, "tag-rules")
    sets, rules = ops.association_rules(inputs.baskets(spark, data_dir), min_support, min_confidence)
    sinks.write_table(sets, f"{out}/itemsets", json_copy=True)
    sinks.write_table(rules, f"{out}/rules", json_copy=True)
    return spark.read.parquet(f"{out}/rules")


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.association_rules(inputs.baskets(spark, data_dir))[1]


def search_tag_rules(spark: SparkSession, data_dir: str, antecedent_tag: str | None = None,
                     consequent_tag: str | None = None, min_size: int = 1,
                     order_by: str = "lift", n: int = 20) -> DataFrame:
    """The strongest rules mentioning the given tags."""
    return ops.search_rules(_rules(spark, data_dir), antecedent_tag, consequent_tag,
                            min_size, order_by, n)


SEARCH_TAG_RULES_SQL = MINE_TAG_RULES_SQL.replace(
    "SELECT antecedent, consequent, confidence, lift, support FROM rules", """
SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC,
         array_to_string(antecedent, ', '), array_to_string(consequent, ', ')) AS INTEGER) AS rank,
       antecedent, consequent, confidence, lift, support
FROM rules ORDER BY rank LIMIT 20""")


def rule_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules as a labelled, numbered directed graph; edges and nodes exported as CSV."""
    g = ops.rule_graph(_rules(spark, data_dir))
    out = work_dir(spark, "rule-graph")
    sinks.write_table(g, f"{out}/graph")
    g = spark.read.parquet(f"{out}/graph")
    sinks.write_csv(g.select(F.col("source").alias("Source"), F.col("target").alias("Target"),
                             F.col("weight").alias("Weight")), f"{out}/edges_csv")
    nodes = (g.select(F.col("source_id").alias("Id"), F.col("source").alias("Label"))
              .unionByName(g.select(F.col("target_id").alias("Id"), F.col("target").alias("Label")))
              .distinct())
    sinks.write_csv(nodes, f"{out}/nodes_csv")
    return g


RULE_GRAPH_SQL = MINE_TAG_RULES_SQL.replace(
    "SELECT antecedent, consequent, confidence, lift, support FROM rules", """
, e AS (SELECT array_to_string(list_sort(antecedent), ', ') AS source, consequent[1] AS target,
               confidence AS weight FROM rules)
, nodes AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS BIGINT) AS id
            FROM (SELECT source AS label FROM e UNION SELECT target FROM e))
SELECT e.source, e.target, s.id AS source_id, t.id AS target_id, e.weight,
       (SELECT count(*) FROM nodes) AS node_count, (SELECT count(*) FROM e) AS edge_count
FROM e JOIN nodes s ON s.label = e.source JOIN nodes t ON t.label = e.target""")


def rule_neighbors(spark: SparkSession, data_dir: str, labels: list[str] | None = None) -> DataFrame:
    """Incoming and outgoing rule-graph neighbours of chosen labels; by default
    the five tags that occur in the most baskets."""
    edges = ops.rule_graph(_rules(spark, data_dir))
    if labels is None:
        sets = ops.frequent_itemsets(inputs.baskets(spark, data_dir))
        top = (sets.where(F.size("items") == 1)
                   .orderBy(F.col("freq").desc(), F.col("items")[0]).limit(5)
                   .select(F.col("items")[0].alias("label")))
        return _neighbors(edges, top)
    return ops.rule_neighbors(edges, labels)


def _neighbors(edges: DataFrame, chosen: DataFrame) -> DataFrame:
    out = (edges.join(chosen, edges["source"] == chosen["label"])
                .select("label", F.lit("out").alias("direction"),
                        F.col("target").alias("neighbor"), "weight"))
    inc = (edges.join(chosen, edges["target"] == chosen["label"])
                .select("label", F.lit("in").alias("direction"),
                        F.col("source").alias("neighbor"), "weight"))
    return out.unionByName(inc)


RULE_NEIGHBORS_SQL = RULE_GRAPH_SQL.split("SELECT e.source, e.target")[0] + """
, chosen AS (SELECT items[1] AS label FROM fi WHERE len(items) = 1 ORDER BY freq DESC, items[1] LIMIT 5)
SELECT c.label, 'out' AS direction, e.target AS neighbor, e.weight FROM e JOIN chosen c ON e.source = c.label
UNION ALL
SELECT c.label, 'in', e.source, e.weight FROM e JOIN chosen c ON e.target = c.label"""


def best_tag_pairs(spark: SparkSession, data_dir: str, min_support: float = 0.001) -> DataFrame:
    """Per genre, its most frequent genre partner and theme partner."""
    baskets = ops.tag_token_baskets(inputs.items(spark, data_dir)).persist()
    n = baskets.count()
    min_count = math.ceil(min_support * n)
    pairs = (ops.pair_counts(baskets).where(F.col("freq") >= min_count)
                .select(ops.decode_tag_tokens(F.col("items")).alias("items"), "freq"))
    return ops.best_tag_pairs(pairs)


BEST_TAG_PAIRS_SQL = with_ctes(CURRENT_MANGA) + """, tb AS (
  SELECT id, list_sort(list_distinct(list({'group': coalesce(t.attributes."group", ''),
                                           'name': t.attributes.name.en}))) AS tags
  FROM (SELECT id, unnest(attributes.tags) AS t FROM mc) WHERE t.attributes.name.en IS NOT NULL
  GROUP BY id)
, p AS (SELECT a.t AS x, b.t AS y, count(*) AS freq
        FROM (SELECT id, unnest(tags) AS t FROM tb) a JOIN (SELECT id, unnest(tags) AS t FROM tb) b
          ON a.id = b.id AND a.t < b.t
        GROUP BY 1, 2 HAVING count(*) >= ceil(CAST(0.001 AS DOUBLE) * (SELECT count(*) FROM tb)))
, kept AS (SELECT * FROM p WHERE (x."group" = 'genre' OR y."group" = 'genre')
           AND x."group" NOT IN ('format', 'content') AND y."group" NOT IN ('format', 'content'))
, cand AS (SELECT x.name AS genre, y."group" = 'theme' AS is_theme, y.name AS partner, freq
           FROM kept WHERE x."group" = 'genre'
           UNION ALL
           SELECT y.name, x."group" = 'theme', x.name, freq FROM kept WHERE y."group" = 'genre')
SELECT genre, is_theme, partner, freq FROM cand
QUALIFY row_number() OVER (PARTITION BY genre, is_theme ORDER BY freq DESC, partner) = 1"""


def rule_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity communities of the rule graph's nodes."""
    return modularity_communities(ops.rule_graph(_rules(spark, data_dir)))


def rule_spectral_layout(spark: SparkSession, data_dir: str, iterations: int = 30) -> DataFrame:
    """Two-dimensional Laplacian eigenvector coordinates of the rule graph's nodes."""
    return spectral_layout(ops.rule_graph(_rules(spark, data_dir)), 2, iterations)
