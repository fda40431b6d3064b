"""Algorithms on the tag-rule graph: communities and a spectral layout."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.session import ensure_checkpoint_dir, settled


def undirected(edges: DataFrame) -> DataFrame:
    """``(src, dst, w)`` with both directions and summed weights."""
    e = edges.select(F.col("source").alias("src"), F.col("target").alias("dst"), F.col("weight").alias("w"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    return both.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.sum("w").alias("w"))


def modularity_communities(edges: DataFrame, levels: int = 3, rounds: int = 6) -> DataFrame:
    """``(node, community)`` by greedy modularity, after Blondel et al. (2008).

    In a round, half of the nodes, drawn by hash, each move to the neighbouring
    community that raises modularity most; with all moving at once, two nodes
    could swap places for ever.  After ``rounds`` each community becomes one
    node of a smaller graph, on which the next level starts.
    """
    graph = settled(undirected(edges), "graph")
    total = graph.agg(F.sum("w")).first()[0]
    found = graph.select(F.col("src").alias("node"), F.col("src").alias("community")).distinct()
    for level in range(levels):
        at = settled(graph.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("degree"))
                          .withColumn("community", F.col("node")), "communities")
        for turn in range(rounds):
            sizes = at.groupBy("community").agg(F.sum("degree").alias("size"))
            links = (graph.where("src <> dst").join(at.select(F.col("node").alias("dst"), "community"), "dst")
                          .select(F.col("src").alias("node"), "community", "w"))
            stay = at.select("node", "community", F.lit(0.0).alias("w"))
            options = (links.unionByName(stay).groupBy("node", "community").agg(F.sum("w").alias("links"))
                            .join(sizes, "community").join(at.withColumnRenamed("community", "own"), "node"))
            same = F.col("community") == F.col("own")
            others = F.col("size") - F.when(same, F.col("degree")).otherwise(0.0)
            gain = F.round(F.col("links") - F.col("degree") * others / F.lit(total), 9)
            moves = F.pmod(F.xxhash64(F.lit(level), F.lit(turn), "node"), F.lit(2)) == 0
            best = F.max(F.struct(gain.alias("gain"), same.alias("same"), "community")).alias("best")
            at = settled(options.where(moves | same).groupBy("node", "degree").agg(best)
                                .select("node", "degree", "best.community"), "communities")
        step = at.select(F.col("node").alias("community"), F.col("community").alias("next"))
        found = settled(found.join(step, "community").select("node", F.col("next").alias("community")), "communities")
        ends = [step.select(F.col("community").alias(c), F.col("next").alias(f"{c}_next")) for c in ("src", "dst")]
        graph = settled(graph.join(ends[0], "src").join(ends[1], "dst")
                             .groupBy(F.col("src_next").alias("src"), F.col("dst_next").alias("dst"))
                             .agg(F.sum("w").alias("w")), "graph")
    return found


def spectral_layout(edges: DataFrame, dims: int = 2, iterations: int = 30, seed: int = 0) -> DataFrame:
    """``(node, x, y)``: Laplacian eigenvector coordinates by subspace iteration.

    Iterates ``X ← ½(I + D^-½ A D^-½) X`` (one edge join and aggregate) and
    orthonormalises the dims + 1 columns with a small Gram matrix on the
    driver; the leading (trivial) vector is dropped.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    k = dims + 1
    u = undirected(edges)
    deg = u.groupBy("src").agg(F.sum("w").alias("d"))
    nu = (u.join(deg.select(F.col("src"), F.col("d").alias("ds")), "src")
           .join(deg.select(F.col("src").alias("dst"), F.col("d").alias("dd")), "dst")
           .select("src", "dst", (F.col("w") / F.sqrt(F.col("ds") * F.col("dd"))).alias("w"))).persist()
    nodes = deg.select(F.col("src").alias("node"))
    x = nodes.select("node", F.array(*[((F.xxhash64(F.lit(seed), F.lit(i), "node") % 1000) / 1000.0)
                                       for i in range(k)]).alias("x")).checkpoint()
    for _ in range(iterations):
        prod = (nu.join(x.select(F.col("node").alias("dst"), "x"), "dst")
                  .groupBy(F.col("src").alias("node"))
                  .agg(*[F.sum(F.col("w") * F.col("x")[i]).alias(f"p{i}") for i in range(k)]))
        y = (x.join(prod, "node", "left")
              .select("node", F.array(*[0.5 * F.col("x")[i] + 0.5 * F.coalesce(F.col(f"p{i}"), F.lit(0.0))
                                        for i in range(k)]).alias("x")))
        g = np.array(y.agg(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(k) for j in range(k)])
                      .first(), dtype=float).reshape(k, k)
        vals, vecs = np.linalg.eigh(g + 1e-12 * np.eye(k))
        order = np.argsort(-vals)
        r = vecs[:, order] / np.sqrt(np.clip(vals[order], 1e-300, None))
        cols = [sum(F.col("x")[i] * float(r[i, j]) for i in range(k)) for j in range(k)]
        x = y.select("node", F.array(*cols).alias("x")).checkpoint()
    return x.select("node", F.col("x")[1].alias("x"), F.col("x")[2].alias("y"))
