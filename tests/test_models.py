"""Tag vectors, communities, approximate search, published outputs and resumed streams."""

import numpy as np
from pyspark.sql import functions as F

from inkwell.operators import neighbors
from inkwell.operators.rulegraph import modularity_communities
from inkwell.plans import catalog, embeddings, personalize
from inkwell.session import current_output
from tests.compare import rows_of_spark


def test_joined_cliques_are_two_communities(spark):
    cliques = ["abcde", "vwxyz"]
    edges = [(a, b, 1.0) for nodes in cliques for a in nodes for b in nodes if a < b] + [("e", "v", 1.0)]
    found = modularity_communities(spark.createDataFrame(edges, "source string, target string, weight double"))
    sides = {}
    for row in found.collect():
        sides.setdefault(row.community, set()).add(row.node)
    assert sorted(map(sorted, sides.values())) == [list(nodes) for nodes in cliques]


def test_small_corpus_is_not_copied_for_query_blocks(spark):
    draw = np.random.default_rng(4)
    frame = lambda n, first: spark.createDataFrame(
        [(first + i, draw.standard_normal(4).tolist()) for i in range(n)], "id long, emb array<double>")
    queries, corpus = frame(50, 0), frame(5, 1000)
    small = neighbors.knn(queries, 2, corpus=corpus, block_rows=8)
    assert rows_of_spark(small) == rows_of_spark(neighbors.knn(queries, 2, corpus=corpus))


def test_labels_search_neighbours_once(spark):
    searched = spark.sparkContext.accumulator(0)

    def search(frames):
        for frame in frames:
            searched.add(len(frame))
            yield frame

    lists = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "c")], "id string, rec_id string")
    baskets = spark.createDataFrame([("a", ["x", "y"]), ("b", ["x", "y", "z"]), ("c", ["x"])], "manga_id string, tags array<string>")
    found = embeddings._secondary(baskets, lists.mapInPandas(search, lists.schema), F.lit("x"), 1)
    assert {r.manga_id: r.secondary for r in found.collect()} == {"a": "y", "b": "y", "c": None}
    assert searched.value == 4


def test_a_rerun_publishes_a_new_snapshot(spark, sf_small):
    first = catalog.ingest_groups(spark, sf_small)
    before = current_output(spark, "groups")
    second = catalog.ingest_groups(spark, sf_small)
    after = current_output(spark, "groups")
    assert before != after
    assert rows_of_spark(first) == rows_of_spark(second) == rows_of_spark(spark.read.parquet(f"{after}/scan_group"))


def test_registered_streams_resume(spark, sf_small):
    for job in (personalize.library_state_stream, personalize.feed_snapshots_stream):
        assert rows_of_spark(job(spark, sf_small)) == rows_of_spark(job(spark, sf_small))
