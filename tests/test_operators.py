"""Operator checks on small rows built here: worked examples, brute force and
exact round trips."""

import gzip
import json
import os
import random
import resource

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkwell.functions.text import best_substring_distance, best_substring_distances, search_relevance
from inkwell.operators import catalog, embed, neighbors, normalize, personalize
from inkwell.operators.dedupe import latest_per_id
from inkwell.operators.indexing import dense_index
from inkwell.sources import sinks
from inkwell.sources.entities import load

FIVE = [("1", ["a", "b"]), ("2", ["a", "b"]), ("3", ["a", "c"]), ("4", ["b", "c", "d"]), ("5", ["d"])]


def baskets(spark, rows=FIVE):
    return spark.createDataFrame([(i, sorted(set(t))) for i, t in rows],
                                 "manga_id string, tags array<string>")


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_substring_distance_matches_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        p = "".join(rng.choice("abc ") for _ in range(rng.randint(1, 6)))
        t = "".join(rng.choice("abcd ") for _ in range(rng.randint(0, 12)))
        subs = [t[i:j] for i in range(len(t) + 1) for j in range(i, len(t) + 1)]
        assert best_substring_distance(p, t) == min(levenshtein(p, s) for s in subs)


def test_distances_of_many_texts_equal_those_of_each(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcé😀 ") for _ in range(rng.randint(0, 90))) for _ in range(1500)]
    for size in (0, 1, 7, 63, 64, 65):
        p = "".join(rng.choice("abcé😀 ") for _ in range(size))
        assert list(best_substring_distances(p, texts)) == [best_substring_distance(p, t) for t in texts]
    rows = [("Straße", "die STRASSE"), ("", "x"), ("ab", ""), (None, "x"), ("x", None), ("abc", "xxabxx")]
    df = spark.createDataFrame(rows, "q string, s string").coalesce(1)
    assert [r[0] for r in df.select(search_relevance(F.col("q"), F.col("s"))).collect()] == [0, 1, 1, None, None, 1 / 3]


def test_tfidf_worked_example(spark):
    rows = {(r.manga_id, r.tag): r.value for r in embed.tfidf(baskets(spark)).collect()}
    assert abs(rows[("1", "a")] - 0.707107) < 1e-6
    assert abs(rows[("3", "c")] - 0.873438) < 1e-6
    assert abs(rows[("4", "b")] - 0.366740) < 1e-6
    assert abs(rows[("4", "d")] - 0.657838) < 1e-6


def test_lsi_singular_values_and_projection(spark):
    w = embed.tfidf_arrays(baskets(spark))
    tags, comps, sv = embed.lsi_components(w, 16)
    assert np.allclose(sv, [1.574887, 1.241188, 0.923741, 0.354799], atol=1e-5)
    emb = {r.manga_id: np.array(r.emb) for r in embed.lsi_embedding(baskets(spark))[0].collect()}
    x = np.zeros((5, len(tags)))
    for r in w.collect():
        for t, v in zip(r.tags, r.weights):
            x[int(r.manga_id) - 1, tags.index(t)] = v
    for i in range(5):
        assert np.allclose(emb[str(i + 1)], x[i] @ comps, atol=1e-9)


def dense_graph(rows):
    vocab = sorted({t for _, ts in rows for t in ts})
    b = np.array([[1.0 if t in ts else 0.0 for t in vocab] for _, ts in rows])
    return b @ b.T - np.diag(b.sum(1))


def rescale(m):
    m = m.copy()
    np.fill_diagonal(m, 0)
    m[m < 0] = 0
    return m / m.max()


def test_knn_is_exact_and_independent_of_blocks(spark):
    rng = np.random.default_rng(1)
    pts = rng.standard_normal((60, 5))
    pts[7] = pts[3]
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)],
                               "id long, emb array<double>")
    unit = pts / np.linalg.norm(pts, axis=1, keepdims=True)
    d = 1 - unit @ unit.T
    for block in (7, 1000):
        got = {(r.qid, r.rank): r.rid for r in neighbors.knn(df, 4, block_rows=block).collect()}
        for i in range(60):
            order = sorted(range(60), key=lambda j: (round(d[i, j], 9), j))[:4]
            assert [got[(i, k + 1)] for k in range(4)] == order


def test_search_keeps_one_list_for_each_query(spark):
    draw = np.random.default_rng(8)
    rows = neighbors.prepare(spark.createDataFrame([(i, p) for i, p in enumerate(draw.standard_normal((2500, 3)).tolist())],
                                                   "id long, emb array<double>"), "id", "emb", "cosine")
    assert neighbors.block_topk(rows, rows, 4).count() == 4 * 2500


def test_search_shuffles_no_copy_for_each_block(spark):
    rows = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(90)], "id long, v array<double>")
    found = neighbors.block_topk(rows, rows, 3, "euclidean", block_rows=10)
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 90 * 9 * 3


@pytest.mark.parametrize("metric", ["cosine", "euclidean", "inner"])
def test_nearest_rows_of_many_tiles(spark, metric):
    draw = np.random.default_rng(9)
    points = draw.integers(-3, 4, (6000, 3)).astype(float)
    points = points[np.abs(points).sum(1) > 0]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    measure = {"cosine": lambda i: 1 - unit @ unit[i], "inner": lambda i: -(points @ points[i]),
               "euclidean": lambda i: np.linalg.norm(points - points[i], axis=1)}[metric]
    rows = spark.createDataFrame([(f"{i:05d}", p) for i, p in enumerate(points.tolist())], "id string, emb array<double>")
    found = {}
    for r in neighbors.knn(rows.where("id < '00300'"), 30, metric, False, corpus=rows).collect():
        found.setdefault(int(r.qid), {})[r["rank"]] = int(r.rid)
    for i in range(300):
        distances = np.round(measure(i), 9)
        distances[i] = np.inf
        assert [found[i][rank] for rank in range(1, 31)] == np.lexsort((np.arange(len(points)), distances))[:30].tolist()


@pytest.mark.parametrize("metric", ["cosine", "euclidean", "inner"])
def test_rows_that_single_precision_cannot_tell_apart(spark, metric):
    draw = np.random.default_rng(10)
    points = np.array([1.0, 2.0, 2.0]) + 1e-4 * draw.standard_normal((900, 3))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    distances = {"cosine": 1 - unit @ unit.T, "inner": -(points @ points.T),
                 "euclidean": np.linalg.norm(points[:, None] - points, axis=2)}[metric]
    rows = [(i, p) for i, p in enumerate(points.tolist())] + [(900, [float("nan"), 1.0, 1.0])]
    found = {(r.qid, r["rank"]): r.distance for r in neighbors.knn(spark.createDataFrame(rows, "id long, emb array<double>"), 5, metric).collect()}
    assert len(found) == 5 * 900
    nearest = np.sort(distances, axis=1)[:, :5]
    assert all(abs(found[(i, k + 1)] - nearest[i, k]) < 2e-9 for i in range(900) for k in range(5))


def test_products_through_a_matrix(spark):
    draw = np.random.default_rng(11)
    points, form = draw.standard_normal((300, 4)), draw.standard_normal((4, 4))
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "id long, v array<double>")
    found = {}
    for r in neighbors.merge_topk(neighbors.block_topk(rows, rows, 3, "inner", form=form), 3).collect():
        found[(r.qid, r["rank"])] = r.rid
    order = np.argsort(-(points @ form @ points.T), axis=1)
    assert all(found[(i, k + 1)] == order[i, k] for i in range(300) for k in range(3))


def test_knn_approx_recall(spark):
    rng = np.random.default_rng(2)
    pts = rng.standard_normal((400, 8))
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)],
                               "id long, emb array<double>")
    exact = {}
    for r in neighbors.knn(df, 10).collect():
        exact.setdefault(r.qid, set()).add(r.rid)
    approx = {}
    for r in neighbors.knn_approx(df, 10).collect():
        approx.setdefault(r.qid, set()).add(r.rid)
    recall = np.mean([len(exact[q] & approx.get(q, set())) / len(exact[q]) for q in exact])
    assert recall >= 0.9


@pytest.mark.parametrize("spread, copy_rows", [(10.0, neighbors.COPY_ROWS), (0.3, 1)])
def test_knn_approx_buckets_hold_the_neighbours_of_larger_tables(spark, monkeypatch, spread, copy_rows):
    monkeypatch.setattr(neighbors, "COPY_ROWS", copy_rows)
    rng = np.random.default_rng(5)
    pts = rng.standard_normal((200, 16))[np.arange(4000) % 200] + spread * rng.standard_normal((4000, 16))
    pts /= np.linalg.norm(pts, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(pts)], "id long, emb array<double>")
    exact = np.argsort(-pts @ pts.T, axis=1)[:, :10]
    found = neighbors.knn_approx(df, 10, rounds=0).collect()
    assert sum(r.rid in exact[r.qid] for r in found) >= 0.95 * exact.size


def test_hash_tables_keep_the_chance_of_sharing_a_bucket():
    near = np.full(10, 1 - np.arccos(0.8) / np.pi)
    for n in (2_000, 100_000, 1_000_000, 100_000_000):
        tables, bits = neighbors.hash_tables(near, n, 0.98)
        assert 1 - (1 - near[0] ** bits) ** tables >= 0.98
        assert n < 100_000 or tables * n / 2 ** bits < n / 4


def test_dense_index_has_no_gaps(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    rows = dense_index(df, [F.col("k").desc()], "idx", partitions=5).collect()
    assert sorted(r.idx for r in rows) == list(range(1000))
    assert all(r.idx == 999 - r.k for r in rows)


def test_library_state_rules(spark):
    # Made-up edit history for the test: add, add, remove, add, a late edit and a redelivery.
    ts = "2026-11-01 00:00:0{}"
    rows = [(1, 10, "m1", "add", ts.format(1)), (2, 10, "m1", "add", ts.format(2)),
            (3, 10, "m1", "remove", ts.format(3)), (4, 10, "m1", "add", ts.format(5)),
            (5, 10, "m1", "add", ts.format(6)), (6, 10, "m2", "remove", ts.format(1)),
            (7, 11, "m1", "add", ts.format(4)), (8, 11, "m1", "remove", ts.format(9)),
            (8, 11, "m1", "remove", ts.format(9))]
    df = spark.createDataFrame(rows, "edit_id long, user_id long, manga_id string, action string, e string") \
        .select("edit_id", "user_id", "manga_id", "action", F.to_timestamp("e").alias("edited_at"),
                F.to_timestamp("e").alias("received_at"))
    got = {(r.user_id, r.manga_id): r.added for r in personalize.library_state(df).collect()}
    assert list(got) == [(10, "m1")]
    assert got[(10, "m1")].second == 5


def test_per_key_documents_round_trip(spark, tmp_path):
    rows = [("u/1", "a", 1), ("u/1", "b", None), ("k=2", "c", 3)]
    df = spark.createDataFrame(rows, "uid string, item string, rating long")
    docs = sinks.per_key_documents(df, "uid", ["item"])
    out = str(tmp_path / "docs")
    sinks.write_per_key(docs, out, "uid", compress=True)
    back = {r.uid: json.loads(r.document) for r in sinks.read_per_key(spark, out, "uid").collect()}
    assert back == {"u/1": [{"uid": "u/1", "item": "a", "rating": 1}, {"uid": "u/1", "item": "b"}],
                    "k=2": [{"uid": "k=2", "item": "c", "rating": 3}]}
    files = [os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.endswith(".gz")]
    assert len(files) == 2
    for f in files:
        with gzip.open(f, "rt") as fh:
            json.loads(fh.read())


def test_minhash_pairs_of_many_equal_sets(spark):
    draw = np.random.default_rng(5)
    kinds = [frozenset(draw.choice(list("abcdefgh"), draw.integers(1, 6), replace=False).tolist()) for _ in range(12)]
    # More ids share the first set than are compared as one row.
    sets = {f"m{i:03}": kinds[0] if i < 300 else kinds[i % 12] for i in range(360)}
    baskets = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "manga_id string, tags array<string>")
    pairs = neighbors.minhash_pairs(baskets, 0.5)
    rows = pairs.collect()
    found = {(r.src, r.dst): r.distance for r in rows}
    true = {(a, b): 1 - len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets if a < b}
    near = {pair for pair, distance in true.items() if distance <= 0.5}
    assert len(found) == len(rows) and set(found) <= near and len(found) >= 0.9 * len(near)
    assert {pair for pair in near if true[pair] == 0} <= set(found)
    assert all(abs(distance - true[pair]) < 1e-9 for pair, distance in found.items())
    # Tables of any size are joined without a copy on the driver.
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_latest_per_id_keeps_only_what_is_asked_for(spark):
    rows = [("a", 1, "2024-01-01T00:00:00+00:00", "old"), ("a", 2, "2024-01-01T00:00:00+00:00", "new"), ("b", None, None, "only")]
    raw = spark.createDataFrame(rows, "id string, version long, updated string, title string")
    kept = latest_per_id(raw, "id", "version", "updated", [F.upper("title").alias("title")])
    assert sorted(map(tuple, kept.collect())) == [("a", "NEW"), ("b", "ONLY")]


def test_documents_are_written_a_few_at_a_time(spark, tmp_path, monkeypatch):
    # Python workers are shared only under equal variables, so these have held nothing before.
    monkeypatch.setitem(spark.sparkContext.environment, "INKWELL_WORKERS", "fresh")
    used = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024
    docs = spark.range(0, 240, 1, 1).select(F.concat(F.lit("k"), "id").alias("key"), F.repeat(F.lit("x"), 2_000_000).alias("document"))
    sinks.write_per_key(docs, str(tmp_path / "long"), "key")
    assert len(list((tmp_path / "long").glob("*.json.gz"))) == 240
    # Megabytes that any worker has needed; the documents have 480.
    frames = spark.range(0, 64, 1, 16).mapInPandas(lambda found: (f.assign(id=used()) for f in found), "id long")
    assert max(r.id for r in frames.collect()) < 250
    assert max(spark.sparkContext.parallelize(range(64), 16).map(lambda _: used()).collect()) < 250


def test_tag_sets_are_made_from_tag_names_alone(spark, sf_small):
    raw = load(spark, sf_small, "manga")
    tags = normalize.item_tags(raw)
    assert tags.schema["tags"].dataType.simpleString() == "array<struct<attributes:struct<group:string,name:struct<en:string>>>>"
    for group in (None, "genre"):
        found, whole = (sorted(map(tuple, catalog.item_baskets(items, group).collect())) for items in (tags, normalize.normalize_items(raw)))
        assert found == whole != []
