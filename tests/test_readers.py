"""Recommendations for readers against comparing every user with every item."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from inkwell.operators import neighbors
from inkwell.plans.readers import newer_chapters, taste_recommendations


@pytest.mark.parametrize("block", [1024, 16])
def test_taste_recommendations(spark, monkeypatch, block):
    monkeypatch.setattr(neighbors.nearest_unseen, "__defaults__", (block,))
    draw = np.random.default_rng(7)
    items = {f"m{i:03}": np.round(draw.standard_normal(4), 2) for i in range(90)}
    items["m005"] = items["m004"]
    items["zero"] = np.zeros(4)
    names = sorted(items)
    # User 0 keeps nothing that has a vector, user 1 nearly everything.
    library = {u: set(draw.choice(names, 6)) for u in range(2, 40)} | {0: {"zero", "unknown"}, 1: {*names[:80], "unknown"}}
    expected = {}
    for user, kept in library.items():
        known = [items[m] for m in kept if m in items and items[m].any()]
        if known:
            taste = np.mean(known, 0)
            rated = [(-round(float(v @ taste / np.linalg.norm(v) / np.linalg.norm(taste)), 9), m)
                     for m, v in items.items() if v.any() and m not in kept]
            expected |= {(user, rank): (m, -s) for rank, (s, m) in enumerate(sorted(rated)[:20], 1)}
    found = taste_recommendations(
        spark.createDataFrame([(u, m) for u, kept in library.items() for m in map(str, kept)], "user_id long, manga_id string"),
        spark.createDataFrame([(m, v.tolist()) for m, v in items.items()], "manga_id string, emb array<double>"), dim=4).collect()
    assert {(r.user_id, r["rank"]): r.manga_id for r in found} == {key: m for key, (m, _) in expected.items()}
    assert all(r.similarity == pytest.approx(expected[r.user_id, r["rank"]][1], abs=2e-9) for r in found)


def test_newer_chapters_of_an_item_that_many_keep(spark):
    draw = np.random.default_rng(3)
    day = lambda n: datetime(2024, 1, 1) + timedelta(hours=int(n))
    chapters = [(m, day(draw.integers(0, 60))) for m, n in (("hot", 300), ("b", 5), ("unread", 4)) for _ in range(n)]
    library = [(u, m, day(draw.integers(0, 70))) for m, n in (("hot", 400), ("b", 30), ("silent", 3)) for u in range(n)]
    expected = {}
    for user, item, added in library:
        later = [at for m, at in chapters if m == item and at > added]
        if later:
            expected[user, item] = (len(later), max(later))
    entries = spark.createDataFrame(library, "user_id long, manga_id string, added timestamp")
    found = newer_chapters(entries, spark.createDataFrame(chapters, "manga_id string, at timestamp"))
    assert {(r.user_id, r.manga_id): (r.new_chapters, r.last_update) for r in found.collect()} == expected
    # No row carries all chapters of an item.
    assert not any(name in found._jdf.queryExecution().toString() for name in ("collect_list", "collect_set"))
