"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from inkwell.llm import text_search
from inkwell.llm.text_search import search


def ranked(docs, items, k):
    terms = lambda text: Counter(re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()))
    counted = [(i, terms(text)) for i, text in docs if i is not None]
    held = Counter(t for _, own in counted for t in own)
    n, total = sum(bool(own) for _, own in counted), sum(sum(own.values()) for _, own in counted)
    out = []
    for item, text in items:
        scores = []
        for i, own in counted:
            norm = 25 + 75 * sum(own.values()) * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * norm))
                        for t, times in terms(text).items() if t in own)
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(8192, 1024, 16), (40, 3, 1)])
def test_search(spark, monkeypatch, sizes):
    for name, value in zip(("BLOCK_DOCUMENTS", "BLOCK_QUERIES", "FIRST_STEP"), sizes):
        monkeypatch.setattr(text_search, name, value)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    text = lambda most: " ".join(words[int(len(words) * draw.random() ** 3)] for _ in range(draw.randint(1, most)))
    docs = [(i, text(80)) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(15)] + [(2000, None), (2001, " .,"), (2002, "W1-w2_É é"), (None, "w1 w250"), (2003, "w5 " * 20_000)]
    items = [(i, text(40)) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, "unheard of"), (23, "w1 W1, é"), (None, "w1")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, terms int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = search(table, asked).collect()
    assert sorted(tuple(r) for r in found) == ranked(docs, [i for i in items if i[0] is not None], 10)
    assert search(table.limit(0), asked).count() == 0 and search(table, asked.limit(0)).count() == 0
