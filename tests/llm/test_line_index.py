"""The line index and its filters against counting by hand, documents added and removed at will."""

import random

import numpy as np
import pytest

from inkwell.llm import cuckoo, line_index
from inkwell.llm.line_index import add_documents, drop_repeated_lines, remove_documents

SCHEMA = "doc_id long, text string, line string, n_lines int, gone string"


def test_cuckoo_filter_adds_and_removes():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 9000, np.uint64)
    # Room for 3000: the filter has to grow; some hashes are added twice.
    table = cuckoo.add(cuckoo.add(cuckoo.new_filter(3000), hashes), hashes[:50])
    assert cuckoo.may_hold(table, hashes).all()
    others = np.random.default_rng(2).integers(0, 1 << 63, 9000, np.uint64)
    assert cuckoo.may_hold(table, others).mean() < 0.01
    table = cuckoo.remove(table, hashes[:5000])
    assert cuckoo.may_hold(table, hashes[5000:]).all() and cuckoo.may_hold(table, hashes[:50]).all()
    assert cuckoo.may_hold(table, hashes[50:5000]).mean() < 0.01
    assert not cuckoo.remove(table, np.concatenate([hashes[5000:], hashes[:50]])).any()


def invented_rows(count=150):
    """Invented texts: lines are drawn from a small stock, with changed case and spaces, or are new."""
    draw = random.Random(3)
    stock = [f"A common line, number {i}" for i in range(60)] + ["short", "9 letters", "", "exactly 10", "ñandú águilas"]
    rows = []
    for i in range(count):
        lines = [draw.choice(stock) if draw.random() < 0.5 else f"a line of its own {draw.random()}" for _ in range(draw.randint(0, 9))]
        lines += ["In nearly every text"] * (i % 7 > 0)
        lines = [draw.choice([str, str.upper, str.lower, "  {}\t".format])(line) if line.isascii() else line for line in lines]
        rows.append((i, "\n".join(lines)))
    return rows + [(None, "In nearly every text"), (500, None), (501, ""), (502, "In nearly every text\n" * 3), (3, rows[3][1]),
                   (503, "x\n" * 9000 + "in NEARLY every text"), (504, "\n\n")]


def cleaned(rows):
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower().decode()
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n") if i is not None else ():
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if i is None or key(line) not in holders or i == min(holders[key(line)])]
        out.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def found(docs, index):
    rows = drop_repeated_lines(docs, index).collect()
    assert all(r.line == "own" and r.gone == "own" for r in rows)
    return sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in rows], key=str)


@pytest.mark.parametrize("common", [line_index.COMMON_LINES, 20])
def test_documents_come_and_go(spark, monkeypatch, common):
    monkeypatch.setattr(line_index, "COMMON_LINES", common)
    monkeypatch.setattr(line_index, "LEAST_SHARDS", 5)
    rows = invented_rows()
    docs = spark.createDataFrame([(*r, "own", 0, "own") for r in rows], SCHEMA).repartition(4)
    early, late = docs.where("doc_id IS NULL OR doc_id % 3 > 0"), docs.where("doc_id % 3 = 0")
    index = add_documents(early)
    assert found(early, index) == cleaned([r for r in rows if r[0] is None or r[0] % 3])
    index = add_documents(late, index)
    assert found(docs, index) == cleaned(rows)
    index = add_documents(late, index)
    index = remove_documents(index, late.select("doc_id").union(spark.range(9000, 9001).toDF("doc_id")))
    assert found(early, index) == cleaned([r for r in rows if r[0] is None or r[0] % 3])


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_lines(none, add_documents(none)).count() == 0
