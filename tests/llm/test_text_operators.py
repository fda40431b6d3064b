"""Text operators against brute force on small rows, odd ones among them."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from inkwell.llm import near_duplicates as near
from inkwell.llm import repeats, toxicity
from inkwell.llm.components import components
from inkwell.llm.decontamination import benchmark_matches, edit_distance
from inkwell.llm.licences import PHRASES, licence_notices
from inkwell.llm.quality import page_quality, page_texts, site_quality, train as train_quality
from inkwell.llm.toxicity import toxicity_scores, train
from inkwell.llm.words import word_hashes

SCHEMA = "doc_id long, text string, n_words string, score string, _code string, _starts string, _id long, _hash long"
ODD = [(None, "a row without an id"), (900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "ONE"),
       (905, "café　x é"), (905, "café　x é"), (906, "w " * 30_000)]


def invented_texts(seed, count=120):
    """Invented word lists: some are copies of others with a few words changed or a passage borrowed."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(count):
        text = draw.choices(words, k=draw.randint(1, 90))
        if texts and draw.random() < 0.5:
            text = draw.choice(texts).split()
            for _ in range(draw.randint(0, 4)):
                text[draw.randrange(len(text))] = draw.choice(words)
            if draw.random() < 0.4:
                text = draw.choices(words, k=9) + text + draw.choices(words, k=9)
        texts.append(" ".join(text))
    return texts


def documents(spark, seed=1):
    rows = [(i, t) for i, t in enumerate(invented_texts(seed))] + ODD
    return rows, spark.createDataFrame([(i, t, "own", "own", "own", "own", 1, 2) for i, t in rows], SCHEMA).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def linked_groups(rows, n, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        grams = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
        if i is not None:
            sets[i] = grams
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("block", [near.BLOCK_SHINGLES, 300])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
    rows, docs = documents(spark)
    found = near.near_duplicates(docs, words=2).collect()
    expected = linked_groups(rows, 2, 80)
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in found if r.doc_id is not None} == expected
    assert [tuple(r)[2:] for r in found if r.doc_id is None] == [(None, True)]
    assert near.near_duplicates(empty(spark)).count() == 0


def test_near_duplicates_of_one_template_meet_in_small_tasks(spark, monkeypatch):
    # Invented texts that share 60 of 80 words: nearly all meet at one document, but few are 80% alike.
    draw = random.Random(4)
    shared = [f"s{i}" for i in range(60)]
    texts = [shared + [f"o{draw.random()}" for _ in range(20)] for _ in range(160)]
    texts += [t[:-1] + ["changed"] for t in texts[::10]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    confirm = near._confirm

    def watched(*args):
        run = confirm(*args)

        def compared(group):
            if group.num_rows > 90:
                raise ValueError(f"a task holds {group.num_rows} of {len(texts)} documents")
            return run(group)
        return compared

    monkeypatch.setattr(near, "_confirm", watched)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 30 * (79 + near.POSITIONS))
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == linked_groups(rows, 2, 80)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(1, 21)} == {0} and {found[i] for i in range(101, 130)} == {100}


@pytest.mark.parametrize("window", [2, 5, 20])
def test_remove_repeats(spark, window):
    rows, docs = documents(spark, 2)
    seen, expected = set(), {}
    for i, text in sorted({r for r in rows if r[0] is not None}, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - window + 1):
            passage = tuple(words[k:k + window])
            if passage in seen:
                gone.update(range(k, k + window))
            seen.add(passage)
        expected[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    found = repeats.remove_repeats(docs, window).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_words, r.n_removed, (r.text or "").encode().split()) == expected[r.doc_id]
            assert (r.score, r._code, r._starts, r._id, r._hash) == ("own", "own", "own", 1, 2) and (r.text is None) == (r.doc_id == 900)
    assert repeats.remove_repeats(empty(spark)).count() == 0


def test_word_hashes_agree_with_splitting():
    texts = [t for _, t in ODD] + invented_texts(3)
    hashes, offsets = word_hashes(pa.array(texts, pa.string()), lower=True)
    known = collections.defaultdict(set)
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        assert offsets[i + 1] - offsets[i] == len(words)
        for word, value in zip(words, hashes[offsets[i]:offsets[i + 1]].tolist()):
            known[word].add(value)
    assert all(len(v) == 1 for v in known.values()) and len(set.union(*known.values())) == len(known)


def slow_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row[0] = row[0], i
        for j, t in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (p != t))
    return min(row)


def test_edit_distance():
    draw = random.Random(4)
    for _ in range(300):
        pattern, text = (draw.choices(range(4), k=draw.randint(1, n)) for n in (70, 90))
        assert edit_distance(pattern, text)[0] == slow_distance(pattern, text)


def test_benchmark_matches(spark):
    items = invented_texts(5, 12)
    items = [t for t in items if len(t.split()) >= 18][:4]
    edited = items[1].split()
    edited[2], edited[9] = "other", "another"
    docs = [(1, "before " + items[0].upper() + " after"), (2, "x y " + " ".join(edited)), (3, "nothing to see here"),
            (4, " ".join(items[2].split()[::2])), (5, None), (6, ""), (1, items[0]),
            (7, "a Short, one"), (8, "short an one, qed")]
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "never said"), (92, "short one"), (93, "QED"), (None, items[0])], "item_id long, text string")
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), bench).where("item_id IS NOT NULL").collect()
    assert sorted((r.doc_id, r.item_id, r.errors, r.first_word) for r in found) == [(1, 0, 0, 0), (1, 0, 0, 1), (2, 1, 2, 2), (7, 92, 0, 1), (8, 93, 0, 3)]
    assert benchmark_matches(empty(spark), bench).count() == 0
    assert benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), bench.limit(0)).count() == 0


def test_licence_notices(spark):
    notice = "Licensed under the fine Apache License, Version 2.0"
    rows = ODD + [(1, "CC-BY cc by, cc cc by"), (2, "GNU General Public License"), (3, "all rights all rights reserved"),
                  (4, notice), (5, "licensed apache"), (6, "general public"), (7, "cc")]
    found = licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    for r in found:
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").encode().lower())
        places = sorted((label, i, len(p.split())) for p, label in PHRASES.items() for i in range(len(words))
                        if words[i:i + len(p.split())] == p.encode().split())
        assert r.n_words == len(words) and sorted(map(tuple, r.phrases)) == places
        assert {s.label for s in r.spans} == ({"apache-2.0"} if r.doc_id == 4 else set())


def test_toxicity_trains_on_all_of_8000_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda toxic, unlabelled, prior: (len(toxic), len(unlabelled)))
    docs = spark.range(8000).selectExpr("id AS doc_id", "concat('made-up text ', id) AS text")
    assert train(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")) == (1, 8000)


def test_toxicity_learns_rare_words_and_stems(spark):
    draw = random.Random(6)
    texts, bad = invented_texts(7, 600), []
    for i in range(600):
        # Invented marker words stand in for insults; half of the marked texts are marked by mistake.
        if draw.random() < 0.2:
            texts[i] += " zork" + draw.choice(["a", "bel", "cian"]) + " zorkum"
            bad.append(i)
    docs = spark.createDataFrame([*enumerate(texts), *ODD], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in bad)) for i in range(0, 600, 2)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    classifier = train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, classifier).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    held = range(1, 600, 2)
    assert sum(scores[i] >= 0.5 for i in held if i in bad) >= 0.95 * sum(i in bad for i in held)
    assert sum(scores[i] >= 0.5 for i in held if i not in bad) <= 3
    untrained = train(docs.limit(0), labels.limit(0))
    assert toxicity_scores(docs, untrained).where("score < 0.5").count() == docs.count()


def test_site_quality_shrinks_small_sites(spark):
    good, junk = "Plain words make a good text. ", "### $$$ %%% "
    rows = [(i, (junk if i % 10 == 0 else good) * 5, "good", "a") for i in range(200)]
    rows += [(i, (good if i % 10 == 0 else junk) * 5, "bad", "b") for i in range(200, 400)]
    rows += [(400, junk * 5, "single", None), (401, None, None, None), (402, "", "good", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(r[0], int(r[1].startswith("P"))) for r in rows[:400:3]], "doc_id long, quality int")
    found = {r.doc_id: r for r in site_quality(docs, train_quality(docs, labels)).collect()}
    assert len(found) == len(rows) and all(0 <= v <= 1 for r in found.values() for v in tuple(r)[1:])
    assert found[1].quality > found[210].quality > found[0].quality > found[201].quality
    assert found[201].host_quality < found[400].host_quality < found[1].host_quality
    assert site_quality(docs.limit(0), train_quality(docs, labels)).count() == 0


def test_page_hosts_move_toward_the_mean_by_their_size(spark, tmp_path):
    good, junk = "Plain words make a good text. " * 5, "### $$$ %%% " * 5
    spark.createDataFrame([(i, (good, junk)[i % 2]) for i in range(200)], "doc_id long, text string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    sites = [("big", 60, 10), ("poor", 40, 2), ("small", 2, 1), ("one", 1, 7)]  # pages, and every how manieth is junk
    pages = [(f"http://{host}.example/{'ab'[i % 2]}/{i}", f"<p>{junk if i % every == 0 else good}</p>")
             for host, n, every in sites for i in range(n)] + [(None, None), ("no url", "")]
    spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string") \
        .write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in page_quality(spark, str(tmp_path)).collect()}
    assert len(found) == len(pages)
    hosts = {}
    for i, (url, _) in enumerate(pages):
        hosts.setdefault(url.split("/")[2] if url and "//" in url else None, []).append(found[i])
    overall = np.mean([r.evidence for r in found.values()])
    groups = [np.array([r.evidence for r in rows]) for rows in hosts.values() if len(rows) > 1]
    total = sum(map(len, groups))
    inner = sum(len(g) * g.var() for g in groups) / total
    between = sum(len(g) * (g.mean() - overall) ** 2 - g.var() for g in groups) / total
    weight = min(1e6, max(1e-3, inner / max(between, 1e-9)))
    for rows in hosts.values():
        expected = (sum(r.evidence for r in rows) + weight * overall) / (len(rows) + weight)
        assert all(abs(r.host_quality - expected) < 1e-9 for r in rows)


def test_page_texts_leave_out_markup(spark):
    rows = [(1, "http://A.example/en/7?x=1", "<!DOCTYPE html><script>var t='</p>';</script>a &lt; b <!-- <p>c</p> -->d<br/>e 1 < 2"),
            (2, "https://b.example/top", "x<style>p{}"), (3, None, None), (4, "http://[", "y<!-- z"), (5, "", "<scripted>w</scripted>")]
    found = [(r.text and r.text.split(), r.host, r.path) for r in
             page_texts(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()]
    assert found == [("a &lt; b d e 1 < 2".split(), "a.example", "en"), (["x"], "b.example", ""), (None, None, None),
                     (["y"], None, None), (["w"], None, "")]
