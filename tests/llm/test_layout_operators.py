"""Archives, packing, shards and vector search against exact round trips and brute force."""

import collections
import io
import os
import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from inkwell.llm import archives, packing, sharding, vector_search
from tests.llm.test_text_operators import ODD, invented_texts


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "http://b\r\nX: y", "same\r\n\r\nWARC/1.1"), (4, "u", None),
             (5, "u", ""), (6, "u", "é" * 200_000), (None, "u", "same"), (7, "u", "odd"), (7, "u", "odd")]
    written = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/w")
    found = archives.read_archives(written).collect()
    assert len(found) == len(pages) and all(r.valid for r in found)
    by = {r.page_id: r for r in found}
    assert (by[1].record_type, by[1].refers_to, by[2].record_type) == ("revisit", 2, "response")
    assert (by[4].refers_to, by[5].payload_bytes, by[7].record_type) == (5, 0, "response")
    for page_id, _, html in pages:
        if page_id is not None:
            assert by[page_id].payload_bytes == len((html or "").encode())
            assert by[page_id].record_type == "revisit" or bytes(by[page_id].payload) == (html or "").encode()


def test_damaged_archives_are_noticed():
    good = archives.record(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    assert [r["valid"] for r in archives.read_records(io.BytesIO(good + good))] == [True, True]
    with pytest.raises(EOFError):
        list(archives.read_records(io.BytesIO(good + good[:-20])))
    raw = zlib.decompress(good, 31).replace(b"payload\r", b"pAyload\r")
    packer = zlib.compressobj(wbits=31)
    assert not next(archives.read_records(io.BytesIO(packer.compress(raw) + packer.flush())))["valid"]


def test_packing_is_exact_and_tight(spark):
    rows = [*enumerate(invented_texts(8)), *ODD, (950, "It's <|endoftext|> <|ENDOFTEXT|> I'VE ÉTÉs é İx nähe.Ab 12,5")]
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), length=128).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = collections.Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 128)):
            part = ids[start:start + 128]
            expected[doc_id, piece, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))] += 1
    assert collections.Counter(tuple(r)[:5] for r in found) == expected
    sequences = collections.defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 128


def test_words_of_latin_letters_get_the_ids_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path) as file:
        known = packing._WordTokens(file.read())
    letters = [chr(c) for c in range(0x21, 0x130) if not chr(c).isspace()]
    words = [form.format(letter) for letter in letters for form in ("{}", "n{}", "{}m", "a{}b", "{0}{0}", "Ni\u00f1{}s")]
    assert known.by_word
    assert known.word_ids(words) == [e.ids for e in Tokenizer.from_file(path).encode_batch(words, add_special_tokens=False)]


def test_underfull_sequences_of_all_groups_are_mixed(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)
    # Invented texts of which few fit together: most sequences of a small group stay underfull.
    draw = random.Random(13)
    docs = spark.createDataFrame([(i, "x " * draw.randint(30, 98)) for i in range(300)], "doc_id long, text string")
    found = packing.pack_documents(docs, length=100).collect()
    sizes = np.array([r.length for r in found])
    assert len({r.sequence_id for r in found}) <= 1.05 * (packing.pack(sizes, 100).max() + 1)


def test_local_search_empties_bins():
    # Best fit needs four bins here; three hold everything.
    sizes = np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6])
    fewest = -(-sizes.sum() // 60)
    assert packing.pack(sizes, 60).max() + 1 == fewest
    draw = np.random.default_rng(9)
    for _ in range(100):
        sizes = draw.integers(1, 60, 25)
        bins = packing.pack(sizes, 60)
        fill = np.bincount(bins, sizes)
        assert fill.min() > 0 and fill.max() <= 60 and len(fill) <= packing.best_fit(sizes, 60).max() + 1


def smallest_capacity(sizes, shards):
    capacity = max(sizes)
    while True:
        count, fill = 1, 0
        for size in sizes:
            if fill + size > capacity:
                count, fill = count + 1, 0
            fill += size
        if count <= shards:
            return capacity
        capacity += 1


def test_shards_are_minimax_cuts(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FIRST_BITS", 2)
    monkeypatch.setattr(sharding, "MORE_BITS", 3)
    texts = invented_texts(10)
    rows = [*enumerate(texts + texts[:9]), *ODD]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.shard_by_size(docs, 5).collect()
    slots, places, total = collections.defaultdict(list), collections.defaultdict(set), collections.Counter()
    size = {text or "": len((text or "").encode()) + 1 for _, text in rows}
    for r in found:
        slots[r.shard].append(r.slot)
        total[r.shard] += r.size
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    copies = collections.Counter(text or "" for _, text in rows)
    keys = spark.createDataFrame([(t,) for t in size], "t string").selectExpr("t", "xxhash64(t) AS k").orderBy("k").collect()
    assert max(total.values()) == smallest_capacity([size[r.t] * copies[r.t] for r in keys], 5)
    for r in found:
        places[r.text_crc32].add(r.shard)
    assert all(len(p) == 1 for p in places.values())
    assert sharding.shard_by_size(docs.limit(0)).count() == 0


def test_vector_search_recall_and_ties(spark):
    draw = np.random.default_rng(11)
    centres = draw.standard_normal((30, 16)) * 2
    vectors = centres[draw.integers(0, 30, 3000)] + draw.standard_normal((3000, 16))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16), (5400, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
    near = collections.defaultdict(list)
    for r in sorted(found):
        near[r.query_id].append((r.vec_id, r.score))
    assert set(near) == set(range(0, 3000, 50)) and all(len(n) == 10 for n in near.values())
    assert [v for v, _ in near[50]] == list(range(51, 61))
    hits = 0
    for query, ranked in near.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        assert all(score == pytest.approx(distance[v], abs=1e-12) for v, score in ranked)
        hits += len({v for v, _ in ranked} & set(np.argsort(distance, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 10 * len(near)
    # A cluster of its own with fewer rows than asked for.
    lone = spark.createDataFrame([(9000 + i, [500.0 + i] * 16) for i in range(0, 8, 2)], "vec_id long, embedding array<double>")
    ranks = vector_search.nearest_vectors(table.union(lone), lone).groupBy("query_id").count().collect()
    assert [r["count"] for r in ranks] == [10] * 4
    few = vector_search.nearest_vectors(table.where("vec_id < 3"), table.where("vec_id = 0")).collect()
    assert sorted(r["rank"] for r in few) == [1, 2]
    assert vector_search.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_sampled_random_sizes_fill_shards_evenly():
    draw = random.Random(12)
    rows = [(i << 52, i << 52, draw.randint(1, 40), 12) for i in range(-500, 500)]
    ranges = sharding._Ranges(rows)
    capacity = ranges.smallest(16, False)
    cuts = ranges.even_cuts(capacity, 16)
    total = np.add.reduceat([r[2] for r in sorted(rows)], [0, *np.searchsorted(ranges.low, cuts)])
    assert total.max() <= capacity and total.min() > 0.9 * total.max()
