"""Token alignment against whole texts, tokenized and compared token by token."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from inkwell.llm import token_alignment
from inkwell.llm.token_alignment import Tokens, align_tokens, rate_links

TEXTS = [None, "", " ", "x", "  two  spaces ", "tail \n", "\n \n\t x", "a  b 　 c  d", "nº 5 µm, ªé", "▁ ▁x ▁", "<|endoftext|> <s> </s>",
         "é é ñandú café café ", "漢字 かな 한글 🙂 🙂🙂", "it's they'll 'tis", "a" * 3000, "word " * 5000, "\0 \x01", "ﬁ ｆｕｌｌ", "1 234  567", "end"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    with open(f"{folder}/byte_bpe_50k.json") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        known = Tokens(a.read(), b.read())
    return first, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model"), known


def random_texts():
    draw = random.Random(8)
    signs = [" ", " ", " ", "\n", "\t", " ", "a", "B", "é", "ß", "1", ".", "'s", "the", "ing", "字", "　", "́"]
    return ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(400)]


def aligned(text, first, second, known):
    """Links, cuts and groups by walking through both token lists."""
    a = first.encode(" " + text, add_special_tokens=False).ids if text else []
    b = second.encode(text) if text else []
    spans = []
    for ids, table in ((a, known.first_bytes), (b, known.second_bytes)):
        if b"".join(table[i] for i in ids) != ((" " + text).encode() if text else b""):
            return 0, 0, 0, [], ""
        at, own = 0, []
        for i in ids:
            own.append((at, at + len(table[i]), i))
            at += len(table[i])
        spans.append(own)
    links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]] if len(a) < 2000 else None
    cuts = sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]})
    groups, low = [], 0
    for cut in cuts if len(a) < 2000 else ():
        groups.append("|".join(",".join(str(i) for start, end, i in own if low <= start and end <= cut) for own in spans))
        low = cut
    return len(a), len(b), len(cuts), links, ";".join(groups)


@pytest.mark.parametrize("stretch", [token_alignment.STRETCH, 3])
def test_align_tokens(spark, monkeypatch, tokenizers, stretch):
    monkeypatch.setattr(token_alignment, "STRETCH", stretch)
    texts = TEXTS + random_texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    rows = {r.doc_id: r for r in align_tokens(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n_a, n_b, n_groups, links, groups = aligned(text, *tokenizers)
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups) == (n_a, n_b, n_groups), repr(text)
        if links is not None:
            assert r.groups == groups and r.n_links == len(links)
            assert {(link.a, link.b): link.times for link in r.links} == Counter(links)
    assert align_tokens(docs.limit(0)).count() == 0


@pytest.mark.parametrize("common", [token_alignment.COMMON_PAIRS, 10])
def test_rate_links(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    draw = random.Random(9)
    rows = [(i, [(draw.choice([0, 1, 2, 50_000]), b, draw.randint(1, 3)) for b in draw.sample(range(9), draw.randint(0, 6))]) for i in range(80)]
    held = Counter((a, b) for _, links in rows for a, b, _ in links)
    most = defaultdict(int)
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    expected = {i: (sum(t for a, b, t in links if held[a, b] == most[a]), sum(t * held[a, b] for a, b, t in links)) for i, links in rows if links}
    table = spark.createDataFrame(rows, "row long, links array<struct<a int, b int, times int>>").withColumn("more", F.lit(1))
    assert {r.row: (r.n_best, r.count_sum) for r in rate_links(table).collect()} == expected
