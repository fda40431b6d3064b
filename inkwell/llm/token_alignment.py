"""Alignment of the tokens that two tokenizers make of the same text.

Two tokens are linked if their byte ranges overlap.  Offsets where tokens of both
tokenizers end cut a text into groups.  All texts of a batch are merged in
lockstep: arrays hold a place in each text's tokens of either kind, and every
step links the tokens at these places, then advances the one that ends first, or
both, which is a cut.  Long texts take part as several stretches, so that a
single one does not prolong the merge.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from inkwell.llm.tables import stored, table
from inkwell.llm.words import pieces_of

# Tokens of the first kind in a stretch, if a unit ends there.
STRETCH = 256
BATCH_BYTES = 1 << 19
MOST_UNITS = 200_000
# Units handed to the tokenizers at a time, whose results take far more memory than the ids.
LEARNT_UNITS = 4096
# Units that make up one text for the tokenizers, which take longer over many short texts.
JOINED_UNITS = 64
# Pairs that make up at least one in so many of the corpus's pairs are broadcast, so there are no more than that.
COMMON_PAIRS = 1 << 18
# Neither tokenizer joins a space to what stands before it, unless that is white space too.
_UNIT = re.compile(r"(?<=\S)(?= )")


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; all other bytes follow from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokens:
    """Token ids of both tokenizers for units of text, remembered by unit.

    A unit starts with a space and ends before the next space that follows other
    text.  Both tokenizers end a token there, so a text's ids are those of its units.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=pieces)
        alphabet = _byte_alphabet()
        vocabulary = self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else b""
        names = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = [bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode()
                             for i, name in enumerate(names)]
        self.space = [self.second.piece_to_id("▁")]
        self.sizes = [np.array(list(map(len, own))) for own in (self.first_bytes, self.second_bytes)]
        self.written = np.array(list(map(str, range(max(map(len, self.sizes))))), "S8")
        self.forget()

    def forget(self) -> None:
        self.units: dict[str, int] = {}
        self.faithful = np.empty(0, bool)
        self.ids = [np.empty(0, np.int32), np.empty(0, np.int32)]
        self.starts = [np.zeros(1, np.int64), np.zeros(1, np.int64)]

    def learn(self, units: list[str], joined: int = JOINED_UNITS) -> None:
        """Tokenize new units, ``joined`` of them as one text; only the last of these may end in white space.

        Units that the tokenizers do not reproduce are tried one by one, then remembered without tokens.
        """
        texts = ["".join(units[at:at + joined]) for at in range(0, len(units), joined)]
        first = [e.ids for e in self.first.encode_batch_fast(texts, add_special_tokens=False)]
        # The second tokenizer puts a space before every text by itself.
        second = [ids or self.space for ids in self.second.encode([text[1:] for text in texts], num_threads=1)]
        faithful = [b"".join(map(self.first_bytes.__getitem__, a)) == b"".join(map(self.second_bytes.__getitem__, b)) == text.encode()
                    for text, a, b in zip(texts, first, second)]
        of_unit = np.repeat(faithful, joined)[:len(units)]
        if joined > 1:
            others = list(compress(units, ~of_unit))
            units, of_unit = list(compress(units, of_unit)), of_unit[of_unit]
        ends = np.cumsum([len(unit.encode()) if known else 0 for unit, known in zip(units, of_unit)], dtype=np.int64)
        for kind, found in enumerate((first, second)):
            ids = np.fromiter(chain.from_iterable(compress(found, faithful)), np.int32)
            starts = len(self.ids[kind]) + np.searchsorted(np.cumsum(self.sizes[kind][ids]), ends, "right")
            self.ids[kind] = np.concatenate([self.ids[kind], ids])
            self.starts[kind] = np.append(self.starts[kind], starts)
        self.faithful = np.concatenate([self.faithful, of_unit])
        self.units.update(zip(units, range(len(self.units), len(self.units) + len(units))))
        if joined > 1 and others:
            self.learn(others, 1)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The units of all texts, as numbers, and how many each text has.

        Texts that are empty, or that the tokenizers do not reproduce, have none.
        """
        if len(self.units) > MOST_UNITS:
            self.forget()
        parts = [_UNIT.split(" " + text) if text else [] for text in texts]
        unknown = [unit for unit in dict.fromkeys(chain.from_iterable(parts)) if unit not in self.units]
        # White space at the end of a text could merge with the space that starts another unit.
        closed = [not unit[-1].isspace() for unit in unknown]
        for own, joined in ((list(compress(unknown, closed)), JOINED_UNITS),
                            ([unit for unit, joins in zip(unknown, closed) if not joins], 1)):
            for at in range(0, len(own), LEARNT_UNITS):
                self.learn(own[at:at + LEARNT_UNITS], joined)
        counts = np.array(list(map(len, parts)), np.int64)
        units = np.fromiter(map(self.units.__getitem__, chain.from_iterable(parts)), np.int64, int(counts.sum()))
        owner = np.repeat(np.arange(len(texts)), counts)
        lost = np.bincount(owner, ~self.faithful[units], len(texts)) > 0
        return units[~lost[owner]], np.where(lost, 0, counts)

    def tokens(self, kind: int, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the units' tokens, and where each unit's tokens begin."""
        starts = self.starts[kind]
        counts = starts[units + 1] - starts[units]
        begins = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[kind][np.arange(begins[-1]) + np.repeat(starts[units] - begins[:-1], counts)], begins


def merge(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray,
          stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge the tokens of many stretches of text in lockstep.

    ``ends_a`` and ``ends_b`` are the byte offsets at which tokens end; ``a``
    and ``b`` are the first tokens of each stretch and ``stop`` the ``a`` after
    its last.  Returns the linked tokens of either kind, and the last tokens
    of either kind before each cut.
    """
    links_a, links_b, cuts_a, cuts_b = ([np.empty(0, np.int64)] for _ in range(4))
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        live = a < stop
        if not live.all():
            a, b, stop = a[live], b[live], stop[live]
    return tuple(map(np.concatenate, (links_a, links_b, cuts_a, cuts_b)))


def _written(numbers: np.ndarray, ids: list[np.ndarray], last: list[np.ndarray], bounds: list[np.ndarray]) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``numbers`` are all ids in decimals, padded to 8 bytes."""
    groups = [np.cumsum(mark) - mark for mark in last]
    ends = [np.flatnonzero(mark) + 1 for mark in last]
    starts_b = np.concatenate([[0], ends[1]])
    size = len(ids[0]) + len(ids[1])
    values, after = np.empty(size, np.int64), np.empty(size, np.uint8)
    for kind, others, mark in ((0, starts_b, b"|"), (1, ends[0], b";")):
        at = np.arange(len(ids[kind])) + others[groups[kind]] if len(ids[kind]) else np.empty(0, np.int64)
        values[at] = ids[kind]
        after[at] = np.where(last[kind], mark[0], ord(","))
    characters = numbers[values].view(np.uint8).reshape(size, 8)
    characters[:, 7] = after
    shown = characters != 0
    offsets = np.concatenate([[0], np.cumsum(shown.sum(1))])[bounds[0] + bounds[1]].tolist()
    text = characters[shown].tobytes()
    return [text[low:max(low, high - 1)] for low, high in zip(offsets[:-1], offsets[1:])]


_loaded: dict[int, Tokens] = {}
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])


def _align(byte_level: str, pieces: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; more threads would each keep memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = hash((byte_level, pieces))
        if key not in _loaded:
            _loaded[key] = Tokens(byte_level, pieces)
        known = _loaded[key]
        for batch in pieces_of(batches, "text", BATCH_BYTES):
            units, counts = known.encode(batch.column("text").to_pylist())
            ids, begins = zip(*(known.tokens(kind, units) for kind in (0, 1)))
            edges = np.concatenate([[0], np.cumsum(counts)])
            bounds = [begin[edges] for begin in begins]
            # A stretch starts with each text, and with the first unit after every STRETCH tokens.
            turn = begins[0][:-1] // STRETCH
            start = np.diff(turn, prepend=-1) != 0
            start[edges[:-1][counts > 0]] = True
            start = np.flatnonzero(start)
            ends = [np.cumsum(sizes[own]) for sizes, own in zip(known.sizes, ids)]
            links_a, links_b, cuts_a, cuts_b = merge(
                *ends, begins[0][start], begins[1][start], np.append(begins[0][start[1:]], len(ids[0]))[:len(start)])
            last = [np.zeros(len(own), bool) for own in ids]
            last[0][cuts_a], last[1][cuts_b] = True, True
            rows = np.arange(batch.num_rows)
            owner = np.repeat(rows, np.diff(bounds[0]))[links_a]
            # One number for document and pair sorts much faster than two.
            width_a, width_b = map(len, known.sizes)
            keys = np.sort((owner * width_a + ids[0][links_a]) * width_b + ids[1][links_b])
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            of, pair = np.divmod(keys[first], width_a * width_b)
            lists = pa.StructArray.from_arrays([pa.array((pair // width_b).astype(np.int32)), pa.array((pair % width_b).astype(np.int32)),
                                                pa.array(np.diff(first, append=len(keys)).astype(np.int32))], fields=list(_LINK))
            groups = np.bincount(np.repeat(rows, np.diff(bounds[0])), last[0], len(rows)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(np.diff(bound)) for bound in bounds), pa.array(groups),
                 pa.array(np.bincount(owner, minlength=len(rows))), pa.array(_written(known.written, ids, last, bounds), pa.binary()).cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(rows) + 1)).astype(np.int32)), lists)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
    return run


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) with those of a piece vocabulary (B).

    ``docs`` needs ``doc_id`` (integer) and ``text``.  The arguments are paths
    of the two definitions, by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.  Both
    tokenize the text with a space before it; names of special tokens are plain text.

    Returns a row for each row of ``docs``: ``doc_id``; ``n_a`` and ``n_b``
    tokens; ``n_groups``; ``n_links``; ``groups``, the ids of each group as
    ``a1,a2|b1;a3|b2,b3``; and ``links``, an array of the distinct linked ids
    ``a`` and ``b`` with how many ``times`` they are linked.  Texts that are
    null, empty, or that either vocabulary can't give back byte by byte have no tokens.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        first = json.dumps(json.load(file))
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        second = file.read()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _align(first, second), "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                               "links array<struct<a int, b int, times int>>")


def rate_links(aligned: DataFrame) -> DataFrame:
    """Rate each document's links by how many documents of ``aligned`` hold the same pair of ids.

    ``aligned`` needs ``row``, unique and fixed, and ``links`` as ``align_tokens``
    gives them.  Returns ``row``, ``n_best`` (links whose pair is in as many
    documents as any pair of its ``a``) and ``count_sum`` (those numbers of
    documents, added up over the links); rows without links are absent.
    """
    pair = F.shiftleft(F.col("link.a").cast("long"), 32) + F.col("link.b")
    links = aligned.select("row", F.explode("links").alias("link")).select("row", pair.alias("pair"), F.col("link.times").alias("times"))
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("held")), "pair-counts")
    side = F.shiftright("pair", 32)
    most = counts.groupBy(side.alias("a")).agg(F.max("held").alias("most"))
    counts = stored(counts.withColumn("a", side).join(most, "a").select("pair", "held", (F.col("held") == F.col("most")).alias("best")),
                    "pair-counts")
    total = counts.agg(F.sum("held")).first()[0] or 0
    is_common = F.col("held") * COMMON_PAIRS >= total
    looked_up = links.join(F.broadcast(counts.where(is_common)), "pair", "left")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("held") * F.col("times")).alias("count_sum")]
    rare = looked_up.where("held IS NULL").select("pair", "row", "times").join(counts.where(~is_common), "pair")
    both = looked_up.where("held IS NOT NULL").groupBy("row").agg(*sums).unionByName(rare.groupBy("row").agg(*sums))
    return both.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token, group and link counts of all documents under two vocabularies, and a digest of the groups."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = stored(align_tokens(table(spark, data_dir, "documents")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"), "aligned")
    none = F.lit(0).cast("long")
    return aligned.drop("links").join(rate_links(aligned), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
