"""Packing tokenized documents into training sequences of one length.

Documents are packed best fit first, in groups of bounded size.  Where that
leaves more sequences than the tokens need, a local search empties the
emptiest one: it moves a piece to another sequence, or exchanges one or two
pieces for a shorter one there.  Every step makes a fuller sequence fuller, so
the sum of squared fills grows until a sequence is empty or no step is left.
Sequences that stay underfull meet those of other groups in a further round.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inkwell.llm.tables import stored, table
from inkwell.llm.words import cut, pieces_of

GROUP_PIECES = 20_000
# A sequence this full takes no part in further rounds.
FULL = 0.995
# A further round of mixing underfull sequences pays if the last one saved one in so many.
WORTHWHILE = 1000
MOST_CACHED = 600_000
# Bytes of text that a task encodes at a time.
ENCODED_BYTES = 2 << 20
# Between a letter and one of these every word-level vocabulary cuts anyway.
_EDGES = b".,;:!?"


class _WordTokens:
    """Token ids of words, remembered by the words' hashes.

    White space and the edges between letters and ``_EDGES`` always separate
    tokens of a vocabulary with word ends, so a text's ids are those of its words.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        # How the vocabulary writes the letters beyond ASCII, whose bytes it merges.
        self.letters = {chr(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))[0][0]
                        for c in range(0x80, 0x130) if chr(c).isalpha()}
        # Only if that holds for a few words are words looked up directly.
        self.by_word = True
        tests = ["the", "\u00c9t\u00e9", "stra\u00dfe", "ni\u00f1os", "\u010de\u0161tina"]
        self.by_word = self.word_ids(tests) == [e.ids for e in self.tokenizer.encode_batch(tests, add_special_tokens=False)]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.places = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.starts, self.ids = np.zeros(1, np.int32), np.empty(0, np.uint32)

    def word_ids(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word.

        A word of Latin letters is one unit to the vocabulary's splitting rule, so
        its merges are looked up directly; all other words take the whole way.
        """
        out: list[list[int] | None] = [None] * len(words)
        merge, letters = self.tokenizer.model.tokenize, self.letters
        for i, word in enumerate(words if self.by_word else ()):
            if word.isalpha():
                if word.isascii():
                    out[i] = [t.id for t in merge(word.lower())]
                elif max(word) < "\u0130" and unicodedata.is_normalized("NFC", word):
                    out[i] = [t.id for t in merge("".join([letters.get(c, c) for c in word.lower()]))]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, encoded in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = encoded.ids
        return out

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = self.word_ids(words)
        starts = np.cumsum([len(self.ids), *map(len, encoded)], dtype=np.int32)
        places = np.concatenate([self.places, np.arange(len(words), dtype=np.int32) + len(self.starts) - 1])
        self.starts = np.concatenate([self.starts[:-1], starts])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, int(starts[-1]) - len(self.ids))])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], places[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and where each text's ids begin."""
        # Special tokens are written as <|name|> and are the only words whose case matters.
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        data, starts, hashes, offsets = cut(texts, lower=not special, edges=_EDGES)
        coded = pa.array(hashes).dictionary_encode()
        distinct, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        if len(self.hashes) > MOST_CACHED:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        unknown = self.hashes[np.minimum(at, len(self.hashes) - 1)] != distinct if len(self.hashes) \
            else np.ones(len(distinct), bool)
        if unknown.any():
            example = np.empty(len(distinct), np.int64)
            example[which[::-1]] = np.arange(len(which))[::-1]
            example = example[unknown]
            ends = np.append(starts[1:], len(data))
            # A word at the end of a text is followed by the next text's first word.
            raw = data.tobytes()
            words = [raw[a:b].strip(b" \t\n\v\f\r").decode() for a, b in zip(
                starts[example].tolist(), ends[example].tolist())]
            self.learn(distinct[unknown], words)
            at = np.searchsorted(self.hashes, distinct)
        place = self.places[at][which] if len(which) else at
        lengths = self.starts[place + 1] - self.starts[place]
        total = np.concatenate([[0], np.cumsum(lengths)])
        shift = (self.starts[place] - total[:-1]).astype(np.int32)
        ids = self.ids[np.arange(total[-1], dtype=np.int32) + np.repeat(shift, lengths)]
        return ids, total[offsets]


_loaded: dict[int, _WordTokens] = {}


def _tokenize(definition: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition)
        if key not in _loaded:
            _loaded[key] = _WordTokens(definition)
        for batch in pieces_of(batches, "text", ENCODED_BYTES):
            ids, bounds = _loaded[key].encode(batch.column("text"))
            rows = []
            for doc, low, high in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.append(ids[low:high], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), length)):
                    part = own[start:start + length]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each size: the fullest that has room, largest sizes first."""
    bins = np.empty(len(sizes), np.int64)
    rooms: list[int] = []
    waiting: dict[int, list[int]] = {}
    count = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            own = waiting[room].pop()
            if not waiting[room]:
                del waiting[room], rooms[at]
        else:
            room, own = capacity, count
            count += 1
        bins[i] = own
        if room > size:
            if room - size not in waiting:
                insort(rooms, room - size)
                waiting[room - size] = []
            waiting[room - size].append(own)
    return bins


def _step(sizes: np.ndarray, bins: np.ndarray, fill: np.ndarray, capacity: int, source: int) -> bool:
    """Move or exchange pieces so that a fuller bin gains most from ``source``; whether a step was left."""
    mine = np.flatnonzero(bins == source)
    others = np.flatnonzero((bins != source) & (fill[bins] >= fill[source]) & (fill[bins] < capacity))
    room = capacity - fill
    best = (0, None, None, None)
    pairs = [(int(i),) for i in mine] + [(int(i), int(j)) for k, i in enumerate(mine) for j in mine[k + 1:]]
    for given in pairs:
        size = int(sizes[list(given)].sum())
        if len(given) == 1:
            free = np.where((room >= size) & (fill >= fill[source]), size, 0)
            free[source] = 0
            if free.any() and size > best[0]:
                best = (size, given, None, int(np.argmin(np.where(free > 0, room, capacity + 1))))
        gain = size - sizes[others]
        gain[gain > room[bins[others]]] = 0
        if len(gain) and gain.max() > best[0]:
            taken = int(others[gain.argmax()])
            best = (int(gain.max()), given, taken, int(bins[taken]))
    gain, given, taken, target = best
    if not gain:
        return False
    bins[list(given)] = target
    if taken is not None:
        bins[taken] = source
    fill[target] += gain
    fill[source] -= gain
    return True


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each size (none over ``capacity``), in as few bins as best fit and local search find."""
    bins = best_fit(sizes, capacity)
    fewest = -(-int(sizes.sum()) // capacity)
    while bins.max(initial=-1) + 1 > fewest:
        fill = np.bincount(bins, sizes).astype(np.int64)
        trial, source = bins.copy(), int(fill.argmin())
        # The emptiest bin gives first; if it can't, another one makes room in a fuller one.
        while fill[source] and any(_step(sizes, trial, fill, capacity, int(giver))
                                   for giver in np.argsort(fill, kind="stable") if fill[giver] < capacity):
            source = int(fill.argmin())
        if fill[source]:
            break
        trial[trial == len(fill) - 1] = source
        bins = trial
    return bins


def _place(capacity: int, round_: int):
    def run(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sizes = group.column("length").to_numpy()
        bins = pack(sizes, capacity)
        order = np.argsort(bins, kind="stable")
        total = np.cumsum(sizes[order]) - sizes[order]
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offset = np.empty(len(sizes), np.int64)
        offset[order] = total - np.repeat(total[first], np.diff(first, append=len(sizes)))
        base = (round_ << 56) + (key[0].as_py() << 20)
        return (group.drop_columns(["group"]).append_column("sequence_id", pa.array(bins + base))
                .append_column("offset", pa.array(offset))
                .append_column("fill", pa.array(np.bincount(bins, sizes).astype(np.int64)[bins])))
    return run


_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize documents and place them in as few sequences of ``length`` tokens as found.

    ``docs`` needs ``doc_id`` (integer) and ``text``; ``tokenizer`` is the path
    of a definition with word ends, by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names.  Each document gets ``end_id`` at its end.
    Only documents of more than ``length`` tokens are cut, into pieces of that
    length and a last one of the rest.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` (the tokens
    of its document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in it.  Null
    and empty texts hold the end id alone; each repeated row is placed by itself.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    pieces = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _tokenize(definition, length, end_id), _PIECES), "token-pieces")
    left, done, round_ = pieces, [], 0
    count, before = left.count(), None
    while True:
        groups = max(1, -(-count // GROUP_PIECES))
        group = F.pmod(F.xxhash64("doc_id", "piece", F.lit(round_)), F.lit(groups))
        placed = stored(left.withColumn("group", group).groupBy("group").applyInArrow(
            _place(length, round_), f"{_PIECES}, sequence_id long, offset long, fill long"), "placed")
        underfull = placed.where(F.col("fill") < FULL * length)
        rest, sequences, used = placed.agg(
            F.count_if(F.col("fill") < FULL * length), F.count_if((F.col("fill") < FULL * length) & (F.col("offset") == 0)),
            F.count_if(F.col("offset") == 0)).first()
        # What was left before took ``before`` sequences.
        if groups == 1 or not rest or before is not None and (before - used) * WORTHWHILE < before:
            done.append(placed)
            break
        done.append(placed.where(F.col("fill") >= FULL * length))
        left, count, before, round_ = underfull.select(pieces.columns), rest, sequences, round_ + 1
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.drop("fill")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))
