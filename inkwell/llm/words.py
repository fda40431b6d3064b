"""Vectorised word hashing over Arrow text columns.

A text is cut into words by a set of separator bytes and every word becomes a
64-bit hash, for a whole batch of texts at once.  Work proceeds in chunks that
end at a separator, so a text of any length needs only a chunk's memory beyond
its hashes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but digits and lower-case letters.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_PRIME = 0x9E3779B97F4A7C15
_CHUNK = 1 << 18
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, _CHUNK)
        tables = []
        for base in (_PRIME, pow(_PRIME, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = (tables[0], tables[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def cut(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False,
        edges: bytes = b"") -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into words: the texts' bytes, each word's start and hash, and each text's first word.

    ``texts`` is a string array; nulls count as empty.  With ``lower``, A-Z are
    read as a-z before anything else.  A word also ends between an ASCII letter
    and a byte of ``edges``, which then belongs to a word itself.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.empty(0, int), np.empty(0, np.uint64), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    # 0 marks a separator; any other byte b is read as b + 1.
    codes = np.arange(1, 257).astype(np.uint16)
    if lower:
        codes[65:91] += 32
    for b in separators:
        codes[codes == b + 1] = 0
    kinds = np.zeros(256, np.int8)
    kinds[[*range(65, 91), *range(97, 123)]] = 1
    kinds[list(edges)] = -1
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, int)]
    at = 0
    while at < len(data):
        end = min(at + _CHUNK, len(data))
        while end < len(data) and codes[data[end]]:
            more = np.flatnonzero(codes[data[end:end + _CHUNK]] == 0)
            end = end + int(more[0]) if len(more) else min(end + _CHUNK, len(data))
        value = codes[data[at:end]]
        inside = value != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        if edges:
            kind = kinds[data[at:end]]
            begins[1:] |= kind[1:] * kind[:-1] < 0
        own = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end)] - at
        begins[own] = inside[own]
        first = np.flatnonzero(begins)
        if len(first):
            power, inverse = _power_tables(end - at)
            hashes.append(mix(np.add.reduceat(value * power[:end - at], first) * inverse[first]))
            starts.append(first + at)
        at = end
    starts = np.concatenate(starts)
    return data, starts, np.concatenate(hashes), np.searchsorted(starts, bounds).astype(np.int64)


def word_hashes(texts: pa.Array, separators: bytes = WHITE_SPACE,
                lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the offset of each text's first word.

    Text ``i`` has the words ``hashes[offsets[i]:offsets[i + 1]]``; see ``cut``.
    """
    return cut(texts, separators, lower)[2:]


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; the last ``n - 1`` positions have none."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n if count else 0):
        out *= np.uint64(_PRIME)
        out += hashes[k:k + count]
    return mix(out)


def within(offsets: np.ndarray, n: int, count: int) -> np.ndarray:
    """Whether the ``n`` words from each of ``count`` positions on belong to one text."""
    ok = np.ones(count, bool)
    for end in offsets[1:-1]:
        ok[max(0, end - n + 1):end] = False
    return ok


def release_memory() -> None:
    """Give memory that arrays have left back to the system, which a waiting worker would keep."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def pieces_of(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches of at most ``most`` bytes of text (or one row)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + most, side="right")))
            yield batch.slice(at, end - at)
            at = end
        release_memory()
