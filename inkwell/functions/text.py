"""Approximate substring matching for typo-tolerant search.

``best_substring_distance`` is the smallest edit distance between a
pattern and any contiguous substring of a text, by the bit-parallel
algorithm of Myers (1999) on Python integers (any pattern length).
``best_substring_distances`` takes the same steps for many texts at once, in
numpy; it runs inside an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Texts compared side by side.
LANES = 1024


def best_substring_distance(pattern: str, text: str) -> int:
    """min over substrings t of ``text`` of levenshtein(pattern, t)."""
    m = len(pattern)
    if m == 0:
        return 0
    peq: dict[str, int] = {}
    for i, ch in enumerate(pattern):
        peq[ch] = peq.get(ch, 0) | (1 << i)
    mask = (1 << m) - 1
    high = 1 << (m - 1)
    pv, mv, score = mask, 0, m
    best = m
    for ch in text:
        eq = peq.get(ch, 0)
        xv = eq | mv
        xh = ((((eq & pv) + pv) & mask) ^ pv) | eq
        ph = (mv | ~(xh | pv)) & mask
        mh = pv & xh
        if ph & high:
            score += 1
        elif mh & high:
            score -= 1
        ph = (ph << 1) & mask
        mh = (mh << 1) & mask
        pv = (mh | ~(xv | ph)) & mask
        mv = ph & xv
        if score < best:
            best = score
    return best


def best_substring_distances(pattern: str, texts: list[str]) -> np.ndarray:
    """``best_substring_distance`` of one pattern to many texts, a character of all texts at a time."""
    m = len(pattern)
    if m == 0 or m > 64:  # longer patterns do not fit a machine word
        return np.array([best_substring_distance(pattern, text) for text in texts], np.int64)
    bits: dict[int, int] = {}
    for i, ch in enumerate(pattern):
        bits[ord(ch)] = bits.get(ord(ch), 0) | (1 << i)
    codes = np.array(sorted(bits), np.uint32)
    masks = np.array([bits[int(c)] for c in codes], np.uint64)
    one, last = np.uint64(1), np.uint64(m - 1)
    out = np.full(len(texts), m, np.int64)
    order = np.argsort([len(text) for text in texts], kind="stable")
    for start in range(0, len(order), LANES):
        rows = order[start:start + LANES]
        width = len(texts[rows[-1]])
        # The filler is no character, and what matches nothing at the end of a text brings it no closer.
        chars = np.full((len(rows), width), 0xFFFFFFFF, np.uint32)
        for row, i in zip(chars, rows):
            row[:len(texts[i])] = np.frombuffer(texts[i].encode("utf-32-le", "surrogatepass"), np.uint32)
        pv, mv = np.full(len(rows), 0xFFFFFFFFFFFFFFFF, np.uint64), np.zeros(len(rows), np.uint64)
        score = np.full(len(rows), m, np.int64)
        best = score.copy()
        for ch in chars.T:
            at = np.minimum(np.searchsorted(codes, ch), len(codes) - 1)
            eq = np.where(codes[at] == ch, masks[at], np.uint64(0))
            xh = (((eq & pv) + pv) ^ pv) | eq
            ph, mh = mv | ~(xh | pv), pv & xh
            score += ((ph >> last) & one).astype(np.int64) - ((mh >> last) & one).astype(np.int64)
            ph, mh, xv = ph << one, mh << one, eq | mv
            pv, mv = mh | ~(xv | ph), ph & xv
            np.minimum(best, score, out=best)
        out[rows] = best
    return out


def _relevance(query: pd.Series, name: pd.Series) -> pd.Series:
    out = np.full(len(query), np.nan)
    query, name = query.reset_index(drop=True), name.reset_index(drop=True)
    for q, rows in query[name.notna()].groupby(query).groups.items():
        folded = q.casefold()
        distances = best_substring_distances(folded, [s.casefold() for s in name[rows]])
        out[rows] = distances / len(folded) if folded else 1.0
    return pd.Series(out).astype(object).where(~np.isnan(out), None)


def search_relevance(query: Column, name: Column) -> Column:
    """Case-folded best-substring edit distance divided by the query length;
    1.0 for an empty query."""
    return pandas_udf(_relevance, "double")(query, name)
