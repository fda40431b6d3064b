"""Cuckoo filters over 64-bit hashes, filled and emptied a whole array at a time.

A filter is an array of buckets, each with a few slots for 16-bit marks.  A
hash may lie in either of two buckets, and each follows from the other and the
mark, so marks can move without their hashes.  A filter that is too full for
that gets wider buckets.  It never misses a hash that was added, and takes one
out again if that one was added before.
"""

from __future__ import annotations

import numpy as np

from inkwell.llm.words import mix

SLOTS = 4
# Marks move so many times before the buckets are widened.
MOST_MOVES = 60


def new_filter(count: int) -> np.ndarray:
    """An empty filter with room for about ``count`` hashes."""
    return np.zeros((max(16, 1 << (count // 3).bit_length()), SLOTS), np.uint16)


def _other(table: np.ndarray, at: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The second of the two buckets in which a mark may lie."""
    return at ^ (mix(marks.astype(np.uint64)) & np.uint64(len(table) - 1)).astype(np.int64)


def _places(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    marks = ((hashes >> np.uint64(48)) % np.uint64(0xFFFF)).astype(np.uint16) + np.uint16(1)
    return marks, (hashes & np.uint64(len(table) - 1)).astype(np.int64)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have been added; true for all that were."""
    marks, at = _places(table, hashes)
    return ((table[at] == marks[:, None]) | (table[_other(table, at, marks)] == marks[:, None])).any(1)


def add(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The filter with the hashes added, one mark for each."""
    table = table.copy()
    marks, at = _places(table, hashes)
    moves = 0
    while len(marks):
        order = np.argsort(at, kind="stable")
        marks, at = marks[order], at[order]
        first = np.flatnonzero(np.diff(at, prepend=-1))
        turn = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
        free = table[at] == 0
        fits = turn < free.sum(1)
        slot = np.argmax(free & (np.cumsum(free, 1) == turn[:, None] + 1), 1)
        table[at[fits], slot[fits]] = marks[fits]
        marks, at, turn = marks[~fits], at[~fits], turn[~fits]
        moves += 1
        if moves % MOST_MOVES == 0:
            table = np.concatenate([table, np.zeros((len(table), SLOTS), np.uint16)], 1)
        elif moves % 2 == 0 and len(at):
            # One mark of each full bucket changes places with a mark that lies there.
            push = np.diff(at, prepend=-1) != 0
            place = (at[push], moves // 2 % table.shape[1])
            marks[push], table[place] = table[place], marks[push]
        at = _other(table, at, marks)
    return table


def remove(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The filter without the hashes, each of which must have been added."""
    table = table.copy()
    width = table.shape[1]
    marks, at = _places(table, hashes)
    while len(marks):
        buckets = np.stack([at, _other(table, at, marks)], 1)
        match = (table[buckets] == marks[:, None, None]).reshape(len(at), -1)
        slot = match.argmax(1)
        place = buckets[np.arange(len(at)), slot // width] * width + slot % width
        found = match.any(1)
        # Equal marks take turns.
        _, chosen = np.unique(np.where(found, place, -1 - np.arange(len(at))), return_index=True)
        table.reshape(-1)[place[chosen][found[chosen]]] = 0
        left = found.copy()
        left[chosen] = False
        marks, at = marks[left], at[left]
    return table
