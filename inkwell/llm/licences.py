"""Licence notices in documents, found with a suffix automaton of their words.

The automaton holds every word sequence of all notices.  A text is streamed
through it once, which gives at each word the longest sequence ending there
that some notice contains.  Long matches of one notice are chained into the span
of text that covers it, so notices with other words in between are found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.tables import table
from inkwell.llm.words import NOT_ALPHANUMERIC, pieces_of, word_hashes

# Phrases that are listed wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual short notices of common licences.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files", "Released under the MIT License"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
# Shorter matches are left out of chains.
LEAST_MATCH = 3
# Words that a text may have between two matches of a chain.
MOST_GAP = 12
# Share of a notice's words that a chain must hold to count.
LEAST_COVER = 0.75


class NoticeAutomaton:
    """A generalised suffix automaton over the words of phrases and notices."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, list[str]]) -> None:
        texts = [*phrases, *(text for group in notices.values() for text in group)]
        self.labels = [*phrases.values(), *(label for label, group in notices.items() for _ in group)]
        words, offsets = word_hashes(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
        self.vocabulary, codes = np.unique(words, return_inverse=True)
        self.sizes = np.diff(offsets).tolist()
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]
        for text, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
            state = 0
            for place, code in enumerate(codes[low:high].tolist()):
                state = self._extend(state, code)
                while len(ends) < len(self.link):
                    ends.append(set())
                ends[state].add((text, place))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            ends[self.link[state]] |= ends[state]
        # Where each state's sequences end in the notices, and the whole phrases that end with it.
        count = len(phrases)
        self.ends = [sorted(e for e in own if e[0] >= count) for own in ends]
        self.whole: list[list[tuple[int, str]]] = [[] for _ in ends]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.whole[state] = self.whole[self.link[state]] + [
                (self.sizes[text], self.labels[text]) for text, place in sorted(ends[state])
                if text < count and place + 1 == self.sizes[text]
                and self.length[self.link[state]] < self.sizes[text] <= self.length[state]]

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            target = self.next[last][code]
            if self.length[target] == self.length[last] + 1:
                return target
            return self._split(last, code, target)
        new = len(self.link)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][code]
            self.link[new] = target if self.length[target] == self.length[last] + 1 else self._split(last, code, target)
        return new

    def _split(self, last: int, code: int, target: int) -> int:
        copy = len(self.link)
        self.next.append(dict(self.next[target]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[target])
        self.link[target] = copy
        while last >= 0 and self.next[last].get(code) == target:
            self.next[last][code] = copy
            last = self.link[last]
        return copy

    def scan(self, codes: list[int]) -> tuple[list[tuple[str, int, int]], list[tuple[int, int, int]]]:
        """Phrases (label, first word, words) and longest matches (last word, words, state) of a run of known words."""
        phrases, matches = [], []
        state = length = 0
        for i, code in enumerate(codes):
            before = (i - 1, length, state)
            while state and code not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if code in self.next[state]:
                state = self.next[state][code]
                length += 1
            if length <= before[1] and before[1] >= LEAST_MATCH:
                matches.append(before)
            for size, label in self.whole[state]:
                if size <= length:
                    phrases.append((label, i - size + 1, size))
        if length >= LEAST_MATCH:
            matches.append((len(codes) - 1, length, state))
        return phrases, matches

    def spans(self, matches: list[tuple[int, int, int]]) -> list[dict]:
        """Chains of matches that follow each other in the text and in a notice, if they cover enough of it."""
        chains: dict[int, list[list[int]]] = {}
        found = []
        for last, length, state in matches:
            for text, place in self.ends[state]:
                first, start = last - length + 1, place - length + 1
                best = None
                for chain in chains.get(text, []):
                    if 0 < first - chain[1] <= MOST_GAP and start > chain[2] and (best is None or chain[3] > best[3]):
                        best = chain
                chain = [best[0] if best else first, last, place, length + (best[3] if best else 0)]
                chains[text] = [c for c in chains.get(text, []) if first - c[1] <= MOST_GAP] + [chain]
                cover = chain[3] / self.sizes[text]
                if cover >= LEAST_COVER:
                    found.append({"label": self.labels[text], "first_word": chain[0], "n_words": last - chain[0] + 1,
                                  "cover": min(1.0, cover)})
        # Of chains from the same word on, the fullest stays.
        best = {}
        for span in found:
            key = span["label"], span["first_word"]
            if key not in best or span["cover"] > best[key]["cover"]:
                best[key] = span
        return list(best.values())


_PHRASE = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
_SPAN = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                            ("cover", pa.float64())]))
_SCHEMA = ("doc_id long, n_words long, phrases array<struct<label: string, first_word: long, n_words: long>>, "
           "spans array<struct<label: string, first_word: long, n_words: long, cover: double>>")


def _scan(automaton: NoticeAutomaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text"):
            words, offsets = word_hashes(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
            code = np.minimum(np.searchsorted(automaton.vocabulary, words), len(automaton.vocabulary) - 1)
            known = np.append(automaton.vocabulary[code] == words, False)
            begins = known.copy()
            begins[1:] &= ~known[:-1]
            begins[offsets[:-1]] |= known[offsets[:-1]]
            starts = np.flatnonzero(begins)
            # A run ends at the next unknown word or the next run.
            stops = np.flatnonzero(~known)
            ends = np.minimum(stops[np.searchsorted(stops, starts)], np.append(starts[1:], len(words)))
            phrases, matches = ([[] for _ in range(batch.num_rows)] for _ in range(2))
            long = ends - starts >= 2
            docs = np.searchsorted(offsets, starts[long], side="right") - 1
            for doc, start, end in zip(docs.tolist(), starts[long].tolist(), ends[long].tolist()):
                some, more = automaton.scan(code[start:end].tolist())
                at = start - int(offsets[doc])
                phrases[doc] += [{"label": label, "first_word": first + at, "n_words": n} for label, first, n in some]
                matches[doc] += [(last + at, n, state) for last, n, state in more]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(phrases, _PHRASE),
                 pa.array([automaton.spans(m) if m else [] for m in matches], _SPAN)],
                ["doc_id", "n_words", "phrases", "spans"])
    return run


def licence_notices(docs: DataFrame, phrases: dict[str, str] | None = None,
                    notices: dict[str, list[str]] | None = None) -> DataFrame:
    """Find licence phrases and notices in every text.

    ``docs`` needs ``doc_id`` (integer) and ``text``.  Words are runs of letters,
    digits and non-ASCII characters, A-Z lower-cased.  ``phrases`` map a
    phrase of at least two words to a label, ``notices`` a label to texts.  Returns
    a row for each document: ``doc_id``, ``n_words``, ``phrases`` (each place
    where a phrase's words stand consecutively: ``label``, ``first_word``, ``n_words``)
    and ``spans`` (each stretch that covers most of a notice, with its ``cover``).

    Null and empty texts have no words and empty lists; repeated rows are
    scanned each by itself.
    """
    automaton = NoticeAutomaton(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan(automaton), _SCHEMA)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of all documents, as counts, places and labels."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return licence_notices(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "spans.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.cover"), F.lit(0.0))).alias("score"))
