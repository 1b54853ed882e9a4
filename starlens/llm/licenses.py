"""Find licence phrases and licence notices in whole texts.

A notice is a line that holds nearly all words of a template, or a passage over
several lines that does so and is hardly longer than the template. The search is an
exact set-similarity join: words are ordered by how rare they are in the corpus,
so a line can only reach the threshold if it has one of a template's few rarest
words (prefix filter), enough template words at all (length filter) and enough
of them after the first shared one (positional filter). Passages need a rare word
and enough template words as well. What passes is compared in full.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.batches import add_columns, gather
from starlens.llm.words import ALPHANUMERIC, Words, member, split_words

#: Share of a template's distinct words that a notice must hold, and of a passage's length that the template's must reach.
CONTAINMENT = 0.85

#: Phrases that name a licence wherever their words follow each other.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

#: Opening sentences of common licence notices, by the name that a match gets.
TEMPLATES = [
    ("agpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-notice", "Licensed under the Apache License, Version 2.0"),
    ("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-notice", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-notice", "Licensed under CC BY-NC 4.0"),
    ("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl-work-notice", "This work is licensed under the GNU General Public License"),
    ("isc-notice", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit-release", "Released under the MIT License"),
    ("mpl-notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: list[tuple[str, str]] = PHRASES, containment: float = CONTAINMENT) -> DataFrame:
    """Documents with `n_words`, `phrases` (`start` in words from 0, `label`) and `notices` (`line` from 0, `label`, `score`).

    docs: any columns, `text` among them; templates and phrases: (label, text)
    lists. Each line (split at \\n) is matched with each template on their sets
    of words in lower case; `score` is the share of the template found. A notice
    wrapped over lines counts at its first one, unless one of them matches alone.
    A phrase may run over a line end. A null or empty text has no words and no matches;
    repeated rows match alike; columns named like the new ones are replaced.
    """
    search = docs.sparkSession.sparkContext.broadcast(Templates(templates, phrases, containment, word_counts(docs, templates)))

    def compute(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, ALPHANUMERIC, lower=True)
        found = search.value
        return [pa.array(words.counts.astype(np.int64)), found.find_phrases(words), found.find_notices(words)]

    return add_columns(docs, "n_words bigint, phrases array<struct<start: int, label: string>>, notices array<struct<line: int, label: string, score: double>>", compute)


def hashed(text: str) -> np.ndarray:
    return split_words(pa.array([text]), ALPHANUMERIC, lower=True).hashes()


def word_counts(docs: DataFrame, templates: list[tuple[str, str]]) -> dict[int, int]:
    """How often each template word occurs in all documents."""
    known = np.unique(np.concatenate([np.empty(0, np.uint64), *(hashed(text) for _, text in templates)]))

    def count(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for part in slices:
            found, where = member(split_words(part.column(0), ALPHANUMERIC, lower=True).hashes(), known)
            total += np.bincount(where[found], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(total)], ["word", "n"])

    rows = gather(docs.select("text"), "word bigint, n bigint", count).groupBy("word").agg(F.sum("n")).collect()
    return {word % 2**64: n for word, n in rows}


class Templates:
    """Templates as sets of word ranks, rarest first, and their inverted prefixes."""

    def __init__(self, templates: list[tuple[str, str]], phrases: list[tuple[str, str]], containment: float, counts: dict[int, int]):
        self.phrases = [(label, hashed(text)) for label, text in phrases]
        sets = [{int(h) for h in hashed(text)} for _, text in templates]
        rank = {word: k for k, word in enumerate(sorted(set().union(*sets), key=lambda word: (counts.get(word, 0), word)))}
        self.known = np.array(sorted(rank), np.uint64)
        self.rank = np.array([rank[int(word)] for word in self.known], np.int64)
        self.labels = [label for label, _ in templates]
        self.sets = [sorted(rank[word] for word in words) for words in sets]
        self.least = [math.ceil(containment * len(words) - 1e-9) for words in sets]
        #: By word rank: templates with the word in their prefix, and its place there.
        self.prefixes: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, (words, least) in enumerate(zip(self.sets, self.least)):
            for place, word in enumerate(words[: len(words) - least + 1]):
                self.prefixes[word].append((k, place))
        #: Words that a passage over several lines has at most.
        self.reach = [math.ceil(len(hashed(text)) / containment) for _, text in templates]
        self.rare = np.isin(np.arange(len(rank)), list(self.prefixes))

    def find_phrases(self, words: Words) -> pa.Array:
        hashes, found = words.hashes(), []
        room = None
        for label, phrase in self.phrases:
            at = np.flatnonzero(hashes == phrase[0])
            if len(at):
                room = words.room() if room is None else room
                at = at[room[at] >= len(phrase)]
            for k in range(1, len(phrase)):
                at = at[hashes[at + k] == phrase[k]]
            found += [(start, label) for start in at.tolist()]
        return nested(words, sorted(found), lambda start, text: start - int(words.first[text]), "start")

    def find_notices(self, words: Words) -> pa.Array:
        known, where = member(words.hashes(), self.known)
        at = np.flatnonzero(known)
        ranks = self.rank[where[at]]
        breaks = np.flatnonzero(words.data == 10)
        text = words.text_of[at]
        line = np.searchsorted(breaks, words.starts[at]) + text  # differs between texts as well
        keep = np.flatnonzero(np.isin(line, line[self.rare[ranks]]))
        edges = np.flatnonzero(np.diff(line[keep], prepend=-1, append=-1)) if len(keep) else np.zeros(1, np.int64)
        found, alone = [], defaultdict(list)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            for k, score in self.match(sorted(set(ranks[keep[a:b]].tolist()))):
                found.append((int(at[keep[a]]), self.labels[k], score))
                alone[k].append(int(line[keep[a]]))
        for k in range(len(self.sets)):
            found += [(start, self.labels[k], score) for start, score in self.passages(k, at, ranks, line, words.first[text + 1], alone[k])]
        found.sort(key=lambda row: row[0])
        text_starts = np.searchsorted(breaks, words.offsets[:-1])
        return nested(words, found, lambda start, text: int(np.searchsorted(breaks, words.starts[start]) - text_starts[text]), "line")

    def passages(self, k: int, at: np.ndarray, ranks: np.ndarray, line: np.ndarray, text_end: np.ndarray, alone: list[int]) -> list[tuple[int, float]]:
        """First words of passages over several lines that contain template k, and how much of it; of overlapping ones the fullest."""
        size, least = len(self.sets[k]), self.least[k]
        mine = np.flatnonzero(np.isin(ranks, self.sets[k]))
        at, ranks, line, text_end = at[mine], ranks[mine], line[mine], text_end[mine]
        stop = np.searchsorted(at, np.minimum(at + self.reach[k], text_end))
        rare = np.concatenate([[0], np.cumsum(np.isin(ranks, self.sets[k][: size - least + 1]))])
        begin = np.arange(len(at))
        able = np.flatnonzero((stop - begin >= least) & (rare[stop] > rare[begin]) & (line[stop - 1] > line))
        best: list[tuple[int, int, int]] = []
        for a, b in zip(able.tolist(), stop[able].tolist()):
            first = {word: place for place, word in zip(range(b - 1, a - 1, -1), ranks[a:b][::-1].tolist())}
            shared, b = len(first), max(first.values()) + 1
            if shared < least or bisect_left(alone, line[a]) < bisect_right(alone, line[b - 1]):
                continue
            if not best or a >= best[-1][1]:
                best.append((a, b, shared))
            elif (shared, -b) >= (best[-1][2], -best[-1][1]):
                best[-1] = a, b, shared
        return [(int(at[a]), shared / size) for a, _, shared in best]

    def match(self, line: list[int]) -> list[tuple[int, float]]:
        """Templates that a line with these word ranks contains, and how much of each."""
        seen, found = set(), []
        for place, word in enumerate(line):
            for k, prefix_place in self.prefixes.get(word, ()):
                if k in seen:
                    continue
                seen.add(k)
                size, least = len(self.sets[k]), self.least[k]
                if len(line) >= least and min(size - prefix_place, len(line) - place) >= least:
                    shared = len(set(line).intersection(self.sets[k]))
                    if shared >= least:
                        found.append((k, shared / size))
        return sorted(found)


def nested(words: Words, found: list[tuple], place, name: str) -> pa.Array:
    """Matches, each with the number of a word first, as one list for each text."""
    texts = np.searchsorted(words.first, [row[0] for row in found], side="right") - 1 if found else np.empty(0, np.int64)
    fields = [pa.array([place(row[0], text) for row, text in zip(found, texts.tolist())], pa.int32()), pa.array([row[1] for row in found], pa.string())]
    names = [name, "label"]
    if name == "line":
        fields, names = [*fields, pa.array([row[2] for row in found], pa.float64())], [*names, "score"]
    return pa.ListArray.from_arrays(np.searchsorted(texts, np.arange(len(words.first))).astype(np.int32), pa.StructArray.from_arrays(fields, names))
