"""A full-text index over delimited words that finds words within one error of others."""

from __future__ import annotations

import numpy as np

from starlens.llm.words import spread

#: Queries searched at a time, which bounds the memory of their search states.
QUERIES = 8192


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the text's suffixes in order, by doubling the length that is sorted; zeros are taken to follow the text."""
    size, done = len(text), 8
    rank = np.ndarray(size, ">u8", np.concatenate([text, np.zeros(8, np.uint8)]).data, strides=(1,)).astype(np.uint64)
    while True:
        order = np.argsort(rank, kind="stable")
        number = np.concatenate([[0], np.cumsum(rank[order][1:] != rank[order][:-1])])
        if number[-1] == size - 1:
            return order
        place = np.empty(size, np.int64)
        place[order] = number
        beyond = np.concatenate([place[done:] + 1, np.zeros(min(done, size), np.int64)])
        rank, done = place * (size + 1) + beyond, 2 * done


class WordIndex:
    """Sorted distinct words of one byte a letter, each between zero bytes, as suffix ranks.

    All suffixes that begin alike have neighbouring ranks. `_letters` holds the letter before
    each suffix together with the suffix's rank, sorted; a letter's place there is the rank of
    the suffix that it begins. So one binary search puts a letter before an interval of suffixes.
    """

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0" + b"".join(word + b"\0" for word in words), np.uint8)
        order = suffix_order(text)
        self.size = len(text)
        self.words = len(words)
        self.before = text[order - 1]
        self._letters = np.sort(self.before.astype(np.int64) * self.size + np.arange(self.size))

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of suffixes that have these letters before those of the intervals given."""
        base = letter.astype(np.int64) * self.size
        return np.searchsorted(self._letters, base + low), np.searchsorted(self._letters, base + high)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval, all letters that stand before it: the interval's number, and the letter."""
        intervals, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        low, sizes = intervals // (self.size + 1), intervals % (self.size + 1) - intervals // (self.size + 1)
        found = np.unique(np.repeat(np.arange(len(sizes)), sizes) * 256 + self.before[spread(low, sizes)])
        found = found[found % 256 > 0]
        first = np.searchsorted(found, np.arange(len(sizes) + 1) * 256)
        counts = np.diff(first)[which]
        return np.repeat(np.arange(len(which)), counts), found[spread(first[:-1][which], counts)] % 256

    def near(self, queries: list[bytes], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a word one inserted, deleted or replaced letter away, by number.

        The last `exact[i]` letters of query i are matched as they are, so the error is before them.
        """
        found = [np.empty((2, 0), np.int64)]
        for at in range(0, len(queries), QUERIES):
            pairs = self._near(queries[at : at + QUERIES], exact[at : at + QUERIES])
            found.append(pairs + np.array([[at], [0]]))
        return tuple(np.concatenate(found, axis=1))

    def _near(self, queries: list[bytes], exact: np.ndarray) -> np.ndarray:
        letters = np.frombuffer(b"\0" + b"".join(queries), np.uint8)
        lengths = np.array([len(query) for query in queries])
        first = np.cumsum(lengths) - lengths
        letter = lambda query, left: letters[first[query] + left]

        # A search has its query, how many letters of that are left, and an interval of suffixes; all begin before a word's end.
        search = np.array([np.arange(len(queries)), lengths, np.zeros(len(queries), int), np.full(len(queries), self.words + 1)])

        def match(search: np.ndarray) -> np.ndarray:
            low, high = self.extend(letter(search[0], search[1]), search[2], search[3])
            return np.array([search[0], search[1] - 1, low, high])[:, low < high]

        while (inside := search[1] > lengths[search[0]] - exact[search[0]]).any():
            search = np.concatenate([search[:, ~inside], match(search[:, inside])], axis=1)
        wrong = []
        while search.shape[1]:
            at, other = self.choices(search[2], search[3])
            query, left = search[0, at], search[1, at]
            low, high = self.extend(other, search[2, at], search[3, at])
            replaced = (left > 0) & (other != letter(query, left))
            wrong.append(np.array([query, left, low, high]))
            wrong.append(np.array([query, left - 1, low, high])[:, replaced])
            search = search[:, search[1] > 0]
            wrong.append(search - np.array([[0], [1], [0], [0]]))
            search = match(search)
            wrong = [self._finish(np.concatenate(wrong, axis=1), match)] if sum(x.shape[1] for x in wrong) > 64 * QUERIES else wrong
        done = self._finish(np.concatenate(wrong, axis=1), match) if wrong else np.empty((4, 0), np.int64)
        return np.unique(done[[0, 2]], axis=1)

    def _finish(self, search: np.ndarray, match) -> np.ndarray:
        """Searches that match all letters left and then a word's beginning, with the word's number for their interval."""
        done = [search[:, search[1] < 0]]
        search = search[:, search[1] >= 0]
        while search.shape[1]:
            ready = search[:, search[1] == 0]
            word, end = self.extend(np.zeros(ready.shape[1], np.int64), ready[2], ready[3])
            done.append(np.array([ready[0], np.full(len(word), -1), word - 1, end])[:, word < end])
            search = match(search[:, search[1] > 0])
        return np.concatenate(done, axis=1)
