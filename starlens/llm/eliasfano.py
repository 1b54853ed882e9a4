"""Sorted integers in little space, searched in whole batches."""

from __future__ import annotations

import numpy as np

LOW = 16


class EliasFano:
    """An increasing sequence below `bound`: 16 low bits each, high parts in unary in a bit string."""

    def __init__(self, values: np.ndarray, bound: int):
        self.size = len(values)
        self.low = values.astype(np.uint16)
        high = (values >> np.uint64(LOW)).astype(np.int64)
        length = self.size + (bound >> LOW) + 2
        bits = np.zeros(-(-length // 64) * 64, np.uint8)
        bits[high + np.arange(self.size)] = 1
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        #: Zeros before each 64-bit word.
        self.zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(self.words).astype(np.int64))]).astype(np.uint32)

    def starts(self, high: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part: the ones before the zero that ends the part before it."""
        word = np.searchsorted(self.zeros, high.astype(np.uint32), side="left") - 1
        left = high - self.zeros[np.maximum(word, 0)].astype(np.int64)
        flipped, at = ~self.words[np.maximum(word, 0)], np.zeros(len(high), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(flipped & np.uint64((1 << step) - 1)).astype(np.int64)
            go = below < left
            left, at = np.where(go, left - below, left), np.where(go, at + step, at)
            flipped = np.where(go, flipped >> np.uint64(step), flipped)
        return np.where(high > 0, word * 64 + at + 1 - high, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, -1 for one that isn't there."""
        high, low = (values >> np.uint64(LOW)).astype(np.int64), values.astype(np.uint16)
        start, end = self.starts(high), self.starts(high + 1)
        stop = end.copy()
        while (open_ := np.flatnonzero(start < end)).size:
            middle = (start[open_] + end[open_]) // 2
            less = self.low[middle] < low[open_]
            start[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
        there = np.flatnonzero(start < stop)
        there = there[self.low[start[there]] == low[there]]
        out = np.full(len(values), -1)
        out[there] = start[there]
        return out
