"""Vectorised word splitting and hashing for Arrow batches of text.

Texts stay UTF-8 byte buffers from the scan to the result: words are found with
a 256-entry table of word bytes and hashed eight bytes at a time, so no Python
object is made per word. Every function takes whole texts; long inputs are
worked through in slices of a few megabytes to bound a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Anything but ASCII white space.
NOT_SPACE = ~SPACES
#: Digits, lower-case ASCII letters and every non-ASCII character.
ALPHANUMERIC = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])
#: Stands for the end of a text among word hashes.
END = np.uint64(1)
LOWER = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)], dtype=np.uint8)


@dataclass
class Words:
    """The words of some texts: `first[i]:first[i + 1]` are those of text i, whose bytes begin at `offsets[i]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        sizes = self.ends - self.starts
        chunks = np.ndarray(len(self.data) - 7, dtype="<u8", buffer=self.data, strides=(1,))
        out = scramble(sizes.astype(np.uint64) + MULTIPLIERS[1], chunks[self.starts] & KEEP[np.minimum(sizes, 8)])
        more, at = np.flatnonzero(sizes > 8), 8
        while len(more):
            left = sizes[more] - at
            out[more] = scramble(out[more], chunks[self.starts[more] + at] & KEEP[np.minimum(left, 8)])
            more, at = more[left > 8], at + 8
        return out

    def room(self) -> np.ndarray:
        """How many words are left in its text from each word on, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))

    def strings(self, at: np.ndarray) -> pa.Array:
        """The words at these places of the word list."""
        sizes = self.ends[at] - self.starts[at]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        data = self.data[spread(self.starts[at], sizes)]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))

    def texts(self, kept: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
        """Each text's words joined by one space, all or those flagged in `kept`; and where each word begins in the bytes of all."""
        at = np.arange(len(self.starts)) if kept is None else np.flatnonzero(kept)
        first = np.searchsorted(at, self.first)
        sizes = self.ends[at] - self.starts[at] + 1
        sizes[first[1:][np.diff(first) > 0] - 1] -= 1
        begin = np.concatenate([[0], np.cumsum(sizes)])
        data = self.data[spread(self.starts[at], sizes)]
        spaces = begin[1:] - 1
        data[spaces[sizes > self.ends[at] - self.starts[at]]] = 0x20
        return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(begin[first].astype(np.int32)), pa.py_buffer(data)), begin


def scramble(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes into one, in this order."""
    x = (a * MULTIPLIERS[0] + b) * MULTIPLIERS[1]
    return x ^ (x >> np.uint64(29))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n neighbours, by joining runs whose lengths are powers of two."""
    out, size, run, length = None, 0, hashes, 1
    while n:
        if n & 1:
            m = len(hashes) - size - length + 1
            out = run if out is None else scramble(out[: max(m, 0)], run[size : size + max(m, 0)])
            size += length
        n >>= 1
        if n:
            run, length = scramble(run[:-length] if len(run) > length else run[:0], run[length:]), 2 * length
    return out


def sliding(least: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """`least` (np.minimum or np.maximum) of each `size` neighbours, by doubling."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values, done = least(values[:-step], values[step:]), done + step
    return values


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each value among the distinct ones, and where each of those comes first."""
    coded = pa.array(values).dictionary_encode()
    codes, first = coded.indices.to_numpy(), np.empty(len(coded.dictionary), np.int64)
    first[codes[::-1]] = np.arange(len(values) - 1, -1, -1)
    return codes, first


def member(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in the sorted array `known`, and where."""
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    where = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[where] == values, where


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers `first[i]`, `first[i] + 1`, ... of each run i of `counts[i]`, one run after another."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Whether each of `size` places lies in one of the runs of `length` places from `starts` on."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes (eight zeros follow) and offsets of a string column; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    out = np.zeros(offsets[-1] - offsets[0] + 8, np.uint8)
    if data is not None:
        out[:-8] = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return out, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, cuts: Callable | None = None) -> Words:
    """Maximal runs of word bytes within each text; `cuts(data)` marks further places where a word begins."""
    inside = word_bytes[data]
    inside[-8:] = False
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    if cuts is not None:
        edge[: len(data)] |= cuts(data)
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~np.concatenate([inside[1:], [False]]) | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def split_words(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    data, offsets = text_buffer(column)
    return find_words(LOWER[data] if lower else data, offsets, word_bytes)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where texts begin."""
    words = split_words(texts, lower=True)
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END)
    out[np.arange(len(words.starts)) + words.text_of] = words.hashes()
    return out, first


def following(first: np.ndarray) -> np.ndarray:
    """Places of tokens that have another one before them in their text."""
    inner = np.ones(first[-1], bool)
    inner[first[:-1]] = False
    return np.flatnonzero(inner)


def tally(keys: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """The columns at each different key, and how often the key occurs."""
    codes, first = distinct(keys)
    counts = np.bincount(codes, minlength=len(first)).astype(np.int64)
    return pa.RecordBatch.from_arrays([*(pa.array(x[first].view(np.int64)) for x in columns), pa.array(counts)], names)


def lookup(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word is in the vocabulary, and its number there; each distinct word is looked up once."""
    codes, first = distinct(hashes)
    known, number = member(hashes[first], vocabulary)
    return known[codes], number[codes]
