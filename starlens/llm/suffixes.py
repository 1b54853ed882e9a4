"""Remove long byte strings that occur more than once in a corpus, with suffix arrays.

Every string of `LENGTH` bytes has an anchor, its smallest gram, which depends on
nothing but the string. Neighbouring strings with one anchor form a stretch of text.
Equal strings have equal anchors, so only stretches with the anchor of another one can
hold repeats: equal stretches are repeated from end to end, and unlike ones are compared
suffix by suffix in the task that gets all stretches of their anchor.

There they arrive in batches. The suffixes of each batch are sorted by a fingerprint of their
first `LENGTH` bytes, which makes equal beginnings neighbours, as the alphabet would, and
arrays mergeable without their texts. A new array is scanned against those before it, whose sizes
double: as soon as two are of like size they merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.batches import add_columns, gather, stored, without
from starlens.llm.keys import bitmap, text_key
from starlens.llm.repeats import list_offsets
from starlens.llm.words import MULTIPLIERS, distinct, ngrams, scramble, sliding, spread, text_buffer

#: Bytes of a string that must not occur twice.
LENGTH = 400
GRAM = 32
#: Bits of the maps of anchors that recur, and of those that recur in unlike stretches; false hits only cost time.
BITMAP_BITS = 1 << 28
#: Unlike stretches that one task compares, about; an anchor with more has its strings counted by Spark.
GROUP = 20_000
#: Suffixes that make a batch, about.
BATCH = 1 << 18


def remove_repeated_bytes(docs: DataFrame, group: int = GROUP, batch: int = BATCH, bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """Documents with `n_bytes`, `n_removed`, `n_spans` and `kept`, the bytes left of the text in UTF-8.

    docs: any columns, `text` among them. A byte goes if any `LENGTH` bytes around it
    start anywhere else too, in the same text or another; so of repeated rows nothing
    stays if they are that long. `n_spans` counts removed runs. A null is an empty text.
    Cuts may fall inside a character. Columns named like the new ones are replaced.
    """
    found = docs.withColumn("_key", text_key()).join(repeated_spans(docs, group, batch, bitmap_bits), "_key", "left")

    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        (data, offsets), spans = text_buffer(rows.column("text")), rows.column("_spans")
        packed, text = spans.flatten().to_numpy(), np.repeat(np.arange(len(spans)), np.diff(list_offsets(spans)))
        starts = offsets[text] + (packed >> 32)
        change = np.zeros(len(data) - 7, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + (packed & 0xFFFFFFFF) + LENGTH - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        first = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
        begins = offsets[:-1][np.diff(offsets) > 0]
        first[begins] = gone[begins]
        total = lambda flags: np.concatenate([[0], np.cumsum(flags)])[offsets]
        kept = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(total(~gone).astype(np.int32)), pa.py_buffer(data[:-8][~gone])])
        return [pa.array(np.diff(x)) for x in (offsets, total(gone), total(first))] + [kept]

    return without(add_columns(found, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", compute, whole=True), ["_key", "_spans"])


def repeated_spans(docs: DataFrame, group: int, batch: int, bits: int) -> DataFrame:
    """`_spans` of the texts with repeated strings: first string and number of strings of each run, in one number."""
    stretches = find_stretches(docs, bits)
    content = ["anchor", "content"]
    counts = stored(stretches.groupBy(content).agg(F.count("*").alias("copies"), F.first("n").alias("n")), "stretches")
    unlike = counts.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1")
    bytes_of = stretches.where("bytes is not null").groupBy(content).agg(F.first("bytes").alias("bytes"))
    bytes_of = stored(bytes_of.join(unlike, "anchor"), "unlike-stretches")
    tasks = 1 + bytes_of.count() // group
    dealt = bytes_of.where(F.col("contents") <= group).groupBy(F.pmod("anchor", F.lit(tasks)).alias("task"))
    runs = dealt.applyInArrow(compare_stretches(batch), "task bigint, anchor bigint, content bigint, place int, n int").drop("task")
    strings = bytes_of.where(F.col("contents") > group).select(*content, "bytes").mapInArrow(list_strings, "anchor bigint, content bigint, place int, string bigint")
    recurring = strings.groupBy("string").count().where("count > 1").select("string")
    more = strings.join(recurring, "string", "left_semi").select(*content, "place", F.lit(1).alias("n"))
    whole = counts.where("copies > 1").select(*content, F.lit(0).alias("place"), "n")
    spans = stretches.select("_key", "start", *content).join(runs.unionAll(more).unionAll(whole), content)
    return spans.groupBy("_key").agg(F.collect_set(F.shiftleft((F.col("start") + F.col("place")).cast("long"), 32) + F.col("n")).alias("_spans"))


class Stretches:
    """Stretches of some texts: first string, number of strings, anchor and content hash of each."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_buffer(texts)
        size = len(self.data) - 8
        chunks = np.ndarray(size + 1, "<u8", self.data.data, strides=(1,))
        grams = scramble(chunks[:size], MULTIPLIERS[2])
        for length in (8, 16):
            grams = scramble(grams[:-length], grams[length:])
        # The gram's hash above its place, so that of equal ones the first is the smallest.
        places = np.uint64(0xFFFFFFFF)
        smallest = sliding(np.minimum, grams & ~places | np.arange(len(grams), dtype=np.uint64), LENGTH - GRAM + 1) if size >= LENGTH else grams[:0]
        starts = np.flatnonzero(np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(size) >= LENGTH)
        anchor = (smallest[starts] & places).astype(np.int64)
        new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        self.first, self.n = starts[new], np.diff(np.append(new, len(starts)))
        self.anchor = grams[anchor[new]]
        begin, end = (np.full(len(new), MULTIPLIERS[1]) for _ in range(2))
        for at in range(0, LENGTH, 8):
            begin, end = scramble(begin, chunks[self.first + at]), scramble(end, chunks[self.first + self.n - 1 + at])
        self.content = scramble(begin, end + self.n.astype(np.uint64))


def find_stretches(docs: DataFrame, bits: int) -> DataFrame:
    """All stretches whose anchor may recur, with their places, and the bytes of those that may have unlike ones."""

    def anchors(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices:
            found = Stretches(part.column(0))
            codes, first = distinct(found.content)
            columns = found.anchor[first].view(np.int64), found.content[first].view(np.int64), np.bincount(codes, minlength=len(first))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "content", "n"])

    found = gather(docs.select("text"), "anchor bigint, content bigint, n bigint", anchors).groupBy("anchor")
    found = stored(found.agg(F.sum("n").alias("n"), (F.min("content") != F.max("content")).alias("unlike")).where("n > 1"), "anchors")
    recurring = docs.sparkSession.sparkContext.broadcast([bitmap(x, "anchor", bits) for x in (found, found.where("unlike"))])

    def find(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices:
            found = Stretches(part.column("text"))
            bit = (found.anchor.view(np.int64) % bits).astype(np.int64)
            recurs, unlike = (known[bit >> 3] >> (bit & 7) & 1 for known in recurring.value)
            at = np.flatnonzero(recurs)
            first, n = found.first[at], found.n[at]
            text = np.searchsorted(found.offsets, first, side="right") - 1
            # Of copies in this part of the input, the first one brings the bytes.
            new = np.zeros(len(at), bool)
            new[distinct(found.content[at])[1]] = True
            new &= unlike[at] > 0
            sizes = np.where(new, n + LENGTH - 1, 0)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            valid = pa.py_buffer(np.packbits(new, bitorder="little"))
            pieces = pa.BinaryArray.from_buffers(pa.binary(), len(at), [valid, pa.py_buffer(ends), pa.py_buffer(found.data[spread(first, sizes)])])
            numbers = (first - found.offsets[text]).astype(np.int32), n.astype(np.int32), found.anchor[at].view(np.int64), found.content[at].view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("_key").take(pa.array(text)), *map(pa.array, numbers), pieces], ["_key", "start", "n", "anchor", "content", "bytes"])

    fields = "_key binary, start int, n int, anchor bigint, content bigint, bytes binary"
    return stored(gather(docs.select(text_key().alias("_key"), "text"), fields, find), "places")


def strings_of(stretches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all strings of `LENGTH` bytes in some stretches, one after another, and where each stretch's begin."""
    stretches = stretches.to_pylist()
    data = b"".join(stretches) + bytes(8)
    offsets = np.cumsum([0, *map(len, stretches)])
    grams = scramble(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)), MULTIPLIERS[2])
    counts = np.diff(offsets) - LENGTH + 1
    out = stride_hash(grams)[spread(offsets[:-1], counts)]
    return out, np.concatenate([[0], np.cumsum(counts)])


def stride_hash(grams: np.ndarray) -> np.ndarray:
    """Hashes of `LENGTH` bytes from each place on, out of hashes of eight bytes."""
    out, size, run, length = None, 0, grams, 8
    for bit in range((LENGTH // 8).bit_length()):
        if LENGTH // 8 >> bit & 1:
            out = run if out is None else scramble(out[: len(run) - size], run[size:])
            size += length
        run, length = scramble(run[:-length], run[length:]) if len(run) > length else run[:0], 2 * length
    return out


def list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and fingerprint of every string of some stretches."""
    for part in batches:
        strings, first = strings_of(part.column("bytes"))
        counts = np.diff(first)
        at = pa.array(np.repeat(np.arange(len(part)), counts))
        place = pa.array(spread(np.zeros(len(part), np.int64), counts).astype(np.int32))
        yield pa.RecordBatch.from_arrays([part.column("anchor").take(at), part.column("content").take(at), place, pa.array(strings.view(np.int64))], ["anchor", "content", "place", "string"])


class SuffixLevels:
    """Suffix arrays of sizes that double, and whether each suffix's first `LENGTH` bytes begin another one too."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated: list[np.ndarray] = []
        self.size = 0

    def add(self, strings: np.ndarray) -> None:
        """Sort a batch of suffixes, scan it against all levels, and merge levels of like size."""
        order = np.argsort(strings)
        new = strings[order], order + self.size
        self.size += len(strings)
        same = np.flatnonzero(new[0][1:] == new[0][:-1])
        self.repeated += [new[1][same], new[1][same + 1]]
        for level in self.levels:
            self.scan(new, level)
        self.levels.append(new)
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            strings, places = (np.concatenate(pair) for pair in zip(*self.levels[-2:]))
            order = np.argsort(strings, kind="stable")
            self.levels[-2:] = [(strings[order], places[order])]

    def scan(self, new: tuple[np.ndarray, np.ndarray], level: tuple[np.ndarray, np.ndarray]) -> None:
        """Note what two suffix arrays have in common, on either side."""
        low, high = (np.searchsorted(level[0], new[0], side=side) for side in ("left", "right"))
        there = np.flatnonzero(low < high)
        first = there[np.diff(low[there], prepend=-1) != 0]
        self.repeated += [new[1][there], level[1][spread(low[first], high[first] - low[first])]]

    def flags(self) -> np.ndarray:
        out = np.zeros(self.size, bool)
        for places in self.repeated:
            out[places] = True
        return out


def compare_stretches(batch: int):
    """A function of a group's stretches that lists the runs of their strings that begin elsewhere too."""

    def compare(rows: pa.Table) -> pa.Table:
        levels, counts = SuffixLevels(), []
        anchors = rows.column("anchor").to_numpy()
        for part in rows.select(["bytes"]).to_batches(max_chunksize=max(1, batch // LENGTH)):
            strings, first = strings_of(part.column(0))
            levels.add(strings)
            counts.append(np.diff(first))
        counts = np.concatenate(counts)
        repeated = levels.flags()
        first = np.cumsum(counts) - counts
        edge = np.zeros(len(repeated) + 1, bool)
        edge[first] = True
        starts = np.flatnonzero(repeated & (edge[:-1] | ~np.concatenate([[False], repeated[:-1]])))
        ends = np.flatnonzero(repeated & (edge[1:] | ~np.concatenate([repeated[1:], [False]]))) + 1
        row = np.searchsorted(first, starts, side="right") - 1
        columns = np.zeros(len(row), np.int64), anchors[row], rows.column("content").to_numpy()[row], (starts - first[row]).astype(np.int32), (ends - starts).astype(np.int32)
        return pa.Table.from_arrays([pa.array(x) for x in columns], ["task", "anchor", "content", "place", "n"])

    return compare
