"""Remove long passages that occur more than once in a corpus.

A window of `WINDOW` words is an edge of a De Bruijn graph. Neighbouring windows
that have the same smallest word gram, their anchor, form a path. Spark counts
paths instead of windows: a path that occurs whole more than once is repeated
from end to end. Only where different paths share an anchor does the graph
branch, and there the windows of each distinct path are counted one by one.
The places of repeated windows are joined back to the texts they came from.

A path whose anchor occurs once can't repeat. A bitmap of bounded size, filled
with the anchors that do, keeps most of those out of the shuffles; its false
hits cost time but never change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.batches import add_columns, gather, stored, without
from starlens.llm.keys import bitmap, text_key
from starlens.llm.words import Words, distinct, ngrams, scramble, split_words, spread

WINDOW = 35
ANCHOR = 8
#: Size of the bitmap of repeated anchors, a power of two.
BITMAP_BITS = 1 << 28


def remove_repeats(docs: DataFrame, bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """Documents with `n_words`, `n_removed` and `kept_text`, the words left, joined by one space.

    docs: any columns, `text` among them. A word goes if any window of 35 words
    around it occurs more than once, in the same text or another; so of repeated
    rows and of copies nothing stays. A null or empty text has no words, one of
    under 35 words loses none. Columns named like the new ones are replaced.
    """
    context = docs.sparkSession.sparkContext
    pieces = pieces_of(docs, context.broadcast(repeated_anchors(docs, bitmap_bits)), bitmap_bits)
    spans = repeated_spans(pieces).groupBy("_key").agg(F.collect_set(F.shiftleft(F.col("start").cast("long"), 32) + F.col("n")).alias("_spans"))
    found = docs.withColumn("_key", text_key()).join(spans, "_key", "left")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        words, spans = split_words(batch.column("text")), batch.column("_spans")
        change = np.zeros(len(words.starts) + 1, np.int64)
        packed, text = spans.flatten().to_numpy(), np.repeat(np.arange(len(spans)), np.diff(list_offsets(spans)))
        starts = words.first[text] + (packed >> 32)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + (packed & 0xFFFFFFFF) + WINDOW - 1, -1)
        kept = np.cumsum(change[:-1]) == 0
        removed = words.counts - np.diff(np.searchsorted(np.flatnonzero(kept), words.first))
        return [pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64)), words.texts(kept)[0]]

    return without(add_columns(found, "n_words bigint, n_removed bigint, kept_text string", compute, whole=True), ["_key", "_spans"])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Offsets of lists among their flattened values, nulls being empty."""
    return np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])


class Paths:
    """Paths of the windows of some texts: first window, number of windows, anchor and content hash of each."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        grams = ngrams(hashes, ANCHOR)
        at, place, done = grams, np.arange(len(grams)), 1
        while done < WINDOW - ANCHOR + 1 and len(at):
            step = min(done, WINDOW - ANCHOR + 1 - done)
            right = at[step:] < at[:-step]
            at, place, done = np.where(right, at[step:], at[:-step]), np.where(right, place[step:], place[:-step]), done + step
        starts = np.flatnonzero(words.room() >= WINDOW)
        place = place[starts]
        new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        self.windows = ngrams(hashes, WINDOW)
        self.n = np.diff(np.append(new, len(starts)))
        self.first = starts[new]
        self.anchor = at[self.first]
        self.content = scramble(self.windows[self.first], self.windows[self.first + self.n - 1] + self.n.astype(np.uint64))


def repeated_anchors(docs: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of the anchors that more than one path of the corpus has."""

    def anchors(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices:
            yield pa.RecordBatch.from_arrays([pa.array(Paths(split_words(part.column(0))).anchor.view(np.int64))], ["anchor"])

    return bitmap(gather(docs.select("text"), "anchor bigint", anchors).groupBy("anchor").count().where("count > 1"), "anchor", bits)


def pieces_of(docs: DataFrame, repeated, bits: int) -> DataFrame:
    """All paths whose anchor may be repeated, with their windows and places, as a table in the shared folder."""

    def find(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices:
            words = split_words(part.column("text"))
            paths = Paths(words)
            bit = (paths.anchor % np.uint64(bits)).astype(np.int64)
            at = np.flatnonzero(repeated.value[bit >> 3] >> (bit & 7) & 1)
            first, n = paths.first[at], paths.n[at]
            text = words.text_of[first]
            # Of copies of a path in this part of the input, the first one brings the windows.
            new = np.zeros(len(at), bool)
            new[distinct(paths.content[at])[1]] = True
            sizes = np.where(new, n, 0)
            windows = pa.array(paths.windows[spread(first, sizes)].view(np.int64))
            windows = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), windows, mask=pa.array(~new))
            numbers = (first - words.first[text]).astype(np.int32), n.astype(np.int32), paths.anchor[at].view(np.int64), paths.content[at].view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("_key").take(pa.array(text)), *map(pa.array, numbers), windows], ["_key", "start", "n", "anchor", "path", "windows"])

    fields = "_key binary, start int, n int, anchor bigint, path bigint, windows array<bigint>"
    return stored(gather(docs.select(text_key().alias("_key"), "text"), fields, find), "repeats")


def repeated_spans(pieces: DataFrame) -> DataFrame:
    """Runs of `n` repeated windows from `start` on, by text."""
    path = ["anchor", "path"]
    paths = stored(pieces.groupBy(path).agg(F.count("*").alias("copies"), F.first("n").alias("n")), "paths")
    branching = paths.groupBy("anchor").agg(F.min("path").alias("one"), F.max("path").alias("other")).where("one != other").select("anchor")
    windows = pieces.where("windows is not null").groupBy(path).agg(F.first("windows").alias("windows"))
    opened = windows.join(paths.join(branching, "anchor"), path).select(*path, "copies", F.posexplode("windows").alias("place", "window"))
    repeated = opened.groupBy("anchor", "window").agg(F.sum("copies").alias("all"), F.min("copies").alias("least")).where("all > 1 and least = 1")
    parts = opened.where("copies = 1").join(repeated.select("anchor", "window"), ["anchor", "window"], "left_semi")
    runs = paths.where("copies > 1").select(*path, F.lit(0).alias("place"), "n").unionAll(parts.select(*path, "place", F.lit(1).alias("n")))
    return pieces.select("_key", "start", *path).join(runs, path).select("_key", (F.col("start") + F.col("place")).alias("start"), "n")
