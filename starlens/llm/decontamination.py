"""Find benchmark passages in a corpus by winnowing.

A passage is a run of `WINDOW` words of a benchmark item, or the whole of a
shorter item. Both sides keep the smallest hash of each window of word grams
(ties: all of them), so any shared passage has a fingerprint in common. Shared
fingerprints are then extended to whole passages and compared in full.

The benchmark is worked through in blocks of bounded size, each sent to all
tasks; the corpus is scanned in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.batches import add_columns, keep_columns, without
from starlens.llm.words import ALPHANUMERIC, Words, member, ngrams, scramble, sliding, split_words, spread
from starlens.session import ensure_lineage_checkpoints

WINDOW = 10
GRAM = 5
#: Benchmark text that one broadcast holds, in bytes.
BLOCK_BYTES = 16 << 20


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with `n_words`, `hit_words` (positions of words inside a benchmark passage) and `items`.

    docs: any columns, `text` among them. benchmark: `item_id`, `text`. `items`
    lists the ids, as sorted distinct strings, of the items of which a passage
    occurs. Null and wordless texts have no words and match nothing; an item
    without an id counts under the empty string; repeated rows are all kept; an
    empty benchmark matches nothing. Columns named like the new ones are replaced.
    """
    out = None
    for block in blocks(benchmark, block_bytes):
        if out is None:
            out = match(docs, block)
            continue
        ensure_lineage_checkpoints(docs.sparkSession)
        before = out.withColumnsRenamed({"hit_words": "_hit_words", "items": "_items"}).checkpoint()
        out = without(
            match(before, block)
            .withColumn("hit_words", F.array_sort(F.array_union("hit_words", "_hit_words")))
            .withColumn("items", F.array_sort(F.array_union("items", "_items"))),
            ["_hit_words", "_items"],
        )
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, columns unchanged, that hold no benchmark passage."""
    names = ["n_words", "hit_words", "items"]
    return keep_columns(docs, names, lambda own: benchmark_passages(own, benchmark).where(F.size("hit_words") == 0))


def blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of about `block_bytes` of text; one empty block if there are none."""
    block, size, none = [], 0, True
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        if block and size + len(row[1]) > block_bytes:
            yield block
            block, size, none = [], 0, False
        block.append((row[0] or "", row[1]))
        size += len(row[1])
    if block or none:
        yield block


class Passages:
    """Fingerprints and passages of some benchmark items, ready for lookup."""

    def __init__(self, items: list[tuple[str, str]]):
        self.ids = np.array(sorted({i for i, _ in items}), dtype=object)
        number = {name: k for k, name in enumerate(self.ids)}
        words = split_words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC, lower=True)
        hashes, room = words.hashes(), words.room()
        length = np.minimum(words.counts, WINDOW)[words.text_of]
        item = np.array([number[i] for i, _ in items], np.int64)[words.text_of]
        #: By passage length: sorted hashes, and for each the items that have it.
        self.passages: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for n in np.unique(length).tolist():
            starts = np.flatnonzero((length == n) & (room >= n))
            pairs = np.unique(np.rec.fromarrays([run_hash(hashes, starts, n), item[starts]], names="hash,owner"))
            found, first = np.unique(pairs.hash, return_index=True)
            self.passages[n] = found, np.append(first, len(pairs)), pairs.owner
        #: By gram length: how many grams the shortest passage has, and the sorted fingerprints.
        self.grams: dict[int, tuple[int, np.ndarray]] = {}
        for n in self.passages:
            k = min(n, GRAM)
            window = min(n - k + 1, self.grams[k][0] if k in self.grams else WINDOW)
            self.grams[k] = window, np.empty(0, np.uint64)
        for k, (window, _) in self.grams.items():
            at, grams = fingerprints(hashes, k, window)
            self.grams[k] = window, np.unique(grams[at])

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is inside a passage; then pairs of text number and item number."""
        hashes, room = words.hashes(), None
        change, pairs = np.zeros(len(hashes) + 1, np.int64), []
        for k, (window, known) in self.grams.items():
            at, grams = fingerprints(hashes, k, window)
            at = at[member(grams[at], known)[0]]
            if not len(at):
                continue
            room = words.room() if room is None else room
            for n in (n for n in self.passages if min(n, GRAM) == k):
                starts = np.unique(at[:, None] - np.arange(n - k + 1))
                starts = starts[starts >= 0]
                starts = starts[room[starts] >= n]
                found, first, item = self.passages[n]
                hit, where = member(run_hash(hashes, starts, n), found)
                starts, where = starts[hit], where[hit]
                np.add.at(change, starts, 1)
                np.add.at(change, starts + n, -1)
                text = np.searchsorted(words.first, starts, side="right") - 1
                many = first[where + 1] - first[where]
                items = item[spread(first[where], many)]
                pairs.append(np.repeat(text, many) * len(self.ids) + items)
        pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)
        return np.cumsum(change[:-1]) > 0, pairs // max(len(self.ids), 1), pairs % max(len(self.ids), 1)


def run_hash(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each start on."""
    return reduce(lambda h, k: scramble(h, hashes[starts + k]), range(1, n), hashes[starts])


def fingerprints(hashes: np.ndarray, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the k-word grams that are smallest in a window of grams, and all grams."""
    grams = ngrams(hashes, k)
    if len(grams) < window:
        return np.empty(0, np.int64), grams
    ends = np.zeros(window - 1, np.uint64)
    least = np.concatenate([ends, sliding(np.minimum, grams, window), ends])
    return np.flatnonzero(sliding(np.maximum, least, window) == grams), grams


def match(docs: DataFrame, items: list[tuple[str, str]]) -> DataFrame:
    passages = docs.sparkSession.sparkContext.broadcast(Passages(items))

    def compute(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, ALPHANUMERIC, lower=True)
        inside, text, item = passages.value.find(words)
        at = np.flatnonzero(inside)
        places = pa.ListArray.from_arrays(np.searchsorted(at, words.first).astype(np.int32), pa.array((at - words.first[words.text_of[at]]).astype(np.int32)))
        items = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32), pa.array(passages.value.ids[item], pa.string()))
        return [pa.array(words.counts.astype(np.int64)), places, items]

    return add_columns(docs, "n_words bigint, hit_words array<int>, items array<string>", compute)
