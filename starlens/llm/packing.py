"""Many small facts about texts, sent through a shuffle as packed arrays instead of a row each.

A slice of texts sends one row to each of a fixed number of parts. Hashes decide on
the part, so that no frequent word fills one, and a task works on a part's arrays at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.batches import gather
from starlens.llm.words import MULTIPLIERS, following, lookup, member, scramble, tally, tokens

#: There are 2 ** PARTS_LOG2 parts. Of 30 GB of text, one gets some 50 MB.
PARTS_LOG2 = 10
PART_SHIFT = np.uint64(64 - PARTS_LOG2)
#: A small table is looked up in fewer parts, of so many keys, so that each part has more of a row's keys to sum up.
PART_KEYS = 1 << 19
#: Rows that ask for keys go in blocks of 2 ** BLOCK_LOG2 ids, so that a row's number within its block takes two bytes.
BLOCK_LOG2 = 12


def split(part: np.ndarray, values: np.ndarray, parts_log2: int = PARTS_LOG2) -> pa.Array:
    """The bytes of the values that go to each part; `part` is sorted."""
    width = values.nbytes // max(len(values), 1)
    edges = np.searchsorted(part, np.arange((1 << parts_log2) + 1)) * width
    return pa.BinaryArray.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def packed(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """One row for each part that gets anything, with its number as `part`."""
    sizes = sum(np.diff(np.frombuffer(column.buffers()[1], np.int32)) for column in columns.values())
    numbers = pa.array(np.arange(len(sizes), dtype=np.int32))
    return pa.RecordBatch.from_arrays([numbers, *columns.values()], ["part", *columns]).filter(pa.array(sizes > 0))


class PairCoder:
    """Numbers pairs of frequent words, so that each takes four bytes beside its part's number."""

    def __init__(self, vocabulary: np.ndarray):
        """`vocabulary`: sorted hashes, at most 2 ** 21 of them."""
        self.vocabulary = vocabulary
        self.mask = np.uint64((1 << (32 + PARTS_LOG2)) - 1)

    def pack(self, texts: pa.Array) -> pa.RecordBatch:
        """All pairs of neighbours in the texts: `known` ones as numbers, `others` as two hashes."""
        found, first = tokens(texts)
        known, number = lookup(found, self.vocabulary)
        at = following(first)
        both = known[at - 1] & known[at]
        near, far = at[both], at[~both]
        # An odd factor only reorders the numbers, and spreads a frequent word's pairs over all parts.
        numbers = np.sort((number[near - 1] * len(self.vocabulary) + number[near]).astype(np.uint64) * MULTIPLIERS[0] & self.mask)
        part = scramble(found[far - 1], found[far]) >> PART_SHIFT
        order = np.argsort(part, kind="stable")
        others = np.stack([found[far - 1], found[far]], axis=1)[order]
        return packed({"known": split(numbers >> np.uint64(32), numbers.astype(np.uint32)), "others": split(part[order], others)})

    def count(self, part: int, rows: pa.Table) -> pa.Table:
        """A part's pairs that occur twice or more, as hashes `context` and `word`, and their count `n`."""
        low, n = np.unique(joined(rows["known"], np.uint32), return_counts=True)
        inverse = np.uint64(pow(int(MULTIPLIERS[0]), -1, int(self.mask) + 1))
        numbers = (low[n > 1].astype(np.uint64) | np.uint64(part << 32)) * inverse & self.mask
        context, word = (self.vocabulary[x.astype(np.int64)].view(np.int64) for x in np.divmod(numbers, np.uint64(max(len(self.vocabulary), 1))))
        context_, word_ = joined(rows["others"], np.uint64).reshape(-1, 2).T
        names = ["context", "word", "n"]
        others = pa.Table.from_batches([tally(scramble(context_, word_), [context_, word_], names)])
        counted = pa.Table.from_arrays([pa.array(x) for x in (context, word, n[n > 1])], names)
        return pa.concat_tables([counted, others.filter(pc.greater(others["n"], 1))])


def repeated_pairs(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Pairs of neighbouring words that occur twice or more in the texts: `context`, `word` and `n`."""
    coder = texts.sparkSession.sparkContext.broadcast(PairCoder(vocabulary))

    def pack(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (coder.value.pack(part.column(0)) for part in slices)

    def count(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return coder.value.count(key[0].as_py(), rows)

    return gather(texts, "part int, known binary, others binary", pack).groupBy("part").applyInArrow(count, "context bigint, word bigint, n bigint")


def pack_keys(batches: Iterator[pa.RecordBatch], parts_log2: int) -> Iterator[pa.RecordBatch]:
    """Of rows with an `id` and a list of keys: the keys of each part, and their rows' numbers `at` within a block of ids."""
    for batch in batches:
        ids, lists = batch.column(0).to_numpy(), batch.column(1)
        owner = np.repeat(ids, lists.value_lengths().to_numpy())
        keys = lists.flatten().to_numpy().view(np.uint64)
        for block in np.unique(ids >> BLOCK_LOG2):
            of = np.flatnonzero(owner >> BLOCK_LOG2 == block)
            part = keys[of] >> np.uint64(64 - parts_log2)
            order = np.argsort(part, kind="stable")
            part, of = part[order], of[order]
            at = (owner[of] & ((1 << BLOCK_LOG2) - 1)).astype(np.uint16)
            rows = packed({"keys": split(part, keys[of], parts_log2), "at": split(part, at, parts_log2)})
            yield rows.append_column("block", pa.array(np.full(rows.num_rows, block)))


def sums(ids: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct ids in order, and the sums of each column at them."""
    different, number = np.unique(ids, return_inverse=True)
    return different, [np.bincount(number, column, len(different)) for column in columns]


def look_up(asked: DataFrame, table: DataFrame) -> DataFrame:
    """For each row that asks for a key of the table: its id, and the sums of the table's other columns at all keys it asks for.

    asked: a bigint id that occurs once and an array of keys; table: `key`, a bigint hash that occurs once, and
    columns of doubles without nulls. The table is counted first. Sums of a part travel as packed arrays, too.
    """
    parts_log2 = min(max((table.count() // PART_KEYS).bit_length(), 1), PARTS_LOG2)
    row_id, names = asked.columns[0], [name for name in table.columns if name != "key"]

    def find(asked: pa.Table, table: pa.Table) -> pa.Table:
        keys, at = joined(asked["keys"], np.uint64), joined(asked["at"], np.uint16)
        sizes = pc.binary_length(asked["keys"]).to_numpy() // 8
        have = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(have)
        there, where = member(keys, have[order])
        rows = order[where[there]]
        ids = ((np.repeat(asked["block"].to_numpy(), sizes) << BLOCK_LOG2) + at)[there]
        ids, found = sums(ids, [table[name].to_numpy()[rows] for name in names])
        blocks, first = np.unique(ids >> BLOCK_LOG2, return_index=True)
        cut = lambda values: pa.array([part.tobytes() for part in np.split(values, first[1:])][: len(blocks)], pa.binary())
        at = (ids & ((1 << BLOCK_LOG2) - 1)).astype(np.uint16)
        return pa.Table.from_arrays([pa.array(blocks), cut(at), *map(cut, found)], ["block", "at", *names])

    def add_up(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        at, found = sums(joined(rows["at"], np.uint16), [joined(rows[name], np.float64) for name in names])
        return pa.Table.from_arrays([pa.array((key[0].as_py() << BLOCK_LOG2) + at.astype(np.int64)), *map(pa.array, found)], [row_id, *names])

    packs = asked.mapInArrow(lambda batches: pack_keys(batches, parts_log2), "part int, keys binary, at binary, block bigint").groupBy("part")
    parts = table.withColumn("part", F.shiftrightunsigned("key", 64 - parts_log2).cast("int")).groupBy("part")
    found = packs.cogroup(parts).applyInArrow(find, ", ".join(["block bigint, at binary", *(f"`{name}` binary" for name in names)]))
    return found.groupBy("block").applyInArrow(add_up, ", ".join([f"`{row_id}` bigint", *(f"`{name}` double" for name in names)]))
