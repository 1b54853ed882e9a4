"""Group near copies by SimHash fingerprints that differ in few bits.

Distinct fingerprints are joined with themselves through binary tries. Of two
fingerprints at most `MOST_BITS` apart, one of `MOST_BITS + 1` bit fields is the
same, so each field in turn is put first and only fingerprints that agree on it
share a trie. There, pairs of nodes go down together from the root, add up the
bits in which their paths differ, and are dropped once these are too many or
once all fingerprints below them are known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.batches import add_columns, keep_columns, without
from starlens.llm.components import smallest_reachable
from starlens.llm.words import split_words
from starlens.session import ensure_lineage_checkpoints

SHINGLE = 4
MOST_BITS = 4
SEED = 42
#: Fingerprints that one trie holds; of a field value with more, each two parts of this size share a trie.
TRIE_SIZE = 100_000
#: Pairs of nodes that go down a trie together in one step.
PAIRS = 1 << 20


def fingerprints(docs: DataFrame) -> DataFrame:
    """Documents with `fingerprint`, a signed 64-bit SimHash of their four-word shingles.

    A null or wordless text has fingerprint 0; a text of under four words is one shingle.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, lower=True)
        joined, begin = words.texts()
        data, counts = joined.buffers()[2].to_pybytes(), np.diff(words.first)
        starts = np.flatnonzero((words.room() >= SHINGLE) | (np.arange(len(words.starts)) == words.first[words.text_of]))
        last = np.minimum(starts + SHINGLE, words.first[words.text_of[starts] + 1]) - 1
        ends = begin[last] + words.ends[last] - words.starts[last]
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(begin[starts].tolist(), ends.tolist())), np.uint64, len(starts))
        out, filled = np.zeros((len(texts), 8), np.uint8), np.flatnonzero(counts)
        if len(filled):
            first = np.searchsorted(starts, words.first[filled])
            total = np.diff(np.append(first, len(starts)))
            ones = np.add.reduceat(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), first, axis=0, dtype=np.int32)
            out[filled] = np.packbits(2 * ones > total[:, None], axis=1)
        return [pa.array(out.view(np.int64).reshape(-1))]

    return add_columns(docs, "fingerprint bigint", compute)


def group_near_copies(docs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Documents with `fingerprint` and `component_id`, the smallest `doc_id` reachable over links.

    docs: any columns, `doc_id` and `text` among them. Documents are linked if
    their fingerprints differ in at most `most_bits` bits, those without words
    too. Repeated rows are in one group; a group in which no row has an id has a
    null `component_id`. Columns named like the new ones are replaced.
    """
    ensure_lineage_checkpoints(docs.sparkSession)
    marked = fingerprints(docs)
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("_least")).checkpoint()
    roots = smallest_reachable(links(distinct.select("fingerprint"), most_bits)).withColumnRenamed("node", "fingerprint")
    distinct = distinct.join(roots, "fingerprint", "left").withColumn("_root", F.coalesce("root", "fingerprint"))
    least = distinct.groupBy("_root").agg(F.min("_least").alias("component_id"))
    groups = distinct.select("fingerprint", "_root").join(least, "_root").select("fingerprint", "component_id")
    return without(marked, ["component_id"]).join(groups, "fingerprint")


def keep_one_of_each(docs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents, columns unchanged, without near copies: of each group the row with the smallest id and text stays."""

    def first_rows(own: DataFrame) -> DataFrame:
        grouped = group_near_copies(own, most_bits)
        group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
        order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
        row = F.struct(*(F.col(f"`{c}`") for c in own.columns))
        return grouped.groupBy(group.alias("_group")).agg(F.min_by(row, order).alias("_row")).select("_row.*")

    return keep_columns(docs, ["fingerprint", "component_id"], first_rows)


def links(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Links `a`, `b` that connect just what pairs of fingerprints at most `most_bits` apart connect."""
    edges = np.linspace(0, 64, most_bits + 2).astype(int).tolist()
    fields = [F.struct(F.lit(start).alias("turn"), rotated(start, stop - start)) for start, stop in zip(edges, edges[1:])]
    keyed = distinct.select("fingerprint", F.explode(F.array(*fields)).alias("x")).select("fingerprint", "x.*")
    parts = keyed.groupBy("turn", "field").count().where(F.col("count") > TRIE_SIZE).select("turn", "field", F.ceil(F.col("count") / TRIE_SIZE).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: (k != own) | (F.col("parts") == 1)), lambda k: F.least(k, own) * F.col("parts") + F.greatest(k, own))
    dealt = keyed.join(parts, ["turn", "field"], "left").withColumn("parts", F.greatest(F.coalesce("parts", F.lit(1)), F.lit(1)))
    tries = dealt.select("fingerprint", "turn", F.xxhash64("turn", "field").alias("field"), F.explode(pairs).alias("pair")).repartition("field", "pair")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if len(batch)]
        if rows:
            prints, turn, field, pair = (column.to_numpy() for column in pa.Table.from_batches(rows).columns)
            bits, turn = prints.view(np.uint64), turn.astype(np.uint64)
            turned = np.where(turn > 0, (bits << turn) | (bits >> ((np.uint64(64) - turn) % np.uint64(64))), bits)
            order = np.lexsort((turned, pair, field))
            trie = np.flatnonzero((np.diff(field[order], prepend=0) != 0) | (np.diff(pair[order], prepend=0) != 0) | (np.arange(len(order)) == 0))
            root = connect(turned[order], trie, most_bits)
            at = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[order][at]), pa.array(prints[order][root[at]])], ["a", "b"])

    return tries.mapInArrow(join, "a bigint, b bigint")


def rotated(start: int, size: int):
    """The field of `size` bits that follows the first `start`."""
    return F.shiftrightunsigned(F.shiftleft("fingerprint", start), 64 - size).alias("field")


def connect(values: np.ndarray, tries: np.ndarray, most_bits: int) -> np.ndarray:
    """For each fingerprint the first one that links connect it with; values are sorted within each trie."""
    root = np.arange(len(values))
    ends = np.append(tries[1:], len(values))
    for budget in sorted({1, most_bits // 2, most_bits} - {0}) or [0]:
        changes = np.cumsum(np.diff(root, prepend=root[:1]) != 0)
        stack = [(0, np.array([tries, ends, tries, ends]), np.zeros(len(tries), np.int64))]
        found = []
        while stack:
            depth, pair, apart = stack.pop()
            a, a_end, b, b_end = pair
            same = a == b
            one = (a_end - a == 1) & (b_end - b == 1)
            found.append(pair[::2, one & ~same & (np.bitwise_count(values[a] ^ values[b]) <= budget)])
            settled = (changes[a_end - 1] == changes[a]) & (changes[b_end - 1] == changes[b]) & (root[a] == root[b])
            go = ~one & ~settled
            pair, apart, same = pair[:, go], apart[go], same[go]
            if not pair.shape[1]:
                continue
            if pair.shape[1] > PAIRS:
                half = pair.shape[1] // 2
                stack += [(depth, pair[:, :half], apart[:half]), (depth, pair[:, half:], apart[half:])]
                continue
            stack.append((depth + 1, *children(values, depth, pair, apart, same, budget)))
        root = merge(root, np.concatenate(found, axis=1))
    return root


def children(values: np.ndarray, depth: int, pair: np.ndarray, apart: np.ndarray, same: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the two nodes' children that are within budget."""
    a, a_end, b, b_end = pair
    a_half, b_half = split(values, depth, a, a_end), split(values, depth, b, b_end)
    near = apart < budget
    out = [
        (np.array([a, a_half, b, b_half]), apart),
        (np.array([a_half, a_end, b_half, b_end]), apart),
        (np.array([a, a_half, b_half, b_end])[:, near], apart[near] + 1),
        (np.array([a_half, a_end, b, b_half])[:, near & ~same], apart[near & ~same] + 1),
    ]
    pair, apart = np.concatenate([x for x, _ in out], axis=1), np.concatenate([x for _, x in out])
    alive = (pair[1] > pair[0]) & (pair[3] > pair[2]) & ((pair[0] != pair[2]) | (pair[1] - pair[0] > 1))
    return pair[:, alive], apart[alive]


def split(values: np.ndarray, depth: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where the second child of each node begins, by bisection for the first value with this bit set."""
    low, high, shift = start.copy(), end.copy(), np.uint64(63 - depth)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        ones = (values[np.minimum(middle, len(values) - 1)] >> shift & np.uint64(1)).astype(bool)
        high = np.where(open_ & ones, middle, high)
        low = np.where(open_ & ~ones, middle + 1, low)
    return low


def merge(root: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Roots after these links as well."""
    a, b = found
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (jump := new[new] != new).any():
            new[jump] = new[new[jump]]
        if (new == root).all():
            return root
        root = new
