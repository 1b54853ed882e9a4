"""The best matches by dot product of factors, found exactly.

A candidate can't score more than its length times that of the row that asks. So
candidates are put in order of length and cut into blocks: all rows are compared with the
longest candidates first, and then only with blocks that can still change their lists. The same
bound ends the comparison inside a block. Each task multiplies one block of either side,
a tile at a time; no pair of rows becomes a row of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.operators.recommend import rank_within

#: Rows of either side that a task holds.
ASKING_ROWS, OFFERED_ROWS = 10_000, 100_000
#: Rows of either side that are multiplied at a time; fewer at first, as all of those are sorted.
ASKING_TILE, OFFERED_TILE, FIRST_TILE = 256, 1024, 32
#: Matches that a task keeps before it drops all but the best.
HELD = 1 << 20
LISTS = "id int, least float, best array<struct<loss: float, id: int>>"


def by_length(offered: DataFrame, rows: int = OFFERED_ROWS) -> DataFrame:
    """The offered `id` (unique) and `features` in blocks of so many rows, the longest ones in block 0."""
    offered = offered.select("id", "features", _length(), F.lit(0).alias("_all"))
    placed = rank_within(offered, "_all", [F.col("length").desc(), F.col("id")], "place")
    return placed.select("id", "features", "length", F.floor((F.col("place") - 1) / rows).cast("int").alias("block")).checkpoint()


def _length() -> Column:
    return F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))).alias("length")


def best_matches(asking: DataFrame, offered: DataFrame, n: int, rows: int = ASKING_ROWS) -> DataFrame:
    """For each asking row the `n` offered rows with the highest dot product of `features`, ties by id.

    asking: `id` (unique) and `features`, compared so many rows to a task; offered: blocks from `by_length`.
    Columns: id, matches (an array of id and score, best first).
    """
    longest = offered.groupBy("block").agg(F.max("length").alias("longest"))
    asking = asking.select("id", "features", _length()).checkpoint()
    parts = max(1, -(-asking.count() // rows))
    asking = asking.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))

    first = _compare(asking.withColumns({"block": F.lit(0), "least": F.lit(float("-inf")).cast("float")}), offered, n).checkpoint()
    # The bound is a little wider than the rounding of scores.
    open_blocks = F.col("length") * F.col("longest") * (1 + 1e-5) >= F.col("least")
    rest = asking.join(first.select("id", "least"), "id").join(F.broadcast(longest.where("block > 0")), open_blocks)
    rest = _compare(rest.select("id", "features", "part", "block", "least"), offered, n)
    best = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, n)
    lists = first.unionAll(rest).groupBy("id").agg(best.alias("best"))
    return lists.select("id", F.transform("best", lambda x: F.struct(x["id"].alias("id"), (-x["loss"]).alias("score"))).alias("matches"))


def _compare(asking: DataFrame, offered: DataFrame, n: int) -> DataFrame:
    """The best matches of asking rows in the `block` that each row names, as far as they reach its `least` score."""

    def compare(rows: pa.Table, block: pa.Table) -> pa.Table:
        return _block_lists(rows, block, n)

    keys = ["block", "part"]
    copied = [F.col(key).alias(key) for key in keys]  # new columns, as both sides may come from one table
    dealt = offered.join(F.broadcast(asking.select(*copied).distinct()), "block").select(*copied, "id", "features")
    asking = asking.select(*keys, "id", "features", "least")
    return asking.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(compare, LISTS)


def _block_lists(rows: pa.Table, block: pa.Table, n: int) -> pa.Table:
    ids, least = rows["id"].to_numpy(), rows["least"].to_numpy().copy()
    vectors, others, other_ids = _vectors(rows), _vectors(block), block["id"].to_numpy()
    lengths = np.linalg.norm(others.astype(np.float64), axis=1)
    order = np.lexsort((other_ids, -lengths))
    order = order[_first_equals(others[order], n)]
    others, other_ids, lengths = others[order], other_ids[order], lengths[order]
    found, step = [], max(1, min(ASKING_TILE, HELD // n))
    for at in range(0, len(ids), step):
        tile = slice(at, at + step)
        found.append(_tile_lists(vectors[tile], least[tile], others, other_ids, lengths, n))
    counts, best_ids, scores = map(np.concatenate, zip(*found)) if found else (np.zeros(0, int), np.zeros(0, np.int32), np.zeros(0, np.float32))
    best = pa.StructArray.from_arrays([pa.array(-scores), pa.array(best_ids)], ["loss", "id"])
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    return pa.table({"id": pa.array(ids), "least": pa.array(least), "best": pa.ListArray.from_arrays(offsets, best)})


def _vectors(rows: pa.Table) -> np.ndarray:
    return rows["features"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1) if rows.num_rows else np.zeros((0, 1), np.float32)


def _first_equals(vectors: np.ndarray, n: int) -> np.ndarray:
    """Places of all vectors but those that equal `n` earlier ones: they tie with these and come after them."""
    order = np.lexsort(vectors.T)
    ahead, behind = vectors[order[n:]], vectors[order[:-n]]
    keep = np.ones(len(vectors), bool)
    keep[order[n:][(ahead == behind).all(axis=1)]] = False
    return np.flatnonzero(keep)


def _tile_lists(vectors: np.ndarray, least: np.ndarray, others: np.ndarray, other_ids: np.ndarray, lengths: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of matches of each vector, and their ids and scores, best first. `least` rises to the score of a full list's last one.

    Products of a whole tile only choose what may count; scores are then summed in one fixed
    order, so that equal vectors score alike wherever they stand.
    """
    own = np.linalg.norm(vectors.astype(np.float64), axis=1)
    slack = np.finfo(np.float32).eps * (vectors.shape[1] + 2)
    found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)

    def best_of(*parts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, place, score = map(np.concatenate, zip(*parts))
        order = np.lexsort((other_ids[place], -score, row))
        row, place, score = row[order], place[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        last = rank == n - 1
        least[row[last]] = np.maximum(least[row[last]], score[last])
        return row[rank < n], place[rank < n], score[rank < n]

    new, held, at, full = [], 0, 0, FIRST_TILE
    while at < len(others):
        bound = own * lengths[at]
        active = np.flatnonzero(bound * (1 + slack) >= least)
        if not len(active):
            break
        end = min(at + min(max(at, FIRST_TILE), OFFERED_TILE), len(others))
        enough = (least[active] - slack * bound[active]).astype(np.float32)
        hits = np.flatnonzero(vectors[active] @ others[at:end].T >= enough[:, None])
        row, place = active[hits // (end - at)], at + hits % (end - at)
        new.append((row, place, np.einsum("ij,ij->i", vectors[row], others[place], dtype=np.float64).astype(np.float32)))
        held, at = held + len(hits), end
        if at >= full or held > HELD:  # lists gain little before twice as many rows are seen
            found, new, held, full = best_of(found, *new), [], 0, 2 * at
    row, place, score = best_of(found, *new)
    return np.bincount(row, minlength=len(vectors)), other_ids[place], score
