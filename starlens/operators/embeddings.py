"""Word embeddings of README text and the nearest words of every word.

Nearest words are found exactly, by cosine similarity, on a grid over the unit
vectors. A word is compared with the words of its own and the neighbouring cells;
if its ``n`` best ones are nearer than a cell's side, no other word can be nearer, and
else it is compared again on a coarser grid. Each comparison multiplies two small blocks of
unit vectors in a grouped task and keeps each word's best ``n``. No pair of words ever
becomes a row, and no task holds more than two blocks and their neighbours.
"""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS_PER_BLOCK = 4000
#: Side of a cell that holds all unit vectors, the side below which cells aren't divided any more, and the step between grids.
WHOLE, FINEST, COARSER = 4.0, 4.0**-9, 4
#: The grid lies over so many of a vector's dimensions; words near each other are near in these, too.
GRID_DIMENSIONS = 3
NEAREST_SCHEMA = "word string, synonym string, similarity double"


def sentences(texts: DataFrame, text_col: str = "readme") -> DataFrame:
    """Non-null texts split at single spaces, empty pieces dropped (column ``words``)."""
    return texts.where(F.col(text_col).isNotNull()).select(
        F.filter(F.split(F.col(text_col), " ", -1), lambda w: w != "").alias("words")
    )


def fit_word2vec(sents: DataFrame, size: int = 3, min_count: int = 0, seed: int = 1,
                 num_partitions: int | None = None) -> Word2VecModel:
    """Skip-gram embeddings of ``size`` dimensions; every word with ``min_count`` or more uses is kept.

    Training runs on ``num_partitions`` partitions (by default one per input
    partition, at most the cluster's default parallelism), whose updates
    MLlib merges after each pass.
    """
    if num_partitions is None:
        num_partitions = max(1, min(sents.rdd.getNumPartitions(), sents.sparkSession.sparkContext.defaultParallelism))
    w2v = Word2Vec(vectorSize=size, minCount=min_count, seed=seed, inputCol="words", outputCol="vector",
                   numPartitions=num_partitions)
    return w2v.fit(sents)


def nearest_words(vectors: DataFrame, n: int = 5, words_per_block: int = WORDS_PER_BLOCK) -> DataFrame:
    """For every word, the ``n`` other words with the highest cosine similarity.

    ``vectors`` holds ``word`` and ``vector`` (as from ``Word2VecModel.getVectors``).
    Ties are broken by the synonym ascending. Columns: word, rank, synonym, similarity.
    """
    arr = vector_to_array(F.col("vector"), "float64")
    norm = F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x))
    unit = F.when(norm > 0, F.transform(arr, lambda x: x / norm)).otherwise(F.transform(arr, lambda x: x * 0.0))
    words = vectors.select("word", unit.alias("unit"), (norm > 0).alias("directed")).checkpoint()
    side = finer = WHOLE
    fullest = words.count()
    while fullest > words_per_block and finer > FINEST:
        finer /= COARSER
        held = words.where("directed").groupBy(_cell(finer)).count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
        if held < fullest:  # equal vectors stay together on any grid
            side, fullest = finer, held

    waiting, found = words, []
    while side < WHOLE:
        lists = _nearest_in_cells(waiting, words.where("directed"), side, n, words_per_block).checkpoint()
        complete = lists.where((F.col("rank") == n) & (F.col("similarity") > 1 - side**2 / 2 + 1e-9)).select("word")
        found.append(lists.join(complete, "word", "left_semi"))
        waiting = waiting.join(complete, "word", "left_anti").checkpoint()
        side *= COARSER
    found.append(_nearest_in_cells(waiting, words, WHOLE, n, words_per_block))
    return reduce(DataFrame.unionByName, found)


def _cell(side: float) -> Column:
    """The grid cell of a unit vector, as whole numbers."""
    return F.array(*(F.floor((F.coalesce(F.get("unit", F.lit(k)), F.lit(0.0)) + 1) / side) for k in range(GRID_DIMENSIONS))).alias("cell")


def _nearest_in_cells(waiting: DataFrame, words: DataFrame, side: float, n: int, words_per_block: int) -> DataFrame:
    """The ``n`` best words for each waiting one among those in its cell and the cells around it."""
    around = [(0,) * GRID_DIMENSIONS] if side == WHOLE else itertools.product((-1, 0, 1), repeat=GRID_DIMENSIONS)
    moves = F.array(*(F.array(*map(F.lit, move)) for move in around))
    asked = waiting.select("word", "unit", _cell(side), F.explode(moves).alias("move"))
    asked = asked.select("word", "unit", F.zip_with("cell", "move", lambda x, y: x + y).alias("cell"))
    held = words.select("word", "unit", _cell(side))

    # Cells with more words than a block holds are cut into blocks on either side.
    blocks = lambda rows: F.ceil(F.coalesce(F.col(rows), F.lit(1)) / words_per_block).cast("int")
    sizes = held.groupBy("cell").agg(F.count("*").alias("held")).join(asked.groupBy("cell").agg(F.count("*").alias("asked")), "cell")
    sizes = sizes.select("cell", blocks("held").alias("held_blocks"), blocks("asked").alias("asked_blocks")).checkpoint()

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("word"), F.col(f"{own}_blocks")).cast("int").alias(own)
        copied = (F.col(name).alias(name) for name in ("word", "unit", "cell"))  # new columns, as both sides may come from one table
        return rows.join(sizes, "cell").select(*copied, part, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other))

    keys = ["cell", "held", "asked"]
    # Defined here, using only numpy and pandas, so the function travels to
    # the Python workers by value.
    def block_nearest(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"word": pd.Series([], dtype=object), "synonym": pd.Series([], dtype=object),
                              "similarity": pd.Series([], dtype="float64")})
        if queries.empty or candidates.empty:
            return empty
        order = np.argsort(candidates["word"].to_numpy(), kind="stable")
        cw = candidates["word"].to_numpy()[order]
        c = np.vstack(candidates["unit"].to_numpy())[order]
        qw = queries["word"].to_numpy()
        q = np.vstack(queries["unit"].to_numpy())
        sims = np.clip(q @ c.T, -1.0, 1.0)
        sims[qw[:, None] == cw[None, :]] = -np.inf
        keep = min(n, len(cw))
        # Stable sort of negated similarity keeps candidates in word order among ties.
        best = np.argsort(-sims, axis=1, kind="stable")[:, :keep]
        rows = np.repeat(np.arange(len(qw)), keep)
        cols = best.reshape(-1)
        vals = sims[rows, cols]
        ok = np.isfinite(vals)
        return pd.DataFrame({"word": qw[rows][ok], "synonym": cw[cols][ok], "similarity": vals[ok].astype("float64")})

    partial = dealt(asked, "asked", "held").groupBy(*keys).cogroup(dealt(held, "held", "asked").groupBy(*keys)).applyInPandas(block_nearest, NEAREST_SCHEMA)
    w = Window.partitionBy("word").orderBy(F.col("similarity").desc(), F.col("synonym").asc())
    ranked = partial.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("word", "rank", "synonym", "similarity")
