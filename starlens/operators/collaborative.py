"""Collaborative filtering with alternating least squares (explicit ratings).

Splitting, fitting, scoring and top-n lists all run as Spark jobs: MLlib's ALS
shuffles factor blocks per iteration, and top-n lists compare blocks of factors
(``matches``).
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.matches import best_matches, by_length

DEFAULT_SEED = 42
TRAIN_SHARE = 0.8


def split_ratings(ratings: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign every row to 'train' or 'test' independently, with probability ``weights``.

    A hash of the seed, the row's values and its number among identical rows
    decides, so a split depends on nothing else: not on files, partitions or cores.
    """
    share = weights[0] / (weights[0] + weights[1])
    counted = ratings.groupBy(*ratings.columns).agg(F.count("*").alias("_copies"))
    rows = counted.select(*ratings.columns, F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy"))
    draw = F.pmod(F.xxhash64(F.lit(seed), *ratings.columns, "_copy"), F.lit(1 << 30)) / (1 << 30)
    return rows.withColumn("side", F.when(draw < share, F.lit("train")).otherwise(F.lit("test"))).drop("_copy")


def als_estimator(rank: int = 10, max_iter: int = 5, reg: float = 0.01, seed: int = DEFAULT_SEED,
                  cold_start: str = "drop", blocks: int = 10) -> ALS:
    return ALS(
        rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
        userCol="user_id", itemCol="item_id", ratingCol="rating",
        coldStartStrategy=cold_start, implicitPrefs=False,
        numUserBlocks=blocks, numItemBlocks=blocks,
    )


def fit_als(train: DataFrame, rank: int = 10, max_iter: int = 5, reg: float = 0.01, seed: int = DEFAULT_SEED,
            blocks: int | None = None) -> ALSModel:
    """Explicit-feedback ALS (rank 10, 5 iterations, regularization 0.01 by default).

    Users and items are split into ``blocks`` factor blocks each (by default
    the cluster's default parallelism, at least 10), so every iteration runs
    as many parallel solves as the cluster has cores.
    """
    if blocks is None:
        blocks = max(10, train.sparkSession.sparkContext.defaultParallelism)
    return als_estimator(rank, max_iter, reg, seed, blocks=blocks).fit(train.select("user_id", "item_id", "rating"))


def score_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` (dot product of factors); pairs with an unseen user or item are dropped."""
    model = model.copy()
    model.setColdStartStrategy("drop")
    return model.transform(pairs)


def evaluate_split(model: ALSModel, split: DataFrame) -> DataFrame:
    """One row: n_train, n_test, n_scored and the RMSE over scored test pairs (null if none).

    Counts and the error are taken in one aggregate over the split rows plus
    the scored test rows.
    """
    counted = split.select(
        "side", F.col("rating").cast("double").alias("rating"), F.lit(None).cast("double").alias("prediction")
    )
    scored = score_pairs(model, split.where(F.col("side") == "test")).select(
        F.lit("scored").alias("side"),
        F.col("rating").cast("double").alias("rating"),
        F.col("prediction").cast("double").alias("prediction"),
    )
    rows = counted.unionByName(scored)
    err = F.pow(F.col("rating") - F.col("prediction"), 2)
    return rows.agg(
        F.count_if(F.col("side") == "train").alias("n_train"),
        F.count_if(F.col("side") == "test").alias("n_test"),
        F.count_if(F.col("side") == "scored").alias("n_scored"),
        F.sqrt(F.avg(F.when(F.col("side") == "scored", err))).alias("rmse"),
    )


def join_ratings_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner join of ratings and predictions on (user_id, item_id); repeated pairs multiply."""
    return ratings.join(predictions.select("user_id", "item_id", "prediction"), ["user_id", "item_id"])


def rating_mse(pairs: DataFrame) -> DataFrame:
    """Mean squared error of (rating, prediction) pairs; one row ``n, mse``."""
    err = F.pow(F.col("rating").cast("double") - F.col("prediction").cast("double"), 2)
    return pairs.agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse"))


def rating_rmse(pairs: DataFrame) -> DataFrame:
    """Root mean squared error of (rating, prediction) pairs; one row ``n, rmse`` (null when empty)."""
    err = F.pow(F.col("rating").cast("double") - F.col("prediction").cast("double"), 2)
    return pairs.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err)).alias("rmse"))


def self_join_mse(model: ALSModel, ratings: DataFrame) -> DataFrame:
    """MSE of ratings joined with their own predictions on (user_id, item_id).

    The join multiplies a pair rated n times into n * n rows. All of a pair's
    predictions are the same dot product, so the same figures are computed
    per pair instead: the pair adds n * n joined rows and n times its summed
    squared error. A pair rated very often then costs one row, not n * n.
    One row: n_joined, mse.
    """
    scored = score_pairs(model, ratings)
    per_pair = scored.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pow(F.col("rating").cast("double") - F.col("prediction").cast("double"), 2)).alias("sse"),
    )
    totals = per_pair.agg(
        F.sum(F.col("n") * F.col("n")).alias("n_joined"), F.sum(F.col("n") * F.col("sse")).alias("sse")
    )
    return totals.select(F.col("n_joined").cast("long").alias("n_joined"), (F.col("sse") / F.col("n_joined")).alias("mse"))


def _ranked_lists(asking: DataFrame, offered: DataFrame, owner_col: str, other_col: str, n: int, owners: DataFrame | None) -> DataFrame:
    if owners is not None:
        asking = asking.join(owners.select(F.col(owner_col).alias("id")), "id", "left_semi")
    lists = best_matches(asking, by_length(offered), n).select(F.col("id").alias(owner_col), F.posexplode("matches").alias("place", "match"))
    return lists.select(owner_col, (F.col("place") + 1).alias("rank"), F.col("match.id").alias(other_col), "match.score")


def top_items_per_user(model: ALSModel, n: int = 10, users: DataFrame | None = None) -> DataFrame:
    """The ``n`` highest-scored items of every user (or of ``users``); ties by item id.

    Columns: user_id, rank, item_id, score. Items a user already rated are not excluded.
    """
    return _ranked_lists(model.userFactors, model.itemFactors, "user_id", "item_id", n, users)


def top_users_per_item(model: ALSModel, n: int = 10, items: DataFrame | None = None) -> DataFrame:
    """The ``n`` highest-scored users of every item (or of ``items``); ties by user id.

    Columns: item_id, rank, user_id, score.
    """
    return _ranked_lists(model.itemFactors, model.userFactors, "item_id", "user_id", n, items)


def smallest_ids(ratings: DataFrame, column: str, n: int = 3) -> DataFrame:
    """The ``n`` smallest distinct values of ``column``, ranked 1..n.

    Distinct values are found with a shuffled aggregate and the smallest are
    taken with a per-partition top-n merge, so only n rows reach the final task.
    """
    ids = ratings.select(F.col(column).alias("id")).where(F.col("id").isNotNull()).distinct()
    smallest = ids.orderBy("id").limit(n)
    w = Window.orderBy("id")
    return smallest.select(
        F.lit(column).alias("id_column"), F.row_number().over(w).cast("int").alias("rank"), "id"
    )
