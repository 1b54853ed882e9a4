"""Suggestions from who starred what, learnt as implicit feedback.

A star has no rating; that a user starred a repository at all is the signal. Users and
repositories get integer ids, their factors are fitted on all stars, and each user is
offered the best repositories that they have not starred yet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.names import norm_name
from starlens.operators.collaborative import als_estimator
from starlens.operators.matches import best_matches, by_length
from starlens.operators.recommend import rank_within
from starlens.session import run_folder

# Items fetched beyond a user's stars and first `n` ones, so that most lists don't end within a tie.
TIE_MARGIN = 10


def distinct_stars(records: DataFrame) -> DataFrame:
    """Each user and url once: user_name (normalised, never empty), url. `records` are valid messages owned by the starring user."""
    return records.select(norm_name("owner").alias("user_name"), "url").where("user_name != ''").distinct()


def number_values(values: DataFrame, column: str, id_column: str) -> DataFrame:
    """The distinct values of a column with ids from 1 on, in order; many tasks number them."""
    distinct = values.select(column, F.lit(0).alias("_all")).distinct()
    return rank_within(distinct, "_all", [F.col(column)], id_column).select(id_column, column)


def fit_stars(stars: DataFrame, blocks: int | None = None) -> ALSModel:
    """Factors of `user_id` and `item_id` from distinct stars: rank 10, 5 iterations, regularization 0.01."""
    blocks = blocks or max(10, stars.sparkSession.sparkContext.defaultParallelism)
    return als_estimator(blocks=blocks).setImplicitPrefs(True).fit(stars.select("user_id", "item_id", F.lit(1.0).alias("rating")))


def unstarred_items(model: ALSModel, stars: DataFrame, n: int) -> DataFrame:
    """For every user of `stars` enough of their best unstarred items to hold the first `n`, ties with the last one included.

    Columns: user_id, item_id, score. A user's stars may fill the top of their list, so
    users are scored in groups by their number of stars (powers of two), and lists that
    end too early are made again twice as long.
    """
    spark, folder = stars.sparkSession, run_folder(stars.sparkSession, "unstarred")
    power = F.pow(F.lit(2), F.ceil(F.log2(F.count("*"))))
    waiting = stars.groupBy("user_id").agg((power + n + TIE_MARGIN).cast("int").alias("length"))
    found = [stars.select("user_id", "item_id", F.lit(0).cast("float").alias("score")).limit(0)]
    blocks = by_length(model.itemFactors)
    while lengths := [row.length for row in waiting.select("length").distinct().collect()]:
        users = lambda m: model.userFactors.join(waiting.where(F.col("length") == m).select(F.col("user_id").alias("id")), "id", "left_semi")
        lists = [best_matches(users(m), blocks, m).select(F.col("id").alias("user_id"), "matches", F.lit(m).alias("length")) for m in lengths]
        path = f"{folder}/{len(found)}"
        reduce(DataFrame.unionAll, lists).write.parquet(path)
        lists, full = spark.read.parquet(path), F.size("matches") == F.col("length")
        # A full list may go on with items that tie with its last one, so only those above that are certain.
        least = F.when(full, F.element_at("matches", -1)["score"]).otherwise(F.lit(float("-inf")))
        items = lists.select("user_id", least.alias("least"), F.explode("matches").alias("match")).select("user_id", "least", F.col("match.id").alias("item_id"), "match.score")
        items = items.join(stars, ["user_id", "item_id"], "left_anti")
        certain = items.where("score > least").groupBy("user_id").count().where(F.col("count") >= n)
        done = lists.where(~full).select("user_id").unionAll(certain.select("user_id")).distinct()
        found.append(items.join(done, "user_id", "left_semi").select("user_id", "item_id", "score"))
        waiting = waiting.join(done, "user_id", "left_anti").withColumn("length", F.col("length") * 2)
    return reduce(DataFrame.unionAll, found)


def suggest_unstarred(model: ALSModel, stars: DataFrame, users: DataFrame, repos: DataFrame, n: int = 10) -> DataFrame:
    """Each user's `n` best unstarred repositories: user_name, rank, url, score; ties by url.

    users, repos: the id tables (`user_id, user_name` and `item_id, url`).
    """
    named = unstarred_items(model, stars, n).join(repos, "item_id").select("user_id", "url", "score")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "url")
    ranked = named.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return ranked.join(users, "user_id").select("user_name", "rank", "url", "score")
