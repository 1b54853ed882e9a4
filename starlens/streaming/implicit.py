"""Implicit ratings from social posts: who links to which repository, and how often.

The stream keeps the ids of the posts it has counted as state, so a post delivered again, however late,
adds nothing. Each micro-batch stores what it adds to the counts under its own folder; a batch
replayed after a failure replaces that. The counts are the sums over all batches, so neither
the order of arrival nor a restart changes them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlens.functions.names import norm_name
from starlens.functions.urls import DEFAULT_HOSTS, ForgeHosts
from starlens.streaming.sinks import batch_writer

MENTIONS = "user_name string, url string, n_posts bigint, last_at timestamp"


def linked_repos(text: Column, hosts: ForgeHosts = DEFAULT_HOSTS) -> Column:
    """Distinct web urls of the repositories that a text links to, without dots at the end.

    Links are looked for from every place on, so one that begins inside another counts too.
    """
    name = "[A-Za-z0-9_.-]"
    pattern = f"(?=({re.escape(hosts.web_root)}/{name}+/{name}*[A-Za-z0-9_-]))"
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)))


def linking_posts(posts: DataFrame, hosts: ForgeHosts = DEFAULT_HOSTS) -> DataFrame:
    """Posts of named users that link to a repository: post_id, created_at, user_name (normalised), urls."""
    found = posts.select("post_id", "created_at", norm_name("user_name").alias("user_name"), linked_repos(F.col("text"), hosts).alias("urls"))
    return found.where((F.col("user_name") != "") & (F.size("urls") > 0))


def count_mentions(posts: DataFrame) -> DataFrame:
    """Per user and url the number of ``linking_posts`` and the latest one's time; each post must be there once."""
    return posts.select("user_name", "created_at", F.explode("urls").alias("url")).groupBy("user_name", "url").agg(
        F.count("*").alias("n_posts"), F.max("created_at").alias("last_at"))


def start_rating_stream(posts: DataFrame, folder: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Count the links of a stream of posts into ``folder``; without ``processing_time`` it ends when all landed posts are read.

    Only posts with links take up state. No watermark limits it, because late posts count like others; a
    session of ``build_session`` keeps it on the executors' disks.
    """
    write = batch_writer(f"{folder}/mentions")
    stream = linking_posts(posts).dropDuplicates(["post_id"]).writeStream.foreachBatch(lambda batch, number: write(count_mentions(batch), number))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return stream.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_implicit_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The counts so far: user_name, url, n_posts, last_at."""
    added = spark.read.schema(MENTIONS).parquet(f"{folder}/mentions")
    return added.groupBy("user_name", "url").agg(F.sum("n_posts").alias("n_posts"), F.max("last_at").alias("last_at"))
