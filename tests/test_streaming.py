import json
import os
import re
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from starlens.plans import recommendations, streams
from starlens.operators import recommend as rec
from tests.conftest import data_dir

BASE = "sf0.001"


def messages(folder=BASE):
    return pq.read_table(f"{data_dir(folder)}/repo_messages.parquet").to_pylist()


def test_subscribe_by_pattern_names_and_latest(spark):
    rows = messages()
    want = {r["seq"] for r in rows if re.fullmatch(r".*-repos", r["topic"])}
    got = streams.subscribe_repo_topics(spark, data_dir(BASE))
    assert {r.seq for r in got.collect()} == want and got.count() == len(want)
    assert streams.subscribe_repo_topics(spark, data_dir(BASE), start="latest").count() == 0
    named = {r["seq"] for r in rows if r["topic"] == "daily-repos"}
    listed = streams.subscribe_repo_topics(spark, data_dir(BASE), pattern="daily-repos")
    assert {r.seq for r in listed.collect()} == named


def test_infer_json_matches_brute_force(spark):
    expected = {}
    for r in messages("odd"):
        if r["topic"] != "daily-repos":
            continue
        try:
            v = json.loads(r["value"])
        except (TypeError, ValueError):
            continue
        if not isinstance(v, dict):
            continue
        s = {k: v.get(k) if isinstance(v.get(k), str) else None for k in ("url", "owner", "readme")}
        stars = v.get("stars")
        stars = stars if isinstance(stars, int) and not isinstance(stars, bool) and -(2**63) <= stars < 2**63 else None
        expected[r["seq"]] = (sorted(set(v)), s["url"], s["owner"], s["readme"], stars)
    got = {r.seq: (r.keys, r.url, r.owner, r.readme, r.stars) for r in streams.stream_infer_json(spark, data_dir("odd"), "1 second").collect()}
    assert got == expected


def bucket_of(ts):
    ts = ts.astimezone(timezone.utc)
    floored = ts.replace(minute=ts.minute - ts.minute % 10, second=0, microsecond=0)
    return floored.strftime("%y-%m-%d/%H%M/%S")


def test_archive_stream_keeps_every_row(spark):
    rows = pq.read_table(f"{data_dir(BASE)}/posts.parquet").to_pylist()
    got = sorted((r.post_id, r.bucket, r.text) for r in streams.stream_archive_posts(spark, data_dir(BASE)).collect())
    assert got == sorted((r["post_id"], bucket_of(r["arrived_at"]), r["text"]) for r in rows)


def test_archive_of_small_buckets_is_read_by_few_tasks(spark):
    folder = tempfile.mkdtemp(prefix="posts-")
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    # Made-up posts, one in each bucket, and some that are repeated, empty or lack a text or an id.
    posts = [(n, start + timedelta(minutes=10 * n), f"post {n}") for n in range(300)]
    posts += [(7, start, "again"), (7, start, "again"), (8, start, ""), (9, start, None), (None, start, "no id")]
    spark.createDataFrame(posts, "post_id long, arrived_at timestamp, text string").write.parquet(f"{folder}/posts.parquet")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    try:
        archived = streams.stream_archive_posts(spark, folder)
        assert archived.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        got = sorted(map(repr, ((r.post_id, r.bucket, r.text) for r in archived.collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert got == sorted(repr((n, bucket_of(at), text)) for n, at, text in posts)


def test_keyword_relay_matches_brute_force(spark):
    folder = "odd"
    posts = pq.read_table(f"{data_dir(folder)}/posts.parquet").to_pylist()
    keywords = pq.read_table(f"{data_dir(folder)}/tracked_keywords.parquet").to_pylist()
    topics_of = {}
    for k in keywords:
        topics_of.setdefault(k["keyword"].lower(), set()).add(k["topic"])
    expected = set()
    for p in posts:
        for token in {t.lower() for t in p["text"].split()}:
            for topic in topics_of.get(token, ()):
                expected.add((p["post_id"], topic, p["text"]))
    got = streams.stream_keyword_relay(spark, data_dir(folder)).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_streams_read_tables_written_as_folders(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    spark.read.parquet(f"{data_dir(BASE)}/repo_messages.parquet").repartition(3).write.parquet(f"{folder}/repo_messages.parquet")
    got = streams.subscribe_repo_topics(spark, folder)
    want = streams.subscribe_repo_topics(spark, data_dir(BASE))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
