import json
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from starlens.operators import labelling as lab
from starlens.sources.files import (
    read_json_snapshot, scan_json_corpus, scan_json_typed, write_json_snapshot,
)
from starlens.sources.tables import without_copies
from starlens.sources.topics import publish_topic, read_topic


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_json_array_files(spark):
    folder = tempfile.mkdtemp(prefix="json-src-")
    # Made-up repository records for the test.
    records = [{"url": "u1", "owner": "o", "readme": "text", "stars": 3, "language": "Go"}, {"url": "u2", "extra": 1}]
    write(folder, "day1.json", json.dumps(records, indent=2))
    inferred = {r.url: r for r in scan_json_corpus(spark, folder).collect()}
    assert inferred["u2"].owner is None and inferred["u1"].language == "Go"
    typed = {r.url: tuple(r) for r in scan_json_typed(spark, folder).collect()}
    assert typed == {"u1": ("u1", "o", "text", 3), "u2": ("u2", "", "", 0)}


def test_snapshot_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="snapshot-")
    df = spark.createDataFrame([("u", "o", "a b"), ("v", "p", "ü\nx")], "url string, owner string, readme string")
    write_json_snapshot(df, f"{folder}/corpus")
    write_json_snapshot(df.limit(1), f"{folder}/corpus")
    back = read_json_snapshot(spark, f"{folder}/corpus", "url string, owner string, readme string").collect()
    assert [tuple(r) for r in back] == [("u", "o", "a b")]


def test_topic_sink_appends_per_topic(spark):
    sink = os.path.join(tempfile.mkdtemp(prefix="topics-"), "topics")
    a = spark.createDataFrame([("m1",), ("m2",)], "value string")
    publish_topic(a, "daily-repos", sink)
    publish_topic(a.limit(1), "daily-repos", sink)
    publish_topic(a, "user-starred-repos", sink)
    assert read_topic(spark, sink, "daily-repos").count() == 3
    assert read_topic(spark, sink, "user-starred-repos").count() == 2


def test_boosted_trees_restore_labels(spark):
    texts = ["alpha beta gamma"] * 8 + ["delta epsilon zeta"] * 8 + ["eta theta iota"] * 8
    df = spark.createDataFrame([(f"u{i}", t, [3, 7, 12][i // 8]) for i, t in enumerate(texts)], "url string, readme string, cluster int")
    model = lab.fit_boosted_trees(df, "cluster", max_iter=3, parallelism=3)
    got = model.transform(df).select("cluster", F.col("predicted_label").cast("int").alias("p")).collect()
    assert all(r.cluster == r.p for r in got)


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_copies_count_once_and_texts_are_no_shuffle_keys(spark, broadcast_keys):
    data = [(k, f"text {k}") for k in range(30)] + [(3, "text 3"), (4, "other"), (4, None), (4, None), (None, "a"), (None, "a"), (None, "b")]
    rows = spark.createDataFrame(data, "id long, text string")
    found = without_copies(rows, "id", broadcast_keys)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(set(data), key=repr)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" in plan and not re.search(r"hashpartitioning\([^)]*text", plan)
    assert without_copies(rows.limit(0), "id").count() == 0
