import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.operators import labelling as lab

BASE = "sf0.01"


def java_whitespace_split(text):
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_valid_repos_drop_nulls_and_short_readmes(spark):
    df = spark.createDataFrame(
        [("u1", "o", "abcd"), ("u2", None, "abcd"), ("u3", "o", "abc"), ("u4", "o", None)], "url string, owner string, readme string"
    )
    assert [r.url for r in lab.valid_repos(df).collect()] == ["u1"]


def test_labels_survive_sparse_cluster_ids(spark):
    """Naive Bayes class indices are mapped back to the cluster ids they stand for."""
    texts = ["alpha beta gamma"] * 6 + ["delta epsilon zeta"] * 6 + ["eta theta iota"] * 6
    corpus = spark.createDataFrame([(f"u{i}", "o", t) for i, t in enumerate(texts)], "url string, owner string, readme string")
    labeller = lab.fit_labeller(corpus, k=3, seed=1)
    out = labeller.label(labeller.cluster(corpus)).select("readme", F.col("cluster").cast("int").alias("cluster"), "label")
    assert all(r.cluster == r.label for r in out.collect())
