import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starlens.functions.codec import decode_base64_text
from starlens.functions.text import (
    clean_readme, clean_readme_joined, default_stop_words, drop_trailing_empty, split_lines,
    tokenize_without_common, whitespace_tokens,
)
from starlens.functions.urls import first_link_target, readme_api_url, repo_name, web_url
from starlens.plans import ingest
from tests import brute_force as ref
from tests.conftest import data_dir

CLEAN_CASES = [
    ("# Forge 3.0: a FAST engine\nfor the web", "forge fast engine web", "forge fast enginefor web"),
    ("x y z data k", "x data k", "data"),
    ("utf8mb4 café", "utf mb caf", "utf mb caf"),
    ("data the data", "data data", "data data"),
    ("1234 !!", "", ""),
    (None, None, None),
]


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clean_cases(spark):
    df = one_column(spark, [c[0] for c in CLEAN_CASES])
    rows = df.select(clean_readme("v").alias("a"), clean_readme_joined("v").alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [(c[1], c[2]) for c in CLEAN_CASES]


def test_single_letter_runs_follow_five_passes(spark):
    stops = set(default_stop_words())
    texts = [" ".join("q" * 1 for _ in range(n)) + " data" for n in (1, 2, 3, 31, 32, 40)]
    texts += ["b c d e f g h i j k l m n o p q r s t u v w x y z"]
    got = one_column(spark, texts).select(clean_readme("v").alias("c")).collect()
    assert [r.c for r in got] == [ref.clean(t, stops) for t in texts]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_and_clean_match_brute_force(spark, folder):
    stops = set(default_stop_words())
    base = data_dir(folder)
    table = pq.read_table(f"{base}/api_responses.parquet").to_pylist()
    expected = {}
    for r in table:
        if r["kind"] == "readme" and r["status"] == 200:
            obj = ref.body_object(r["body"])
            text = ref.decode_content(obj.get("content") if obj else None)
            expected[r["response_id"]] = (text, ref.clean(text, stops), ref.clean_joined(text, stops))
    payloads = {r.response_id: r.plaincontent for r in ingest.decode_readme_payloads(spark, base).collect()}
    cleaned = {r.response_id: r.readme for r in ingest.clean_readmes(spark, base).collect()}
    joined = {r.response_id: r.readme for r in ingest.clean_readmes_joined(spark, base).collect()}
    assert payloads == {k: v[0] for k, v in expected.items()}
    assert cleaned == {k: v[1] for k, v in expected.items()}
    assert joined == {k: v[2] for k, v in expected.items()}


def test_base64_edges(spark):
    # Made-up payloads: valid wrapped text, junk, bad padding, bad bytes.
    values = ["aGVs\nbG8=\n", "!!!", "aGVsbG8", "", None, "aGVsbA==", "aGVsbA=", "/w==", "aGVs\r\nbG8="]
    got = one_column(spark, values).select(decode_base64_text(F.col("v")).alias("t")).collect()
    assert [r.t for r in got] == [ref.decode_content(v) for v in values]
    assert got[0].t == "hello" and got[1].t is None and got[7].t == "�"


def test_url_forms(spark):
    df = one_column(spark, [
        "https://gitforge.example/o/r", "https://api.gitforge.example/repos/o/r", "o/r/", "abc", None,
    ])
    rows = df.select(
        readme_api_url(F.col("v")).alias("readme"), web_url(F.col("v")).alias("web"), repo_name(F.col("v")).alias("name")
    ).collect()
    assert rows[0].readme == rows[1].readme == "https://api.gitforge.example/repos/o/r/readme"
    assert rows[1].web == "https://gitforge.example/o/r"
    assert [r.name for r in rows] == ["r", "r", "", "abc", None]


def test_first_link_target(spark):
    df = one_column(spark, ['<https://h.example/p2>; rel="next", <https://h.example/p1>; rel="first"', "xno-bracket", ""])
    got = [r.t for r in df.select(first_link_target(F.col("v")).alias("t")).collect()]
    assert got == ["https://h.example/p2", "no-bracket", ""]


def test_line_splitting_and_tokens(spark):
    texts = ["a\nb", "a\r\n\r\nb\n", "", "\n", "x\ry"]
    got = one_column(spark, texts).select(split_lines("v").alias("l")).collect()
    assert [r.l for r in got] == [ref.split_lines(t) for t in texts]
    lines = ["The web  and It", "a the an have had and you it or at", "Tab\there ", "   "]
    got = one_column(spark, lines).select(tokenize_without_common("v").alias("w")).collect()
    assert got[0].w == ["web", ""]
    assert got[1].w == [] and got[2].w == ["tab\there"] and got[3].w == []


def test_drop_trailing_empty(spark):
    df = spark.createDataFrame([(["a", "", "b", "", ""],), ([""],), (["", "x"],), ([],)], "v array<string>")
    got = [r.v for r in df.select(drop_trailing_empty(F.col("v")).alias("v")).collect()]
    assert got == [["a", "", "b"], [], ["", "x"], []]


def test_whitespace_tokens(spark):
    got = one_column(spark, ["#A b c\n\td  "]).select(whitespace_tokens("v").alias("t")).first().t
    assert got == ["#A", "b", "c", "d"]
