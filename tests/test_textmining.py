import math
from collections import Counter

import pytest

from starlens.operators import textmining as tm
from starlens.plans import ingest, textmining
from tests.conftest import data_dir

COMMON = {"a", "the", "an", "have", "had", "and", "you", "it", "or", "at"}


def test_idf_example(spark):
    docs = spark.createDataFrame([(1, ["x", "x", "y"]), (2, ["y"])], "id int, words array<string>")
    got = {r.term: r.idf for r in tm.idf_weights(docs).collect()}
    assert got["x"] == pytest.approx(math.log(1.5)) and got["y"] == pytest.approx(0.0)
    tfidf = {(r.id, r.term): (r.tf, r.tfidf) for r in tm.tfidf_weights(docs, ["id"]).collect()}
    assert tfidf[(1, "x")] == (2, pytest.approx(2 * math.log(1.5)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_text_mining_matches_brute_force(spark, folder):
    base = data_dir(folder)
    payloads = {r.response_id: r.plaincontent for r in ingest.decode_readme_payloads(spark, base).collect()}
    from tests.brute_force import drop_trailing_empty, split_lines

    lines = [(rid, no, line) for rid, text in payloads.items() if text is not None
             for no, line in enumerate(split_lines(text))]
    got_lines = sorted(tuple(r) for r in textmining.readme_lines(spark, base).collect())
    assert got_lines == sorted(lines)

    docs = {(rid, no): [w for w in drop_trailing_empty(line.lower().split(" ")) if w not in COMMON] for rid, no, line in lines}
    got_docs = {(r.response_id, r.line_no): r.words for r in textmining.tokenize_without_common(spark, base).collect()}
    assert got_docs == docs

    words = Counter(w for _, _, line in lines for w in line.split(" ") if w)
    assert {r.word: r.n for r in textmining.word_count(spark, base).collect()} == dict(words)
    assert textmining.count_lines_with_token(spark, base).first().n_lines == sum(
        "a" in line.split(" ") for _, _, line in lines)
    subs = {r.needle: r.n_lines for r in textmining.count_lines_with_substrings(spark, base).collect()}
    assert subs == {n: sum(n in line for _, _, line in lines) for n in ("a", "b")}

    n = len(docs)
    df = Counter(t for words_ in docs.values() for t in set(words_))
    idf = {r.term: (r.df, r.idf) for r in textmining.idf_weights(spark, base).collect()}
    assert idf.keys() == df.keys()
    for t, (d, v) in idf.items():
        assert d == df[t] and v == pytest.approx(math.log((n + 1) / (df[t] + 1)))
    expected = {}
    for key, words_ in docs.items():
        for term, tf in Counter(words_).items():
            expected[(*key, term)] = (tf, tf * math.log((n + 1) / (df[term] + 1)))
    got = {(r.response_id, r.line_no, r.term): (r.tf, r.tfidf) for r in textmining.tfidf_weights(spark, base).collect()}
    assert got.keys() == expected.keys()
    for key, (tf, value) in got.items():
        assert tf == expected[key][0] and value == pytest.approx(expected[key][1])
