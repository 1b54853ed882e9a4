import numpy as np
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.types import StructType

from starlens.operators.embeddings import fit_word2vec, nearest_words, sentences
from starlens.plans import streams
from tests.conftest import data_dir


def brute_force(vectors, n):
    words = sorted(vectors)
    mat = np.array([vectors[w] for w in words], dtype=np.float64)
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    sims = unit @ unit.T
    out = {}
    for i, w in enumerate(words):
        order = sorted((j for j in range(len(words)) if j != i), key=lambda j: (-sims[i, j], words[j]))[:n]
        out[w] = [(words[j], sims[i, j]) for j in order]
    return out


def test_nearest_words_equal_brute_force_across_blocks(spark):
    texts = spark.createDataFrame([(" ".join(f"w{(i * 7 + j) % 60}" for j in range(12)),) for i in range(80)], "readme string")
    model = fit_word2vec(sentences(texts), size=3, min_count=0)
    vectors = {r.word: np.asarray(r.vector, dtype=np.float64) for r in model.getVectors().collect()}
    want = brute_force(vectors, 5)
    for block in (1000, 7):
        got = {}
        for r in nearest_words(model.getVectors(), 5, words_per_block=block).collect():
            got.setdefault(r.word, []).append((r.rank, r.synonym, r.similarity))
        assert got.keys() == want.keys()
        for w, lst in got.items():
            lst.sort()
            assert [s for _, s, _ in lst] == [s for s, _ in want[w]]
            assert all(abs(v - e) < 1e-6 for (_, _, v), (_, e) in zip(lst, want[w]))


def test_nearest_words_on_grids_of_several_sizes(spark):
    # Made-up vectors: a dense bundle, scattered words, equal vectors and one without direction.
    rng = np.random.default_rng(3)
    dense = np.array([1.0, 0.2, -0.4, 0.3]) + rng.normal(0, 0.004, (300, 4))
    rows = [*dense, *rng.normal(0, 1, (80, 4)), *[np.array([0.0, 1.0, 1.0, 0.0])] * 30, np.zeros(4)]
    vectors = spark.createDataFrame([(f"w{k}", Vectors.dense(row)) for k, row in enumerate(rows)], StructType().add("word", "string").add("vector", VectorUDT()))
    unit = np.array([row / (np.linalg.norm(row) or 1) for row in rows])
    got = {}
    for r in nearest_words(vectors, 5, words_per_block=20).collect():
        got.setdefault(int(r.word[1:]), {})[r.rank] = (int(r.synonym[1:]), r.similarity)
    assert len(got) == len(rows)
    for k, found in got.items():
        others = np.delete(unit @ unit[k], k)
        assert np.allclose([found[rank][1] for rank in range(1, 6)], np.sort(others)[::-1][:5])
        assert all(abs(unit[other] @ unit[k] - score) < 1e-9 and other != k for other, score in found.values())


def test_synonym_job_laws(spark):
    rows = streams.word2vec_synonyms(spark, data_dir("sf0.001")).collect()
    assert rows
    by_word = {}
    for r in rows:
        assert -1 <= r.similarity <= 1 and r.synonym != r.word
        by_word.setdefault(r.word, []).append((r.rank, r.similarity))
    for lst in by_word.values():
        sims = [s for _, s in sorted(lst)]
        assert sims == sorted(sims, reverse=True)
