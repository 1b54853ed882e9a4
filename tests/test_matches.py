"""Best matches by dot product, against a comparison of all pairs."""

import numpy as np

from starlens.operators.matches import best_matches, by_length

FACTORS = "id int, features array<float>"


def rows(vectors):
    return [(k, [float(x) for x in vector]) for k, vector in enumerate(vectors)]


def test_matches_over_many_blocks_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    # Made-up factors: lengths differ, some are equal (more than a list holds), and some rows have no direction.
    asking = rng.normal(size=(90, 4)).astype(np.float32)
    offered = (rng.normal(size=(700, 4)) * rng.lognormal(0, 1, size=(700, 1))).astype(np.float32)
    offered[200:260] = offered[np.argmax(np.linalg.norm(offered, axis=1))]
    asking[5], offered[300:320] = 0, 0
    blocks = by_length(spark.createDataFrame(rows(offered), FACTORS), rows=50)
    assert blocks.groupBy("block").count().where("count = 50").count() == 14
    people = spark.createDataFrame(rows(asking), FACTORS)
    scores = (asking[:, None].astype(np.float64) * offered[None]).sum(axis=2).astype(np.float32)
    for n in (10, 120):
        found = {row.id: [tuple(match) for match in row.matches] for row in best_matches(people, blocks, n, rows=20).collect()}
        assert set(found) == set(range(90))
        for k, own in enumerate(scores):
            best = np.lexsort((np.arange(700), -own))[:n]
            assert [other for other, _ in found[k]] == best.tolist()
            assert np.allclose([score for _, score in found[k]], own[best], atol=1e-5)


def test_few_offered_rows_are_all_listed(spark):
    people, offered = (spark.createDataFrame(rows(np.eye(3)), FACTORS) for _ in range(2))
    found = best_matches(people, by_length(offered, rows=2), 10).collect()
    assert {row.id: [match.id for match in row.matches] for row in found} == {0: [0, 1, 2], 1: [1, 0, 2], 2: [2, 0, 1]}
    assert best_matches(people, by_length(offered.where("id < 0")), 10).where("size(matches) > 0").isEmpty()
