import math
import shutil

import numpy as np
import pytest

from starlens.operators import collaborative as cf
from tests.conftest import data_dir

BASE = "sf0.001"


def factors(model):
    users = {r.id: np.asarray(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    items = {r.id: np.asarray(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    return users, items


def test_mse_and_rmse_of_fixed_pairs(spark):
    pairs = spark.createDataFrame([(4.0, 3.0), (2.0, 5.0)], "rating double, prediction double")
    assert cf.rating_mse(pairs).first().mse == pytest.approx(5.0)
    assert cf.rating_rmse(pairs).first().rmse == pytest.approx(math.sqrt(5.0))
    empty = spark.createDataFrame([], "rating double, prediction double")
    assert cf.rating_rmse(empty).first().rmse is None


def test_self_join_mse_equals_explicit_join(spark):
    rows = [(1, 1, 4.0), (1, 1, 5.0), (1, 1, 3.0), (1, 2, 2.0), (2, 1, 1.0), (2, 2, 5.0), (3, 2, 4.0), (3, 1, 2.0)]
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    model = cf.fit_als(ratings, rank=2, max_iter=5, seed=3)
    fast = cf.self_join_mse(model, ratings).first()
    joined = cf.join_ratings_predictions(ratings, cf.score_pairs(model, ratings))
    slow = cf.rating_mse(joined).first()
    assert fast.n_joined == slow.n == 3 * 3 + 5
    assert fast.mse == pytest.approx(slow.mse, rel=1e-9)


def test_model_roundtrip_reloads_identical_models(spark):
    from starlens.plans import streams

    rows = {r.model: r for r in streams.model_roundtrip(spark, data_dir(BASE)).collect()}
    assert set(rows) == {"labeller", "als"}
    assert all(r.n_scored > 0 and r.n_diff == 0 for r in rows.values())
