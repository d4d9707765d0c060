"""Properties of the ALS fits, which SQL cannot reproduce: normal equations, planted tastes,
scoring paths that must agree, and the resumable tuning grid."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from marquee.operators import als
from marquee.operators.recommend import recommend_items
from marquee.operators.scoring import predict_pairs, rmse


@pytest.fixture(scope="module")
def planted(spark):
    """Users 0-39 and items 0-19: a user rates an item 5.0 when both have the same parity and
    (user + item) % 5 != 0. New user 1000 rates items 0, 2 and 4 with 5.0."""
    rows = [
        (u, i, 5.0)
        for u in range(40)
        for i in range(20)
        if u % 2 == i % 2 and (u + i) % 5 != 0
    ]
    rows += [(1000, i, 5.0) for i in (0, 2, 4)]
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")


def test_planted_tastes_give_own_group(spark, planted):
    assert planted.count() == 323
    model = als.fit_als(planted, rank=2, num_blocks=2)
    recs = recommend_items(als.user_factors(model), als.item_factors(model), 10, [1000]).collect()
    assert sorted(r.item_id for r in recs) == list(range(0, 20, 2))
    assert [r.rank for r in sorted(recs, key=lambda r: r.rank)] == list(range(1, 11))
    scores = [r.score for r in sorted(recs, key=lambda r: r.rank)]
    assert scores == sorted(scores, reverse=True)


def test_factors_are_finite_and_complete(spark, planted):
    model = als.fit_als(planted, rank=3, reg_param=0.01, implicit=False, num_blocks=2)
    users = als.user_factors(model).collect()
    items = als.item_factors(model).collect()
    assert {r.id for r in users} == {r.user_id for r in planted.select("user_id").distinct().collect()}
    assert {r.id for r in items} == set(range(20))
    for r in users + items:
        assert len(r.features) == 3 and all(np.isfinite(r.features))


def test_implicit_user_vectors_solve_the_last_half_step(spark, planted):
    reg = 0.001
    model = als.fit_als(planted, rank=2, reg_param=reg, alpha=1.0, num_blocks=2)
    items = als.item_factors(model)
    solved = {r.user_id: np.array(r.features) for r in als.implicit_user_step(planted, items, 2, 1.0, reg).collect()}
    fitted = {r.id: np.array(r.features, dtype=float) for r in als.user_factors(model).collect()}
    assert set(solved) == set(fitted)
    for uid, x in fitted.items():
        assert np.allclose(solved[uid], x, rtol=1e-3, atol=1e-3), uid


def test_explicit_user_vectors_solve_regularised_least_squares(spark, planted):
    reg = 0.05
    model = als.fit_als(planted, rank=2, reg_param=reg, implicit=False, num_blocks=2)
    y = {r.id: np.array(r.features, dtype=float) for r in als.item_factors(model).collect()}
    x = {r.id: np.array(r.features, dtype=float) for r in als.user_factors(model).collect()}
    by_user: dict[int, list] = {}
    for r in planted.collect():
        by_user.setdefault(r.user_id, []).append((r.item_id, r.rating))
    for uid, rated in by_user.items():
        ys = np.array([y[i] for i, _ in rated])
        rs = np.array([v for _, v in rated])
        lhs = ys.T @ ys + reg * len(rated) * np.eye(2)
        assert np.allclose(np.linalg.solve(lhs, ys.T @ rs), x[uid], rtol=1e-3, atol=1e-3)


def test_factor_path_agrees_with_model_path(spark, planted):
    model = als.fit_als(planted, rank=2, reg_param=0.01, implicit=False, num_blocks=2)
    pairs = planted.select("user_id", "item_id", "rating")
    ours = {(r.user_id, r.item_id): r.prediction for r in predict_pairs(pairs, als.user_factors(model), als.item_factors(model)).collect()}
    theirs = model.transform(pairs.select(F.col("user_id").cast("int").alias("user"), F.col("item_id").cast("int").alias("item")))
    for r in theirs.collect():
        assert abs(ours[(r.user, r.item)] - r.prediction) < 1e-4
