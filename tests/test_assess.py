"""Explained, measured and ageing models, against numpy and plain loops over what the jobs stored."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.operators import quality
from marquee.plans.recommend import ImplicitSettings
from tests.helpers import  spark_rows

SMALL = ImplicitSettings(max_iter=3)


def vectors(spark, folder: str) -> dict[int, np.ndarray]:
    return {row.id: np.array(row.features, dtype=float) for row in spark.read.parquet(folder).collect()}


def test_users_who_rated_almost_everything_get_short_lists(spark):
    history = spark.createDataFrame([(1, [3, 4], [1, 2]), (2, [1, 2, 3, 4], [3, 4, 1, 2])], "user_id long, hidden array<long>, positions array<long>")
    ranked = spark.createDataFrame([(1, 3), (2, 4), (3, 1), (4, 2)], "position long, item_id long")
    assert sorted(spark_rows(quality.popular_unseen(history, ranked, 3))) == [(1, 1, 1), (1, 2, 2)]
    items = spark.createDataFrame([(i, [1.0 * (i % 2)]) for i in (1, 2, 3, 4)], "id long, features array<double>")
    users = spark.createDataFrame([(1, [1.0]), (2, [1.0]), (3, [1.0])], "id long, features array<double>")
    assert sorted(spark_rows(quality.recommend_unseen(history, users, items, 3))) == [(1, 1, 1, 1.0), (1, 2, 2, 0.0)]


def test_measures_without_users_are_null(spark):
    lists = spark.createDataFrame([], "user_id long, rank int, item_id long")
    assert spark_rows(quality.ranking_quality(lists, lists.select("user_id", "item_id"), 3)) == [(0, None, None, None)]
