"""Approximate statistics stay within their stated error of the exact values."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from marquee.operators import approx, stats
from marquee.plans.common import book_ratings, film_ratings


def base(folder: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{folder}"


def test_distinct_raters_within_error(spark):
    ratings = film_ratings(spark, base("sf0.01"))
    est = approx.approx_distinct_per_item(ratings)
    exact = ratings.groupBy("item_id").agg(F.count_distinct("user_id").alias("n_users"))
    rows = est.join(exact, "item_id").collect()
    close = 0
    for r in rows:
        err = abs(r.approx_n_users - r.n_users)
        assert err <= max(0.10 * r.n_users, 2)
        assert r.approx_n_users <= r.n_ratings + max(0.10 * r.n_users, 2)
        close += err <= max(0.05 * r.n_users, 1)
    assert close >= 0.95 * len(rows)


def test_quantiles_within_rank_error(spark):
    ratings = film_ratings(spark, base("sf0.01"))
    est = {r.item_id: r for r in approx.approx_quantiles_per_item(ratings).collect()}
    values: dict[int, list] = {}
    for r in ratings.select("item_id", "rating").collect():
        values.setdefault(r.item_id, []).append(r.rating)
    for item, vals in values.items():
        vals = np.sort(np.array(vals))
        n = len(vals)
        for q, got in ((0.5, est[item].median_rating), (0.9, est[item].p90_rating)):
            assert got in vals
            lo = np.searchsorted(vals, got, side="left") + 1
            hi = np.searchsorted(vals, got, side="right")
            target, slack = q * n, max(0.01 * n, 1)
            assert lo - slack <= target <= hi + slack


def test_heavy_hitters_on_skewed_input(spark):
    # Made-up ratings: item 1 holds a third of the rows, item 2 five percent, the rest a long tail.
    rng = np.random.default_rng(5)
    items = np.concatenate(
        [np.full(20000, 1), np.full(3000, 2), np.full(560, 3), rng.integers(10, 5000, 36440)]
    )
    rng.shuffle(items)
    df = spark.createDataFrame([(int(i),) for i in items], "item_id bigint").repartition(6)
    n = len(items)
    exact = dict(zip(*np.unique(items, return_counts=True)))
    got = {r.item_id: r.approx_n for r in approx.heavy_hitters(df, 0.01, capacity=1000).collect()}
    for item, count in exact.items():
        if count >= 0.01 * n:
            assert item in got
    for item, a in got.items():
        assert exact[item] >= 0.9 * 0.01 * n
        assert exact[item] - 0.001 * n <= a <= exact[item]


def test_heavy_hitters_on_film_ratings(spark):
    ratings = film_ratings(spark, base("sf0.01"))
    n = ratings.count()
    exact = {r.item_id: r["count"] for r in ratings.groupBy("item_id").count().collect()}
    got = {r.item_id: r.approx_n for r in approx.heavy_hitters(ratings, 0.01).collect()}
    assert {i for i, c in exact.items() if c >= 0.01 * n} <= set(got)
    for item, a in got.items():
        assert exact[item] >= 0.009 * n and exact[item] - 0.001 * n <= a <= exact[item]


def test_approx_summary_within_five_percent(spark):
    films, books = film_ratings(spark, base("sf0.01")), book_ratings(spark, base("sf0.01"))
    exact = {r.source: r for r in stats.ratings_summary(films, books).collect()}
    for source, df in (("film", films), ("book", books)):
        r = approx.approx_summary(df, source).first()
        assert r.n_ratings == exact[source].n_ratings
        assert abs(r.approx_n_users - exact[source].n_users) <= 0.05 * exact[source].n_users
        assert abs(r.approx_n_items - exact[source].n_items) <= 0.05 * exact[source].n_items
