"""Skewed input: one film and one user each hold about a third of all rating rows.

Results are compared with pandas computed over the same rows, and the plans are checked to
reduce rows inside each map task (partial aggregation) before they are shuffled by key.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.operators import stats
from marquee.operators.books import pairs_of_readers
from marquee.operators.ratings import duplicate_pairs, latest_ratings
from marquee.operators.recommend import approx_similar_items

HOT_FILM = 1
HOT_USER = 7


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up ratings: a third go to film 1, another third come from user 7, the rest are spread.
    rng = np.random.default_rng(5)
    n = 30_000
    kind = rng.integers(0, 3, n)
    user = np.where(kind == 1, HOT_USER, rng.integers(1, 2_000, n))
    item = np.where(kind == 0, HOT_FILM, rng.integers(1, 300, n))
    rating = rng.integers(1, 11, n) / 2.0
    start = dt.datetime(2020, 1, 1)
    rated = [start + dt.timedelta(hours=int(h)) for h in rng.integers(0, 24 * 400, n)]
    loaded = [r + dt.timedelta(days=int(d)) for r, d in zip(rated, rng.integers(0, 3, n))]
    pdf = pd.DataFrame(
        {"user_id": user, "item_id": item, "rating": rating, "rated_at": rated, "loaded_at": loaded}
    )
    # Repeat some rows exactly so duplicate counting has work on the hot keys too.
    pdf = pd.concat([pdf, pdf.iloc[: n // 10]], ignore_index=True)
    df = spark.createDataFrame(
        pdf,
        "user_id bigint, item_id bigint, rating double, rated_at timestamp, loaded_at timestamp",
    ).repartition(8)
    films = spark.createDataFrame(
        [(i, f"Film {i} (2000)", "Drama|Comedy" if i % 2 else "Action") for i in range(1, 300)],
        "movie_id bigint, title string, genres string",
    )
    return pdf, df, films


def _partial_before_exchange(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "partial_" in plan and "Exchange" in plan


def test_film_stats_under_skew(skewed):
    pdf, df, films = skewed
    result = stats.film_rating_stats(df, films)
    got = {r.item_id: (r.n_ratings, r.n_users, round(r.avg_rating, 9)) for r in result.collect()}
    g = pdf.groupby("item_id")
    want = {
        int(k): (int(len(v)), int(v.user_id.nunique()), round(float(v.rating.mean()), 9))
        for k, v in g
    }
    assert got == want
    assert got[HOT_FILM][0] > len(pdf) // 4
    assert _partial_before_exchange(result)


def test_user_activity_under_skew(skewed):
    pdf, df, _ = skewed
    result = stats.user_activity_stats(df)
    got = {r.user_id: (r.n_ratings, r.n_items) for r in result.collect()}
    want = {int(k): (int(len(v)), int(v.item_id.nunique())) for k, v in pdf.groupby("user_id")}
    assert got == want
    assert _partial_before_exchange(result)


def test_latest_rating_per_pair_under_skew(skewed):
    pdf, df, _ = skewed
    result = latest_ratings(df)
    got = {(r.user_id, r.item_id): (r.rating, r.rated_at, r.loaded_at) for r in result.collect()}
    ordered = pdf.sort_values(["rated_at", "loaded_at", "rating"])
    last = ordered.groupby(["user_id", "item_id"]).tail(1)
    want = {
        (int(r.user_id), int(r.item_id)): (float(r.rating), r.rated_at.to_pydatetime(), r.loaded_at.to_pydatetime())
        for r in last.itertuples()
    }
    assert got == want
    assert _partial_before_exchange(result)


def test_duplicate_pairs_under_skew(skewed):
    pdf, df, _ = skewed
    got = {(r.user_id, r.item_id): (r.n_rows, r.n_exact, r.n_values) for r in duplicate_pairs(df).collect()}
    copies = pdf.groupby(list(pdf.columns)).size().rename("c").reset_index()
    want = {}
    for (u, i), v in copies.groupby(["user_id", "item_id"]):
        rows = int(v.c.sum())
        if rows >= 2:
            want[(int(u), int(i))] = (rows, int(v.c[v.c >= 2].sum()), int(v.rating.nunique()))
    assert got == want


def test_monthly_popularity_under_skew(skewed):
    pdf, df, _ = skewed
    result = stats.film_popularity_trend(df)
    got = {(r.item_id, r.month): (r.n_ratings, r.n_users) for r in result.collect()}
    months = pdf.rated_at.dt.to_period("M").dt.to_timestamp().dt.date
    want = {
        (int(i), m): (int(len(v)), int(v.user_id.nunique()))
        for (i, m), v in pdf.assign(month=months).groupby(["item_id", "month"])
    }
    assert got == want
    assert _partial_before_exchange(result)


def test_genre_affinity_under_skew(skewed):
    pdf, df, films = skewed
    result = stats.user_genre_affinity(df, films)
    got = {(r.user_id, r.genre): (r.n_ratings, round(r.share, 9)) for r in result.collect()}
    genres = films.toPandas()
    genres["genre"] = genres.genres.str.split("|")
    exploded = genres.explode("genre")[["movie_id", "genre"]].drop_duplicates()
    joined = pdf.merge(exploded, left_on="item_id", right_on="movie_id")
    totals = pdf[pdf.item_id.isin(genres.movie_id)].groupby("user_id").size()
    want = {
        (int(u), g): (int(len(v)), round(len(v) / int(totals[u]), 9))
        for (u, g), v in joined.groupby(["user_id", "genre"])
    }
    assert got == want
    assert got[(HOT_USER, "Action")][0] > 1_000


@pytest.mark.parametrize("block_books", [1, 7, 1000])
def test_pairs_of_a_busy_reader_arise_in_many_places(spark, block_books):
    rows = [(1, book) for book in range(60)] + [(user, book) for user in range(2, 12) for book in range(user, 30, user)]
    readers = spark.createDataFrame(rows, "user_id long, book_id long")
    books = defaultdict(set)
    for user, book in rows:
        books[user].add(book)
    expected = Counter(pair for owned in books.values() for pair in combinations(sorted(owned), 2))
    found = pairs_of_readers(readers, block_books).collect()
    assert {(row.book_id, row.other_book_id): row.n_shared for row in found} == expected


@pytest.mark.parametrize("n_items", [2_000, 20_000, 80_000])
def test_hashing_finds_nine_in_ten_neighbours_at_any_size(spark, n_items):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((n_items, 4))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    frame = pd.DataFrame({"id": np.arange(n_items), "features": vectors.tolist()})
    found = approx_similar_items(spark.createDataFrame(frame, "id long, features array<double>"), 10)
    asked = random.choice(n_items, 200, replace=False)
    lists = found.where(F.col("item_id").isin(asked.tolist())).groupBy("item_id").agg(F.collect_set("similar_item_id").alias("found"))
    lists = {row.item_id: set(row.found) for row in lists.collect()}
    hits = 0
    for item in asked.tolist():
        scores = vectors @ vectors[item]
        scores[item] = -2
        hits += len(lists[item] & set(np.argpartition(-scores, 10)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(asked)
