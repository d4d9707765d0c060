"""Recommendation jobs: implicit-feedback ALS fits and the rankings made from their factors.

Every job validates and splits its ratings, stores the split, fits the model once on the stored
training side, stores the user and item factor tables, and ranks from the stored factors.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import als
from marquee.operators import requests as rq
from marquee.operators.pages import film_details, latest_page_fields
from marquee.operators.ratings import split_ratings
from marquee.operators.recommend import (
    RECS_COLUMNS,
    approx_similar_items,
    recommend_items,
    recommend_users,
    similar_items,
    with_film_records,
)
from marquee.plans.common import RATING_COLUMNS, book_ratings, film_ratings
from marquee.session import fresh_dir
from marquee.sources.jsonl import write_film_json
from marquee.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImplicitSettings:
    """Settings of the recommending model."""

    rank: int = 4
    max_iter: int = 15
    reg_param: float = 0.001
    alpha: float = 1.0
    seed: int = 12345
    num_blocks: int | None = None


@dataclass(frozen=True)
class FittedFactors:
    """Stored factor tables of one fit."""

    users: DataFrame
    items: DataFrame
    folder: str


def store_split(ratings: DataFrame, folder: str, seed: int = 12345, fraction: float = 0.75) -> tuple[DataFrame, DataFrame]:
    """Write the hash split of ``ratings`` once (partitioned by side); return (train, test)."""
    split_ratings(ratings, seed, fraction).write.partitionBy("side").parquet(f"{folder}/split")
    stored = ratings.sparkSession.read.parquet(f"{folder}/split")
    cols = [c for c in stored.columns if c != "side"]
    return (
        stored.where(F.col("side") == "train").select(*cols),
        stored.where(F.col("side") == "test").select(*cols),
    )


def fit_and_store(train: DataFrame, folder: str, settings: ImplicitSettings = ImplicitSettings()) -> FittedFactors:
    """Fit implicit ALS once and store both factor tables below ``folder``."""
    model = als.fit_als(
        train,
        rank=settings.rank,
        max_iter=settings.max_iter,
        reg_param=settings.reg_param,
        alpha=settings.alpha,
        implicit=True,
        seed=settings.seed,
        num_blocks=settings.num_blocks,
    )
    spark = train.sparkSession
    als.user_factors(model).write.parquet(f"{folder}/user_factors")
    als.item_factors(model).write.parquet(f"{folder}/item_factors")
    return FittedFactors(
        spark.read.parquet(f"{folder}/user_factors"),
        spark.read.parquet(f"{folder}/item_factors"),
        folder,
    )


def film_model(spark: SparkSession, base_dir: str, out: str, settings: ImplicitSettings = ImplicitSettings()) -> FittedFactors:
    """Validate and split the film ratings, then fit the film model on the training side."""
    train, _ = store_split(film_ratings(spark, base_dir, RATING_COLUMNS), out)
    return fit_and_store(train, out, settings)


def _store_recs(recs: DataFrame, path: str) -> DataFrame:
    recs.write.parquet(path)
    return recs.sparkSession.read.parquet(path)


# Users that the batch jobs serve unless told otherwise.
DEFAULT_FILM_USERS = (4, 14, 19, 75, 80, 104, 162925)
DEFAULT_BOOK_USERS = (4, 6, 8, 9, 20, 22, 60000)


def film_batch_recommendations(
    spark: SparkSession,
    base_dir: str,
    users: Sequence[int] = DEFAULT_FILM_USERS,
    k: int = 10,
    out_dir: str | None = None,
    settings: ImplicitSettings = ImplicitSettings(),
) -> DataFrame:
    """Fit the film model once and list each requested user's top ``k`` films.

    Users absent from training give no rows. Stores the split, both factor tables and the
    recommendations below ``out_dir``.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "film_batch_recommendations")
    fitted = film_model(spark, base_dir, out, settings)
    return _store_recs(
        recommend_items(fitted.users, fitted.items, k, users).select(*RECS_COLUMNS),
        f"{out}/recommendations",
    )


def book_batch_recommendations(
    spark: SparkSession,
    base_dir: str,
    users: Sequence[int] = DEFAULT_BOOK_USERS,
    k: int = 10,
    out_dir: str | None = None,
    settings: ImplicitSettings = ImplicitSettings(),
) -> DataFrame:
    """The same model on book ratings: each requested user's top ``k`` books.

    Shelved books (rating 0) add confidence 1 and preference 0.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "book_batch_recommendations")
    train, _ = store_split(book_ratings(spark, base_dir), out)
    fitted = fit_and_store(train, out, settings)
    return _store_recs(
        recommend_items(fitted.users, fitted.items, k, users).select(*RECS_COLUMNS),
        f"{out}/recommendations",
    )


def recommend_all_film_users(
    spark: SparkSession,
    base_dir: str,
    k: int = 10,
    out_dir: str | None = None,
    users_per_bucket: int = 100_000,
    settings: ImplicitSettings = ImplicitSettings(),
) -> DataFrame:
    """Top ``k`` films for every training user from one fit.

    The table is written partitioned by a hash bucket of the user id, so one user's rows live in
    one bucket folder and a reader of one user touches one folder. The number of buckets, and of tasks
    that write them, follows the number of users.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "recommend_all_film_users")
    fitted = film_model(spark, base_dir, out, settings)
    recs = recommend_items(fitted.users, fitted.items, k)
    n_buckets = max(64, -(-fitted.users.count() // users_per_bucket))
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)).cast("int").alias("user_bucket")
    (
        recs.select(*RECS_COLUMNS, bucket)
        .repartition(n_buckets, "user_bucket")
        .sortWithinPartitions("user_id", "rank")
        .write.partitionBy("user_bucket")
        .parquet(f"{out}/recommendations")
    )
    return spark.read.parquet(f"{out}/recommendations").select(*RECS_COLUMNS)


def film_audience_recommendations(
    spark: SparkSession,
    base_dir: str,
    items: Sequence[int] | None = None,
    k: int = 10,
    out_dir: str | None = None,
    settings: ImplicitSettings = ImplicitSettings(),
) -> DataFrame:
    """For each requested film (every training film when ``items`` is None), the ``k`` users
    the film model scores highest."""
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "film_audience_recommendations")
    fitted = film_model(spark, base_dir, out, settings)
    return recommend_users(fitted.users, fitted.items, k, items).select(
        "item_id", "rank", "user_id", "score"
    )


def similar_films(
    spark: SparkSession,
    base_dir: str,
    k: int = 10,
    out_dir: str | None = None,
    settings: ImplicitSettings = ImplicitSettings(),
) -> DataFrame:
    """For every film in the model, the ``k`` other films with the most similar factors (cosine)."""
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "similar_films")
    fitted = film_model(spark, base_dir, out, settings)
    return similar_items(fitted.items, k)


def approx_similar_films(
    spark: SparkSession,
    base_dir: str,
    k: int = 10,
    out_dir: str | None = None,
    settings: ImplicitSettings = ImplicitSettings(),
) -> DataFrame:
    """Near-neighbour films of every film in the model, found by random-hyperplane hashing of
    the item factors instead of comparing all pairs; scored by exact cosine."""
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "approx_similar_films")
    fitted = film_model(spark, base_dir, out, settings)
    return approx_similar_items(fitted.items, k)


def fit_with_requests(
    spark: SparkSession, base_dir: str, out: str, settings: ImplicitSettings = ImplicitSettings()
) -> tuple[FittedFactors, DataFrame, DataFrame]:
    """One fit on the training side of the film split and every parsed request rating (duplicates kept).

    Stores the request ratings and, aside, malformed requests and entries below ``out``. Returns the
    factors, the training rows, and the vectors of the users who sent requests.
    """
    entries = rq.request_entries(read_table(spark, base_dir, "rating_requests"))
    entries = write_table(entries, f"{out}/request_entries")
    rq.parsed_request_ratings(entries).write.parquet(f"{out}/request_ratings")
    rq.rejected_request_input(entries).write.parquet(f"{out}/rejected_requests")
    asked = spark.read.parquet(f"{out}/request_ratings")
    train, _ = store_split(film_ratings(spark, base_dir, RATING_COLUMNS), out)
    training = train.select(*RATING_COLUMNS).unionByName(asked.select(*RATING_COLUMNS))
    fitted = fit_and_store(training, out, settings)
    new_users = asked.select(F.col("user_id").alias("id")).distinct()
    return fitted, training, fitted.users.join(new_users, "id", "left_semi")


def new_user_recommendations(
    spark: SparkSession,
    base_dir: str,
    k: int = 30,
    out_dir: str | None = None,
    settings: ImplicitSettings = ImplicitSettings(),
) -> DataFrame:
    """Answer a batch of rating requests with one refit: each new user's top ``k`` films with
    full film records.

    The training side of the film split plus every parsed request rating (duplicates kept)
    train one model; malformed requests are stored aside. Stores the recommendations with
    records and one JSON Lines object per recommended film.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "new_user_recommendations")
    fitted, _, new_users = fit_with_requests(spark, base_dir, out, settings)
    recs = recommend_items(new_users, fitted.items, k)
    details = film_details(
        read_table(spark, base_dir, "films"),
        read_table(spark, base_dir, "links"),
        latest_page_fields(read_table(spark, base_dir, "film_pages")),
    )
    with_film_records(recs, details).write.parquet(f"{out}/recommendations")
    stored = spark.read.parquet(f"{out}/recommendations")
    write_film_json(stored, f"{out}/recommendations_json")
    return stored
