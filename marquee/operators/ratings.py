"""Validating, typing, splitting and de-duplicating rating tables.

Ratings arrive as a raw log whose values are text (films) or already typed (books). The
operators here turn them into the common typed ``ratings`` shape
``(user_id bigint, item_id bigint, rating double, ...)`` used by every statistic and model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import MAX_INT32, parse_decimal, parse_int32_id, strip_controls

TYPED_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "loaded_at"]
RAW_FILM_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "loaded_at"]

# Smallest timestamp Spark represents; stands for a missing rating time when ordering.
_EARLIEST_MICROS = -(2**63)


def classify_film_ratings(raw: DataFrame) -> DataFrame:
    """Parse every raw film rating and name the first column that fails, if any.

    Output columns: the raw ``user_id``, ``movie_id`` and ``rating`` text kept as
    ``raw_user_id``, ``raw_movie_id`` and ``raw_rating``; the typed ``user_id``, ``item_id`` and
    ``rating``; ``rated_at`` and ``loaded_at`` unchanged; and ``reason``, which is null for a valid
    row and otherwise ``user_id``, ``movie_id`` or ``rating``, the first value that is malformed.

    Values are stripped in one projection and parsed from the stripped text in the next, so
    each value is stripped and parsed once per row; valid and malformed rows can then be
    written in a single pass.
    """
    times = [c for c in ("rated_at", "loaded_at") if c in raw.columns]
    stripped = raw.select(
        F.col("user_id").alias("raw_user_id"),
        F.col("movie_id").alias("raw_movie_id"),
        F.col("rating").alias("raw_rating"),
        strip_controls("user_id").alias("u"),
        strip_controls("movie_id").alias("m"),
        strip_controls("rating").alias("r"),
        *times,
    )
    parsed = stripped.select(
        "raw_user_id",
        "raw_movie_id",
        "raw_rating",
        parse_int32_id("u").alias("user_id"),
        parse_int32_id("m").alias("item_id"),
        parse_decimal("r").alias("rating"),
        *times,
    )
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("user_id"))
        .when(F.col("item_id").isNull(), F.lit("movie_id"))
        .when(F.col("rating").isNull(), F.lit("rating"))
    )
    return parsed.withColumn("reason", reason)


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The ``columns`` of the rows of ``df`` where ``condition`` holds.

    Written as a generator (each row yields itself or nothing) instead of a filter: the
    optimizer pushes filters below projections by inlining the projected expressions, which
    for parsed values means parsing every value a second time inside the filter. A generator
    is not pushed through, so the values are parsed once.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(condition, F.array(row)).otherwise(F.array())))


def valid_film_ratings(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed film ratings ``(user_id, item_id, rating, rated_at, loaded_at)``, valid rows only.

    Every repeated or re-rated row is kept. A row is valid when its stripped user and film ids
    are ASCII digits of at most 2^31 - 1 and its stripped rating is plain decimal text.
    ``columns`` narrows the output (and so the columns read) to those a job needs.
    """
    keep = columns or TYPED_COLUMNS
    return rows_where(classify_film_ratings(raw.select(*_raw_columns(keep))), F.col("reason").isNull(), keep)


def _raw_columns(typed: list[str]) -> list[str]:
    """Raw columns needed to produce ``typed`` columns of valid rows (ids and rating always)."""
    return ["user_id", "movie_id", "rating"] + [c for c in ("rated_at", "loaded_at") if c in typed]


def malformed_film_ratings(raw: DataFrame) -> DataFrame:
    """The raw rows that fail validation, with their original text and the failing column."""
    classified = classify_film_ratings(raw).select(
        F.col("raw_user_id").alias("user_id"),
        F.col("raw_movie_id").alias("movie_id"),
        F.col("raw_rating").alias("rating"),
        "rated_at",
        "loaded_at",
        "reason",
    )
    return rows_where(classified, F.col("reason").isNotNull(), classified.columns)


def _id_in_range(c: Column) -> Column:
    return c.between(0, MAX_INT32)


def classify_book_ratings(raw: DataFrame) -> DataFrame:
    """Type book ratings as ``(user_id, item_id, rating double)`` plus a ``reason`` column.

    ``reason`` is null for a usable row; otherwise ``user_id`` or ``book_id`` when an id does not
    fit a 32-bit model id, or ``rating`` when the rating is missing. Rating 0 (shelved) is kept.
    """
    reason = (
        F.when(~_id_in_range(F.col("user_id")), F.lit("user_id"))
        .when(~_id_in_range(F.col("book_id")), F.lit("book_id"))
        .when(F.col("rating").isNull(), F.lit("rating"))
    )
    return raw.select(
        "user_id",
        F.col("book_id").alias("item_id"),
        F.col("rating").cast("double").alias("rating"),
        reason.alias("reason"),
    )


def valid_book_ratings(raw: DataFrame) -> DataFrame:
    """Book ratings ready for training: rows with a rating and ids that fit a model id."""
    return (
        classify_book_ratings(raw)
        .where(F.col("reason").isNull())
        .select("user_id", "item_id", "rating")
    )


def split_side(
    user_col: Column | str = "user_id",
    item_col: Column | str = "item_id",
    seed: int = 12345,
    fraction: float = 0.75,
) -> Column:
    """``'train'`` or ``'test'`` from a hash of ``'<seed>:<user>:<item>'``.

    A row is train when the first eight hex digits of the MD5 of that text, read as an unsigned
    32-bit number, are below ``fraction * 2^32``. The side depends only on the pair and the
    seed, never on partitioning or row order, and every row of a pair lands on the same side.
    """
    user = F.col(user_col) if isinstance(user_col, str) else user_col
    item = F.col(item_col) if isinstance(item_col, str) else item_col
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), user.cast("string"), item.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.when(bucket < F.lit(float(fraction) * 4294967296.0), F.lit("train")).otherwise(
        F.lit("test")
    )


def split_ratings(ratings: DataFrame, seed: int = 12345, fraction: float = 0.75) -> DataFrame:
    """Add a ``side`` column (``train``/``test``) to every rating row; repeats stay repeated."""
    return ratings.withColumn("side", split_side("user_id", "item_id", seed, fraction))


def train_part(ratings: DataFrame, seed: int = 12345, fraction: float = 0.75) -> DataFrame:
    """The training side of the hash split, without the ``side`` column."""
    return ratings.where(split_side("user_id", "item_id", seed, fraction) == "train")


def test_part(ratings: DataFrame, seed: int = 12345, fraction: float = 0.75) -> DataFrame:
    """The test side of the hash split, without the ``side`` column."""
    return ratings.where(split_side("user_id", "item_id", seed, fraction) == "test")


def _winner_key() -> Column:
    """Ordering of competing rows of one (user, item) pair: latest rating time (a missing time
    counts as earliest), then latest arrival, then the greatest rating."""
    rated_key = F.coalesce(F.unix_micros("rated_at"), F.lit(_EARLIEST_MICROS))
    return F.struct(
        rated_key.alias("rated_key"),
        F.col("loaded_at").alias("loaded_key"),
        F.col("rating").alias("rating_key"),
        F.col("rating"),
        F.col("rated_at"),
        F.col("loaded_at"),
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Keep one row per (user_id, item_id): the latest valid rating of the pair.

    Implemented as a grouped ``max`` over an ordering struct, so each map task first reduces its
    own rows (partial aggregation) and the shuffle is keyed by the pair, which spreads even a
    film that holds a large share of all ratings over many tasks.
    """
    return (
        ratings.groupBy("user_id", "item_id")
        .agg(F.max(_winner_key()).alias("w"))
        .select("user_id", "item_id", "w.rating", "w.rated_at", "w.loaded_at")
    )


def duplicate_pairs(ratings: DataFrame, parts: int | None = None) -> DataFrame:
    """(user, item) pairs with more than one rating row.

    ``n_rows`` counts the pair's rows, ``n_exact`` the rows that equal another of its rows in all
    five columns, and ``n_values`` the distinct rating values. Two aggregation levels, both keyed
    by the pair or a superset of it, so no hot film concentrates in one task.

    Few pairs repeat, so a task holds about as many groups as it gets rows. ``parts`` deals the pairs into
    that many tasks, which keeps each one's memory small however many ratings there are.
    """
    if parts:
        ratings = ratings.repartition(parts, "user_id", "item_id")
    per_row = ratings.groupBy(*TYPED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("user_id", "item_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(F.when(F.col("copies") >= 2, F.col("copies")).otherwise(F.lit(0))).alias(
                "n_exact"
            ),
            F.count_distinct("rating").alias("n_values"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "user_id",
            "item_id",
            F.col("n_rows").cast("bigint"),
            F.col("n_exact").cast("bigint"),
            F.col("n_values").cast("bigint"),
        )
    )


def orphan_ratings(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per film id that is rated but missing from the catalog: rating rows and distinct raters.

    Ratings are aggregated per item first; only the per-item result meets the catalog, so the
    anti join handles one row per film rather than every rating.
    """
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users")
    )
    catalog = films.select(F.col("movie_id").alias("item_id"))
    return per_item.join(catalog, "item_id", "left_anti")
