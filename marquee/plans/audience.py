"""Jobs about users and readers: who stays, who likes what, what to read next, fair scores, and erasure."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.audience import retention, taste_groups, taste_profiles
from marquee.operators.catalog import typed_films
from marquee.operators.dense import dense_ratings
from marquee.operators.erase import UserTable
from marquee.operators.generosity import adjusted_scores
from marquee.operators.ratings import latest_ratings, malformed_film_ratings, valid_film_ratings
from marquee.operators.series import next_volumes
from marquee.plans.common import VALID_FILM_RATINGS_SQL, film_ratings
from marquee.session import fresh_dir
from marquee.sources.tables import read_table, write_table


def film_user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users still rate films in the months after their first rating, by starting month."""
    return retention(film_ratings(spark, base_dir, ["user_id", "rated_at"]))


FILM_USER_RETENTION_SQL = f"""
WITH valid AS ({VALID_FILM_RATINGS_SQL}),
months AS (SELECT DISTINCT user_id, date_trunc('month', rated_at)::DATE AS month FROM valid WHERE rated_at IS NOT NULL),
begun AS (SELECT user_id, min(month) AS cohort FROM months GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS n_users FROM begun GROUP BY cohort),
active AS (
  SELECT cohort, date_diff('month', cohort, month) AS month_number, count(*) AS n FROM months JOIN begun USING (user_id) GROUP BY ALL
),
grid AS (
  SELECT cohort, n_users, unnest(range(date_diff('month', cohort, (SELECT max(month) FROM months)) + 1)) AS month_number FROM sizes
)
SELECT cohort, month_number, n_users, coalesce(n, 0) AS n_active, coalesce(n, 0) / n_users AS share
FROM grid LEFT JOIN active USING (cohort, month_number)
"""


def film_taste_groups(spark: SparkSession, base_dir: str, k: int = 8, out_dir: str | None = None) -> DataFrame:
    """Divide film users into ``k`` groups of like taste by the genres that they rate.

    Returns ``user_id``, ``group_id`` and ``n_items``. Each group's number of users and mean genre
    weights are written to ``<out>/groups``.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "film_taste_groups")
    latest = latest_ratings(film_ratings(spark, base_dir))
    profiles = write_table(taste_profiles(latest, typed_films(read_table(spark, base_dir, "films"))), f"{out}/profiles")
    grouped = write_table(taste_groups(profiles, k), f"{out}/users")
    weights = grouped.select("group_id", F.posexplode("profile").alias("genre", "weight")).groupBy("group_id", "genre")
    means = weights.agg(F.avg("weight").alias("weight"), F.count(F.lit(1)).alias("n_users")).groupBy("group_id")
    means.agg(
        F.max("n_users").alias("n_users"),
        F.transform(F.array_sort(F.collect_list(F.struct("genre", "weight"))), lambda g: g.weight).alias("profile"),
    ).write.parquet(f"{out}/groups")
    return grouped.select("user_id", "group_id", "n_items")


def next_books_in_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The volume that comes next for each reader in every book series that they have begun."""
    return next_volumes(read_table(spark, base_dir, "book_ratings"), read_table(spark, base_dir, "books"))


NEXT_BOOKS_IN_SERIES_SQL = r"""
WITH parts AS (
  SELECT book_id, title, regexp_extract(title, '\(([^()]*), #([0-9]{1,4})\)[\x00-\x20]*$', ['name', 'number']) AS cut FROM books
),
volumes AS (
  SELECT book_id, title, regexp_replace(lower(cut.name), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS series,
         CAST(cut.number AS INTEGER) AS number
  FROM parts WHERE cut.number <> ''
),
read AS (SELECT DISTINCT user_id, book_id, series, number FROM book_ratings JOIN volumes USING (book_id) WHERE rating > 0),
readers AS (SELECT book_id, count(*) AS n FROM read GROUP BY book_id),
reached AS (SELECT user_id, series, max(number) AS last_number FROM read GROUP BY ALL)
SELECT user_id, book_id, title, number, last_number
FROM reached JOIN volumes USING (series) LEFT JOIN readers USING (book_id)
WHERE number > last_number
QUALIFY row_number() OVER (PARTITION BY user_id, series ORDER BY number, coalesce(n, 0) DESC, book_id) = 1
"""


def dense_film_ratings(spark: SparkSession, base_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Store the largest part of the film ratings in which every user and every film has ``k`` ratings."""
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "dense_film_ratings")
    latest = write_table(latest_ratings(film_ratings(spark, base_dir)), f"{out}/latest")
    kept = dense_ratings(latest, k, f"{out}/turns")
    return write_table(kept.select(*latest.columns), f"{out}/dense")


def rater_adjusted_film_scores(spark: SparkSession, base_dir: str, strength: float = 10.0, out_dir: str | None = None) -> DataFrame:
    """Score each film as if all its raters were equally generous."""
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "rater_adjusted_film_scores")
    latest = latest_ratings(film_ratings(spark, base_dir)).select("user_id", "item_id", "rating")
    return adjusted_scores(write_table(latest, f"{out}/latest"), f"{out}/steps", strength)


def erase_film_users(
    spark: SparkSession,
    base_dir: str,
    users: Sequence[int] | None = None,
    out_dir: str | None = None,
    part_rows: int = 5_000_000,
) -> DataFrame:
    """Store the ratings log and what derives from it, erase ``users`` everywhere, and return the log.

    The tables ``raw``, ``valid``, ``malformed`` and ``latest`` lie below ``out``, each in parts of about
    ``part_rows`` rows. The user with the most valid ratings is erased when ``users`` is omitted.
    The number of rows removed from each table is written to ``<out>/report``.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "erase_film_users")
    log = read_table(spark, base_dir, "film_ratings")
    parts = math.ceil((log.count() + 1) / part_rows)
    tables = {"raw": UserTable(log, f"{out}/raw", parts)}
    raw = tables["raw"].read()
    tables["valid"] = UserTable(valid_film_ratings(raw), f"{out}/valid", parts, divided=True)
    tables["malformed"] = UserTable(malformed_film_ratings(raw), f"{out}/malformed", parts, divided=True)
    tables["latest"] = UserTable(latest_ratings(tables["valid"].read()), f"{out}/latest", parts)
    if users is None:
        busiest = tables["valid"].read().groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(1)
        users = [row.user_id for row in busiest.collect()]
    keys = spark.createDataFrame([(str(user),) for user in sorted(set(users))], "key string")
    removed = [(name, table.erase(keys)) for name, table in tables.items()]
    spark.createDataFrame(removed, "table string, n_removed long").write.json(f"{out}/report")
    return tables["raw"].read()


ERASE_FILM_USERS_SQL = rf"""
WITH valid AS ({VALID_FILM_RATINGS_SQL}),
busiest AS (SELECT user_id FROM valid GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT * FROM film_ratings
WHERE regexp_extract(user_id, '^[\x00-\x20]*0*([0-9]+)(\.0+)?[\x00-\x20]*$', 1)
      IS DISTINCT FROM (SELECT CAST(user_id AS VARCHAR) FROM busiest)
"""
