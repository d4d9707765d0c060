"""Reporting jobs over ratings, catalogs and text lines.

Each job takes the session and the folder holding the input tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over the input tables;
the test suite runs both and compares them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import approx, stats
from marquee.operators.ratings import duplicate_pairs, orphan_ratings
from marquee.plans.common import (
    RATING_COLUMNS,
    GENRE_LIST_SQL,
    TITLE_YEAR_SQL,
    VALID_BOOK_RATINGS_SQL,
    VALID_FILM_RATINGS_SQL,
    book_ratings,
    film_ratings,
)
from marquee.sources.tables import read_table, read_text_lines

_VALID = f"WITH valid AS ({VALID_FILM_RATINGS_SQL})"

# Ratings that one task holds when they are grouped by pairs of keys that seldom repeat.
PAIR_ROWS = 500_000


def film_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rated film: rating rows, distinct raters, mean, min and max, with its title."""
    return stats.film_rating_stats(film_ratings(spark, base_dir, RATING_COLUMNS), read_table(spark, base_dir, "films"))


FILM_RATING_STATS_SQL = f"""{_VALID}
SELECT v.item_id, f.title, count(*) AS n_ratings, count(DISTINCT v.user_id) AS n_users,
       avg(v.rating) AS avg_rating, min(v.rating) AS min_rating, max(v.rating) AS max_rating
FROM valid v LEFT JOIN films f ON f.movie_id = v.item_id
GROUP BY v.item_id, f.title
"""


def most_rated_films(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` catalog films with the most distinct raters, ranked."""
    return stats.most_rated_films(film_ratings(spark, base_dir, RATING_COLUMNS), read_table(spark, base_dir, "films"), n)


MOST_RATED_FILMS_SQL = f"""{_VALID}
SELECT CAST(row_number() OVER (ORDER BY n_users DESC, item_id) AS INTEGER) AS rank,
       item_id, title, n_users, min_rating, max_rating
FROM (
  SELECT v.item_id, f.title, count(DISTINCT v.user_id) AS n_users,
         min(v.rating) AS min_rating, max(v.rating) AS max_rating
  FROM valid v JOIN films f ON f.movie_id = v.item_id
  GROUP BY v.item_id, f.title
) s
ORDER BY n_users DESC, item_id LIMIT 20
"""


def top_rated_films(
    spark: SparkSession, base_dir: str, min_users: int = 50, n: int = 20
) -> DataFrame:
    """Best mean rating among catalog films with at least ``min_users`` distinct raters."""
    return stats.top_rated_films(
        film_ratings(spark, base_dir, RATING_COLUMNS), read_table(spark, base_dir, "films"), min_users, n
    )


TOP_RATED_FILMS_SQL = f"""{_VALID}
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_users DESC, item_id) AS INTEGER) AS rank,
       item_id, title, n_users, avg_rating
FROM (
  SELECT v.item_id, f.title, count(DISTINCT v.user_id) AS n_users, avg(v.rating) AS avg_rating
  FROM valid v JOIN films f ON f.movie_id = v.item_id
  GROUP BY v.item_id, f.title
  HAVING count(DISTINCT v.user_id) >= 50
) s
ORDER BY avg_rating DESC, n_users DESC, item_id LIMIT 20
"""


def book_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated catalog books with title, numeric max/min rating and distinct raters, most rated first."""
    return stats.book_rating_stats(
        read_table(spark, base_dir, "book_ratings"), read_table(spark, base_dir, "books")
    )


BOOK_RATING_STATS_SQL = """
SELECT r.book_id, b.title, max(r.rating) AS max_rating, min(r.rating) AS min_rating,
       count(DISTINCT r.user_id) AS n_users
FROM book_ratings r JOIN books b ON b.book_id = r.book_id
GROUP BY r.book_id, b.title
ORDER BY n_users DESC, r.book_id
"""


def most_rated_books(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` catalog books with the most distinct raters, ranked."""
    return stats.most_rated_books(
        read_table(spark, base_dir, "book_ratings"), read_table(spark, base_dir, "books"), n
    )


MOST_RATED_BOOKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_users DESC, book_id) AS INTEGER) AS rank,
       book_id, title, max_rating, min_rating, n_users
FROM ({BOOK_RATING_STATS_SQL}) s
ORDER BY n_users DESC, book_id LIMIT 20
"""


def genre_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre: ratings, distinct rated films and mean rating."""
    return stats.genre_rating_stats(film_ratings(spark, base_dir, RATING_COLUMNS), read_table(spark, base_dir, "films"))


GENRE_RATING_STATS_SQL = f"""{_VALID},
g AS (SELECT DISTINCT movie_id, unnest({GENRE_LIST_SQL}) AS genre FROM films)
SELECT g.genre, count(*) AS n_ratings, count(DISTINCT v.item_id) AS n_items, avg(v.rating) AS avg_rating
FROM valid v JOIN g ON g.movie_id = v.item_id
GROUP BY g.genre
"""


def film_popularity_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per film and month of rating: valid rating rows, distinct raters and mean rating.

    Follows each film's audience over time; ratings without a rating time are left out.
    """
    return stats.film_popularity_trend(film_ratings(spark, base_dir, ["user_id", "item_id", "rating", "rated_at"]))


FILM_POPULARITY_TREND_SQL = f"""{_VALID}
SELECT item_id, CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM valid WHERE rated_at IS NOT NULL
GROUP BY item_id, CAST(date_trunc('month', rated_at) AS DATE)
"""


def user_genre_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per film user and genre: ratings in the genre, their share of the user's catalogued
    ratings and their mean - a profile of each user's taste."""
    parts = math.ceil((read_table(spark, base_dir, "film_ratings").count() + 1) / PAIR_ROWS)
    return stats.user_genre_affinity(film_ratings(spark, base_dir, RATING_COLUMNS), read_table(spark, base_dir, "films"), parts)


USER_GENRE_AFFINITY_SQL = f"""{_VALID},
g AS (SELECT DISTINCT movie_id, unnest({GENRE_LIST_SQL}) AS genre FROM films),
rated AS (SELECT v.* FROM valid v WHERE v.item_id IN (SELECT movie_id FROM films)),
totals AS (SELECT user_id, count(*) AS user_n FROM rated GROUP BY user_id)
SELECT r.user_id, g.genre, count(*) AS n_ratings, count(*) / any_value(t.user_n) AS share,
       avg(r.rating) AS avg_rating
FROM rated r JOIN g ON g.movie_id = r.item_id JOIN totals t ON t.user_id = r.user_id
GROUP BY r.user_id, g.genre
"""


def release_year_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release year: distinct rated films, rating rows and mean rating."""
    return stats.release_year_rating_stats(
        film_ratings(spark, base_dir, RATING_COLUMNS), read_table(spark, base_dir, "films")
    )


RELEASE_YEAR_RATING_STATS_SQL = f"""{_VALID},
y AS (SELECT movie_id, {TITLE_YEAR_SQL} AS year FROM films)
SELECT y.year, count(DISTINCT v.item_id) AS n_films, count(*) AS n_ratings, avg(v.rating) AS avg_rating
FROM valid v JOIN y ON y.movie_id = v.item_id
WHERE y.year IS NOT NULL
GROUP BY y.year
"""


def user_activity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per film user: rating rows, distinct films, mean rating, first and last rating time."""
    return stats.user_activity_stats(film_ratings(spark, base_dir, ["user_id", "item_id", "rating", "rated_at"]))


USER_ACTIVITY_STATS_SQL = f"""{_VALID}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM valid GROUP BY user_id
"""


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid film rating rows per rating value and their share of all valid rows."""
    return stats.rating_histogram(film_ratings(spark, base_dir, RATING_COLUMNS))


RATING_HISTOGRAM_SQL = f"""{_VALID}
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM valid) AS share
FROM valid GROUP BY rating
"""


def ratings_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct users and distinct items of the film and the book ratings."""
    return stats.ratings_summary(film_ratings(spark, base_dir, RATING_COLUMNS), book_ratings(spark, base_dir))


RATINGS_SUMMARY_SQL = f"""{_VALID},
books_valid AS ({VALID_BOOK_RATINGS_SQL})
SELECT 'film' AS source, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items FROM valid
UNION ALL
SELECT 'book', count(*), count(DISTINCT user_id), count(DISTINCT item_id) FROM books_valid
"""


def orphan_film_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated film ids missing from the catalog, with rating rows and distinct raters."""
    return orphan_ratings(film_ratings(spark, base_dir, RATING_COLUMNS), read_table(spark, base_dir, "films"))


ORPHAN_FILM_RATINGS_SQL = f"""{_VALID}
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM valid WHERE item_id NOT IN (SELECT movie_id FROM films)
GROUP BY item_id
"""


def duplicate_rating_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, film) pairs rated more than once: rows, exact-copy rows and distinct values."""
    parts = math.ceil((read_table(spark, base_dir, "film_ratings").count() + 1) / PAIR_ROWS)
    return duplicate_pairs(film_ratings(spark, base_dir), parts)


DUPLICATE_RATING_REPORT_SQL = f"""{_VALID},
copies AS (
  SELECT user_id, item_id, rating, rated_at, loaded_at, count(*) AS c
  FROM valid GROUP BY ALL
)
SELECT user_id, item_id, sum(c)::BIGINT AS n_rows,
       sum(CASE WHEN c >= 2 THEN c ELSE 0 END)::BIGINT AS n_exact,
       count(DISTINCT rating) AS n_values
FROM copies GROUP BY user_id, item_id HAVING sum(c) >= 2
"""


def film_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the film text dump counted by their first comma-separated field, sorted."""
    return stats.year_counts(read_table(spark, base_dir, "film_lines"))


FILM_YEAR_COUNTS_SQL = """
SELECT CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1) ELSE value END
         AS year,
       count(*) AS n
FROM film_lines GROUP BY 1 ORDER BY 1
"""

DEFAULT_KEYWORDS = ("tony", "thanos")


def script_keyword_counts(
    spark: SparkSession, base_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Screenplay lines containing each keyword (case-sensitive substring), in one scan."""
    return stats.keyword_line_counts(read_table(spark, base_dir, "script_lines"), keywords)


SCRIPT_KEYWORD_COUNTS_SQL = """
SELECT k.keyword, count(l.value) AS n_lines
FROM (VALUES ('tony'), ('thanos')) k(keyword)
LEFT JOIN script_lines l ON strpos(l.value, k.keyword) > 0
GROUP BY k.keyword
"""


def approx_distinct_raters_per_film(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per film: exact rating rows and an estimate of distinct raters (HyperLogLog++)."""
    return approx.approx_distinct_per_item(film_ratings(spark, base_dir, RATING_COLUMNS))


def approx_rating_quantiles_per_film(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per film: rating rows and approximate median and 90th percentile rating."""
    return approx.approx_quantiles_per_item(film_ratings(spark, base_dir, RATING_COLUMNS))


def approx_heavy_hitter_films(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Films holding at least ``share`` of all valid ratings, from bounded per-task summaries."""
    return approx.heavy_hitters(film_ratings(spark, base_dir, RATING_COLUMNS), share)


def approx_ratings_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rating counts with estimated distinct users and items, for films and books."""
    return approx.approx_summary(film_ratings(spark, base_dir, RATING_COLUMNS), "film").unionByName(
        approx.approx_summary(book_ratings(spark, base_dir), "book")
    )


def text_file_line_counts(
    spark: SparkSession, film_path: str, script_path: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """The counts of ``film_year_counts`` and ``script_keyword_counts`` over plain text files.

    A line ends at a line feed, a carriage return or both. Columns: ``source`` (``year`` or
    ``keyword``), ``label`` and ``n``.
    """
    years = stats.year_counts(read_text_lines(spark, film_path))
    words = stats.keyword_line_counts(read_text_lines(spark, script_path), keywords)
    return years.select(F.lit("year").alias("source"), F.col("year").alias("label"), "n").union(
        words.select(F.lit("keyword"), "keyword", "n_lines")
    )
