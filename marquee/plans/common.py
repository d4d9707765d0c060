"""Shared pieces of the jobs: loading the validated inputs and the reference SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.ratings import valid_book_ratings, valid_film_ratings
from marquee.sources.tables import read_table


RATING_COLUMNS = ["user_id", "item_id", "rating"]


def film_ratings(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Valid, typed film ratings ``(user_id, item_id, rating, rated_at, loaded_at)``.

    Pass ``columns`` (for example :data:`RATING_COLUMNS`) when a job needs fewer columns, so the
    scan reads only those.
    """
    return valid_film_ratings(read_table(spark, base_dir, "film_ratings"), columns)


def book_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Book ratings ready for training ``(user_id, item_id, rating)``."""
    return valid_book_ratings(read_table(spark, base_dir, "book_ratings"))


# DuckDB SQL for the valid film ratings, used as a CTE by the reference queries that tests
# compare the Spark jobs with. Values are stripped of U+0000..U+0020 at both ends; ids must be
# ASCII digits of at most 2147483647; ratings plain decimal text.
VALID_FILM_RATINGS_SQL = r"""
SELECT CAST(u AS BIGINT) AS user_id, CAST(m AS BIGINT) AS item_id, CAST(r AS DOUBLE) AS rating,
       rated_at, loaded_at
FROM (
  SELECT regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
         regexp_replace(movie_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS m,
         regexp_replace(rating, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r,
         rated_at, loaded_at
  FROM film_ratings
) s
WHERE regexp_full_match(u, '[0-9]+')
  AND (length(ltrim(u, '0')) < 10 OR (length(ltrim(u, '0')) = 10 AND ltrim(u, '0') <= '2147483647'))
  AND regexp_full_match(m, '[0-9]+')
  AND (length(ltrim(m, '0')) < 10 OR (length(ltrim(m, '0')) = 10 AND ltrim(m, '0') <= '2147483647'))
  AND regexp_full_match(r, '[+-]?[0-9]+(\.[0-9]+)?')
"""

# DuckDB SQL for the train side of the seeded hash split of the valid film ratings.
TRAIN_SIDE_SQL = (
    "SELECT * FROM valid WHERE ('0x' || substr(md5('12345:' || CAST(user_id AS VARCHAR) || ':' "
    "|| CAST(item_id AS VARCHAR)), 1, 8))::UBIGINT < 3221225472"
)

# DuckDB SQL for the book ratings used for training.
VALID_BOOK_RATINGS_SQL = """
SELECT user_id, book_id AS item_id, CAST(rating AS DOUBLE) AS rating
FROM book_ratings
WHERE rating IS NOT NULL AND user_id BETWEEN 0 AND 2147483647 AND book_id BETWEEN 0 AND 2147483647
"""

# DuckDB SQL for a film title's release year: four digits before a closing bracket at the end.
TITLE_YEAR_SQL = (
    "CAST(NULLIF(regexp_extract(title, '([0-9]{4})\\)[ \\t\\n\\r]*$', 1), '') AS INTEGER)"
)

# DuckDB SQL for the genre list: split on '|' and drop empty entries.
GENRE_LIST_SQL = "list_filter(string_split(genres, '|'), lambda x: x <> '')"
