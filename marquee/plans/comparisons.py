"""Jobs that set ratings beside what else is known: their past, other books, and films of one name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import books as bk
from marquee.operators.features import rating_features
from marquee.plans.common import RATING_COLUMNS, VALID_FILM_RATINGS_SQL, film_ratings
from marquee.session import fresh_dir
from marquee.sources.tables import read_table, write_table


def rating_features_as_of(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a training table of all dated film ratings with what was known when each was given."""
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "rating_features_as_of")
    ratings = write_table(film_ratings(spark, base_dir), f"{out}/ratings")
    return write_table(rating_features(ratings), f"{out}/features")


RATING_FEATURES_AS_OF_SQL = f"""
WITH valid AS ({VALID_FILM_RATINGS_SQL}),
of_user AS (
  SELECT q.user_id, q.rated_at, count(*) AS n, avg(v.rating) AS mean
  FROM (SELECT DISTINCT user_id, rated_at FROM valid) q
  JOIN valid v ON v.user_id = q.user_id AND v.loaded_at < q.rated_at GROUP BY ALL
),
of_item AS (
  SELECT q.item_id, q.rated_at, count(*) AS n, avg(v.rating) AS mean
  FROM (SELECT DISTINCT item_id, rated_at FROM valid) q
  JOIN valid v ON v.item_id = q.item_id AND v.loaded_at < q.rated_at GROUP BY ALL
)
SELECT r.user_id, r.item_id, r.rating, r.rated_at, r.loaded_at,
       coalesce(u.n, 0) AS user_n, u.mean AS user_avg, coalesce(i.n, 0) AS item_n, i.mean AS item_avg
FROM valid r
LEFT JOIN of_user u ON u.user_id = r.user_id AND u.rated_at = r.rated_at
LEFT JOIN of_item i ON i.item_id = r.item_id AND i.rated_at = r.rated_at
WHERE r.rated_at IS NOT NULL
"""


def readers_also_read(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each book, the ``k`` others that share most of its readers, with their titles."""
    similar = bk.similar_by_readers(read_table(spark, base_dir, "book_ratings"), k)
    titles = read_table(spark, base_dir, "books").selectExpr("book_id AS other_book_id", "title AS other_title")
    return similar.join(titles, "other_book_id", "left").select(
        "book_id", "rank", "other_book_id", "other_title", "n_shared", "similarity"
    )


READERS_ALSO_READ_SQL = """
WITH readers AS (SELECT DISTINCT user_id, book_id FROM book_ratings WHERE rating > 0),
sizes AS (SELECT book_id, count(*) AS n FROM readers GROUP BY book_id),
shared AS (
  SELECT a.book_id, b.book_id AS other_book_id, count(*) AS n_shared
  FROM readers a JOIN readers b ON a.user_id = b.user_id AND a.book_id <> b.book_id GROUP BY ALL
),
ranked AS (
  SELECT s.*, n_shared / (x.n + y.n - n_shared) AS similarity,
         row_number() OVER (PARTITION BY s.book_id ORDER BY n_shared / (x.n + y.n - n_shared) DESC, other_book_id) AS rank
  FROM shared s JOIN sizes x ON x.book_id = s.book_id JOIN sizes y ON y.book_id = s.other_book_id
)
SELECT r.book_id, CAST(rank AS INTEGER) AS rank, other_book_id, b.title AS other_title, n_shared, similarity
FROM ranked r LEFT JOIN books b ON b.book_id = r.other_book_id WHERE rank <= 10
"""


def compare_books_with_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books and films of one name, with how readers and viewers rate them."""
    return bk.books_and_films(
        read_table(spark, base_dir, "books"),
        read_table(spark, base_dir, "films"),
        read_table(spark, base_dir, "book_ratings"),
        film_ratings(spark, base_dir, RATING_COLUMNS),
    )


def _stripped(text: str) -> str:
    return f"regexp_replace({text}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


_WITHOUT_YEARS = _stripped(f"regexp_replace({_stripped('lower(title)')}, '\\([0-9]{{4}}(-[0-9]{{4}})?\\)$', '')")
_WITHOUT_SERIES = _stripped(f"regexp_replace({_stripped('lower(title)')}, '\\([^()]*\\)$', '')")

COMPARE_BOOKS_WITH_FILMS_SQL = f"""
WITH valid AS ({VALID_FILM_RATINGS_SQL}),
cut AS (SELECT movie_id, {_WITHOUT_YEARS} AS name FROM films),
film AS (
  SELECT movie_id, {_stripped("CASE WHEN name LIKE '%, the' THEN 'the ' || name[:-6] ELSE name END")} AS name FROM cut
),
book AS (
  SELECT book_id, {_stripped('lower(original_title)')} AS name FROM books
  UNION SELECT book_id, {_WITHOUT_SERIES} FROM books
),
pairs AS (SELECT DISTINCT book_id, movie_id FROM book JOIN film USING (name) WHERE name <> '')
SELECT book_id, movie_id,
       (SELECT count(*) FROM book_ratings r WHERE r.book_id = p.book_id AND rating > 0) AS n_book,
       (SELECT avg(rating) FROM book_ratings r WHERE r.book_id = p.book_id AND rating > 0) AS book_avg,
       (SELECT count(*) FROM valid v WHERE v.item_id = p.movie_id) AS n_film,
       (SELECT avg(rating) FROM valid v WHERE v.item_id = p.movie_id) AS film_avg
FROM pairs p
"""
