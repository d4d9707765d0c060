"""Loading ratings, films and links from the CSV files in which users hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ratings import RAW_FILM_COLUMNS, classify_film_ratings
from marquee.plans.common import RATING_COLUMNS, VALID_FILM_RATINGS_SQL
from marquee.session import fresh_dir
from marquee.sources.csv import read_csv_text
from marquee.sources.tables import FILMS, LINKS, spread, write_table

RATING_FILE_COLUMNS = RAW_FILM_COLUMNS[:3]


def first_links(links: DataFrame) -> DataFrame:
    """Each film's link with the smallest ``imdb_id``, compared as text; a missing one comes last."""
    order = F.struct(F.col("imdb_id").isNull().alias("missing"), "imdb_id", "tmdb_id")
    return links.groupBy("movie_id").agg(F.min(order).alias("link")).select("movie_id", "link.imdb_id", "link.tmdb_id")


def import_film_files(
    spark: SparkSession, ratings_path: str, films_path: str, links_path: str, out_dir: str | None = None
) -> DataFrame:
    """Load three CSV files, or folders of them, and join them into one table of films.

    Ratings need the columns user id, movie id and rating, films movie id, title and genres, links movie
    id, imdb id and tmdb id, in any order. All values are read as text first; titles, genres and link ids
    stay exactly as they are. Returns a row for each films record with its first link, null without
    one, and ``n_ratings``, its valid rating rows with repeats.

    Stores typed ``ratings``, ``films`` and ``links`` below ``out_dir``, and malformed ratings with their
    raw values and the first failing column under ``malformed_ratings``.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "import_film_files")
    raw = spread(read_csv_text(spark, ratings_path, RATING_FILE_COLUMNS))
    classified = write_table(classify_film_ratings(raw), f"{out}/classified_ratings")
    valid = write_table(classified.where("reason IS NULL").select(*RATING_COLUMNS), f"{out}/ratings")
    bad = classified.where("reason IS NOT NULL")
    write_table(bad.select(*(F.col(f"raw_{name}").alias(name) for name in RATING_FILE_COLUMNS), "reason"), f"{out}/malformed_ratings")

    movie_id = F.col("movie_id").try_cast("bigint").alias("movie_id")
    films = read_csv_text(spark, films_path, FILMS.names).select(movie_id, "title", "genres")
    films = write_table(films, f"{out}/films")
    links = read_csv_text(spark, links_path, LINKS.names).select(movie_id, "imdb_id", "tmdb_id")
    links = write_table(links, f"{out}/links")

    counts = valid.groupBy(F.col("item_id").alias("movie_id")).agg(F.count(F.lit(1)).alias("n_ratings"))
    return (
        films.join(first_links(links), "movie_id", "left")
        .join(counts, "movie_id", "left")
        .select("movie_id", "title", "genres", "imdb_id", "tmdb_id", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"))
    )


# DuckDB: the same table from the stored tables that the files were written from.
IMPORT_FILM_FILES_SQL = f"""
WITH first_links AS (
  SELECT movie_id, nullif(imdb_id, '') AS imdb_id, nullif(tmdb_id, '') AS tmdb_id FROM links
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY nullif(imdb_id, '') NULLS LAST) = 1
),
counts AS (SELECT item_id, count(*) AS n FROM ({VALID_FILM_RATINGS_SQL}) GROUP BY item_id)
SELECT f.movie_id, nullif(title, '') AS title, nullif(genres, '') AS genres, imdb_id, tmdb_id, coalesce(n, 0) AS n_ratings
FROM films f LEFT JOIN first_links l ON l.movie_id = f.movie_id LEFT JOIN counts c ON c.item_id = f.movie_id
"""
