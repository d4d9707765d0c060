"""Catalog jobs: film records from catalog, links and stored pages; lookup and search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as cat
from marquee.operators import pages as pg
from marquee.plans.common import (
    GENRE_LIST_SQL,
    RATING_COLUMNS,
    TITLE_YEAR_SQL,
    VALID_FILM_RATINGS_SQL,
    film_ratings,
)
from marquee.session import fresh_dir
from marquee.sources.tables import read_table, write_numbered, write_table


def _details(spark: SparkSession, base_dir: str, with_flags: bool = False) -> DataFrame:
    fields = pg.latest_page_fields(read_table(spark, base_dir, "film_pages"))
    return pg.film_details(
        read_table(spark, base_dir, "films"),
        read_table(spark, base_dir, "links"),
        fields,
        with_flags=with_flags,
    )


def extract_film_page_fields(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cut image, runtime, director and site rating from each url's latest good page.

    Stores the fields table at ``<out>/page_fields`` and the per-url fetch counts (including
    failed fetches and fetches without a page) at ``<out>/fetch_history``; returns the fields.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "extract_film_page_fields")
    pages = read_table(spark, base_dir, "film_pages")
    pg.latest_page_fields(pages).write.parquet(f"{out}/page_fields")
    pg.fetch_history(pages).write.parquet(f"{out}/fetch_history")
    return spark.read.parquet(f"{out}/page_fields")


# DuckDB: text between the first start marker and the next end marker; NULL if either is absent.
def _between_sql(src: str, start: str, end: str, trim: bool = True) -> str:
    rest = f"substr({src}, strpos({src}, '{start}') + {len(start)})"
    cut = (
        f"CASE WHEN strpos({src}, '{start}') > 0 AND strpos({rest}, '{end}') > 0 "
        f"THEN substr({rest}, 1, strpos({rest}, '{end}') - 1) END"
    )
    return f"regexp_replace({cut}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')" if trim else cut


_RUNTIME_REST = "CASE WHEN strpos(html, '<time datetime=\"') > 0 THEN substr(html, strpos(html, '<time datetime=\"') + 16) END"

_FIELDS_SQL = f"""
       {_between_sql('html', '"image": "', '",', trim=False)} AS image_url,
       {_between_sql(_RUNTIME_REST, '>', '</time>')} AS total_runtime,
       {_between_sql('html', 'Directed by', '.')} AS director,
       {_between_sql('html', '<span itemprop="ratingValue">', '</span>')} AS user_rating"""

EXTRACT_FILM_PAGE_FIELDS_SQL = f"""
WITH latest AS (
  SELECT url, fetched_at, html FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC) AS rn
    FROM film_pages WHERE status = 200 AND html IS NOT NULL
  ) WHERE rn = 1
)
SELECT url, fetched_at, {_FIELDS_SQL}
FROM latest
"""


def page_fetch_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored url: fetches, good fetches, first and last fetch and the last status."""
    return pg.fetch_history(read_table(spark, base_dir, "film_pages"))


PAGE_FETCH_HISTORY_SQL = """
SELECT url, count(*) AS n_fetches,
       count(*) FILTER (WHERE status = 200 AND html IS NOT NULL) AS n_good,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       (SELECT max(p2.status) FROM film_pages p2 WHERE p2.url = p.url AND p2.fetched_at = max(p.fetched_at))
         AS last_status
FROM film_pages p GROUP BY url
"""


def page_field_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the history of each page's fields, one row per period without a change; return it."""
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "page_field_history")
    return write_table(pg.page_field_history(read_table(spark, base_dir, "film_pages")), f"{out}/history")


PAGE_FIELD_HISTORY_SQL = f"""
WITH fetches AS (
  SELECT url, fetched_at, max(html) AS html FROM film_pages
  WHERE status = 200 AND html IS NOT NULL GROUP BY url, fetched_at
),
cut AS (SELECT url, fetched_at, {_FIELDS_SQL} FROM fetches),
packed AS (
  SELECT *, concat_ws('|', coalesce('+' || image_url, '-'), coalesce('+' || total_runtime, '-'),
                      coalesce('+' || director, '-'), coalesce('+' || user_rating, '-')) AS fields
  FROM cut
),
marked AS (
  SELECT *, fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY url ORDER BY fetched_at) AS changed FROM packed
),
numbered AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY url ORDER BY fetched_at) AS period FROM marked),
periods AS (
  SELECT url, min(fetched_at) AS valid_from, count(*) AS n_fetches, image_url, total_runtime, director, user_rating
  FROM numbered GROUP BY url, period, image_url, total_runtime, director, user_rating
)
SELECT url, valid_from, lead(valid_from) OVER (PARTITION BY url ORDER BY valid_from) AS valid_to, n_fetches,
       image_url, total_runtime, director, user_rating
FROM periods
"""


def film_pages_to_fetch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the list of film pages that are still missing, those with the most raters first; return it."""
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "film_pages_to_fetch")
    missing = pg.films_without_page(
        read_table(spark, base_dir, "films"),
        read_table(spark, base_dir, "links"),
        read_table(spark, base_dir, "film_pages"),
        film_ratings(spark, base_dir, RATING_COLUMNS),
    )
    numbered = write_numbered(missing, f"{out}/pages", F.desc("n_users"), "movie_id")
    return numbered.select("position", "movie_id", "url", "n_users", "n_fetches", "last_fetched_at")


FILM_PAGES_TO_FETCH_SQL = f"""
WITH valid AS ({VALID_FILM_RATINGS_SQL}),
link AS (
  SELECT movie_id, 'https://www.filmpages.example/title/tt' || min(imdb_id) || '/' AS url FROM links GROUP BY movie_id
),
users AS (SELECT item_id, count(DISTINCT user_id) AS n FROM valid GROUP BY item_id),
fetches AS (
  SELECT url, count(*) AS n, max(fetched_at) AS latest, count(*) FILTER (WHERE status = 200 AND html IS NOT NULL) AS good
  FROM film_pages GROUP BY url
)
SELECT row_number() OVER (ORDER BY coalesce(u.n, 0) DESC, f.movie_id) AS position, f.movie_id, l.url,
       coalesce(u.n, 0) AS n_users, coalesce(p.n, 0) AS n_fetches, p.latest AS last_fetched_at
FROM films f JOIN link l ON l.movie_id = f.movie_id
LEFT JOIN fetches p ON p.url = l.url LEFT JOIN users u ON u.item_id = f.movie_id
WHERE coalesce(p.good, 0) = 0
"""


def build_film_details(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assemble and store the full film record for every catalog film; return the stored table."""
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "build_film_details")
    _details(spark, base_dir).write.parquet(f"{out}/film_details")
    return spark.read.parquet(f"{out}/film_details")


BUILD_FILM_DETAILS_SQL = f"""
WITH fields AS ({EXTRACT_FILM_PAGE_FIELDS_SQL}),
link AS (
  SELECT movie_id, 'https://www.filmpages.example/title/tt' || min(imdb_id) || '/' AS url
  FROM links GROUP BY movie_id
)
SELECT f.movie_id, f.title AS name, {TITLE_YEAR_SQL.replace('title', 'f.title')} AS year,
       {GENRE_LIST_SQL.replace('genres', 'f.genres')} AS genres, p.director, '' AS production,
       p.image_url, p.total_runtime, p.user_rating
FROM films f LEFT JOIN link l ON l.movie_id = f.movie_id LEFT JOIN fields p ON p.url = l.url
"""


def film_enrichment_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many catalog films have a year, a link, a stored page and each page field."""
    return pg.enrichment_coverage(_details(spark, base_dir, with_flags=True))


FILM_ENRICHMENT_COVERAGE_SQL = f"""
WITH fields AS ({EXTRACT_FILM_PAGE_FIELDS_SQL}),
link AS (
  SELECT movie_id, 'https://www.filmpages.example/title/tt' || min(imdb_id) || '/' AS url
  FROM links GROUP BY movie_id
)
SELECT count(*) AS n_films, count({TITLE_YEAR_SQL.replace('title', 'f.title')}) AS n_with_year,
       count(l.url) AS n_linked, count(p.url) AS n_paged, count(p.director) AS n_director,
       count(p.image_url) AS n_image, count(p.total_runtime) AS n_runtime,
       count(p.user_rating) AS n_rating
FROM films f LEFT JOIN link l ON l.movie_id = f.movie_id LEFT JOIN fields p ON p.url = l.url
"""

DEFAULT_LOOKUP_IDS = (1, 3, 8, 14, 19, 22, 24, 34, 45, 48, 10**12)


def film_detail_lookup(
    spark: SparkSession, base_dir: str, ids: Sequence[int] = DEFAULT_LOOKUP_IDS
) -> DataFrame:
    """The full film record for each requested id that is in the catalog, each id once.

    Films and links are selected first, and fields are cut only from pages of the films' urls.
    """
    films = cat.lookup_by_ids(read_table(spark, base_dir, "films"), ids)
    links = cat.lookup_by_ids(read_table(spark, base_dir, "links"), ids)
    urls = F.broadcast(cat.resolve_links(links).select("url"))  # at most one for each requested id
    pages = read_table(spark, base_dir, "film_pages").join(urls, "url", "left_semi")
    return pg.film_details(films, links, pg.latest_page_fields(pages))


DEFAULT_SEARCH_TEXT = "the"


def film_title_search(spark: SparkSession, base_dir: str, text: str = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """Every film whose title contains ``text``, ignoring case."""
    return cat.title_search(read_table(spark, base_dir, "films"), text)


FILM_TITLE_SEARCH_SQL = "SELECT movie_id, title FROM films WHERE contains(lower(title), 'the')"

def book_title_search(spark: SparkSession, base_dir: str, text: str = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """Every book whose title or original title contains ``text``, ignoring case."""
    return cat.book_title_search(read_table(spark, base_dir, "books"), text)


BOOK_TITLE_SEARCH_SQL = """
SELECT book_id, title, original_title FROM books
WHERE contains(lower(title), 'the') OR contains(lower(original_title), 'the')
"""

DEFAULT_SEARCH_TEXTS = ("the", "O'", "%", "ash", "", "zzzz-no-match", "é", "(19")


def multi_title_search(
    spark: SparkSession, base_dir: str, texts: Sequence[str] = DEFAULT_SEARCH_TEXTS
) -> DataFrame:
    """Every (search text, film) match for a list of search texts."""
    return cat.multi_title_search(read_table(spark, base_dir, "films"), texts)


_TEXTS_VALUES = "(VALUES ('the'), ('O'''), ('%'), ('ash'), (''), ('zzzz-no-match'), ('é'), ('(19'))"

MULTI_TITLE_SEARCH_SQL = f"""
SELECT DISTINCT q.query, f.movie_id, f.title
FROM {_TEXTS_VALUES} q(query) JOIN films f ON contains(lower(f.title), lower(q.query))
"""


def search_result_map(
    spark: SparkSession, base_dir: str, texts: Sequence[str] = DEFAULT_SEARCH_TEXTS
) -> DataFrame:
    """Per search text, one map from matching film id text to title (empty when none match)."""
    return cat.search_result_map(read_table(spark, base_dir, "films"), texts)


SEARCH_RESULT_MAP_SQL = f"""
SELECT q.query,
       coalesce(map_from_entries(list({{'k': CAST(f.movie_id AS VARCHAR), 'v': f.title}})
                                 FILTER (WHERE f.movie_id IS NOT NULL)), MAP {{}}) AS results
FROM {_TEXTS_VALUES} q(query) LEFT JOIN films f ON contains(lower(f.title), lower(q.query))
GROUP BY q.query
"""
