"""Film and book catalogs: typing, link resolution, lookup and title search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import contains_ignoring_case, folded, genre_list, title_year

DEFAULT_PAGE_PREFIX = "https://www.filmpages.example/title/tt"


def typed_films(films: DataFrame) -> DataFrame:
    """``(movie_id, title, year, genres)``: the catalog with release year and genre list."""
    return films.select(
        "movie_id",
        "title",
        title_year("title").alias("year"),
        genre_list("genres").alias("genres"),
    )


def typed_books(books: DataFrame) -> DataFrame:
    """``(book_id, original_title, title)`` unchanged; empty and null titles stay as they are."""
    return books.select("book_id", "original_title", "title")


def resolve_links(links: DataFrame, prefix: str = DEFAULT_PAGE_PREFIX) -> DataFrame:
    """One link row per film - the one with the smallest ``imdb_id`` text - and its page url.

    External ids stay text, leading zeros included. The url is ``prefix + imdb_id + '/'``.
    """
    best = links.groupBy("movie_id").agg(
        F.min(F.struct("imdb_id", "tmdb_id")).alias("link"),
        F.count(F.lit(1)).alias("n_link_rows"),
    )
    return best.select(
        "movie_id",
        "link.imdb_id",
        "link.tmdb_id",
        F.concat(F.lit(prefix), F.col("link.imdb_id"), F.lit("/")).alias("url"),
        "n_link_rows",
    )


def films_with_several_links(links: DataFrame) -> DataFrame:
    """Films that have more than one link row, with the number of rows."""
    return (
        links.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_link_rows"))
        .where(F.col("n_link_rows") > 1)
    )


def title_search(films: DataFrame, text: str) -> DataFrame:
    """Films whose title contains ``text``, ignoring case; ``text`` is used literally.

    The text is bound as a literal, so quotes, ``%`` and ``_`` are ordinary characters and no
    SQL is ever assembled from user input. An empty text matches every film.
    """
    return films.where(contains_ignoring_case("title", F.lit(text))).select("movie_id", "title")


def book_title_search(books: DataFrame, text: str) -> DataFrame:
    """Books whose title or original title contains ``text``, ignoring case; ``text`` is literal.

    Like :func:`title_search`, the text is bound as a literal and an empty text matches every
    book with a title. Returns ``(book_id, title, original_title)``.
    """
    needle = F.lit(text)
    hit = contains_ignoring_case("title", needle) | contains_ignoring_case("original_title", needle)
    return books.where(F.coalesce(hit, F.lit(False))).select("book_id", "title", "original_title")


def _texts_frame(films: DataFrame, texts: Sequence[str]) -> DataFrame:
    distinct = list(dict.fromkeys(texts))
    return films.sparkSession.createDataFrame([(t,) for t in distinct], "query string")


def multi_title_search(films: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Every (search text, film) match for a list of search texts, each text once.

    The texts are a bounded parameter list, so they are broadcast and every film row is tested
    against each of them in place; the catalog itself is never shuffled.
    """
    queries = _texts_frame(films, texts).select("query", folded("query").alias("needle"))
    titles = films.select("movie_id", "title", folded("title").alias("haystack"))
    return titles.join(F.broadcast(queries), F.col("haystack").contains(F.col("needle"))).select(
        "query", "movie_id", "title"
    )


def search_result_map(films: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Per search text, a map from matching film id (decimal text) to title; empty if none."""
    queries = _texts_frame(films, texts)
    matches = multi_title_search(films, texts)
    entries = queries.join(matches, "query", "left")
    entry = F.when(
        F.col("movie_id").isNotNull(),
        F.struct(F.col("movie_id").cast("string").alias("key"), F.col("title").alias("value")),
    )
    return entries.groupBy("query").agg(
        F.map_from_entries(F.collect_list(entry)).alias("results")
    )


def lookup_by_ids(details: DataFrame, ids: Sequence[int], key: str = "movie_id") -> DataFrame:
    """Rows of ``details`` whose ``key`` is one of ``ids`` (compared as numbers), each once."""
    wanted = sorted({int(i) for i in ids})
    if not wanted:
        return details.where(F.lit(False))
    return details.where(F.col(key).isin(wanted))
