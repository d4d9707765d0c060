"""Rating statistics, popularity rankings and text counts.

Every statistic aggregates the large ratings table *before* it meets a catalog, so joins see
one row per item and the per-item partial aggregation absorbs hot films.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import first_field, genre_list, title_year


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """First ``n`` rows of ``df`` in ``order`` with a 1-based ``rank``.

    The limit is planned as a distributed top-n (``TakeOrderedAndProject``); the numbering then
    runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per item: ``n_ratings`` (rows), ``n_users`` (distinct raters), ``avg_rating``,
    ``min_rating`` and ``max_rating``."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def film_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per rated film: counts, mean, extremes and its catalog title (null when uncatalogued)."""
    titles = films.select(F.col("movie_id").alias("item_id"), "title")
    return item_rating_stats(ratings).join(titles, "item_id", "left").select(
        "item_id", "title", "n_ratings", "n_users", "avg_rating", "min_rating", "max_rating"
    )


def most_rated_films(ratings: DataFrame, films: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` catalogued films with the most distinct raters (ties by smaller id), ranked."""
    titles = films.select(F.col("movie_id").alias("item_id"), "title")
    stats = item_rating_stats(ratings).join(titles, "item_id", "inner")
    return _ranked(stats, [F.desc("n_users"), F.asc("item_id")], n).select(
        "rank", "item_id", "title", "n_users", "min_rating", "max_rating"
    )


def top_rated_films(
    ratings: DataFrame, films: DataFrame, min_users: int = 50, n: int = 20
) -> DataFrame:
    """Best mean rating among catalogued films with at least ``min_users`` distinct raters."""
    titles = films.select(F.col("movie_id").alias("item_id"), "title")
    stats = (
        item_rating_stats(ratings)
        .where(F.col("n_users") >= min_users)
        .join(titles, "item_id", "inner")
    )
    order = [F.desc("avg_rating"), F.desc("n_users"), F.asc("item_id")]
    return _ranked(stats, order, n).select("rank", "item_id", "title", "n_users", "avg_rating")


def book_rating_stats(book_ratings: DataFrame, books: DataFrame) -> DataFrame:
    """For every rated catalog book: title, numeric max and min rating, distinct raters.

    Rows with a null rating still count their user. Sorted by ``n_users`` descending, then
    ``book_id``.
    """
    per_book = book_ratings.groupBy("book_id").agg(
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
        F.count_distinct("user_id").alias("n_users"),
    )
    return (
        per_book.join(books.select("book_id", "title"), "book_id", "inner")
        .select("book_id", "title", "max_rating", "min_rating", "n_users")
        .orderBy(F.desc("n_users"), F.asc("book_id"))
    )


def most_rated_books(book_ratings: DataFrame, books: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of :func:`book_rating_stats`, with a 1-based rank."""
    per_book = book_ratings.groupBy("book_id").agg(
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
        F.count_distinct("user_id").alias("n_users"),
    )
    stats = per_book.join(books.select("book_id", "title"), "book_id", "inner")
    return _ranked(stats, [F.desc("n_users"), F.asc("book_id")], n).select(
        "rank", "book_id", "title", "max_rating", "min_rating", "n_users"
    )


def genre_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per genre: ratings, distinct rated films and mean rating.

    A rating counts once for each distinct genre of its film. Ratings are first reduced to one
    row per film (count and sum), and only those rows are joined and exploded by genre.
    """
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    genres = films.select(
        F.col("movie_id").alias("item_id"),
        F.explode(F.array_distinct(genre_list("genres"))).alias("genre"),
    )
    return (
        per_item.join(genres, "item_id", "inner")
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count(F.lit(1)).alias("n_items"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
        .select("genre", F.col("n_ratings").cast("bigint"), "n_items", "avg_rating")
    )


def release_year_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per release year of catalogued films: distinct rated films, rating rows and mean rating."""
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    years = films.select(F.col("movie_id").alias("item_id"), title_year("title").alias("year"))
    return (
        per_item.join(years.where(F.col("year").isNotNull()), "item_id", "inner")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_films"),
            F.sum("n").alias("n_ratings"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
        .select("year", "n_films", F.col("n_ratings").cast("bigint"), "avg_rating")
    )


def film_popularity_trend(ratings: DataFrame) -> DataFrame:
    """Per film and calendar month of rating time: rating rows, distinct raters, mean rating.

    Months are the first day of the month in UTC; rows without a rating time
    belong to no month and are left out. Distinct raters are counted in two aggregation levels:
    first per (film, month, user), then per (film, month) over those rows. Both levels combine
    partial results inside each map task before their shuffle, so a film that draws a large
    share of all ratings is reduced in place rather than sent whole to one task.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(86_400_000_000)).cast("int"))
    month = F.trunc(day, "month")
    per_user = (
        ratings.where(F.col("rated_at").isNotNull())
        .groupBy("item_id", month.alias("month"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    )
    return per_user.groupBy("item_id", "month").agg(
        F.sum("n").cast("bigint").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
    )


def user_genre_affinity(ratings: DataFrame, films: DataFrame, parts: int | None = None) -> DataFrame:
    """Per user and genre: ratings of films in the genre, their share of the user's ratings of
    catalogued films, and their mean.

    A rating counts once for each distinct genre of its film; ratings of films missing from the
    catalog count nowhere.

    ``parts`` deals the ratings into that many tasks by ranges of users before they are counted by genre.
    A task then holds the genres of few users, and its memory stays small however many ratings there are;
    a user with very many ratings is spread over several tasks.
    """
    genres = films.select(F.col("movie_id").alias("item_id"), F.explode_outer(genre_list("genres")).alias("genre"))
    genres = genres.groupBy("item_id").agg(F.collect_set("genre").alias("genres"))
    rated = ratings.where("user_id IS NOT NULL").join(genres, "item_id").select("user_id", "item_id", "rating", "genres")
    if parts:
        rated = rated.repartitionByRange(parts, "user_id", "item_id")
    # Beside its genres, each rating counts for a null genre, which holds the user's total.
    counted_for = F.explode(F.concat("genres", F.array(F.lit(None).cast("string")))).alias("genre")
    counts = rated.select("user_id", "rating", counted_for).groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("total")
    )
    of_user = F.max(F.when(F.col("genre").isNull(), F.col("n_ratings"))).over(Window.partitionBy("user_id"))
    return counts.withColumn("user_n", of_user).where("genre IS NOT NULL").select(
        "user_id",
        "genre",
        "n_ratings",
        (F.col("n_ratings") / F.col("user_n")).alias("share"),
        (F.col("total") / F.col("n_ratings")).alias("avg_rating"),
    )


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rating rows, distinct items, mean rating, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value and their share of all rows.

    The total is summed over the few counted rows, so the ratings are read once.
    """
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select("rating", "n", (F.col("n") / total).alias("share"))


def ratings_summary(film_ratings: DataFrame, book_ratings: DataFrame) -> DataFrame:
    """One row per source (``film``, ``book``): rows, distinct users, distinct items."""

    def one(df: DataFrame, source: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("item_id").alias("n_items"),
        ).select(F.lit(source).alias("source"), "n_ratings", "n_users", "n_items")

    return one(film_ratings, "film").unionByName(one(book_ratings, "book"))


def year_counts(lines: DataFrame) -> DataFrame:
    """Lines counted by their text before the first comma, sorted by that text.

    Nothing is trimmed or unquoted: header lines, empty lines and lines of commas all count,
    the last two under the empty key. Sorting compares code points (``1990`` < ``200`` <
    ``year``).
    """
    return (
        lines.select(first_field("value").alias("year"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("year")
    )


def keyword_line_counts(lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Number of lines containing each keyword (case-sensitive literal substring).

    All keywords are counted in a single scan: one conditional count per keyword in one
    aggregate, then turned into one row per keyword. A keyword found nowhere gets 0.
    """
    distinct = list(dict.fromkeys(keywords))
    if not distinct:
        return lines.sparkSession.createDataFrame([], "keyword string, n_lines bigint")
    counts = lines.agg(
        *[
            F.count_if(F.col("value").contains(F.lit(k))).alias(f"k{i}")
            for i, k in enumerate(distinct)
        ]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("n_lines"))
            for i, k in enumerate(distinct)
        ]
    )
    return counts.select(F.inline(pairs))
