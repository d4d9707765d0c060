"""Books beside other books and films: shared readers and shared names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import folded, strip_controls


def pairs_of_readers(readers: DataFrame, block_books: int) -> DataFrame:
    """How many readers each pair of books shares: ``book_id``, the greater ``other_book_id`` and ``n_shared``.

    ``readers`` holds distinct ``user_id`` and ``book_id``. A reader's books are dealt to blocks of about
    ``block_books``, and every pair of blocks meets under a key of its own, so the pairs of one very
    busy reader arise in many tasks. Books of one block are paired where the block meets itself.
    """
    sizes = readers.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block_books).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("book_id"), F.col("blocks")).cast("int")
    dealt = readers.join(sizes, "user_id").withColumn("block", block)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = dealt.select("user_id", "book_id", "block", other.alias("other")).select(
        "user_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "book_id", "block"
    )
    others = met.withColumnsRenamed({"book_id": "other_book_id", "block": "other_block"})
    pairs = met.join(others, ["user_id", "low", "high"])
    pairs = pairs.where("book_id < other_book_id AND (low = high OR block <> other_block)")
    return pairs.groupBy("book_id", "other_book_id").agg(F.count(F.lit(1)).alias("n_shared"))


def similar_by_readers(ratings: DataFrame, k: int = 10, block_books: int = 1000) -> DataFrame:
    """For each book, the ``k`` others that share the largest part of its readers.

    A reader has rated the book above 0. ``similarity`` is the number of shared readers divided by
    the number of people who read either book; ties go to the smaller id. Repeated ratings are
    dropped before readers are paired with themselves, pairs are counted in one direction, and each
    task adds up its pairs before they travel.
    """
    readers = ratings.where("rating > 0").select("user_id", "book_id").distinct()
    sizes = readers.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    shared = pairs_of_readers(readers, block_books)
    either = F.col("n") + F.col("other_n") - F.col("n_shared")
    scored = (
        shared.join(sizes, "book_id")
        .join(sizes.toDF("other_book_id", "other_n"), "other_book_id")
        .withColumn("similarity", F.col("n_shared") / either)
    )
    pair = F.array(F.struct("book_id", "other_book_id"), F.struct(F.col("other_book_id").alias("book_id"), F.col("book_id").alias("other_book_id")))
    both = scored.select(F.inline(pair), "n_shared", "similarity")
    best = Window.partitionBy("book_id").orderBy(F.desc("similarity"), "other_book_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def film_name(title: Column) -> Column:
    """A film title in lower case without its year or years, and with a trailing article in front."""
    name = strip_controls(folded(title))
    name = strip_controls(F.regexp_replace(name, r"\([0-9]{4}(-[0-9]{4})?\)\z", ""))
    return strip_controls(F.regexp_replace(name, r"(?s)\A(.*), the\z", "the $1"))


def book_names(original_title: Column, title: Column) -> Column:
    """A book's original title, and its title without a series in brackets, in lower case."""
    plain = strip_controls(F.regexp_replace(strip_controls(folded(title)), r"\([^()]*\)\z", ""))
    return F.array(strip_controls(folded(original_title)), plain)


def books_and_films(books: DataFrame, films: DataFrame, book_ratings: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """Every book and film that share a name, with the number and mean of the ratings of each.

    Book ratings of 0 mean that the reader gave none. Both rating tables are added up per title
    before they meet the pairs.
    """
    named_films = films.select("movie_id", film_name(F.col("title")).alias("name"))
    named_books = books.select("book_id", F.explode(book_names(F.col("original_title"), F.col("title"))).alias("name"))
    pairs = named_books.where("name <> ''").join(named_films, "name").select("book_id", "movie_id").distinct()
    of_books = book_ratings.where("rating > 0").groupBy("book_id").agg(F.count(F.lit(1)).alias("n_book"), F.avg("rating").alias("book_avg"))
    of_films = film_ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_film"), F.avg("rating").alias("film_avg"))
    return (
        pairs.join(of_books, "book_id", "left")
        .join(of_films.withColumnRenamed("item_id", "movie_id"), "movie_id", "left")
        .select(
            "book_id",
            "movie_id",
            F.coalesce("n_book", F.lit(0)).alias("n_book"),
            "book_avg",
            F.coalesce("n_film", F.lit(0)).alias("n_film"),
            "film_avg",
        )
    )
