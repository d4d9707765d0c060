"""Book series: which volume a reader has reached, and which comes next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import folded, strip_controls

# A title's end in the form "(Name, #3)".
VOLUME = r"\(([^()]*), #([0-9]{1,4})\)[\x00-\x20]*\z"


def volumes(books: DataFrame) -> DataFrame:
    """The books whose title ends in a series and a number: ``book_id``, ``title``, ``series``, ``number``.

    Series are named in lower case, without white space at either end.
    """
    number = F.regexp_extract("title", VOLUME, 2)
    named = strip_controls(folded(F.regexp_extract("title", VOLUME, 1)))
    return books.where(number != "").select("book_id", "title", named.alias("series"), number.cast("int").alias("number"))


def next_volumes(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """For each reader and begun series, the volume after the highest that they have read.

    A reader has rated the book above 0. Of several books with the next number, the one with the most
    readers is named, then the smallest id. Series without a later volume give no row.

    What follows each number is worked out once per series; readers only meet that small table, after
    their ratings are reduced to the highest number per series.
    """
    listed = volumes(books)
    read = ratings.where("rating > 0").select("user_id", "book_id").join(listed.select("book_id", "series", "number"), "book_id")
    readers = read.distinct().groupBy("book_id").agg(F.count(F.lit(1)).alias("readers"))
    most_read = F.struct(F.coalesce("readers", F.lit(0)).alias("readers"), (-F.col("book_id")).alias("order"), "book_id", "title")
    best = listed.join(readers, "book_id", "left").groupBy("series", "number").agg(F.max(most_read).alias("best"))
    later = Window.partitionBy("series").orderBy("number")
    following = best.select(
        "series", F.col("number").alias("last_number"), F.lead(F.struct("best.book_id", "best.title", "number")).over(later).alias("next")
    ).where("next IS NOT NULL")
    reached = read.groupBy("user_id", "series").agg(F.max("number").alias("last_number"))
    return reached.join(following, ["series", "last_number"]).select("user_id", "next.*", "last_number")
