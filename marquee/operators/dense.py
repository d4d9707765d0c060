"""The part of a rating table in which every user and every item has enough ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import write_table


def with_enough(pairs: DataFrame, column: str, k: int) -> DataFrame:
    """The rows of ``pairs`` whose value in ``column`` has at least ``k`` rows."""
    enough = pairs.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    return pairs.join(enough.select(column), column, "left_semi")


def dense_ratings(ratings: DataFrame, k: int, work_dir: str) -> DataFrame:
    """The largest part of ``ratings`` in which each user and each item has at least ``k`` rows.

    ``ratings`` holds one row per ``user_id`` and ``item_id``. Users and items with too few rows go in
    turns until a turn removes nothing. Only the ids take part; each turn's remaining pairs are written
    below ``work_dir``, so a lost executor costs one turn. Counts are added up before they are shuffled.
    The kept rows are then those whose user and item are both left: a row between two that stay never
    goes by itself.
    """
    pairs, before, turn = ratings.select("user_id", "item_id"), None, 0
    while True:
        pairs = write_table(with_enough(with_enough(pairs, "user_id", k), "item_id", k), f"{work_dir}/turn-{turn}")
        left = pairs.count()
        if left in (0, before):
            break
        before, turn = left, turn + 1
    for column in ("user_id", "item_id"):
        ratings = ratings.join(pairs.select(column).distinct(), column, "left_semi")
    return ratings
