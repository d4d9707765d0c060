"""Training features as they were known at the moment of each rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def with_known_before(dated: DataFrame, ratings: DataFrame, key: str, name: str, crowd_rows: int = 1_000_000) -> DataFrame:
    """Add to ``dated`` the number and mean of the key's ``ratings`` that had arrived before each ``rated_at``.

    The columns are ``<name>_n`` and ``<name>_avg``. Arrivals and dated rows meet in one shuffle and are
    added up in order of time. Keys with more than ``crowd_rows`` ratings are so spread over their days;
    the totals of earlier days, one row per day of such a key, are broadcast.
    """
    crowded = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > crowd_rows)
    others = [column for column in dated.columns if column != key]
    arrived = ratings.select(key, F.unix_micros("loaded_at").alias("at"), F.lit(1).alias("n"), "rating")
    asked = dated.select(key, F.unix_micros("rated_at").alias("at"), F.struct(*others).alias("row"))
    events = arrived.unionByName(asked, allowMissingColumns=True).join(F.broadcast(crowded), key, "left")
    events = events.withColumn("day", F.when(F.col("rows").isNotNull(), F.floor(F.col("at") / DAY_MICROS)).otherwise(0))

    days = events.where("rows IS NOT NULL").groupBy(key, "day").agg(F.sum("n").alias("n"), F.sum("rating").alias("total"))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "day", F.sum("n").over(before).alias("days_n"), F.sum("total").over(before).alias("days_total"))

    earlier = Window.partitionBy(key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    known = events.select(key, "day", "row", F.sum("n").over(earlier).alias("n"), F.sum("rating").over(earlier).alias("total"))
    known = known.where("row IS NOT NULL").join(F.broadcast(days), [key, "day"], "left")
    n, total = (F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)) for a, b in (("n", "days_n"), ("total", "days_total")))
    return known.select(key, "row.*", n.alias(f"{name}_n"), F.try_divide(total, n).alias(f"{name}_avg"))


def rating_features(ratings: DataFrame, crowd_rows: int = 1_000_000) -> DataFrame:
    """Each dated rating with what was known about its user and item when it was given.

    A rating counts as known once it has arrived (``loaded_at``), so late ones change no earlier
    features. Adds ``user_n``, ``user_avg``, ``item_n`` and ``item_avg``; a mean over nothing is null.
    """
    columns = ["user_id", "item_id", "rating", "rated_at", "loaded_at"]
    dated = ratings.where("rated_at IS NOT NULL").select(*columns)
    for key, name in (("user_id", "user"), ("item_id", "item")):
        dated = with_known_before(dated, ratings, key, name, crowd_rows)
    return dated.select(*columns, "user_n", "user_avg", "item_n", "item_avg")
