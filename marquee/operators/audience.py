"""Film users as an audience: how long they stay, and what they like."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Digits to which profiles are compared: sums of the same numbers in another order may differ in the last ones.
PROFILE_DIGITS = 12


def retention(ratings: DataFrame) -> DataFrame:
    """How many users of each cohort rate in each later month.

    A user's ``cohort`` is the first day of the UTC month of their first dated rating. Each cohort has
    a row for every ``month_number`` from 0 to the latest month of all, with its size ``n_users``, the
    users active in that month ``n_active``, and their ``share``. Undated ratings are ignored.

    A user's months are gathered as a set, which the calendar bounds, so one shuffle by user is
    enough however many ratings a user has. All later steps handle one row per cohort and month.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(86_400_000_000)).cast("int"))
    number = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    months = ratings.where("rated_at IS NOT NULL").select("user_id", number).groupBy("user_id").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    active = active.groupBy("first", "month").agg(F.count(F.lit(1)).alias("n"))
    cohorts = active.groupBy("first").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("month") - F.col("first"), "n"))).alias("active"), F.max("month").alias("last")
    )
    # One row per cohort is left, so a window over all of them is small.
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    rows = cohorts.select("first", "active", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("first"))).alias("month_number"))
    n_users, n_active = F.col("active")[0], F.coalesce(F.col("active")[F.col("month_number")], F.lit(0))
    return rows.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        "month_number",
        n_users.alias("n_users"),
        n_active.alias("n_active"),
        (n_active / n_users).alias("share"),
    )


def taste_profiles(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Each user's mean genre weights ``profile`` over the ``n_items`` films that they rated above 0.

    ``ratings`` holds one row per user and film, ``films`` a list of ``genres`` per ``movie_id``. A film
    spreads a weight of 1 evenly over its distinct genres; films without any are left out.
    """
    known = films.where(F.size("genres") > 0).select(F.col("movie_id").alias("item_id"), F.array_distinct("genres").alias("genres"))
    if known.isEmpty():
        return ratings.where("false").select("user_id", F.lit(0).cast("long").alias("n_items"), F.array().cast("array<double>").alias("profile"))
    weights = Pipeline(
        stages=[
            CountVectorizer(inputCol="genres", outputCol="counts", binary=True, minDF=1.0),
            Normalizer(inputCol="counts", outputCol="weights", p=1.0),
        ]
    )
    weighted = weights.fit(known).transform(known).select("item_id", "weights")
    rated = ratings.where("rating > 0").select("user_id", "item_id").join(weighted, "item_id")
    mean = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"), Summarizer.mean(F.col("weights")).alias("mean"))
    rounded = F.transform(vector_to_array("mean"), lambda x: F.round(x, PROFILE_DIGITS))
    return mean.select("user_id", "n_items", rounded.alias("profile"))


def taste_groups(profiles: DataFrame, k: int = 8, attempts: int = 20) -> DataFrame:
    """Number the groups of like ``profile`` from 1 to ``k``, in a column ``group_id``.

    Where there are at most ``k`` different profiles, each is a group. Otherwise k-means divides the
    different profiles, weighted by their users. Should a start leave a group empty, another start is
    tried, up to ``attempts`` times. ``profiles`` is read several times and should be a stored table.
    """
    distinct = profiles.groupBy("profile").agg(F.count(F.lit(1)).cast("double").alias("users"))
    few = distinct.limit(k + 1).count() <= k
    if few:
        number = F.row_number().over(Window.orderBy("profile")).alias("group_id")
        return profiles.join(F.broadcast(distinct.select("profile", number)), "profile")
    points = distinct.select(array_to_vector("profile").alias("features"), "users")
    for seed in range(attempts):
        # Random starts are different profiles; the first start is chosen to be far apart.
        start = "random" if seed else "k-means||"
        model = KMeans(k=k, seed=seed, initMode=start, maxIter=200, tol=1e-7, weightCol="users").fit(points)
        if len(model.summary.clusterSizes) == k and min(model.summary.clusterSizes) > 0:
            found = model.transform(profiles.withColumn("features", array_to_vector("profile")))
            return found.drop("features").withColumn("group_id", F.col("prediction") + 1).drop("prediction")
    raise RuntimeError(f"k-means left a group of {k} empty in each of {attempts} attempts")
