"""How good recommendation lists are: lists of films a user hasn't rated, and ranking measures."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.scoring import top_k_by_dot


def by_popularity(ratings: DataFrame) -> DataFrame:
    """``item_id`` and the number of distinct users who rated it, ``n_users``."""
    return ratings.groupBy("item_id").agg(F.count_distinct("user_id").alias("n_users"))


def rated_before(ratings: DataFrame, ranked: DataFrame) -> DataFrame:
    """Per user, the items rated in ``ratings`` as arrays of ids (``hidden``) and of their ``position`` in ``ranked``.

    The arrays hold distinct items, so they are at most as long as the catalog.
    """
    pairs = ratings.select("user_id", "item_id").distinct().join(ranked.select("item_id", "position"), "item_id")
    return pairs.groupBy("user_id").agg(F.collect_list("item_id").alias("hidden"), F.collect_list("position").alias("positions"))


def popular_unseen(history: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """For each user of ``history``, the first ``k`` items of ``ranked`` that they haven't rated.

    Nobody needs to look further than ``k`` places beyond the number of items they have rated.
    """
    n_items = ranked.count()
    if not n_items:
        return history.sparkSession.createDataFrame([], "user_id bigint, rank int, item_id bigint")
    upto = F.least(F.size("positions") + k, F.lit(n_items)).cast("bigint")
    free = F.slice(F.array_except(F.sequence(F.lit(1).cast("bigint"), upto), "positions"), 1, k)
    lists = history.select("user_id", F.posexplode(free).alias("place", "position"))
    return lists.join(ranked, "position").select("user_id", (F.col("place") + 1).alias("rank"), "item_id")


def recommend_unseen(history: DataFrame, users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """For each user of ``history``, the ``k`` items with the highest scores among those they haven't rated."""
    queries = users.join(history.select(F.col("user_id").alias("id"), "hidden"), "id")
    # Each query brings its own list of rated items, so fewer of them share a task.
    top = top_k_by_dot(queries, items, k, group_rows=65_536)
    return top.select(F.col("query_id").alias("user_id"), "rank", F.col("cand_id").alias("item_id"), "score")


def ranking_quality(lists: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """Mean precision, recall and ndcg over all users of ``relevant``, and their number ``n_users``.

    ``lists`` has up to ``k`` rows ``user_id, rank, item_id`` per user; ``relevant`` the distinct items
    that each user should get. Precision divides the hits by ``k``, recall by the user's relevant items,
    and ndcg weighs a hit at rank r by 1 / log2(r + 1) and divides by the best sum that the user could
    have. Without users the means are null.
    """
    gains = [1 / math.log2(rank + 1) for rank in range(1, k + 1)]
    best = F.array(*(F.lit(sum(gains[:n])) for n in range(1, k + 1)))
    gain = F.get(F.array(*map(F.lit, gains)), F.col("rank") - 1)
    per_user = (
        relevant.join(lists, ["user_id", "item_id"], "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count("rank").alias("hits"), F.coalesce(F.sum(gain), F.lit(0.0)).alias("gain"))
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(F.col("hits") / k).alias("precision"),
        F.avg(F.col("hits") / F.col("n")).alias("recall"),
        F.avg(F.col("gain") / F.get(best, F.least("n", F.lit(k)).cast("int") - 1)).alias("ndcg"),
    )
