"""Matrix factorisation by alternating least squares, on ``pyspark.ml``.

Implicit feedback (the recommending model): preference 1 where the rating is positive and 0
elsewhere, confidence ``1 + alpha * |rating|``, regularisation ``lambda`` times each user's or
item's number of positive ratings. Explicit feedback (the tuning model): the observed ratings,
regularisation ``lambda`` times each user's or item's number of ratings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.scoring import dot


def fit_als(
    ratings: DataFrame,
    rank: int = 4,
    max_iter: int = 15,
    reg_param: float = 0.001,
    alpha: float = 1.0,
    implicit: bool = True,
    seed: int = 12345,
    num_blocks: int | None = None,
) -> ALSModel:
    """Fit ALS on ``(user_id, item_id, rating)`` rows; ids must fit 32-bit integers.

    ``num_blocks`` sets both user and item blocks. By default it grows with the data - about one
    block per ``RATINGS_PER_BLOCK`` ratings, at least 2 - so blocks stay small however large the
    data is. Factors depend slightly on the block count, and the count on the data alone.
    """
    blocks = num_blocks or default_blocks(ratings)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        alpha=alpha,
        implicitPrefs=implicit,
        seed=seed,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        coldStartStrategy="drop",
    )
    data = ratings.select(
        F.col("user_id").cast("int").alias("user"),
        F.col("item_id").cast("int").alias("item"),
        F.col("rating").cast("float").alias("rating"),
    )
    return als.fit(data)


RATINGS_PER_BLOCK = 1_000_000


def default_blocks(ratings: DataFrame) -> int:
    """Block count for ALS: one per million ratings, at least 2."""
    return max(2, -(-ratings.count() // RATINGS_PER_BLOCK))


def user_factors(model: ALSModel) -> DataFrame:
    """``(id bigint, features array<float>)`` for every training user."""
    return model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features")


def item_factors(model: ALSModel) -> DataFrame:
    """``(id bigint, features array<float>)`` for every training item."""
    return model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features")


def factor_table(model: ALSModel) -> DataFrame:
    """Both factor tables in one ``(side, id, features)`` table, ``side`` being user or item."""
    return user_factors(model).select(F.lit("user").alias("side"), "id", "features").unionByName(
        item_factors(model).select(F.lit("item").alias("side"), "id", "features")
    )


def _solve(rank: int):
    @F.pandas_udf("array<double>")
    def solve(lhs: pd.Series, rhs: pd.Series) -> pd.Series:
        a = np.stack(lhs.to_numpy()).reshape(-1, rank, rank)
        b = np.stack(rhs.to_numpy()).reshape(-1, rank, 1)
        x = np.linalg.solve(a, b).reshape(-1, rank)
        return pd.Series(list(x))

    return solve


def user_equations(
    ratings: DataFrame,
    items: DataFrame,
    rank: int,
    alpha: float = 1.0,
    reg_param: float = 0.001,
) -> DataFrame:
    """The linear equations that give each user's implicit-feedback vector: ``user_id``, ``lhs``, ``rhs``.

    For every user with at least one rating of an item that has a vector, the user's vector ``x`` solves
    ``(G + sum alpha*|r| y y^T + lambda*p I) x = sum over r > 0 of (1 + alpha*r) y`` where ``G``
    is the sum of ``y y^T`` over all items with vectors, the sums run over that user's rating rows
    (repeats included) and ``p`` counts the positive ones. ``lhs`` is the matrix by rows.

    The Gram matrix is one small aggregate; the per-user sums are a grouped aggregate after a
    join with the item vectors, so each user's rows are reduced in place before the shuffle.
    """
    y = F.col("y")
    idx = [(i, j) for i in range(rank) for j in range(rank)]
    item_vecs = items.select(F.col("id").alias("item_id"), F.col("features").cast("array<double>").alias("y"))
    gram = item_vecs.agg(F.array(*[F.sum(y[i] * y[j]) for i, j in idx]).alias("g"))
    joined = ratings.join(item_vecs, "item_id", "inner")
    r = F.col("rating")
    c1 = F.lit(alpha) * F.abs(r)
    per_user = joined.groupBy("user_id").agg(
        *[F.sum(c1 * y[i] * y[j]).alias(f"a{i}_{j}") for i, j in idx],
        *[F.sum(F.when(r > 0, (1 + F.lit(alpha) * r) * y[i]).otherwise(0.0)).alias(f"b{i}") for i in range(rank)],
        F.count_if(r > 0).alias("p"),
    )
    g = gram.scalar()
    lhs = F.array(
        *[
            F.col(f"a{i}_{j}") + g[i * rank + j] + (F.lit(reg_param) * F.col("p") if i == j else F.lit(0.0))
            for i, j in idx
        ]
    )
    return per_user.select("user_id", lhs.alias("lhs"), F.array(*[F.col(f"b{i}") for i in range(rank)]).alias("rhs"))


def implicit_user_step(
    ratings: DataFrame,
    items: DataFrame,
    rank: int,
    alpha: float = 1.0,
    reg_param: float = 0.001,
) -> DataFrame:
    """One implicit-feedback half step: each user's vector ``features`` against fixed item vectors.

    Only the final ``rank`` x ``rank`` solves of :func:`user_equations` run in vectorised numpy.
    """
    equations = user_equations(ratings, items, rank, alpha, reg_param)
    return equations.select("user_id", _solve(rank)("lhs", "rhs").alias("features"))


def score_contributions(
    recs: DataFrame,
    ratings: DataFrame,
    items: DataFrame,
    rank: int,
    alpha: float = 1.0,
    reg_param: float = 0.001,
) -> DataFrame:
    """Split the score of each recommendation into what each of the user's own ratings adds to it.

    ``recs`` holds ``user_id, rank, item_id, score``, a short list per user; ``ratings`` all training
    rows of these users. A user's vector is the solution of their equations, whose right side is a sum
    over the films they rated above 0. Solving for one rated film at a time gives its share of the
    vector, and the dot product with a recommended film's vector its share of that film's score.

    Adds ``rated_item_id`` and ``contribution``, which may be negative; repeated ratings of an item are
    one row. For one user and item the contributions add up to the score of the user's exact vector.
    """
    vectors = items.select(F.col("id").alias("item_id"), F.col("features").cast("array<double>").alias("y"))
    weight = F.sum(1 + F.lit(alpha) * F.col("rating")).alias("weight")
    rated = ratings.where("rating > 0").groupBy("user_id", "item_id").agg(weight).join(vectors, "item_id")
    equations = user_equations(ratings, items, rank, alpha, reg_param).select("user_id", "lhs")
    part = rated.join(equations, "user_id").select(
        "user_id", F.col("item_id").alias("rated_item_id"), "weight", _solve(rank)("lhs", "y").alias("x")
    )
    # A user's list travels as one row, so a user with very many ratings can be split over tasks.
    lists = recs.join(vectors, "item_id").groupBy("user_id").agg(F.collect_list(F.struct("rank", "item_id", "score", "y")).alias("list"))
    return part.join(lists, "user_id").select("user_id", "rated_item_id", "weight", "x", F.inline("list")).select(
        *recs.columns, "rated_item_id", (F.col("weight") * dot("x", "y")).alias("contribution")
    )
