"""Turning factor tables into ranked recommendations and attaching film records."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.scoring import dot, normalized, top_k_by_dot

RECS_COLUMNS = ["user_id", "rank", "item_id", "score"]


def _subset(factors: DataFrame, ids: Sequence[int] | None) -> DataFrame:
    if ids is None:
        return factors
    wanted = sorted({int(i) for i in ids})
    return factors.where(F.col("id").isin(wanted)) if wanted else factors.where(F.lit(False))


def recommend_items(
    users: DataFrame, items: DataFrame, k: int = 10, user_ids: Sequence[int] | None = None
) -> DataFrame:
    """Each listed user's ``k`` best items by dot product (all users when ``user_ids`` is None).

    Rated items may appear. Users without a vector give no rows. Ties go to the smaller item id.
    """
    top = top_k_by_dot(_subset(users, user_ids), items, k)
    return top.select(
        F.col("query_id").alias("user_id"), "rank", F.col("cand_id").alias("item_id"), "score"
    )


def recommend_users(
    users: DataFrame, items: DataFrame, k: int = 10, item_ids: Sequence[int] | None = None
) -> DataFrame:
    """Each listed item's ``k`` best users by dot product (all items when ``item_ids`` is None)."""
    top = top_k_by_dot(_subset(items, item_ids), users, k)
    return top.select(
        F.col("query_id").alias("item_id"), "rank", F.col("cand_id").alias("user_id"), "score"
    )


def similar_items(items: DataFrame, k: int = 10) -> DataFrame:
    """For every item with a non-zero vector, the ``k`` other items of highest cosine similarity.

    Vectors are normalised once; cosine is then a dot product, ranked by the same blocked top-k
    as recommendations, excluding the item itself. Ties go to the smaller item id.
    """
    unit = normalized(items)
    top = top_k_by_dot(unit, unit, k, exclude_self=True)
    return top.select(
        F.col("query_id").alias("item_id"),
        "rank",
        F.col("cand_id").alias("similar_item_id"),
        F.least(F.greatest(F.col("score"), F.lit(-1.0)), F.lit(1.0)).alias("similarity"),
    )


def with_film_records(recs: DataFrame, details: DataFrame) -> DataFrame:
    """Attach each recommended film's record; the record's rating becomes the score as text.

    ``details`` has one row per film id, so the left join keeps exactly the recommendation rows;
    films missing from the catalog keep null record fields.
    """
    record = details.select(
        F.col("movie_id").alias("item_id"),
        "name",
        "year",
        "genres",
        "director",
        "production",
        "image_url",
        "total_runtime",
    )
    return recs.join(record, "item_id", "left").select(
        *RECS_COLUMNS,
        "name",
        "year",
        "genres",
        "director",
        "production",
        "image_url",
        "total_runtime",
        F.col("score").cast("string").alias("user_rating"),
    )


def _sorted_neighbours(neighbours: int):
    """Per task: pairs of rows at most ``neighbours`` apart in the task's sorted row order that
    belong to the same hash table, emitted in both directions.

    The last ``neighbours`` rows of each Arrow batch are carried into the next batch, so pairs
    that straddle a batch boundary are found too, and each pair is emitted once per task.
    """
    import numpy as np
    import pandas as pd

    def run(batches):
        kept_t = np.empty(0, dtype=np.int64)
        kept_id = np.empty(0, dtype=np.int64)
        for batch in batches:
            t = np.concatenate([kept_t, batch["t"].to_numpy(dtype=np.int64)])
            ids = np.concatenate([kept_id, batch["id"].to_numpy(dtype=np.int64)])
            carried = len(kept_t)
            left, right = [], []
            for j in range(1, neighbours + 1):
                # Pairs (i, i + j) whose later row is new in this batch.
                i = np.arange(max(0, carried - j), len(ids) - j)
                same = t[i] == t[i + j]
                a, b = ids[i][same], ids[i + j][same]
                left += [a, b]
                right += [b, a]
            if left:
                yield pd.DataFrame({"id": np.concatenate(left), "cand": np.concatenate(right)})
            kept_t, kept_id = t[-neighbours:], ids[-neighbours:]

    return run


def index_size(n_items: int) -> int:
    """How many hash tables, and neighbours on each side, find nine in ten of the nearest items."""
    return math.ceil(8 * max(1.0, n_items / 2000) ** (1 / 6))


def approx_similar_items(
    items: DataFrame,
    k: int = 10,
    n_tables: int | None = None,
    n_bits: int = 16,
    neighbours: int | None = None,
    seed: int = 12345,
    rows_per_task: int = 200_000,
) -> DataFrame:
    """Approximate cosine neighbours of every item by random-hyperplane hashing.

    Each of ``n_tables`` hash tables gives every unit vector an ``n_bits``-bit signature (one bit
    per random hyperplane: which side the vector lies on). Vectors whose signatures share a long
    prefix point in similar directions. Within a signature, items are ordered by one more random
    projection, so neighbours stay alike however many items share it. The rows are range-partitioned
    and sorted in that order, and each item takes the ``neighbours`` items just before and after it in the same
    table as candidates - a fixed number per item and table, however many items share a
    signature, so no bucket ever emits all of its pairs. Range partitioning on a unique key splits even one very common signature over several tasks; items
    at a task's edge find candidates on one side only. The more items there are, the more of them lie
    between an item and its true neighbours, so ``n_tables`` and ``neighbours`` grow with their number
    unless they are given (:func:`index_size`). Candidates are then scored by exact
    cosine and the best ``k`` per item are kept (ties by smaller id).
    """
    import numpy as np

    unit = normalized(items)
    dim = unit.select(F.size("features")).first()
    if dim is None:
        return items.sparkSession.createDataFrame(
            [], "item_id bigint, rank int, similar_item_id bigint, similarity double"
        )
    dim, n_items = dim[0], unit.count()
    n_tables, neighbours = n_tables or index_size(n_items), neighbours or index_size(n_items)
    planes = np.random.default_rng(seed).standard_normal((n_tables, n_bits + 1, dim))

    def projection(plane) -> F.Column:
        products = F.zip_with(
            F.col("features"), F.array(*[F.lit(float(x)) for x in plane]), lambda a, b: a * b
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    signatures = F.array(
        *[
            F.struct(
                F.lit(t).alias("t"),
                sum(
                    (F.when(projection(planes[t, b]) >= 0, F.lit(1 << (n_bits - 1 - b))).otherwise(F.lit(0)))
                    for b in range(n_bits)
                ).alias("sig"),
                projection(planes[t, n_bits]).alias("along"),
            )
            for t in range(n_tables)
        ]
    )
    hashed = unit.select("id", F.explode(signatures).alias("h")).select(
        "id", F.col("h.t").cast("bigint").alias("t"), "h.sig", "h.along"
    )
    n_tasks = max(1, -(-n_items * n_tables // rows_per_task))
    pairs = (
        hashed.repartitionByRange(n_tasks, "t", "sig", "along", "id")
        .sortWithinPartitions("t", "sig", "along", "id")
        .mapInPandas(_sorted_neighbours(neighbours), "id bigint, cand bigint")
        .distinct()
    )
    left = unit.select(F.col("id"), F.col("features").alias("a"))
    right = unit.select(F.col("id").alias("cand"), F.col("features").alias("b"))
    scored = pairs.join(left, "id").join(right, "cand").select(
        F.col("id").alias("item_id"),
        F.col("cand").alias("similar_item_id"),
        F.least(F.greatest(dot("a", "b"), F.lit(-1.0)), F.lit(1.0)).alias("similarity"),
    )
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.asc("similar_item_id"))
    return (
        scored.withColumn("rank", F.row_number().over(best).cast("int"))
        .where(F.col("rank") <= k)
        .select("item_id", "rank", "similar_item_id", "similarity")
    )
