"""Approximate statistics with stated error bounds, for tables too large to count exactly.

Distinct counts use HyperLogLog sketches, quantiles use Spark's
Greenwald-Khanna style ``percentile_approx``, and heavy hitters use mergeable Misra-Gries
summaries: each task keeps at most ``capacity`` counters, so memory per task is fixed however
large the input or however skewed its keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir


def approx_distinct_per_item(ratings: DataFrame, lg_size: int = 14) -> DataFrame:
    """Per item: exact ``n_ratings`` and ``approx_n_users``, an estimate of distinct raters.

    Each item has a sketch of at most ``2 ** lg_size`` small counters, for a standard error of about
    ``0.83 / sqrt(2 ** lg_size)``; sketches of items with few raters stay as small as their raters.
    The estimate is capped at the row count, which can only bring it closer to the truth.
    """
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_size)).alias("approx"),
    ).select("item_id", "n_ratings", F.least("approx", "n_ratings").alias("approx_n_users"))


def approx_quantiles_per_item(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per item: ``n_ratings`` and approximate median and 90th percentile ratings.

    Each value is a rating of that item whose rank is within ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("q")).select(
        "item_id",
        "n_ratings",
        F.col("q")[0].alias("median_rating"),
        F.col("q")[1].alias("p90_rating"),
    )


def approx_summary(ratings: DataFrame, source: str, rsd: float = 0.01) -> DataFrame:
    """One row: exact rating count, estimated distinct users and items."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).alias("approx_n_users"),
        F.approx_count_distinct("item_id", rsd).alias("approx_n_items"),
    ).select(F.lit(source).alias("source"), "n_ratings", "approx_n_users", "approx_n_items")


def _misra_gries(capacity: int):
    """Per task: a Misra-Gries summary of the ``item_id`` column and the task's row count.

    Each Arrow batch is counted exactly and merged into the running summary; when more than
    ``capacity`` counters remain, the (capacity+1)-th largest count is subtracted from all of
    them and non-positive counters are dropped. A counter undercounts its item by at most the
    task's rows / (capacity + 1) and never overcounts. The row count is emitted under a null id.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = np.empty(0, dtype=np.int64)
        counts = np.empty(0, dtype=np.int64)
        total = 0
        for batch in batches:
            ids = batch["item_id"].to_numpy(dtype=np.int64)
            total += len(ids)
            merged_keys, inverse = np.unique(np.concatenate([keys, ids]), return_inverse=True)
            weights = np.concatenate([counts, np.ones(len(ids), dtype=np.int64)])
            merged = np.bincount(inverse, weights=weights).astype(np.int64)
            if len(merged) > capacity:
                cut = np.partition(merged, len(merged) - capacity - 1)[len(merged) - capacity - 1]
                merged = merged - cut
                keep = merged > 0
                merged_keys, merged = merged_keys[keep], merged[keep]
            keys, counts = merged_keys, merged
        out = pd.DataFrame({"item_id": pd.array(keys, dtype="Int64"), "n": counts})
        yield pd.concat(
            [out, pd.DataFrame({"item_id": pd.array([None], dtype="Int64"), "n": [total]})],
            ignore_index=True,
        )

    return run


def heavy_hitters(ratings: DataFrame, share: float = 0.01, capacity: int | None = None) -> DataFrame:
    """Items holding at least ``share`` of all rows, found in one bounded-memory pass.

    Per-task summaries are summed per item, so an item's ``approx_n`` undercounts its true count
    by at most ``N / (capacity + 1)`` and never overcounts. An item is reported when
    ``approx_n >= share * N - N / (capacity + 1)``: every item with ``share * N`` rows is
    reported, and none with fewer than ``share * N - N / (capacity + 1)``. By default the capacity
    follows the share, so that this margin is at most a tenth of ``share * N``.
    """
    capacity = capacity or max(1000, math.ceil(10 / share))
    summaries = ratings.select("item_id").mapInPandas(
        _misra_gries(capacity), "item_id bigint, n bigint"
    )
    # At most capacity + 1 rows per task. Checkpointed to the shared folder so that the total
    # and the filter both read the one pass over the ratings, and nothing stays cached.
    shared_dir(ratings.sparkSession)
    merged = summaries.groupBy("item_id").agg(F.sum("n").alias("approx_n")).checkpoint(eager=True)
    total = merged.where(F.col("item_id").isNull()).select(F.sum("approx_n")).scalar()
    threshold = total * F.lit(share) - total / F.lit(capacity + 1)
    return merged.where(F.col("item_id").isNotNull() & (F.col("approx_n") >= threshold)).select(
        "item_id", F.col("approx_n").cast("bigint").alias("approx_n")
    )
