"""Film scores that do not depend on how generous a film's raters are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import write_table


def adjusted_scores(ratings: DataFrame, work_dir: str, strength: float = 10.0, tolerance: float = 1e-6) -> DataFrame:
    """Score each item by the offset that it keeps when every user has an offset as well.

    ``ratings`` holds one row per ``user_id`` and ``item_id`` and is read several times. The offsets
    minimise the squared error of mean + user offset + item offset, plus ``strength`` times the sum of all
    squared offsets. Returns ``item_id``, ``n_users``, ``avg_rating`` and ``score``, the mean plus the
    item's offset.

    Once the users' offsets are expressed by the items', a symmetric system with one equation per item
    is left, which conjugate gradients solve. A step sends the items' values to their raters and the
    raters' sums back: two joins and two partly aggregated sums, with nothing but a few totals on the
    driver. In each row the diagonal exceeds the other entries' sum by ``slack``, so no offset is
    farther from the solution than the largest remainder divided by its slack; steps end when that
    bound is at most ``tolerance``. Each step is written below ``work_dir``.
    """
    mean = ratings.agg(F.avg("rating")).first()[0]
    centred = ratings.select("user_id", "item_id", (F.col("rating") - F.coalesce(F.lit(mean), F.lit(0.0))).alias("rating"))
    pairs = write_table(centred, f"{work_dir}/pairs")
    users = pairs.groupBy("user_id").agg(
        (F.sum("rating") / (F.count(F.lit(1)) + strength)).alias("offset"), (1 / (F.count(F.lit(1)) + strength)).alias("part")
    )
    # At first all item offsets are 0; the remainder is what users' offsets leave unexplained.
    items = pairs.join(users, "user_id").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("rating").alias("total"),
        F.sum(F.col("rating") - F.col("offset")).alias("rest"),
        (strength * (1 + F.sum("part"))).alias("slack"),
        (F.count(F.lit(1)) + strength - F.sum("part")).alias("diagonal"),
    )
    items = items.select("*", F.lit(0.0).alias("item_offset"), (F.col("rest") / F.col("diagonal")).alias("direction"))
    state, step = write_table(items, f"{work_dir}/step-0"), 0
    size = F.sum(F.col("rest") * F.col("rest") / F.col("diagonal"))
    bound = F.max(F.abs("rest") / F.col("slack"))
    squared, error = state.agg(size, bound).first()
    while error is not None and error > tolerance:
        step += 1
        sums = pairs.join(state.select("item_id", "direction"), "item_id").groupBy("user_id")
        sums = sums.agg((F.sum("direction") / (F.count(F.lit(1)) + strength)).alias("shared"))
        back = pairs.join(sums, "user_id").groupBy("item_id").agg(F.sum("shared").alias("shared"))
        image = (F.col("n_users") + strength) * F.col("direction") - F.col("shared")
        state = write_table(state.join(back, "item_id").withColumn("image", image).drop("shared"), f"{work_dir}/step-{step}")
        length = squared / state.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        state = state.withColumns(
            {"item_offset": F.col("item_offset") + length * F.col("direction"), "rest": F.col("rest") - length * F.col("image")}
        ).drop("image")
        before = squared
        squared, error = state.agg(size, bound).first()
        turned = F.col("rest") / F.col("diagonal") + squared / before * F.col("direction")
        state = state.withColumn("direction", turned)
    return state.select(
        "item_id",
        "n_users",
        (F.col("total") / F.col("n_users") + F.lit(mean)).alias("avg_rating"),
        (F.col("item_offset") + F.lit(mean)).alias("score"),
    )
