"""Connected components of a link table, by repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def contracted(links: DataFrame) -> DataFrame:
    """One round: first every node's larger neighbours, then its smaller ones, move to the smallest."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    large = both.join(least, "node").where("other > node").select(
        F.col("other").alias("high"), F.least("node", "least").alias("low")
    )
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    moved = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return large.join(least, "high").select(moved.alias("high"), F.col("least").alias("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``root``, the smallest node it can reach.

    ``links`` has two columns of node ids; their order, repeats and self-links do not matter. Roots
    are not listed themselves. Rounds grow with the logarithm of the longest path, and each is a few
    joins whose rows never outnumber the links.
    """
    first, second = (F.col(name) for name in links.columns)
    links = links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
    links, before = stored(links.where("high > low").distinct(), "links"), None
    while True:
        state = links.agg(F.count("high"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.toDF("node", "root")
        links, before = stored(contracted(links), "links"), state
