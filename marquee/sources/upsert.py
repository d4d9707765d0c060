"""Keyed tables that grow by merges and never rewrite or delete stored rows.

A table is a folder of numbered merges, each holding only the rows that it brought. Readers take all of
them together and keep the winner of each key, so merging costs as much as its new rows, whatever the
table's size. Whenever there are ``FAN_IN`` merges of one level, their winners are written as one part of
the next level, which replaces them for readers. A reader thus opens a number of folders that grows with
the logarithm of the number of merges, and each row is rewritten once per level.

Every write goes to a folder of its own, ``level=<l>/merges=<first>-<last>/<attempt>``, and counts only once
Spark has put ``_SUCCESS`` into it, which is the last thing a write does. A job that stops half-way
leaves the table as it was. Writing the same merge again adds an attempt with the same rows, of which
readers take one. Replaced parts stay on disk; they can be removed once no reader uses them.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marquee.session import fresh_dir

FAN_IN = 8


class Part(NamedTuple):
    """A finished write that covers the merges from ``first`` to ``last``."""

    level: int
    first: int
    last: int
    path: str


def _parts(spark: SparkSession, path: str) -> list[Part]:
    """The finished writes that make up the table now: those that no part of a higher level covers."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/level=*/merges=*/*/_SUCCESS")
    store = done.getFileSystem(spark._jsc.hadoopConfiguration())
    found = {}
    for mark in store.globStatus(done) or []:
        folder = mark.getPath().getParent()
        merges = folder.getParent()
        first, last = map(int, merges.getName().removeprefix("merges=").split("-"))
        level = int(merges.getParent().getName().removeprefix("level="))
        found[level, first, last] = Part(level, first, last, folder.toString())
    return [p for p in found.values() if not any(q.level > p.level and q.first <= p.first and p.last <= q.last for q in found.values())]


def read_keyed(spark: SparkSession, path: str, schema, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current content of a keyed table; no rows where nothing was merged yet.

    ``resolve`` reduces any rows to one winner per key.
    """
    parts = _parts(spark, path)
    if not parts:
        return spark.createDataFrame([], schema)
    return resolve(spark.read.schema(schema).parquet(*[part.path for part in parts]))


def merge_keyed(path: str, updates: DataFrame, number: int, resolve: Callable[[DataFrame], DataFrame]) -> None:
    """Add ``updates`` to the keyed table at ``path`` as merge ``number``.

    Numbers are not negative and rise from merge to merge; a merge that is repeated keeps its number.
    The winner of a key must be a pure function of its rows.
    """
    spark, level = updates.sparkSession, 0
    resolve(updates).write.parquet(fresh_dir(spark, "attempt", f"{path}/level=0/merges={number}-{number}"))
    while len(parts := [part for part in _parts(spark, path) if part.level == level]) >= FAN_IN:
        rows = spark.read.schema(updates.schema).parquet(*[part.path for part in parts])
        level += 1
        covered = f"{min(part.first for part in parts)}-{max(part.last for part in parts)}"
        resolve(rows).write.parquet(fresh_dir(spark, "attempt", f"{path}/level={level}/merges={covered}"))
