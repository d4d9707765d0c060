"""Keyed tables: merges, repeated and unfinished ones, and levels."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.plans.exports import merge_film_ratings_upsert
from marquee.sources import upsert
from marquee.sources.upsert import merge_keyed, read_keyed

SCHEMA = "key long, at long, value string"


def newest(rows):
    return rows.groupBy("key").agg(F.max(F.struct("at", "value")).alias("w")).select("key", "w.at", "w.value")


@pytest.fixture()
def table(spark, scratch_dir):
    path = f"{scratch_dir}/table"

    def merge(number: int, *rows: tuple) -> None:
        merge_keyed(path, spark.createDataFrame(rows, SCHEMA), number, newest)

    def content() -> list[tuple]:
        return sorted(tuple(row) for row in read_keyed(spark, path, SCHEMA, newest).collect())

    return path, merge, content


def files(path: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_empty_first_merge_and_repeats(table):
    _, merge, content = table
    assert content() == []
    merge(0)
    assert content() == []
    for _ in range(2):
        merge(1, (1, 5, "a"), (2, 5, "b"), (1, 4, "late"))
        assert content() == [(1, 5, "a"), (2, 5, "b")]
    merge(2, (1, 3, "older"), (3, 1, "c"))
    assert content() == [(1, 5, "a"), (2, 5, "b"), (3, 1, "c")]


def test_readers_open_few_folders_however_many_merges_there_are(spark, table, monkeypatch):
    monkeypatch.setattr(upsert, "FAN_IN", 3)
    path, merge, content = table
    for number in range(3**3 + 1):
        before = files(path)
        merge(number, (number % 3, number, str(number)), (100 + number, 0, "own"))
        assert before.items() <= files(path).items()
        assert len(upsert._parts(spark, path)) <= 2 * 3
    assert [(part.level, part.first, part.last) for part in sorted(upsert._parts(spark, path))] == [(0, 27, 27), (3, 0, 26)]
    assert content() == [(0, 27, "27"), (1, 25, "25"), (2, 26, "26"), *((100 + number, 0, "own") for number in range(28))]
    merge(5, (2, 5, "5"), (105, 0, "own"))
    assert len(content()) == 31


@pytest.mark.parametrize("level", [0, 1])
def test_a_write_that_stopped_half_way_loses_nothing(table, level):
    path, merge, content = table
    last = upsert.FAN_IN - 1
    for number in range(last + 1):
        merge(number, (number, number, "x"))
    whole = content()
    higher = next(Path(path).glob("level=1/*/*"))
    os.rename(higher / "_SUCCESS", higher / "_unfinished")
    if level == 0:
        latest = next(Path(path).glob(f"level=0/merges={last}-{last}/*"))
        os.rename(latest / "_SUCCESS", latest / "_unfinished")
        assert content() == whole[:-1]
        merge(last, (last, last, "x"))
    assert content() == whole


def test_current_ratings_can_start_without_any(spark, sf001):
    first = merge_film_ratings_upsert(spark, sf001, cutoff="1900-01-01")
    assert first.count() == merge_film_ratings_upsert(spark, sf001).count() > 0
