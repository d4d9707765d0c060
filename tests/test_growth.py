"""Jobs on tables that grow, are stored as folders, or were left by a stopped run."""

from __future__ import annotations

import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from marquee.operators.approx import heavy_hitters
from marquee.operators.features import rating_features
from marquee.plans import reports
from marquee.plans.common import film_ratings
from marquee.plans.reports import film_year_counts, text_file_line_counts
from marquee.streaming import jobs


@pytest.fixture()
def in_folders(spark, sf001, scratch_dir) -> str:
    """The small tables with every table as a folder of several files."""
    for table in ("film_lines", "film_ratings"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    return scratch_dir


def rows(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def test_streams_read_tables_stored_as_folders(spark, sf001, in_folders):
    assert rows(jobs.stream_film_year_counts(spark, in_folders)) == rows(film_year_counts(spark, sf001))
    counts = rows(jobs.stream_film_rating_counts(spark, in_folders))
    assert counts and counts == rows(jobs.stream_film_rating_counts(spark, sf001))


def test_daily_counts_hold_every_day(spark, sf001):
    found = jobs.stream_daily_rating_counts(spark, sf001)
    valid = jobs.classify_film_ratings(spark.read.parquet(f"{sf001}/film_ratings.parquet")).where("reason IS NULL")
    on_time = valid.where("loaded_at - rated_at <= INTERVAL 7 DAYS")
    expected = on_time.groupBy(F.to_date("rated_at")).agg(F.count("*"), F.count_distinct("user_id"), F.avg("rating"))
    assert [row[:3] for row in rows(found)] == [row[:3] for row in rows(expected)]


def test_rare_heavy_hitters_keep_their_bound(spark):
    n, share = 200_000, 0.002
    items = spark.range(n).select(F.when(F.col("id") % 5 == 0, F.col("id") % 80).otherwise(F.col("id") + 1000).alias("item_id"))
    true = {row.item_id: row["count"] for row in items.groupBy("item_id").count().where("count > 1").collect()}
    found = {row.item_id for row in heavy_hitters(items, share).collect()}
    assert {k for k, count in true.items() if count >= share * n} <= found
    assert all(true.get(k, 1) >= 0.9 * share * n for k in found)


def test_text_files_count_lines_at_every_kind_of_line_end(spark, scratch_dir):
    with open(f"{scratch_dir}/films.txt", "w", newline="") as films:
        films.write("1990,A\n1990,B\r1991\r\n\n,x\n")
    with open(f"{scratch_dir}/script.txt", "w", newline="") as script:
        script.write("tony and tony\nTONY\rstony\n")
    found = text_file_line_counts(spark, f"{scratch_dir}/films.txt", f"{scratch_dir}/script.txt", ["tony", "thanos"])
    expected = [("keyword", "thanos", 0), ("keyword", "tony", 2), ("year", "", 2), ("year", "1990", 2), ("year", "1991", 1)]
    assert rows(found) == expected


def test_rating_features_of_crowded_keys_equal_those_of_others(spark, sf001):
    ratings = film_ratings(spark, sf001)
    found = rows(rating_features(ratings, crowd_rows=5))
    assert found and found == rows(rating_features(ratings))


def test_repeated_pairs_are_searched_in_more_tasks_as_ratings_grow(spark, sf001, monkeypatch):
    expected = rows(reports.duplicate_rating_report(spark, sf001))
    monkeypatch.setattr(reports, "PAIR_ROWS", 100)
    n = spark.read.parquet(f"{sf001}/film_ratings.parquet").count()
    found = reports.duplicate_rating_report(spark, sf001)
    assert found.rdd.getNumPartitions() > n // 100 > 8
    assert rows(found) == expected


def test_genres_are_counted_in_more_tasks_as_ratings_grow(spark, sf001, monkeypatch):
    expected = rows(reports.user_genre_affinity(spark, sf001))
    monkeypatch.setattr(reports, "PAIR_ROWS", 100)
    n = spark.read.parquet(f"{sf001}/film_ratings.parquet").count()
    found = reports.user_genre_affinity(spark, sf001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = [int(tasks) for tasks in re.findall(r"rangepartitioning\(.*?, (\d+)\)", plan)]
    assert dealt and min(dealt) > n // 100 > 8
    assert expected and rows(found) == expected
