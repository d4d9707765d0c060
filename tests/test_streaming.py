"""Streaming jobs over tables arriving as several files, stopped and resumed between arrivals.

The arrival folders are built by the test from the sf0.01 tables: each table is cut into files in
its arrival order, and the files are released to the stream in two rounds.
"""

from __future__ import annotations

import os
import shutil
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators import pages as pg
from marquee.operators.ratings import latest_ratings
from marquee.operators.stats import item_rating_stats, year_counts
from marquee.plans.common import film_ratings
from marquee.sources.tables import read_table
from marquee.streaming import jobs
from tests.helpers import spark_rows


def source(folder: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{folder}"


def release(table: str, arrival_dir: str, parts: int, upto: int) -> None:
    """Write the first ``upto`` of ``parts`` arrival files of ``table`` into ``arrival_dir``."""
    data = pq.read_table(f"{source('sf0.01')}/{table}.parquet")
    step = -(-data.num_rows // parts)
    os.makedirs(arrival_dir, exist_ok=True)
    for i in range(upto):
        path = f"{arrival_dir}/{table}-{i:03d}.parquet"
        if not os.path.exists(path):
            pq.write_table(data.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def same(a, b) -> bool:
    return Counter(spark_rows(a)) == Counter(spark_rows(b))


@pytest.fixture()
def arrivals(scratch_dir):
    return f"{scratch_dir}/arrivals", f"{scratch_dir}/out"


def test_ingest_resumes_without_loss_or_repeats(spark, arrivals):
    folder, out = arrivals
    release("film_ratings", folder, 4, 2)
    jobs.stream_ingest_film_ratings(spark, folder, out, files="*.parquet", max_files_per_trigger=1)
    release("film_ratings", folder, 4, 4)
    got = jobs.stream_ingest_film_ratings(spark, folder, out, files="*.parquet", max_files_per_trigger=1)
    assert same(got, film_ratings(spark, source("sf0.01")))
    again = jobs.stream_ingest_film_ratings(spark, folder, out, files="*.parquet")
    assert again.count() == got.count()
    malformed = spark.read.parquet(f"{out}/malformed")
    raw_rows = read_table(spark, source("sf0.01"), "film_ratings").count()
    assert malformed.count() + got.count() == raw_rows


def test_upsert_latest_ratings_equals_batch_dedupe(spark, arrivals):
    folder, out = arrivals
    release("film_ratings", folder, 3, 1)
    jobs.stream_upsert_latest_ratings(spark, folder, out, files="*.parquet")
    release("film_ratings", folder, 3, 3)
    got = jobs.stream_upsert_latest_ratings(spark, folder, out, files="*.parquet", max_files_per_trigger=1)
    assert same(got, latest_ratings(film_ratings(spark, source("sf0.01"))))


def test_running_film_counts_equal_batch_stats(spark, arrivals):
    folder, out = arrivals
    release("film_ratings", folder, 3, 2)
    jobs.stream_film_rating_counts(spark, folder, out, files="*.parquet", max_files_per_trigger=1)
    release("film_ratings", folder, 3, 3)
    got = jobs.stream_film_rating_counts(spark, folder, out, files="*.parquet", max_files_per_trigger=1)
    want = item_rating_stats(film_ratings(spark, source("sf0.01"))).select(
        "item_id", "n_ratings", "n_users", "avg_rating"
    )
    assert same(got, want)


def test_daily_counts_emit_final_days_once(spark, arrivals):
    folder, out = arrivals
    for upto in (2, 4):
        release("film_ratings", folder, 4, upto)
        got = jobs.stream_daily_rating_counts(spark, folder, out, files="*.parquet", max_files_per_trigger=1)
    valid = film_ratings(spark, source("sf0.01"))
    on_time = valid.where(
        F.col("rated_at").isNotNull()
        & (F.col("loaded_at") - F.col("rated_at") <= F.expr("INTERVAL 7 DAYS"))
    )
    batch = on_time.groupBy(F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
    )
    every = Counter(spark_rows(batch))
    assert Counter(spark_rows(got)) == every
    final = spark_rows(spark.read.parquet(f"{out}/days"))
    assert len(final) == len({row[0] for row in final}) > 0.9 * len(every)
    assert Counter(final) <= every
    assert max(row[0] for row in final) < max(row[0] for row in every)


def test_page_field_upsert_equals_batch_extract(spark, arrivals):
    folder, out = arrivals
    release("film_pages", folder, 3, 2)
    jobs.stream_page_field_upsert(spark, folder, out, files="*.parquet")
    release("film_pages", folder, 3, 3)
    got = jobs.stream_page_field_upsert(spark, folder, out, files="*.parquet", max_files_per_trigger=1)
    assert same(got, pg.latest_page_fields(read_table(spark, source("sf0.01"), "film_pages")))


def test_year_counts_stream_equals_batch(spark, arrivals):
    folder, out = arrivals
    release("film_lines", folder, 3, 3)
    got = jobs.stream_film_year_counts(spark, folder, out, files="*.parquet", max_files_per_trigger=1)
    assert same(got, year_counts(read_table(spark, source("sf0.01"), "film_lines")))


def test_pages_of_one_instant_in_two_batches_give_the_greatest_html(spark, scratch_dir):
    # Made-up pages: the greater page has the smaller fields.
    def page(image: str, end: str) -> str:
        return f'{end}"image": "{image}", Directed by Jo Doe.'

    at = datetime(2020, 1, 1)
    pages = [("u", at, 200, page("b", "1")), ("u", at, 200, page("a", "2")), ("u", at, 200, page("c", "0")), ("v", at, 200, page("x", "1"))]
    expected = None
    for n, row in enumerate(pages):
        rows = spark.createDataFrame([row], read_table(spark, source("sf0.001"), "film_pages").schema)
        expected = rows if expected is None else expected.union(rows)
        rows.coalesce(1).write.parquet(f"{scratch_dir}/arrived-{n}")
        file = next(Path(f"{scratch_dir}/arrived-{n}").glob("*.parquet"))
        os.makedirs(f"{scratch_dir}/pages", exist_ok=True)
        shutil.copy(file, f"{scratch_dir}/pages/{n}.parquet")
        got = jobs.stream_page_field_upsert(spark, f"{scratch_dir}/pages", f"{scratch_dir}/out", files="*.parquet")
        assert same(got, pg.latest_page_fields(expected))
    assert {row.url: row.image_url for row in got.collect()} == {"u": "a", "v": "x"}


def test_a_request_repeated_in_a_later_batch_is_trained_on_once(spark, scratch_dir):
    rows = read_table(spark, source("sf0.001"), "rating_requests").limit(2)
    for n in range(2):
        rows.coalesce(1).write.parquet(f"{scratch_dir}/arrived-{n}")
        os.makedirs(f"{scratch_dir}/in", exist_ok=True)
        shutil.copy(next(Path(f"{scratch_dir}/arrived-{n}").glob("*.parquet")), f"{scratch_dir}/in/{n}.parquet")
        got = jobs._new_requests(spark, f"{scratch_dir}/in", "*.parquet", 1)
        query = got.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/state").trigger(availableNow=True)
        query.start(f"{scratch_dir}/once").awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/once").count() == rows.count() == 2
