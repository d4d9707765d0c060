"""Recommendation and lookup jobs: row counts, ranks, order, ties and attached records."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.plans import catalog, recommend
from marquee.plans.reports import film_rating_stats, film_year_counts
from marquee.sources.csv import write_csv
from marquee.streaming import jobs
from tests.helpers import spark_rows

SMALL = recommend.ImplicitSettings(max_iter=3)


def check_ranking(rows, k: int, owner: str, found: str) -> dict[int, list]:
    """Every owner has ranks 1..k over distinct findings, best first, ties by smaller id."""
    lists = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[owner], r["rank"])):
        lists[row[owner]].append(row)
    assert lists
    for ranked in lists.values():
        assert [r["rank"] for r in ranked] == list(range(1, k + 1))
        assert len({r[found] for r in ranked}) == k
        order = [(-r["score"], r[found]) for r in ranked]
        assert order == sorted(order)
    return lists


@pytest.mark.parametrize(
    ("job", "known", "unknown"),
    [(recommend.film_batch_recommendations, 75, 162925), (recommend.book_batch_recommendations, 8, 60000)],
)
def test_batch_recommendations_serve_known_users(spark, sf001, job, known, unknown):
    lists = check_ranking(job(spark, sf001, settings=SMALL).collect(), 10, "user_id", "item_id")
    assert known in lists and unknown not in lists and len(lists) > 3


def test_every_user_and_every_film_is_served(spark, sf001, scratch_dir):
    recs = recommend.recommend_all_film_users(spark, sf001, k=5, out_dir=scratch_dir, settings=SMALL)
    users = spark.read.parquet(f"{scratch_dir}/user_factors").count()
    assert len(check_ranking(recs.collect(), 5, "user_id", "item_id")) == users
    audience = recommend.film_audience_recommendations(spark, sf001, k=5, settings=SMALL)
    films = spark.read.parquet(f"{scratch_dir}/item_factors").count()
    assert len(check_ranking(audience.collect(), 5, "item_id", "user_id")) == films


@pytest.mark.parametrize("job", [recommend.new_user_recommendations, jobs.stream_new_user_recommendations])
def test_new_users_get_films_with_their_records(spark, sf001, job):
    rows = job(spark, sf001, k=7).collect()
    check_ranking(rows, 7, "user_id", "item_id")
    records = {r.movie_id: r for r in catalog.build_film_details(spark, sf001).collect()}
    assert any(r.item_id in records for r in rows)
    for row in rows:
        record = records.get(row.item_id)
        for column in ("name", "year", "genres", "director", "image_url", "total_runtime"):
            assert row[column] == (record and record[column])
        assert float(row.user_rating) == pytest.approx(row.score)


def test_lookup_equals_the_stored_records(spark, sf001):
    records = catalog.build_film_details(spark, sf001).orderBy(F.col("director").isNull(), "movie_id").limit(5)
    stored = spark_rows(records)
    ids = [row[0] for row in stored]
    found = spark_rows(catalog.film_detail_lookup(spark, sf001, [*ids, ids[0], 10**12]))
    assert found and sorted(found, key=lambda r: r[0]) == sorted(stored, key=lambda r: r[0])
    assert catalog.film_detail_lookup(spark, sf001, []).count() == 0


def test_csv_and_text_tables_give_the_same_reports(spark, sf001, scratch_dir):
    for table in ("film_ratings", "films"):
        write_csv(spark.read.parquet(f"{sf001}/{table}.parquet"), f"{scratch_dir}/{table}.csv")
    spark.read.parquet(f"{sf001}/film_lines.parquet").write.text(f"{scratch_dir}/film_lines.txt")
    for report in (film_rating_stats, film_year_counts):
        expected = spark_rows(report(spark, sf001))
        assert expected and sorted(spark_rows(report(spark, scratch_dir)), key=str) == sorted(expected, key=str)
