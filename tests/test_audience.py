"""Jobs about users and readers, compared with brute force over stored and made-up ratings."""

from __future__ import annotations

import json
import os
from glob import glob

import numpy as np
import pytest

from marquee.operators.audience import taste_groups
from marquee.operators.series import next_volumes
from marquee.plans import audience
from tests.helpers import assert_same_rows

RATINGS = "user_id long, item_id long, rating double"


@pytest.mark.parametrize(("different", "groups"), [(0, 0), (3, 3), (8, 8), (9, 8)])
def test_few_different_tastes_leave_no_group_empty(spark, different, groups):
    rows = [(user, 1, [float(user % different == i) for i in range(different)]) for user in range(different * 5)]
    grouped = taste_groups(spark.createDataFrame(rows, "user_id long, n_items long, profile array<double>")).collect()
    assert {row.group_id for row in grouped} == set(range(1, groups + 1))
    assert len({(tuple(row.profile), row.group_id) for row in grouped}) == different


def test_the_next_volume_follows_the_highest_one_read(spark):
    books = [
        (1, "One (The Saga, #1)"),
        (2, "Two ( the SAGA , #2) \n"),
        (3, "Two again (The Saga, #2)"),
        (4, "Ten (The Saga, #0010)"),
        (5, "No number (The Saga)"),
        (6, "Both (The Saga, #1-3)"),
        (7, "Other (Other, #1)"),
        (8, "In the middle (The Saga, #3) of it"),
        (9, "Before (The Saga, #0)"),
    ]
    ratings = [(1, 1, 5), (1, 1, 4), (1, 9, 3), (2, 3, 1), (3, 4, 5), (4, 7, 5), (5, 1, 0), (5, 2, None), (6, 5, 5), (7, 9, 2), (7, 2, 2), (8, 9, 1)]
    found = next_volumes(
        spark.createDataFrame(ratings, "user_id long, book_id long, rating int"), spark.createDataFrame(books, "book_id long, title string")
    )
    # Books 2 and 3 have one reader each, so the smaller id is named.
    expected = [(1, 2, books[1][1], 2, 1), (2, 4, books[3][1], 10, 2), (7, 4, books[3][1], 10, 2), (8, 1, books[0][1], 1, 0)]
    assert sorted(map(tuple, found.collect())) == expected


def test_next_books_equal_the_sql_statement(spark):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    assert assert_same_rows(audience.next_books_in_series(spark, base), base, audience.NEXT_BOOKS_IN_SERIES_SQL)


def test_erasing_unknown_users_changes_nothing(spark, odd):
    assert_same_rows(audience.erase_film_users(spark, odd, [10**12]), odd, "SELECT * FROM film_ratings")


def test_tables_from_a_divided_log_are_written_without_a_shuffle(spark, odd, scratch_dir, monkeypatch):
    frame, shuffled = type(spark.range(1)), []
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda self, *args: shuffled.append(args[0]) or hint(self, *args))
    left = audience.erase_film_users(spark, odd, [10**12], scratch_dir, part_rows=500)
    assert left.count() > 0
    assert shuffled == ["rebalance"] * 2  # the log itself, and the latest ratings, which are grouped by film too
