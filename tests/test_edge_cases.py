"""Hand-computed answers for the parsing, cutting and counting rules on small built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marquee.functions.text import genre_list, parse_decimal, parse_int32_id, strip_controls, title_year
from marquee.operators import catalog, pages, stats
from marquee.operators.ratings import (
    classify_film_ratings,
    duplicate_pairs,
    latest_ratings,
    split_side,
    valid_film_ratings,
)
from marquee.operators.scoring import predict_pairs, rmse
from marquee.sources.csv import read_csv, write_csv


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


@pytest.mark.parametrize(
    "title,year",
    [
        ("Paper Moonrise (1995)", 1995),
        ("1984 (1956)", 1956),
        ("Serial (2006-2007)", 2007),
        ("Padded (1995) ", 1995),
        ("Up", None),
        ("Saga 20491", None),
        ("Tabbed (2001)\t\r\n", 2001),
        (None, None),
    ],
)
def test_title_year(spark, title, year):
    got = one_column(spark, [title]).select(title_year("v")).first()[0]
    assert got == year


@pytest.mark.parametrize(
    "genres,expected",
    [
        ("Drama|Comedy", ["Drama", "Comedy"]),
        ("Drama||", ["Drama"]),
        ("Drama||War", ["Drama", "War"]),
        ("(no genres listed)", ["(no genres listed)"]),
        ("|A|A|", ["A", "A"]),
        (None, None),
    ],
)
def test_genre_list(spark, genres, expected):
    assert one_column(spark, [genres]).select(genre_list("v")).first()[0] == expected


def test_id_and_rating_parsing(spark):
    ids = [" 7", "3\t", "007", "7.0", "3000000000", "2147483647", "2147483648", "", "user_id", "-1", "+5", None]
    got = [r[0] for r in one_column(spark, ids).select(parse_int32_id(strip_controls("v"))).collect()]
    assert got == [7, 3, 7, None, None, 2147483647, None, None, None, None, None, None]
    ratings = ["4.5", " 4 ", "-1", "NaN", "Infinity", "3,5", "n/a", "", None, "1e3", "4.", ".5", "+2.0"]
    got = [r[0] for r in one_column(spark, ratings).select(parse_decimal(strip_controls("v"))).collect()]
    assert got == [4.5, 4.0, -1.0, None, None, None, None, None, None, None, None, None, 2.0]


def test_strip_removes_control_characters(spark):
    got = one_column(spark, ["\x00\x01 a b\x1f\x20", " x"]).select(strip_controls("v")).collect()
    assert [r[0] for r in got] == ["a b", " x"]


def test_first_failing_column_is_reported(spark):
    raw = spark.createDataFrame(
        [("x", "y", "z", None, None), ("1", "y", "z", None, None), ("1", "2", "z", None, None), ("1", "2", "3", None, None)],
        "user_id string, movie_id string, rating string, rated_at timestamp, loaded_at timestamp",
    )
    reasons = [r.reason for r in classify_film_ratings(raw).collect()]
    assert reasons == ["user_id", "movie_id", "rating", None]
    assert valid_film_ratings(raw).count() == 1


PAGE_CASES = [
    ("image_url", '{"image": " a.jpg", "v": 1}', " a.jpg"),
    ("image_url", '{"image": "a.jpg"}', None),
    ("total_runtime", '<b>x</b><time datetime="PT81M">\n 1h 21min\n</time>', "1h 21min"),
    ("total_runtime", "<p>x</p><time>2h</time>", None),
    ("director", "Directed by Ada Vale. Directed by Bo Ray.", "Ada Vale"),
    ("director", "Directed by J. Doe.", "J"),
    ("director", "A film directed by nobody.", None),
    ("user_rating", '<span itemprop="ratingValue"> 8.3 </span>', "8.3"),
    ("user_rating", '<span itemprop="ratingValue"></span>', ""),
    ("user_rating", '<span itemprop="ratingValue">8.3', None),
]


@pytest.mark.parametrize("field,html,expected", PAGE_CASES)
def test_page_fields(spark, field, html, expected):
    df = one_column(spark, [html]).select(*pages.page_fields(F.col("v")))
    assert df.select(field).first()[0] == expected


def test_csv_round_trip_with_quotes_and_commas(spark, scratch_dir):
    # Made-up titles with the characters CSV must quote.
    rows = [(2, 'Say "Hi", Bo (2001)', "C"), (3, "Line\nbreak", "D"), (4, None, "")]
    df = spark.createDataFrame(rows, "movie_id bigint, title string, genres string")
    write_csv(df, f"{scratch_dir}/films")
    back = read_csv(spark, f"{scratch_dir}/films", df.schema)
    assert sorted(back.collect(), key=lambda r: r.movie_id) == sorted(
        [tuple(r) for r in [(2, 'Say "Hi", Bo (2001)', "C"), (3, "Line\nbreak", "D"), (4, None, None)]]
    )


def _requests(spark, bodies):
    return spark.createDataFrame(
        [(1000 + i, f"2020-01-01 00:00:0{i}", b) for i, b in enumerate(bodies)],
        "user_id bigint, requested_at string, body string",
    ).withColumn("requested_at", F.to_timestamp("requested_at"))


def test_title_search_is_literal_and_case_insensitive(spark):
    # Made-up catalog rows with quotes, percent signs and non-Latin capitals.
    films = spark.createDataFrame(
        [(1, "O'Brien (1999)"), (2, "100% Pure (2001)"), (3, "ΣΟΦΙΑ (2010)"), (4, "İstanbul (2005)"), (5, "Plain")],
        "movie_id bigint, title string",
    )

    def ids(text):
        return sorted(r.movie_id for r in catalog.title_search(films, text).collect())

    assert ids("o'b") == [1]
    assert ids("%") == [2]
    assert ids("") == [1, 2, 3, 4, 5]
    assert ids("σοφια") == [3]
    assert ids("istanbul") == [4]
    assert ids("_") == []


def test_year_counts_order_and_keys(spark):
    lines = one_column(spark, ["Year,Title", "1990,a", "1990,b", "200,c", ",,", "", " 1995,x"]).withColumnRenamed("v", "value")
    got = [(r.year, r.n) for r in stats.year_counts(lines).collect()]
    assert got == [("", 2), (" 1995", 1), ("1990", 2), ("200", 1), ("Year", 1)]


def test_keyword_counts(spark):
    lines = one_column(spark, ["tony tony", "Tony", "stony", ""]).withColumnRenamed("v", "value")
    got = {r.keyword: r.n_lines for r in stats.keyword_line_counts(lines, ["tony", "thanos", "tony", ""]).collect()}
    assert got == {"tony": 2, "thanos": 0, "": 4}


def test_book_stats_compare_numbers(spark):
    ratings = spark.createDataFrame([(1, 5, 9), (1, 5, 10), (2, 5, None)], "user_id bigint, book_id bigint, rating int")
    books = spark.createDataFrame([(5, "B", "B")], "book_id bigint, original_title string, title string")
    row = stats.book_rating_stats(ratings, books).first()
    assert (row.max_rating, row.min_rating, row.n_users) == (10, 9, 2)


def test_rmse_skips_unknown_ids(spark):
    pairs = spark.createDataFrame([(1, 1, 4.0), (2, 1, 2.0), (3, 1, 1.0)], "user_id bigint, item_id bigint, rating double")
    users = spark.createDataFrame([(1, [3.0]), (2, [5.0])], "id bigint, features array<double>")
    items = spark.createDataFrame([(1, [1.0])], "id bigint, features array<double>")
    row = rmse(predict_pairs(pairs, users, items)).first()
    assert row.n_scored == 2 and math.isclose(row.rmse, math.sqrt(5.0))
    empty = rmse(predict_pairs(pairs.where("false"), users, items)).first()
    assert empty.rmse is None and empty.n_scored == 0


def test_latest_rating_and_duplicates(spark):
    rows = [
        (1, 1, 3.0, None, "2020-01-02"),
        (1, 1, 4.0, "2020-01-01", "2020-01-01"),
        (1, 1, 4.0, "2020-01-01", "2020-01-01"),
        (2, 1, 5.0, None, "2020-01-01"),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, rated_at string, loaded_at string")
    df = df.withColumn("rated_at", F.to_timestamp("rated_at")).withColumn("loaded_at", F.to_timestamp("loaded_at"))
    latest = {(r.user_id, r.item_id): r.rating for r in latest_ratings(df).collect()}
    assert latest == {(1, 1): 4.0, (2, 1): 5.0}
    dup = duplicate_pairs(df).collect()
    assert [(r.user_id, r.n_rows, r.n_exact, r.n_values) for r in dup] == [(1, 3, 2, 2)]


def test_split_side_is_stable(spark):
    df = spark.createDataFrame([(1, 2), (1, 2), (5, 9)], "user_id bigint, item_id bigint")
    a = [r[0] for r in df.select(split_side()).collect()]
    b = [r[0] for r in df.repartition(3).orderBy("user_id").select(split_side()).collect()]
    assert a[0] == a[1] and sorted(a) == sorted(b)
    assert set(r[0] for r in df.select(split_side(fraction=1.0)).collect()) == {"train"}


def test_popularity_trend_months_and_missing_times(spark):
    # Made-up ratings: two users in January (one rating twice), one at the first instant of
    # February, and one row without a rating time, which belongs to no month.
    rows = [
        (1, 10, 4.0, dt.datetime(2020, 1, 1, 0, 0, 0)),
        (1, 10, 2.0, dt.datetime(2020, 1, 31, 23, 59, 59)),
        (2, 10, 3.0, dt.datetime(2020, 1, 15, 12, 0, 0)),
        (2, 10, 5.0, dt.datetime(2020, 2, 1, 0, 0, 0)),
        (3, 10, 1.0, None),
    ]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    got = sorted(
        (r.item_id, r.month, r.n_ratings, r.n_users, r.avg_rating)
        for r in stats.film_popularity_trend(ratings).collect()
    )
    assert got == [(10, dt.date(2020, 1, 1), 3, 2, 3.0), (10, dt.date(2020, 2, 1), 1, 1, 5.0)]


def test_user_genre_affinity_counts_each_genre_once(spark):
    # Made-up catalog: film 1 lists Drama twice, film 2 has no genres, film 9 is rated but not
    # in the catalog.
    films = spark.createDataFrame(
        [(1, "A (2000)", "Drama|Comedy|Drama"), (2, "B (2001)", None), (3, "C (2002)", "Comedy")],
        "movie_id bigint, title string, genres string",
    )
    ratings = spark.createDataFrame(
        [(7, 1, 4.0), (7, 1, 2.0), (7, 2, 5.0), (7, 3, 1.0), (7, 9, 5.0), (8, 9, 3.0)],
        "user_id bigint, item_id bigint, rating double",
    )
    got = sorted(
        (r.user_id, r.genre, r.n_ratings, round(r.share, 6), round(r.avg_rating, 6))
        for r in stats.user_genre_affinity(ratings, films).collect()
    )
    # User 7 has four ratings of catalogued films (two of film 1, one each of films 2 and 3).
    assert got == [(7, "Comedy", 3, 0.75, round(7 / 3, 6)), (7, "Drama", 2, 0.5, 3.0)]


def test_book_title_search_reads_both_titles(spark):
    # Made-up book rows: a match only in the original title, one with no original title.
    books = spark.createDataFrame(
        [(1, "Le Petit Prince", "The Little Prince"), (2, "Solo", None), (3, "THE END", None), (4, None, None)],
        "book_id bigint, title string, original_title string",
    )
    got = sorted(r.book_id for r in catalog.book_title_search(books, "the").collect())
    assert got == [1, 3]
    assert sorted(r.book_id for r in catalog.book_title_search(books, "").collect()) == [1, 2, 3]


@pytest.mark.parametrize("broadcast_rows", [200_000, 0], ids=["broadcast", "shuffled"])
def test_latest_page_at_tied_instants(spark, broadcast_rows):
    # Made-up stored fetches. a: two different pages at the latest instant, the greater html wins.
    # b: the same page stored twice at the latest instant. c: a newer failed fetch is ignored and an
    # older page with greater html loses to the latest good one. d: no good fetch at all.
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2)
    rows = [
        ("a", t2, 200, "<span itemprop=\"ratingValue\">7.1</span>"),
        ("a", t2, 200, "<span itemprop=\"ratingValue\">9.9</span>"),
        ("a", t1, 200, "<span itemprop=\"ratingValue\">zzz</span>"),
        ("b", t2, 200, "Directed by Ann Lee."),
        ("b", t2, 200, "Directed by Ann Lee."),
        ("c", t1, 200, "Directed by Bo."),
        ("c", t1 - dt.timedelta(days=1), 200, "Directed by Zed."),
        ("c", t2, 500, "Directed by Cy."),
        ("d", t2, 404, None),
    ]
    pages_df = spark.createDataFrame(rows, "url string, fetched_at timestamp, status int, html string")
    got = {
        r.url: (r.fetched_at, r.user_rating, r.director)
        for r in pages.latest_page_fields(pages_df, broadcast_rows=broadcast_rows).collect()
    }
    assert got == {"a": (t2, "9.9", None), "b": (t2, None, "Ann Lee"), "c": (t1, None, "Bo")}
