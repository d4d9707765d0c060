"""CSV files with a header: columns by name, values exactly as written, typed tables from users' files."""

from __future__ import annotations

import gzip
import os

import pytest

from marquee.plans.imports import import_film_files
from marquee.sources.csv import read_csv, read_csv_text, write_csv
from tests.helpers import spark_rows

# Made up for the test: values that CSV readers like to change.
VALUES = ["a\rb", "a\r\nb", "\n", "\r", "\0x", " x ", "\t", '"', '""', "\\", '\\"', "a\\", "#c", ",", "x\n", '\\,"', "null", '" ', "é\x85"]


def write(path: str, text: str) -> str:
    with (gzip.open if path.endswith("gz") else open)(path, "wt", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_values_survive_a_round_trip(spark, scratch_dir):
    rows = [(value, i, value) for i, value in enumerate(VALUES)]
    df = spark.createDataFrame(rows, "title string, movie_id long, genres string")
    write_csv(df, f"{scratch_dir}/films")
    assert sorted(map(tuple, read_csv(spark, f"{scratch_dir}/films", df.schema).collect()), key=lambda r: r[1]) == rows


def test_columns_are_found_by_name_in_every_file(spark, scratch_dir):
    os.mkdir(f"{scratch_dir}/links")
    write(f"{scratch_dir}/links/a.csv", "tmdb_id,movie_id,imdb_id\n862,1,0114709\n")
    write(f"{scratch_dir}/links/b.csv.gz", '\ufeff"movieId",extra,imdbId,tmdbId\r\n2,x,0113497,\r\n')
    write(f"{scratch_dir}/links/empty.csv", "")
    found = read_csv_text(spark, f"{scratch_dir}/links", ["movie_id", "imdb_id", "tmdb_id"])
    assert sorted(spark_rows(found)) == [("1", "0114709", "862"), ("2", "0113497", None)]
    with pytest.raises(ValueError, match="genres"):
        read_csv_text(spark, f"{scratch_dir}/links", ["movie_id", "genres"])


def test_films_from_users_files(spark, scratch_dir):
    ratings = write(
        f"{scratch_dir}/ratings.csv", 'rating,timestamp,userId,movieId\n4.0,1,7,1\n 4 ,1,7,1\ngreat,1,7,1\n5,1,"8\n",2\n,1,8,2\n3,1,8,99\n'
    )
    films = write(f"{scratch_dir}/films.csv", 'genres,title,movieId\nA|B," Say ""Hi"", \\Bo\n(2001) ",1\n,Plain,2\nC,,3\n')
    links = write(f"{scratch_dir}/links.csv", "movieId,imdbId,tmdbId\n1,0000010,5\n1,0000009,\n1,,4\n3,,6\n")
    found = import_film_files(spark, ratings, films, links, out_dir=f"{scratch_dir}/out")
    assert sorted(spark_rows(found)) == [
        (1, ' Say "Hi", \\Bo\n(2001) ', "A|B", "0000009", None, 2),
        (2, "Plain", None, None, None, 1),
        (3, None, "C", None, "6", 0),
    ]
    bad = spark.read.parquet(f"{scratch_dir}/out/malformed_ratings")
    assert sorted(spark_rows(bad), key=str) == [("7", "1", "great", "rating"), ("8", "2", None, "rating")]
    assert spark.read.parquet(f"{scratch_dir}/out/ratings").count() == 4
    assert spark.read.parquet(f"{scratch_dir}/out/links").count() == 4
