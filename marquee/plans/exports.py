"""Export and merge jobs: JSON Lines film records, CSV ratings, and the current-ratings table."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.ratings import TYPED_COLUMNS, latest_ratings
from marquee.plans.catalog import _details
from marquee.plans.common import RATING_COLUMNS, VALID_FILM_RATINGS_SQL, film_ratings
from marquee.session import fresh_dir
from marquee.sources.csv import read_csv, write_csv
from marquee.sources.jsonl import RECORD_COLUMNS, film_json, read_film_json, write_film_json
from marquee.sources.upsert import merge_keyed, read_keyed

log = logging.getLogger(__name__)


class RoundTripError(RuntimeError):
    """Raised when a written folder does not read back to the rows that were written."""


def _same_multiset(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def export_film_details_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every film record as one JSON object per line; verify the folder reads back.

    Returns ``(movie_id, json)``. The records are stored first, so the JSON text and the check
    both start from the same stored rows.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "export_film_details_json")
    _details(spark, base_dir).write.parquet(f"{out}/film_details")
    records = spark.read.parquet(f"{out}/film_details")
    write_film_json(records, f"{out}/json")
    decoded, rejected = read_film_json(spark, f"{out}/json")
    if not rejected.isEmpty() or not _same_multiset(decoded, records.select(*RECORD_COLUMNS)):
        raise RoundTripError(f"JSON Lines folder {out}/json does not read back to its records")
    return records.select("movie_id", film_json().alias("json"))


def film_json_scan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the film records as JSON Lines, then read the folder back with a fixed schema.

    Lines that do not decode are stored at ``<out>/rejected``; the decoded records are returned
    with the record column names.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "film_json_scan")
    write_film_json(_details(spark, base_dir), f"{out}/json")
    decoded, rejected = read_film_json(spark, f"{out}/json")
    rejected.write.parquet(f"{out}/rejected")
    return decoded


RATINGS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)


def export_ratings_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the valid typed film ratings as a CSV folder with a header and read it back.

    The read-back row count must equal the written count; the read-back rows are returned.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "export_ratings_csv")
    rows = film_ratings(spark, base_dir, RATING_COLUMNS)
    counter = Observation("csv_rows")
    written = rows.observe(counter, F.count(F.lit(1)).alias("n"))
    write_csv(written, f"{out}/csv")
    back = read_csv(spark, f"{out}/csv", RATINGS_CSV_SCHEMA)
    n_back = back.count()
    if n_back != counter.get["n"]:
        raise RoundTripError(f"CSV folder {out}/csv has {n_back} rows, {counter.get['n']} written")
    return back


EXPORT_RATINGS_CSV_SQL = f"""
SELECT user_id, item_id, rating FROM ({VALID_FILM_RATINGS_SQL})
"""


def merge_film_ratings_upsert(
    spark: SparkSession,
    base_dir: str,
    cutoff: str = "2020-01-01T00:00:00+00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Build the current-ratings table from rows that arrived before ``cutoff`` (ISO text, UTC
    when no offset is given), then merge the later arrivals into it by (user, film).

    A pair's row is replaced when a new row wins under the latest-rating order; new pairs are
    inserted; nothing is deleted. The merge is then repeated and must leave the table unchanged.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "merge_film_ratings_upsert")
    table = f"{out}/current_ratings"
    valid = film_ratings(spark, base_dir)
    cutoff_at = datetime.fromisoformat(cutoff)
    if cutoff_at.tzinfo is None:
        cutoff_at = cutoff_at.replace(tzinfo=timezone.utc)
    cutoff_micros = int((cutoff_at - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1_000_000)
    before = F.unix_micros("loaded_at") < F.lit(cutoff_micros)
    merge_keyed(table, valid.where(before), 0, latest_ratings)
    increment = valid.where(~before)
    merge_keyed(table, increment, 1, latest_ratings)
    first = _fingerprint(read_keyed(spark, table, valid.schema, latest_ratings))
    merge_keyed(table, increment, 1, latest_ratings)
    current = read_keyed(spark, table, valid.schema, latest_ratings)
    second = _fingerprint(current)
    if first != second:
        raise RoundTripError("repeating the merge changed the current-ratings table")
    return current.select(*TYPED_COLUMNS)


def _fingerprint(df: DataFrame) -> tuple:
    row = df.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*df.columns) % F.lit(1 << 40)).alias("h")
    ).first()
    return (row["n"], row["h"])

