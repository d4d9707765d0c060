"""Reading the stored input tables and writing job outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import path_exists, table_path
from marquee.sources.csv import read_csv

# Fixed schemas of the stored input tables, so that reads never depend on inference.
FILM_RATINGS_RAW = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
BOOK_RATINGS_RAW = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
    ]
)
FILMS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)
LINKS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("imdb_id", T.StringType()),
        T.StructField("tmdb_id", T.StringType()),
    ]
)
BOOKS = T.StructType(
    [
        T.StructField("book_id", T.LongType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)
FILM_PAGES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)
RATING_REQUESTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
LINES = T.StructType([T.StructField("value", T.StringType())])

SCHEMAS = {
    "film_ratings": FILM_RATINGS_RAW,
    "book_ratings": BOOK_RATINGS_RAW,
    "films": FILMS,
    "links": LINKS,
    "books": BOOKS,
    "film_pages": FILM_PAGES,
    "rating_requests": RATING_REQUESTS,
    "film_lines": LINES,
    "script_lines": LINES,
}


# Tables whose narrow rows carry per-row parsing worth spreading over the cluster. Pages are too wide
# to be moved: their fields are cut where they are stored.
WIDE_WORK_TABLES = {"film_ratings", "book_ratings", "rating_requests"}

# Tables whose fields hold no line breaks, so that tasks can share a large CSV file.
ONE_LINE_TABLES = {"film_ratings", "book_ratings", "links"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` below ``base_dir`` with its fixed schema.

    The table is ``<name>.parquet``; where that is missing, ``<name>.csv`` (with a header, columns in
    the schema's order) or, for tables of lines, ``<name>.txt``. Each is a file or a folder of files.

    Parquet gives column pruning and predicate pushdown to every job downstream. A Parquet row
    group cannot be split, so a large table stored as a few big row groups would be parsed by
    a few tasks; such a scan is spread over the session's default parallelism. A table stored in
    many row groups, as large tables are, already scans in at least that many tasks and is left
    as it is.
    """
    path, schema = table_path(base_dir, name), SCHEMAS.get(name)
    other = path.removesuffix(".parquet") + (".txt" if schema is LINES else ".csv")
    if schema is None:
        df = spark.read.parquet(path)
    elif path_exists(spark, path) or not path_exists(spark, other):
        df = spark.read.schema(schema).parquet(path)
    elif schema is LINES:
        df = read_text_lines(spark, other)
    else:
        df = read_csv(spark, other, schema, multi_line=name not in ONE_LINE_TABLES)
    if name in WIDE_WORK_TABLES:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions than that.

    Round-robin references no column, so the optimizer still prunes the scan to the columns a
    job uses (hashing on the columns would force every one of them to be read and shuffled).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def write_numbered(df: DataFrame, path: str, *order: Column | str) -> DataFrame:
    """Write ``df`` sorted by ``order`` to a new folder; return it with each row's ``position`` from 1.

    The rows are sorted and numbered in parallel. Only the number of rows in each partition is added
    up in one place. ``order`` must leave no ties.
    """
    task, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    rows = write_table(df.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), path)
    rows = rows.select("*", task.alias("task"), within.alias("within"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    position = (F.col("before") + F.col("within") + 1).alias("position")
    return rows.join(F.broadcast(tasks), "task").select(position, *df.columns)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files as one ``value`` row per line; nothing is parsed or trimmed."""
    return spark.read.text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back from it.

    Reading the written folder cuts the lineage, so later stages restart from storage rather
    than recomputing the job when an executor is lost.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
