"""CSV files with a header, quoting fields that hold a comma, quote or line break.

Columns are found by the names in the header, so their order doesn't matter, also where the files of one
folder differ. ``movieId``, ``MOVIE_ID`` and ``movie_id`` name the same column.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quotes inside a quoted field are doubled, as most CSV readers expect, and a backslash is an ordinary
# character. White space around a value is part of it.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line; only fields that need it are quoted.

    Null and empty text both become an empty field.
    """
    df.write.options(**CSV_OPTIONS, emptyValue="").csv(path)


def header_name(name: str) -> str:
    """What the spellings of a column name have in common."""
    return name.strip().replace("_", "").lower()


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files at ``path`` (one file, or a folder of them) grouped by the column names in their first line."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    location = jvm.org.apache.hadoop.fs.Path(path)
    store, codecs = location.getFileSystem(conf), jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    found = defaultdict(list)
    for status in store.listStatus(location):
        file = status.getPath()
        if status.isDirectory() or file.getName().startswith(("_", ".")):
            continue
        codec, stream = codecs.getCodec(file), store.open(file)
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        line = lines.readLine()
        lines.close()
        if line:
            found[tuple(map(header_name, next(csv.reader([line.removeprefix("\ufeff")]))))].append(file.toString())
    return found


def read_csv_text(spark: SparkSession, path: str, names: list[str], multi_line: bool = True) -> DataFrame:
    """The columns ``names`` of CSV files with a header, as text; empty fields are null.

    Without ``multi_line`` no field may hold a line break, and a large file is read by many tasks. A
    file that lacks one of the columns is refused. Without any file with a header there are no rows.
    """
    parts = []
    for header, files in files_by_header(spark, path).items():
        missing = [name for name in names if header_name(name) not in header]
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        rows = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line).schema(schema).csv(files)
        parts.append(rows.select(*(F.nullif(f"c{header.index(header_name(name))}", F.lit("")).alias(name) for name in names)))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(name, T.StringType()) for name in names]))
    return reduce(DataFrame.union, parts)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header line with a fixed schema, finding its columns by name.

    Every value is read as text first; one that is not of its column's type becomes null.
    """
    text = read_csv_text(spark, path, schema.names, multi_line)
    return text.select(*(F.col(field.name).try_cast(field.dataType).alias(field.name) for field in schema))
