"""Film records as JSON Lines with the service's key names, key order and explicit nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON key of each film record field, in the order the service writes them ("generes" is the
# service's own spelling of the genre list).
FILM_JSON_KEYS = [
    ("name", "name"),
    ("year", "year"),
    ("genres", "generes"),
    ("director", "director"),
    ("production", "production"),
    ("image_url", "imageURL"),
    ("total_runtime", "totalRuntime"),
    ("user_rating", "userRating"),
]

FILM_JSON_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("generes", T.ArrayType(T.StringType())),
        T.StructField("director", T.StringType()),
        T.StructField("production", T.StringType()),
        T.StructField("imageURL", T.StringType()),
        T.StructField("totalRuntime", T.StringType()),
        T.StructField("userRating", T.StringType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

RECORD_COLUMNS = [col for col, _ in FILM_JSON_KEYS]


def film_json(df: DataFrame | None = None) -> Column:
    """One JSON object per film record; null fields are written as JSON null, never omitted."""
    record = F.struct(*[F.col(col).alias(key) for col, key in FILM_JSON_KEYS])
    return F.to_json(record, {"ignoreNullFields": "false"})


def write_film_json(records: DataFrame, path: str) -> None:
    """Write one JSON object per line (plain text files) for every record row."""
    records.select(film_json().alias("value")).write.text(path)


def read_film_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a JSON Lines folder of film records with a fixed schema.

    Returns ``(records, rejected)``: decoded lines renamed to the record columns (a missing key
    or JSON null gives null, unknown keys are ignored) and the raw lines that did not decode.
    Lines are read as text and decoded with ``from_json``, so the rejected lines keep their text.
    """
    lines = spark.read.text(path)
    decoded = lines.select(
        "value",
        F.from_json(
            "value",
            FILM_JSON_SCHEMA,
            {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
        ).alias("r"),
    )
    ok = F.col("r").isNotNull() & F.col("r._corrupt_record").isNull()
    good = decoded.where(ok).select(*[F.col(f"r.{key}").alias(col) for col, key in FILM_JSON_KEYS])
    bad = decoded.where(~ok | F.col("r").isNull()).select(F.col("value").alias("line"))
    return good, bad
