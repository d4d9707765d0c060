"""Erasing users from stored tables without rewriting what they do not touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import strip_controls


def user_key(user_id: Column) -> Column:
    """The digits of a raw or typed user id without leading zeros, or null where it is unreadable.

    ``12``, `` 012`` and ``12.0`` are one user.
    """
    digits = F.regexp_extract(strip_controls(user_id.cast("string")), r"\A0*([0-9]+)(\.0+)?\z", 1)
    return F.when(digits != "", digits)


class UserTable:
    """A stored table that is divided by user, so that erasing a few users rewrites only their parts.

    A part is a folder ``version=V/part=N`` below ``path``. Rows with a readable ``user_id`` lie in the part
    of their key, all others in part -1. Rewritten parts get a new version, and their old folders go.
    """

    def __init__(self, rows: DataFrame, path: str, parts: int, divided: bool = False):
        """Write ``rows`` to the new folder ``path``.

        Rows are balanced by size within each part, so several tasks write a part in which one user
        holds a large share of all rows. Rows that were read from a table with the same parts are ``divided``
        already and written as they come, without another shuffle.
        """
        self.path, self.parts, self.version, self.session = path, parts, 0, rows.sparkSession
        self.columns = rows.columns
        self.schema = T.StructType([*rows.schema.fields, T.StructField("version", T.IntegerType()), T.StructField("part", T.IntegerType())])
        self._write(rows.withColumn("part", self._part(user_key(F.col("user_id")))), divided)

    def _part(self, key: Column) -> Column:
        return F.when(key.isNull(), -1).otherwise(F.pmod(F.xxhash64(key), F.lit(self.parts))).cast("int")

    def _write(self, placed: DataFrame, divided: bool = False) -> None:
        placed = placed if divided else placed.hint("rebalance", "part")
        placed.write.partitionBy("part").parquet(f"{self.path}/version={self.version}")

    def _stored(self) -> DataFrame:
        return self.session.read.schema(self.schema).parquet(self.path)

    def read(self) -> DataFrame:
        """The rows that the table holds now, with their own columns."""
        return self._stored().select(*self.columns)

    def erase(self, users: DataFrame) -> int:
        """Remove all rows of ``users`` (one ``key`` each) from the stored files; return their number.

        The new parts are complete before the old ones are deleted. Users without rows change nothing.
        """
        parts = [row.part for row in users.select(self._part(F.col("key")).alias("part")).distinct().collect()]
        held = self._stored().where(F.col("part").isin(parts)).withColumn("key", user_key(F.col("user_id")))
        touched = held.join(users, "key", "left_semi").groupBy("version", "part").agg(F.count(F.lit(1)).alias("n")).collect()
        if not touched:
            return 0
        self.version += 1
        rewritten = held.where(F.col("part").isin([row.part for row in touched]))
        self._write(rewritten.join(users, "key", "left_anti").select(*self.columns, "part"))
        for row in touched:
            self._delete_part(row.version, row.part)
        return sum(row.n for row in touched)

    def _delete_part(self, version: int, part: int) -> None:
        folder = self.session._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version={version}/part={part}")
        folder.getFileSystem(self.session._jsc.hadoopConfiguration()).delete(folder, True)
