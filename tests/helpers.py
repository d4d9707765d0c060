"""Comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

from tests.conftest import TABLES


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and hasattr(v, "astimezone") and hasattr(v, "hour"):
        if v.tzinfo is not None:
            import datetime as dt

            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return tuple(sorted((_norm(k), _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_df, base_dir: str, sql: str, ordered: bool = False) -> int:
    got = spark_rows(spark_df)
    want = [tuple(_norm(x) for x in r) for r in duckdb_rows(base_dir, sql)]
    if ordered:
        assert got == want, _diff(got, want)
    else:
        assert Counter(got) == Counter(want), _diff(got, want)
    return len(got)


def _diff(got, want) -> str:
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}"
