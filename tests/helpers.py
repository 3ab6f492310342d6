"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables and
compare results with Spark's as bags of rows."""

from __future__ import annotations

import calendar
import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            secs = calendar.timegm(v.timetuple())
        else:
            secs = calendar.timegm(v.astimezone(dt.timezone.utc).timetuple())
        return secs * 1_000_000 + v.microsecond
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_bag(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duck_connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_bag(sql: str, tables_dir: str) -> Counter:
    con = duck_connect(tables_dir)
    try:
        return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same_bag(actual: Counter, expected: Counter, limit: int = 5) -> None:
    if actual == expected:
        return
    extra = list((actual - expected).items())[:limit]
    missing = list((expected - actual).items())[:limit]
    raise AssertionError(
        f"rows differ: {sum(actual.values())} vs {sum(expected.values())} expected;\n"
        f"unexpected: {extra}\nmissing: {missing}"
    )
