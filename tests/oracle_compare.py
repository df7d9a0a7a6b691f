"""Compare a Spark result with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("tweet_lines", "wiki_pages", "keyed_pairs", "divisors")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(v):
    """Hashable, comparable form: instants as UTC epoch microseconds, floats to 9 places."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, dict):
        return tuple((k, normalize(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, normalize(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    left = Counter(tuple(normalize(x) for x in r) for r in s_rows)
    right = Counter(tuple(normalize(x) for x in r) for r in d_rows)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:2]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:2]}")
