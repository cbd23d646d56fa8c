"""Comparing Spark results with expected-result SQL run in DuckDB.

Rows are compared as multisets, after normalising values: timestamps to
epoch microseconds (UTC), floats by exact value (NaN equal to NaN, -0.0
distinct from 0.0), nested rows and lists element by element.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

LANDED_TABLES = ["flights_raw", "snapshots", "feed_messages", "archive_files", "anomaly_model"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0.0:
            return "-0.0" if math.copysign(1.0, v) < 0 else 0.0
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(norm(x) for x in row) for row in cur.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the difference."""
    got = spark_rows(df)
    names, want = duck_rows(con, sql)
    problems = []
    if list(df.columns) != names:
        problems.append(f"columns {df.columns} != {names}")
    if got != want:
        extra = list((got - want).elements())[:limit]
        missing = list((want - got).elements())[:limit]
        problems.append(
            f"rows spark={sum(got.values())} sql={sum(want.values())}; only spark: {extra}; only sql: {missing}"
        )
    return "\n".join(problems)
