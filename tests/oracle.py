"""Compare a Spark result with cross-check SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def normalize(value, digits: int = 9):
    """A hashable, order-free form of a result value; doubles rounded."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=False)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted(((normalize(k), normalize(v, digits)) for k, v in value.items()), key=repr))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def rows_key(rows, digits: int = 9):
    return sorted((tuple(normalize(v, digits) for v in r) for r in rows), key=repr)


def duckdb_rows(root: str, sql: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same(spark_df, root: str, sql: str, tables: list[str], digits: int = 9):
    got = rows_key(spark_df.collect(), digits)
    want = rows_key(duckdb_rows(root, sql, tables), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g!r} != {w!r}"
