"""Row-set comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = (
    "feed_snapshots", "feed_arrivals", "feed_departures", "arrivals_store", "status_docs", "feed_files",
    "airline_codes", "airport_codes", "code_pages", "poll_snapshots", "poll_arrivals", "poll_departures",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (datetime, date, str, int, bool)):
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    """Assert the Spark result equals the SQL's rows (as multisets, by column name)."""
    columns, expected = duckdb_rows(tables_dir, sql)
    got = spark_df.select(*columns).collect()
    left = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if left != right:
        missing = [r for r in right if r not in left][:5]
        extra = [r for r in left if r not in right][:5]
        raise AssertionError(
            f"{len(left)} rows from Spark vs {len(right)} from SQL; only in SQL: {missing}; only in Spark: {extra}"
        )
    return len(left)
