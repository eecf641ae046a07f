"""Scans of the stored tables, always with declared schemas.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Callers
select the columns they need, so the scan's ReadSchema carries only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyboard.config import ensure_utc
from skyboard.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    Feed times carry no zone, so the session zone is pinned to UTC first:
    formatting a zone-less time then never shifts its wall-clock value.
    """
    ensure_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def feed_snapshots(spark: SparkSession, tables_dir: str, feed: str = "feed") -> DataFrame:
    """Snapshots of a feed: ``feed`` holds the whole history, ``poll`` the polls made through the day."""
    return read_table(spark, tables_dir, f"{feed}_snapshots")


def feed_rows(spark: SparkSession, tables_dir: str, direction: str, feed: str = "feed") -> DataFrame:
    """Feed rows of one direction: ``arrival`` or ``departure``."""
    if direction not in ("arrival", "departure"):
        raise ValueError(f"direction must be 'arrival' or 'departure', not {direction!r}")
    return read_table(spark, tables_dir, f"{feed}_{direction}s")


def airline_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airline_codes")


def airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airport_codes")


def status_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "status_docs")


def arrivals_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "arrivals_store")


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_files")


def code_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "code_pages")


def empty_feed(spark: SparkSession, direction: str) -> DataFrame:
    """A feed without rows, with its snapshots' hub and time: gives the columns of what is built from it."""
    name = "feed_arrivals" if direction == "arrival" else "feed_departures"
    return spark.createDataFrame([], TABLES[name]).selectExpr("*", "'' as hub", "cast(null as timestamp_ntz) as snapshot_ts")
