"""Batch ingest of landed raw feed files into flight rows, with quarantine and archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard.config import new_work_dir
from skyboard.sources import tables
from skyboard.sources.feed_files import FLIGHT_ROW_COLUMNS, flight_rows, with_reason
from skyboard.sources.schemas import FEED_FILES


def land_files(files: DataFrame, out_dir: str, mode: str = "append", batch_id: int | None = None) -> None:
    """Archive the raw bodies, quarantine unparsable files, write flight rows by service day.

    Used by the batch job and, per micro-batch, by the streaming ingest,
    which passes its batch id: each output then gets a ``batch=<id>``
    folder that a replayed batch overwrites. The files are persisted once
    so the three writes parse each body once.
    """
    part = "" if batch_id is None else f"/batch={batch_id}"
    checked = with_reason(files).persist()
    try:
        checked.select("file_name", "hub", "landed_at", "body").write.mode(mode).parquet(f"{out_dir}/archive{part}")
        checked.filter(F.col("reason").isNotNull()).select("file_name", "hub", "landed_at", "reason").write.mode(
            mode
        ).parquet(f"{out_dir}/quarantine{part}")
        rows = flight_rows(checked.filter(F.col("reason").isNull()))
        rows.write.mode(mode).partitionBy("service_date").parquet(f"{out_dir}/rows{part}")
    finally:
        checked.unpersist()


def read_flight_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = flight_rows(spark.createDataFrame([], FEED_FILES)).schema
    return spark.read.schema(schema).parquet(f"{out_dir}/rows").select(*FLIGHT_ROW_COLUMNS)


def ingest_feed_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every landed feed file and return the flight rows written."""
    path = out_dir or new_work_dir(spark, "feed-ingest")
    land_files(tables.feed_files(spark, tables_dir), path, mode="overwrite")
    return read_flight_rows(spark, path)
