"""Landed CSV files of the airline and airport lists, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyboard.sinks import CSV_OPTIONS
from skyboard.sources.schemas import AIRLINE_CODES, AIRPORT_CODES

AIRLINE_FILE = T.StructType([f for f in AIRLINE_CODES.fields if f.name != "line_no"])


def _records(spark: SparkSession, path: str, schema: T.StructType, header: bool) -> DataFrame:
    """The records of one file with their 1-based place ``record``.

    Fields may hold line breaks, so a file is never split: its records are
    numbered within one task.
    """
    rows = spark.read.schema(schema).options(header=header, multiLine=True, **CSV_OPTIONS).csv(path)
    return rows.withColumn("record", F.monotonically_increasing_id() + 1)


def airline_file(spark: SparkSession, path: str) -> DataFrame:
    """The airline list, which has no header; ``line_no`` is the place in the file."""
    return _records(spark, path, AIRLINE_FILE, header=False).withColumnRenamed("record", "line_no")


def airport_file(spark: SparkSession, path: str) -> DataFrame:
    """The 18-column airport list, which has a header, with the place ``record`` in the file."""
    return _records(spark, path, AIRPORT_CODES, header=True)
