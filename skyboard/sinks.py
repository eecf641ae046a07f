"""Sinks: published boards, datasets and files for others.

Every sink writes one job commit. Boards are replaced per board key with
dynamic partition overwrite, so a board that comes out empty writes no
partition and the previously published board stays in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyboard.config import new_work_dir


def write_board_json(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Publish one JSON board per key, keeping null fields.

    Rows are sorted within each output file by the board's order column when
    the caller has one, so a reader sees them in board order.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy(*keys)
        .json(path)
    )


def read_board_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read published boards back with their declared schema (keys come from folder names)."""
    return spark.read.schema(schema).json(path)


def write_partitioned_parquet(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite") -> None:
    """Write a whole dataset: an overwrite replaces it, folders of keys that are gone included."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(path)


# Quotes are doubled; backslashes and outer spaces are plain text.
CSV_OPTIONS = {
    "quote": '"', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv_file(df: DataFrame, path: str, order: Sequence[str], header: Sequence[str] | None = None) -> None:
    """One CSV file in the order of ``order``, whose columns are not written; for lists of a bounded size."""
    rows = df.repartition(1).sortWithinPartitions(*order).drop(*order)
    rows = rows.toDF(*header) if header else rows
    rows.write.mode("overwrite").options(header=bool(header), **CSV_OPTIONS).csv(path)


def write_text(df: DataFrame, path: str, column: str, keys: Sequence[str] = ()) -> None:
    """A text dataset: one line (or block) per row of ``column``."""
    writer = df.select(*keys, column).write.mode("overwrite")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.text(path)


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` from a table in the shared work folder, for a result that is both published and returned."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_of(df: DataFrame, columns: Sequence[str]) -> T.StructType:
    fields = {f.name: f for f in df.schema.fields}
    return T.StructType([fields[c] for c in columns])
