"""Archived feed files: each holds the arrivals of one snapshot as one top-level JSON array.

A file lies in the folder ``snapshot_id=<id>/snapshot_ts=<time>``, so its
snapshot stays known although the feed itself doesn't name it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyboard.functions.nested import one_json_value
from skyboard.sources.schemas import FEED_ARRIVALS

# aircraftInfo is declared as text, which keeps the JSON of an object or list as it is.
ARRIVAL_ELEMENT = T.StructType([f for f in FEED_ARRIVALS.fields if f.name not in ("snapshot_id", "seq")])

ARCHIVE_FILES = "value string, snapshot_id bigint, snapshot_ts timestamp_ntz"


def archived_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """One row per file: its snapshot, its text and the parsed arrivals, null unless the text is one JSON array."""
    files = spark.read.schema(ARCHIVE_FILES).text(archive_dir, wholetext=True)
    body = F.col("value")
    is_array = F.ltrim(body).startswith("[") & one_json_value(body)
    return files.withColumn("arrivals", F.when(is_array, F.from_json(body, T.ArrayType(ARRIVAL_ELEMENT))))


def archived_arrivals(files: DataFrame) -> DataFrame:
    """Feed rows of the parsed files; ``seq`` is the place in the array.

    A file that isn't one JSON array gives a single row without ``seq``,
    which has the file's text as ``unparsed``, so one pass over the files
    finds both.
    """
    unparsed = F.when(F.col("arrivals").isNull(), F.col("value")).alias("unparsed")
    listed = files.select("snapshot_id", "snapshot_ts", unparsed, F.posexplode_outer("arrivals").alias("seq", "flight"))
    found = listed.filter(F.col("seq").isNotNull() | F.col("unparsed").isNotNull())
    return found.select("snapshot_id", "snapshot_ts", "unparsed", F.col("seq").cast("long").alias("seq"), "flight.*")
