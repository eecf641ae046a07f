"""Landed raw feed files: parse JSON bodies with a declared schema, quarantine the rest.

Parsing is ``from_json`` on the executors: no Python per row and no schema
inference. Every flight field is declared as text, so a JSON number keeps
its decimal text and the international flag is converted afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyboard.functions.nested import one_json_value
from skyboard.functions.times import feed_time
from skyboard.sources.schemas import RAW_FLIGHT_KEYS

RAW_FLIGHT = T.StructType([T.StructField(k, T.StringType()) for k in RAW_FLIGHT_KEYS])
RAW_BODY = T.StructType([
    T.StructField("arrivals", T.ArrayType(RAW_FLIGHT)),
    T.StructField("departures", T.ArrayType(RAW_FLIGHT)),
])

FLIGHT_ROW_COLUMNS = [
    "file_name", "direction", "seq", "hub", "id", "IATA", "flightnumber", "airportcode", "dep_airport_code",
    "status", "gate", "publishedTime", "actualtime", "international", "service_date",
]


def quarantine_reason(body: Column) -> Column:
    """Why a body cannot be ingested, or null when it is a JSON object."""
    return (
        F.when(body.isNull(), F.lit("null body"))
        .when(F.trim(body) == "", F.lit("empty body"))
        .when(F.json_object_keys(body).isNull() | ~one_json_value(body), F.lit("not a JSON object"))
    )


def integer_text(c: Column) -> Column:
    """A whole number written as digits (optionally signed), else null."""
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("bigint"))


def with_reason(files: DataFrame) -> DataFrame:
    return files.withColumn("reason", quarantine_reason(F.col("body")))


def flight_rows(parsed_files: DataFrame) -> DataFrame:
    """One row per element of each file's arrivals and departures arrays.

    ``parsed_files`` holds file_name, hub and body of files that parse.
    """
    body = F.from_json(F.col("body"), RAW_BODY)
    # Both listings go through one row, so that a body is parsed once.
    listings = F.transform(F.array(body), lambda b: F.array(
        F.struct(F.lit("arrival").alias("direction"), b["arrivals"].alias("flights")),
        F.struct(F.lit("departure").alias("direction"), b["departures"].alias("flights")),
    ))[0]
    listed = parsed_files.select("file_name", "hub", F.explode(listings).alias("l"))
    rows = listed.select("file_name", "hub", "l.direction", F.posexplode("l.flights").alias("seq", "f"))
    return rows.select(
        "file_name", "direction", F.col("seq").cast("long").alias("seq"), "hub",
        *[F.col(f"f.{k}").alias(k) for k in RAW_FLIGHT_KEYS if k != "international"],
        integer_text(F.col("f.international")).alias("international"),
        F.to_date(feed_time(F.col("f.publishedTime"))).alias("service_date"),
    ).select(*FLIGHT_ROW_COLUMNS)


LANDED_FILES = "value string, file_name string, hub string, landed_at timestamp_ntz"


def landed_files(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Raw files as they landed, one row each: file_name, hub, landed_at and the text as ``body``.

    A file lies in the folder ``file_name=<name>/hub=<hub>/landed_at=<time>``,
    which keeps what the feed itself doesn't say. An empty file has an empty body.
    """
    files = spark.read.schema(LANDED_FILES).text(landed_dir, wholetext=True)
    return files.select("file_name", "hub", "landed_at", F.regexp_replace("value", r"\n\z", "").alias("body"))
