"""The stored arrivals table: upsert from the feed, and the day report over it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard import rules
from skyboard.config import new_work_dir
from skyboard.functions import derive, nested
from skyboard.functions.times import as_of_column, blank, feed_time, report_countdown
from skyboard.operators.dimensions import airline_table_rows
from skyboard.operators.feed import distinct_rows, global_positions, latest_by_key, with_snapshot
from skyboard.sinks import write_partitioned_parquet
from skyboard.sources import tables
from skyboard.sources.archive import archived_arrivals, archived_files
from skyboard.sources.schemas import ARRIVAL_SCALARS, ARRIVALS_STORE
from skyboard.stored import StoredTable

STORE_COLUMNS = [
    *ARRIVAL_SCALARS, "incustoms", "international", "codeshare", "aircraft_code", "tail_number", "weight_class",
    "snapshot_ts",
]


def store_rows(feed: DataFrame) -> DataFrame:
    """Feed rows (with snapshot_ts) in the store's flat shape; keeps snapshot_id and seq."""
    plane = nested.aircraft("aircraftInfo")
    return feed.select(
        *ARRIVAL_SCALARS, "incustoms", "international",
        nested.codeshares_all("codeshare", "\n").alias("codeshare"),
        *[F.coalesce(plane[c], F.lit("")).alias(c) for c in ("aircraft_code", "tail_number", "weight_class")],
        "snapshot_ts", "snapshot_id", "seq",
    )


def upsert(store: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Newest row per id among the stored and the new rows.

    Ties on snapshot_ts prefer a feed row, then the greater snapshot_id and
    seq. A full row replaces the older one, so a newer null erases a value.
    The result depends only on the rows, so applying the same feed twice
    gives the same table.
    """
    old = store.select(
        *STORE_COLUMNS, F.lit(0).alias("_from_feed"),
        F.lit(None).cast("long").alias("snapshot_id"), F.lit(None).cast("long").alias("seq"),
    )
    new = feed_rows.select(*STORE_COLUMNS, F.lit(1).alias("_from_feed"), "snapshot_id", "seq")
    latest = latest_by_key(old.unionByName(new), ["id"], ["snapshot_ts", "_from_feed", "snapshot_id", "seq"])
    return latest.select(*STORE_COLUMNS)


def stored_arrivals(spark: SparkSession, root: str) -> StoredTable:
    """The stored arrivals under ``root``, in buckets of flight ids."""
    return StoredTable(spark, f"{root}/store", ARRIVALS_STORE, key="id")


def _with_rejects_apart(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Feed rows in the store's shape; those without id or carrier are stored apart, copies once."""
    rejected = F.col("id").isNull() | blank("IATA")
    write_partitioned_parquet(distinct_rows(feed.filter(rejected)), f"{root}/rejected", [])
    return store_rows(feed.filter(~rejected))


def arrivals_store_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the feed into the stored arrivals as a new table version; rejected rows apart.

    The first run in ``out_dir`` starts from the delivered store. Later ones
    rewrite only the buckets of flights that the feed lists.
    """
    root = out_dir or new_work_dir(spark, "arrivals-store")
    feed = with_snapshot(tables.feed_rows(spark, tables_dir, "arrival"), tables.feed_snapshots(spark, tables_dir))
    rows, table = _with_rejects_apart(spark, feed, root), stored_arrivals(spark, root)
    if table.version() is None:
        return table.replace(upsert(tables.arrivals_store(spark, tables_dir), rows))
    latest = latest_by_key(rows, ["id"], ["snapshot_ts", "snapshot_id", "seq"])
    incoming = StoredTable(spark, f"{root}/incoming", latest.schema).replace(latest)
    return table.merge(incoming, upsert)


def rebuild_store(spark: SparkSession, archive_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the stored arrivals anew from archived feed files alone.

    Files that are not one JSON array and arrivals without id or carrier are
    written apart. The order in which files are read changes nothing, nor
    does a file that was archived twice.
    """
    root = out_dir or new_work_dir(spark, "rebuilt-store")
    found = archived_arrivals(archived_files(spark, archive_dir))
    listed = StoredTable(spark, f"{root}/listed", found.schema).replace(found)  # read and parsed once for all tables
    unparsed = listed.filter("unparsed is not null").select(F.col("unparsed").alias("value"), "snapshot_id", "snapshot_ts")
    write_partitioned_parquet(unparsed, f"{root}/quarantine", [])
    feed = listed.filter("seq is not null").drop("unparsed")
    empty = spark.createDataFrame([], ARRIVALS_STORE)
    return stored_arrivals(spark, root).replace(upsert(empty, _with_rejects_apart(spark, feed, root)))


REPORT_COLUMNS = [
    "position", "id", "line_no", "IATA", "ICAO", "flightnumber", "arrivaltime", "actual_gate", "mod_claim",
    "status2", "equipment_history", "FlightawareURL", "FlightawareURLHistory", "TimeDifference",
]


def report_frame(store: DataFrame, airlines: DataFrame, clock) -> DataFrame:
    """The day report rows before numbering.

    The airline table is reference data of a fixed size, so the planner
    broadcasts it and the hub carrier's many rows are never shuffled by code.
    """
    day_text = F.date_format(clock, "yyyy-MM-dd")
    today = store.filter(F.substring("publishedTime", 1, 10) == day_text)
    joined = today.join(airlines.select("IATA", "ICAO", "line_no"), "IATA", "inner")

    def text(c: str):
        return F.coalesce(F.col(c), F.lit(""))

    fawa = derive.link(rules.ICAO_FLIGHT_URL, "ICAO", "flightnumber")
    return joined.select(
        "id", "line_no", "IATA", "ICAO", "flightnumber", "actualtime",
        F.coalesce(F.col("actualtime"), F.col("publishedTime")).alias("arrivaltime"),
        F.coalesce(F.col("mod_gate"), F.col("gate")).alias("actual_gate"),
        F.coalesce(F.col("claim"), F.concat(text("claim1"), text("claim2"), text("claim3"))).alias("mod_claim"),
        F.coalesce(F.col("mod_status"), F.col("status")).alias("status2"),
        derive.link(rules.AIRCRAFT_HISTORY_URL, "tail_number").alias("equipment_history"),
        fawa.alias("FlightawareURL"),
        F.concat(fawa, F.lit("/history")).alias("FlightawareURLHistory"),
        report_countdown(feed_time("actualtime"), clock).alias("TimeDifference"),
    )


def arrivals_report(
    spark: SparkSession, tables_dir: str, as_of: datetime | str = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Stored arrivals of the day of ``as_of`` with the airline table, numbered in time order."""
    clock = as_of_column(as_of)
    rows = report_frame(
        tables.arrivals_store(spark, tables_dir), airline_table_rows(tables.airline_codes(spark, tables_dir)), clock
    )
    order = [F.col("actualtime").asc_nulls_first(), F.col("id").asc(), F.col("line_no").asc()]
    return global_positions(rows, order).select(*REPORT_COLUMNS)
