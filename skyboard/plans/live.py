"""Live boards: each hub's current feed, today's flights, flattened and numbered.

``build_*`` functions return the board as a DataFrame; the job functions
(``arrivals_board``, ``departures_board``) also publish it as one JSON board
per (hub, service_date) and return what was published.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard import rules
from skyboard.config import new_work_dir
from skyboard.functions import derive, nested
from skyboard.functions.times import as_of_column, clock_12h, feed_time, first_non_blank, live_relative
from skyboard.operators.feed import current_snapshots, number_rows, rows_of_snapshots
from skyboard.sinks import read_board_json, schema_of, write_board_json
from skyboard.sources import tables

ARRIVALS_BOARD_COLUMNS = [
    "hub", "service_date", "index", "IATA", "flightnumber", "airline", "airportcode", "dep_airport_code",
    "city", "gate", "status", "incustoms", "customsAt", "international", "iab", "fis", "codeShares",
    "tail_number", "aircraft_code", "tracking_url", "baggage_claim", "GateArrivalTime", "ArrivalInfo",
    "ArrivalTime",
]

DEPARTURES_BOARD_COLUMNS = [
    "hub", "service_date", "index", "IATA", "flightnumber", "airline", "airportcode", "dep_airport_code",
    "city", "gate", "status", "international", "codeShares", "tail_number", "aircraft_code", "tracking_url",
    "GateDepartureTime", "DepartureInfo", "DepartureTime",
]

BOARD_KEYS = ["hub", "service_date"]


def current_feed(
    spark: SparkSession, tables_dir: str, direction: str, as_of: Column | None = None, feed: str = "feed"
) -> DataFrame:
    """Feed rows of each hub's current snapshot at ``as_of`` (copies not yet removed)."""
    chosen = current_snapshots(tables.feed_snapshots(spark, tables_dir, feed), as_of)
    return rows_of_snapshots(tables.feed_rows(spark, tables_dir, direction, feed), chosen)


def latest_clock(spark: SparkSession, tables_dir: str, feed: str = "feed") -> datetime | None:
    """The time of the newest snapshot of all hubs."""
    return tables.feed_snapshots(spark, tables_dir, feed).agg(F.max("snapshot_ts")).first()[0]


def _aircraft_columns(rows: DataFrame) -> list[Column]:
    plane = nested.aircraft("aircraftInfo")
    return [
        plane["tail_number"].alias("tail_number"),
        plane["aircraft_code"].alias("aircraft_code"),
        F.when(plane.isNotNull(), derive.link(rules.LIVE_FLIGHT_URL, "IATA", "flightnumber")).alias("tracking_url"),
    ]


def arrival_board_columns(
    rows: DataFrame,
    as_of: Column,
    preclearance: Sequence[str] = rules.PRECLEARANCE,
    alliance: Sequence[str] = rules.ALLIANCE_IATA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The live arrival columns for rows that carry hub, snapshot_id and seq.

    Adds ``_order`` (the parsed gate time) for numbering; keeps id, seq,
    snapshot_id and the ``keep`` columns for callers that key on them.
    """
    international = derive.precleared_international(preclearance=preclearance)
    iab = derive.iab_flag(international)
    gate_time = first_non_blank("actualtime", "publishedTime")
    gate_ts = feed_time(gate_time)
    return rows.select(
        "hub", "snapshot_id", "seq", "id", "IATA", "flightnumber", "airline", "airportcode", "dep_airport_code",
        "city",
        derive.live_gate().alias("gate"),
        derive.customs_status().alias("status"),
        "incustoms", "customsAt",
        international.alias("international"),
        iab.alias("iab"),
        derive.fis_flag(iab, alliance=alliance).alias("fis"),
        nested.codeshares_complete("codeshare").alias("codeShares"),
        *_aircraft_columns(rows),
        nested.merged_claims("baggage", "claim", "claim1", "claim2", "claim3").alias("baggage_claim"),
        gate_time.alias("GateArrivalTime"),
        live_relative(gate_ts, as_of).alias("ArrivalInfo"),
        clock_12h(gate_ts).alias("ArrivalTime"),
        gate_ts.alias("_order"),
        *keep,
    )


def departure_board_columns(rows: DataFrame, as_of: Column, keep: Sequence[str] = ()) -> DataFrame:
    gate_time = first_non_blank("actualtime", "publishedTime")
    gate_ts = feed_time(gate_time)
    return rows.select(
        "hub", "snapshot_id", "seq", "id", "IATA", "flightnumber", "airline", "airportcode", "dep_airport_code",
        "city",
        derive.live_gate().alias("gate"),
        derive.live_status().alias("status"),
        "international",
        nested.codeshares_complete("codeshare").alias("codeShares"),
        *_aircraft_columns(rows),
        gate_time.alias("GateDepartureTime"),
        live_relative(gate_ts, as_of).alias("DepartureInfo"),
        clock_12h(gate_ts).alias("DepartureTime"),
        gate_ts.alias("_order"),
        *keep,
    )


def published_on(rows: DataFrame, service_date: Column) -> DataFrame:
    """Flights whose valid publishedTime falls on the service day."""
    return rows.filter(F.to_date(feed_time("publishedTime")) == service_date)


def number_board(board: DataFrame, keys: Sequence[str] = BOARD_KEYS, tie: Sequence[str] = ("snapshot_id", "seq")) -> DataFrame:
    """Index 1..n per board key by gate time (invalid last), then feed position."""
    order = [F.col("_order").asc_nulls_last(), *[F.col(c).asc() for c in tie]]
    return number_rows(board, list(keys), order, "index").drop("_order")


def arrivals_board_frame(
    rows: DataFrame, as_of: Column, service_date: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Board of already-selected snapshot rows: day filter, columns, numbering."""
    today = published_on(rows, service_date)
    return number_board(arrival_board_columns(today, as_of, keep=keep).withColumn("service_date", service_date))


def departures_board_frame(
    rows: DataFrame, as_of: Column, service_date: Column, keep: Sequence[str] = ()
) -> DataFrame:
    today = published_on(rows, service_date)
    return number_board(departure_board_columns(today, as_of, keep).withColumn("service_date", service_date))


def build_arrivals_board(
    spark: SparkSession, tables_dir: str, as_of: datetime | str = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Arrivals board of every hub's current feed at ``as_of``, with board keys and row ids."""
    clock = as_of_column(as_of)
    rows = current_feed(spark, tables_dir, "arrival", clock)
    return arrivals_board_frame(rows, clock, F.to_date(clock))


def build_departures_board(
    spark: SparkSession, tables_dir: str, as_of: datetime | str = rules.DEFAULT_AS_OF
) -> DataFrame:
    clock = as_of_column(as_of)
    rows = current_feed(spark, tables_dir, "departure", clock)
    return departures_board_frame(rows, clock, F.to_date(clock))


def publish_boards(board: DataFrame, columns: Sequence[str], out_dir: str) -> DataFrame:
    """Write one JSON board per (hub, service_date) and read these boards back.

    Boards that the folder holds from other days, or of hubs whose new board
    is empty, stay published but are not returned. There is one key per
    airport, so the keys just built are few.
    """
    spark = board.sparkSession
    selected = board.select(*columns).repartition(*BOARD_KEYS).sortWithinPartitions(*BOARD_KEYS, "index").persist()
    try:
        write_board_json(selected, out_dir, BOARD_KEYS)
        built = selected.select(*BOARD_KEYS).distinct().collect()
    finally:
        selected.unpersist()
    keys = F.broadcast(spark.createDataFrame(built, schema_of(board, BOARD_KEYS)))
    published = read_board_json(spark, out_dir, schema_of(board, columns))
    return published.join(keys, list(BOARD_KEYS), "left_semi").select(*columns)


def arrivals_board(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime | str = rules.DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the live arrivals boards at ``as_of`` and return them."""
    board = build_arrivals_board(spark, tables_dir, as_of)
    return publish_boards(board, ARRIVALS_BOARD_COLUMNS, out_dir or new_work_dir(spark, "arrivals-boards"))


def departures_board(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime | str = rules.DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the live departures boards at ``as_of`` and return them."""
    board = build_departures_board(spark, tables_dir, as_of)
    return publish_boards(board, DEPARTURES_BOARD_COLUMNS, out_dir or new_work_dir(spark, "departures-boards"))
