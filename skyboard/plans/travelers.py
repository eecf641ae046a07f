"""What travelers look up: ticket numbers, links, sorted boards, and boards with a caller's own cleaning."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyboard import rules
from skyboard.functions import derive, nested
from skyboard.functions.times import as_of_column, feed_time, first_non_blank, non_blank
from skyboard.operators.dimensions import airline_lookup_of
from skyboard.operators.feed import distinct_rows
from skyboard.plans.desk import with_airline
from skyboard.plans.live import (
    arrivals_board_frame,
    current_feed,
    departures_board_frame,
    latest_clock,
    published_on,
)


def _clock(spark: SparkSession, tables_dir: str, as_of: datetime | str | None) -> Column:
    return as_of_column(as_of or latest_clock(spark, tables_dir, "poll"))


def codeshare_search(
    spark: SparkSession, tables_dir: str, tickets: Sequence[str] | None = None, as_of: datetime | str | None = None
) -> DataFrame:
    """Board rows by the number on a ticket, be it the operating flight's or a codeshare's.

    Without ``tickets`` it returns the index of all numbers on the boards.
    """
    clock = _clock(spark, tables_dir, as_of)
    own = nested.ticket_number("IATA", "flightnumber")
    marketed = F.transform("codeshare", lambda e: nested.ticket_number(e["IATA"], e["flightnumber"]))
    numbers = F.array_distinct(F.array_compact(F.concat(F.array(own), F.coalesce(marketed, F.array().cast("array<string>")))))
    parts = []
    for direction, frame, time in (("arrival", arrivals_board_frame, "ArrivalTime"), ("departure", departures_board_frame, "DepartureTime")):
        board = frame(current_feed(spark, tables_dir, direction, clock, "poll"), clock, F.to_date(clock), keep=["codeshare"])
        parts.append(board.select(
            F.explode(numbers).alias("ticket"), F.lit(direction).alias("direction"), "hub", "service_date", "index", own.alias("own"),
            F.concat("IATA", F.lit(" "), "flightnumber").alias("flight"), "city", "gate", "status", F.col(time).alias("time"),
        ))
    found = parts[0].union(parts[1])
    if tickets is not None:
        found = found.filter(F.col("ticket").isin([t.replace(" ", "").upper() for t in tickets]))
    return found.select(
        "ticket", "direction", "hub", "service_date", "index", F.coalesce(F.col("own") == F.col("ticket"), F.lit(False)).alias("operating"),
        "flight", "city", "gate", "status", "time",
    )


def _link(*parts: Column | str) -> Column:
    """The parts in one text; null when one of them is null or empty."""
    columns = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat(*[F.when(non_blank(c), c) for c in columns])


def flight_link_sheet(spark: SparkSession, tables_dir: str, site: str = "https://airport.example") -> DataFrame:
    """Tracker, aircraft and airport-page links of every arrival in the hubs' latest snapshots."""
    rows = distinct_rows(current_feed(spark, tables_dir, "arrival", feed="poll"))
    rows = with_airline(rows, airline_lookup_of(spark, tables_dir))
    iata, number = F.col("IATA"), F.col("flightnumber")
    by_icao = _link(rules.ICAO_FLIGHT_URL, F.col("ICAO"), number)
    tail = nested.aircraft("aircraftInfo")["tail_number"]
    flown = feed_time(F.coalesce("actualtime", "publishedTime"))
    return rows.select(
        "hub", "seq",
        _link(rules.LIVE_FLIGHT_URL, iata, number).alias("live"),
        _link(rules.AIRCRAFT_HISTORY_URL, tail).alias("aircraft"),
        by_icao.alias("by_icao"),
        F.concat(by_icao, F.lit("/history")).alias("history"),
        F.when(non_blank("IATA") & non_blank("flightnumber"), derive.dated_tracker_link("IATA", "flightnumber", flown)).alias("dated"),
        _link(rules.PLANE_FINDER_URL, iata, number).alias("finder"),
        _link(site, "/flight/arrival/", F.date_format("snapshot_ts", "yyyy-MM-dd"), "/", iata, "/", number).alias("airport_page"),
    )


def locale_positions(board: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    """``position`` of each row of a board by a text column in Unicode collation order; equal texts keep their index order."""
    text = F.coalesce(F.col(column), F.lit(""))
    key = F.collate(text, "UNICODE")
    order = Window.partitionBy("hub", "service_date").orderBy(key.asc() if ascending else key.desc(), "index")
    return board.select("hub", "service_date", "index", F.row_number().over(order).alias("position"), text.alias("value"))


def locale_sorted_board(
    spark: SparkSession, tables_dir: str, column: str = "city", ascending: bool = True, as_of: datetime | str | None = None
) -> DataFrame:
    """The live arrivals board sorted on a text column as readers expect it: accents next to their letters."""
    clock = _clock(spark, tables_dir, as_of)
    board = arrivals_board_frame(current_feed(spark, tables_dir, "arrival", clock, "poll"), clock, F.to_date(clock))
    return locale_positions(board, column, ascending)


def leaving_flights(rows: DataFrame) -> DataFrame:
    """The default cleaning: flights that are not cancelled, with the time they leave and their gate."""
    return rows.filter(F.col("status").isNull() | (F.col("status") != "Cancelled")).select(
        "hub", "seq", F.concat("IATA", F.lit(" "), "flightnumber").alias("flight"), "city",
        first_non_blank("mod_gate", "gate").alias("gate"), first_non_blank("actualtime", "publishedTime").alias("leaves"),
    )


def custom_board(
    spark: SparkSession,
    tables_dir: str,
    cleaner: Callable[[DataFrame], DataFrame] = leaving_flights,
    sort_field: str = "leaves",
    as_of: datetime | str | None = None,
    direction: str = "departure",
) -> DataFrame:
    """A live board of the rows that ``cleaner`` makes of the day's feed rows.

    It may drop rows and change, add or drop columns, but must return ``hub``
    and ``seq``. Rows are numbered per hub by ``sort_field``, a feed time as text or a
    timestamp; invalid times come last.
    """
    clock = _clock(spark, tables_dir, as_of)
    today = published_on(distinct_rows(current_feed(spark, tables_dir, direction, clock, "poll")), F.to_date(clock))
    cleaned = cleaner(today)
    missing = {"hub", "seq", sort_field} - set(cleaned.columns)
    if missing:
        raise ValueError(f"the cleaning step must return {', '.join(sorted(missing))}")
    is_text = isinstance(cleaned.schema[sort_field].dataType, T.StringType)
    time = feed_time(sort_field) if is_text else F.col(sort_field)
    order = Window.partitionBy("hub").orderBy(time.asc_nulls_last(), "seq")
    rest = [c for c in cleaned.columns if c not in ("hub", "index")]
    return cleaned.select("hub", F.row_number().over(order).alias("index"), *rest)
