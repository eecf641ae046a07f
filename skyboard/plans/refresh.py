"""Deployed refreshes: live JSON boards with an audit log, and the HTML desk pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard import rules
from skyboard.config import new_work_dir
from skyboard.functions.times import as_of_column
from skyboard.operators.dimensions import airline_lookup_of
from skyboard.operators.feed import current_snapshots, rows_of_snapshots
from skyboard.plans import render
from skyboard.plans.desk import (
    afternoon_frame,
    archive_current_feed,
    carrier_frame,
    current_rows,
    rolling_frame,
    wayfinding_frame,
    wayfinding_rows,
    with_airline,
)
from skyboard.plans.live import (
    ARRIVALS_BOARD_COLUMNS,
    DEPARTURES_BOARD_COLUMNS,
    arrivals_board_frame,
    departures_board_frame,
    publish_boards,
)
from skyboard.sinks import computed_once
from skyboard.sources import tables

REFRESH_LOG_COLUMNS = ["hub", "direction", "snapshot_id", "service_date", "feed_rows", "board_rows"]


def refresh_live_boards(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime | str = rules.DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild and publish both live boards of every hub, then append one audit record per hub and direction.

    Boards are replaced per (hub, service_date); a board that comes out
    empty writes nothing, so the published one stays. The current snapshot
    choice is computed once and shared by both directions.
    """
    root = out_dir or new_work_dir(spark, "live-boards")
    clock = as_of_column(as_of)
    day = F.to_date(clock)
    chosen = current_snapshots(tables.feed_snapshots(spark, tables_dir), clock).persist()
    try:
        records = []
        for direction, frame, columns in (
            ("arrival", arrivals_board_frame, ARRIVALS_BOARD_COLUMNS),
            ("departure", departures_board_frame, DEPARTURES_BOARD_COLUMNS),
        ):
            rows = rows_of_snapshots(tables.feed_rows(spark, tables_dir, direction), chosen)
            published = publish_boards(frame(rows, clock, day), columns, f"{root}/{direction}s")
            board_rows = published.filter(F.col("service_date") == day).groupBy("hub").agg(
                F.count(F.lit(1)).alias("board_rows")
            )
            feed_rows = rows.groupBy("hub").agg(F.count_distinct("seq").alias("feed_rows"))
            records.append(
                chosen.join(feed_rows, "hub", "left").join(board_rows, "hub", "left").select(
                    "hub", F.lit(direction).alias("direction"), "snapshot_id", day.alias("service_date"),
                    F.coalesce(F.col("feed_rows"), F.lit(0)).alias("feed_rows"),
                    F.coalesce(F.col("board_rows"), F.lit(0)).alias("board_rows"),
                )
            )
        log = computed_once(records[0].unionByName(records[1]).withColumn("as_of", clock), "refresh-records")
        log.write.mode("append").parquet(f"{root}/refresh_log")
        return log.select(*REFRESH_LOG_COLUMNS)
    finally:
        chosen.unpersist()


def html_boards_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime | str = rules.DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Archive the current feed, then write the desk's HTML pages per hub.

    Pages: the wayfinding board, the afternoon board of each customs hall,
    and the rolling and carrier departures boards. Returns one row per page
    written (page, hub, part, rows, html).
    """
    root = out_dir or new_work_dir(spark, "html-boards")
    clock = as_of_column(as_of)
    archive_current_feed(spark, tables_dir, clock, f"{root}/archive")
    arrivals = computed_once(wayfinding_rows(spark, tables_dir, clock), "arrival-rows")
    departures = computed_once(
        with_airline(current_rows(spark, tables_dir, "departure", clock), airline_lookup_of(spark, tables_dir)), "departure-rows"
    )
    pages = [
        ("wayfinding", render.WAYFINDING_PAGE, wayfinding_frame(arrivals, clock)),
        ("afternoon", render.AFTERNOON_PAGE, afternoon_frame(arrivals)),
        ("rolling_departures", render.ROLLING_PAGE, rolling_frame(departures, clock)),
        ("carrier_departures", render.CARRIER_PAGE, carrier_frame(departures, clock)),
    ]
    summary = None
    for name, page, board in pages:
        rendered = render.publish_html(board, page, clock, f"{root}/{name}")
        part = render.pages_summary(rendered, name, page.keys)
        summary = part if summary is None else summary.unionByName(part)
    return summary
