"""Afternoon customs-hall pages of all hubs at one instant, each on the hub's own clock."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard import rules
from skyboard.config import new_work_dir
from skyboard.functions.times import as_of_column
from skyboard.operators.dimensions import airline_lookup_of, airport_lookup_of
from skyboard.operators.feed import current_snapshots, distinct_rows, rows_of_snapshots
from skyboard.plans.desk import afternoon_frame, published_with_lookups
from skyboard.plans.render import AFTERNOON_PAGE, PAGE_STYLE, html_escape, row_html
from skyboard.plans.views import HALLS
from skyboard.sinks import computed_once, write_text
from skyboard.sources import tables

PAGE = replace(AFTERNOON_PAGE, row_color="color")

COLUMNS = ["hub", "hall", "position", "time", "flight", "city", "label", "flight_url", "color", "updated"]


def hub_clocks(snapshots: DataFrame, now: Column) -> DataFrame:
    """Each hub's local time ``as_of`` at the UTC time ``now``, by the zone of its newest snapshot."""
    zone = F.max_by("zone", "snapshot_id")
    known = F.when(zone.isin(*rules.HUB_ZONES), zone).otherwise(rules.HUB_ZONES[0])
    return snapshots.groupBy("hub").agg(known.alias("zone")).select(
        "hub", F.convert_timezone(F.lit("UTC"), F.col("zone"), now).alias("as_of")
    )


def status_color(status: Column) -> Column:
    colors = F.create_map(*[F.lit(x) for pair in rules.HALL_COLORS.items() for x in pair])
    return F.try_element_at(colors, status)


def pages(board: DataFrame, clocks: DataFrame) -> DataFrame:
    """One HTML page per hub and hall, also where no flight is listed; it ends with the time of the update."""
    rows = board.groupBy("hub", "hall").agg(F.array_sort(F.collect_list(F.struct("position", row_html(PAGE).alias("html")))).alias("rows"))
    keys = clocks.select("hub", "updated", F.explode(F.array(*map(F.lit, HALLS))).alias("hall"))
    title = F.concat(F.lit(f"{PAGE.title} "), html_escape(F.concat_ws(" ", "hub", "hall")))
    header = "".join(f"<th>{name}</th>" for name, _ in PAGE.columns)
    html = F.concat(
        F.lit('<!DOCTYPE html><html><head><meta charset="utf-8"><title>'), title, F.lit(f"</title><style>{PAGE_STYLE}</style></head><body><h1>"),
        title, F.lit(f"</h1><table><tr>{header}</tr>"), F.coalesce(F.array_join("rows.html", ""), F.lit("")),
        F.lit('</table><p class="updated">Updated '), F.col("updated"), F.lit("</p></body></html>"),
    )
    return keys.join(rows, ["hub", "hall"], "left").select("hub", "hall", html.alias("html"))


def afternoon_hall_pages(
    spark: SparkSession, tables_dir: str, now: datetime | str = "2026-03-09 21:35:00", out_dir: str | None = None
) -> DataFrame:
    """Publish the pages as they are at the UTC time ``now`` and return their rows."""
    snapshots = tables.feed_snapshots(spark, tables_dir, "poll")
    clocks = hub_clocks(snapshots, as_of_column(now)).withColumn("updated", F.date_format("as_of", "MMM dd, yyyy hh:mm a"))
    chosen = current_snapshots(snapshots.join(clocks, "hub"), F.col("as_of"))
    rows = distinct_rows(rows_of_snapshots(tables.feed_rows(spark, tables_dir, "arrival", "poll"), chosen)).join(clocks, "hub")
    rows = published_with_lookups(rows, F.col("as_of"), airline_lookup_of(spark, tables_dir), airport_lookup_of(spark, tables_dir))
    board = afternoon_frame(rows.withColumn("color", status_color(F.col("status"))), keep=["color", "updated"]).select(*COLUMNS)
    board = computed_once(board, "hall-rows")
    write_text(pages(board, clocks), out_dir or new_work_dir(spark, "afternoon-hall-pages"), "html", ["hub", "hall"])
    return board
