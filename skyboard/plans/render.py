"""HTML pages and text listings rendered from board rows with built-in functions.

A page is one document per board key. Rows become ``<tr>`` strings on the
executors; each board's rows are then gathered in board order into one
document. A board is one airport's listing for one day, so the gathered
group is bounded by a hub's daily flights, whatever the size of the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard import rules
from skyboard.config import new_work_dir
from skyboard.functions.times import as_of_column
from skyboard.sinks import computed_once, write_text

PAGE_STYLE = (
    "body{font-family:Arial,Helvetica,sans-serif;margin:1em}"
    "table{border-collapse:collapse;width:100%}"
    "th,td{border:1px solid #ccc;padding:4px 8px;text-align:left}"
    "th{background:#123;color:#fff}"
    "tr.customs,tr.InGate{background:#e6f4ea}"
    "tr.inair,tr.InAir,tr.OutGate{background:#e8f0fe}"
    "tr.Delayed{background:#fef7e0}"
    "tr.cancelled,tr.Cancelled{background:#fce8e6}"
    ".updated{color:#555}"
)


@dataclass(frozen=True)
class Page:
    """How a board becomes pages: title, keys, order, shown columns and links."""

    title: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]
    links: dict[str, str] = field(default_factory=dict)
    row_class: str | None = None
    row_color: str | None = None


WAYFINDING_PAGE = Page(
    title="Arrivals - assistance desk",
    keys=("hub",),
    order=("seq",),
    columns=(
        ("Flight", "flightnumber"), ("Carrier", "IATA"), ("Origin", "origin"), ("Carousel", "carousel"),
        ("Class", "dom_int"), ("Gate", "gate"), ("Meet at", "meeting_point"), ("Status", "status"),
        ("Actual", "actual_time"), ("Customs", "customs_time"),
    ),
    links={"flightnumber": "flight_url"},
)

AFTERNOON_PAGE = Page(
    title="Afternoon customs hall",
    keys=("hub", "hall"),
    order=("position",),
    columns=(("Time", "time"), ("Flight", "flight"), ("From", "city"), ("Progress", "label")),
    links={"flight": "flight_url"},
)

ROLLING_PAGE = Page(
    title="Departures",
    keys=("hub",),
    order=("position",),
    columns=(
        ("Flight", "flight"), ("Airline", "airline"), ("To", "city"), ("Gate", "gate"), ("Time", "relative"),
        ("Status", "status"),
    ),
    links={"flight": "flight_url"},
    row_class="status",
)

CARRIER_PAGE = Page(
    title="Departures by carrier",
    keys=("hub", "group"),
    order=("position",),
    columns=(("Time", "time"), ("Flight", "flight"), ("To", "city"), ("Gate", "gate"), ("Status", "status")),
    links={"flight": "flight_url"},
    row_class="category",
)

ARRIVALS_PAGE = Page(
    title="Arrivals",
    keys=("hub", "service_date"),
    order=("index",),
    columns=(
        ("Time", "ArrivalTime"), ("Flight", "flightnumber"), ("Carrier", "IATA"), ("From", "city"),
        ("Gate", "gate"), ("Status", "status"), ("Expected", "ArrivalInfo"), ("Bags", "baggage_claim"),
        ("Also as", "codeShares"),
    ),
    links={"flightnumber": "tracking_url"},
    row_class="status",
)

DEPARTURES_PAGE = Page(
    title="Departures",
    keys=("hub", "service_date"),
    order=("index",),
    columns=(
        ("Time", "DepartureTime"), ("Flight", "flightnumber"), ("Carrier", "IATA"), ("To", "city"),
        ("Gate", "gate"), ("Status", "status"), ("Expected", "DepartureInfo"), ("Also as", "codeShares"),
    ),
    links={"flightnumber": "tracking_url"},
    row_class="status",
)


def html_escape(c: Column) -> Column:
    """Text safe inside HTML: ``&``, ``<``, ``>`` and quotes as entities; null as ''."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        text = F.replace(text, F.lit(raw), F.lit(entity))
    return text


def _cell(page: Page, column: str) -> Column:
    text = html_escape(F.col(column))
    url_column = page.links.get(column)
    if url_column is None:
        return F.concat(F.lit("<td>"), text, F.lit("</td>"))
    url = F.col(url_column)
    linked = F.concat(F.lit('<td><a href="'), html_escape(url), F.lit('">'), text, F.lit("</a></td>"))
    return F.when(url.isNull(), F.concat(F.lit("<td>"), text, F.lit("</td>"))).otherwise(linked)


def row_html(page: Page) -> Column:
    css = html_escape(F.regexp_replace(F.col(page.row_class), r"\s+", "")) if page.row_class else F.lit("")
    color = F.lit("")
    if page.row_color:
        color = F.coalesce(F.concat(F.lit('" style="background:'), F.col(page.row_color)), color)
    return F.concat(F.lit('<tr class="'), css, color, F.lit('">'), *[_cell(page, c) for _, c in page.columns], F.lit("</tr>"))


def render_pages(board: DataFrame, page: Page, clock: Column) -> DataFrame:
    """One row per board key: the key columns, the row count and the HTML document."""
    header = "".join(f"<th>{h}</th>" for h, _ in page.columns)
    rows = board.select(
        *page.keys, F.struct(*[F.col(o) for o in page.order], row_html(page).alias("html")).alias("r")
    )
    grouped = rows.groupBy(*page.keys).agg(F.array_sort(F.collect_list("r")).alias("rs"))
    body = F.array_join(F.transform(F.col("rs"), lambda r: r["html"]), "")
    key_text = F.concat_ws(" ", *[F.col(k).cast("string") for k in page.keys])
    stamp = F.date_format(clock, "MM/dd/yyyy hh:mm a")
    document = F.concat(
        F.lit(f'<!DOCTYPE html><html><head><meta charset="utf-8"><title>{page.title} '),
        html_escape(key_text),
        F.lit(f"</title><style>{PAGE_STYLE}</style></head><body><h1>{page.title} "),
        html_escape(key_text),
        F.lit('</h1><p class="updated">Updated '),
        stamp,
        F.lit(f"</p><table><tr>{header}</tr>"),
        body,
        F.lit("</table></body></html>"),
    )
    return grouped.select(*page.keys, F.size("rs").cast("long").alias("rows"), document.alias("html"))


def publish_html(board: DataFrame, page: Page, clock: Column, out_dir: str) -> DataFrame:
    """Write one HTML document per board key (a text file under its key folders)."""
    pages = computed_once(render_pages(board, page, clock), "pages")
    write_text(pages, out_dir, "html", list(page.keys))
    return pages


def render_html_boards(
    spark: SparkSession, tables_dir: str, as_of: datetime | str = rules.DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Render the live arrivals and departures boards as one page per (hub, service_date)."""
    from skyboard.plans.live import build_arrivals_board, build_departures_board

    clock = as_of_column(as_of)
    root = out_dir or new_work_dir(spark, "board-pages")
    arrivals = publish_html(build_arrivals_board(spark, tables_dir, as_of), ARRIVALS_PAGE, clock, f"{root}/arrivals")
    departures = publish_html(
        build_departures_board(spark, tables_dir, as_of), DEPARTURES_PAGE, clock, f"{root}/departures"
    )
    return arrivals.select(F.lit("arrivals").alias("board"), "*").unionByName(
        departures.select(F.lit("departures").alias("board"), "*")
    )


DIGEST_LABELS = (
    ("Flight", None), ("Airline", "airline"), ("Link", "link"), ("From", None), ("Time", "time"),
    ("Claims", "claims"), ("Class", "dom_int"), ("Status", "status"), ("Gate", "gate"), ("Customs", "customsAt"),
    ("Aircraft", None), ("Remaining", "remaining_time"),
)


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def digest_block() -> Column:
    """A labelled text block of one digest flight, one field per line."""
    values = {
        "Flight": F.concat_ws(" ", _text("IATA"), _text("flightnumber")),
        "From": F.concat_ws(" ", _text("dep_airport_code"), _text("city")),
        "Aircraft": F.concat_ws(" ", _text("aircraft_code"), _text("tail_number")),
    }
    lines = [
        F.concat(F.lit(f"{label}: "), values[label] if column is None else _text(column))
        for label, column in DIGEST_LABELS
    ]
    return F.concat(F.concat_ws("\n", *lines), F.lit("\n"))


TRACKING_FIELDS = ("IATA", "flightnumber", "dep_airport_code", "city", "airline", "gate", "dom_int", "carousel",
                   "codeshares", "t", "status", "link")


def tracking_line() -> Column:
    """One pipe-separated line per tracked flight."""
    return F.concat_ws(" | ", *[_text(c) for c in TRACKING_FIELDS])


def render_text_report(
    spark: SparkSession, tables_dir: str, as_of: datetime | str = rules.DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Digest blocks and tracking lines per hub, written as text datasets."""
    from skyboard.plans.desk import build_arrivals_digest, tracking_frame, current_rows
    from skyboard.operators.dimensions import airline_lookup_of

    clock = as_of_column(as_of)
    root = out_dir or new_work_dir(spark, "text-report")
    digest = build_arrivals_digest(spark, tables_dir, as_of).select(
        F.lit("digest").alias("listing"), "hub", F.col("position").cast("long").alias("line"),
        digest_block().alias("text"),
    )
    tracking = tracking_frame(
        current_rows(spark, tables_dir, "arrival", clock), airline_lookup_of(spark, tables_dir)
    ).select(F.lit("tracking").alias("listing"), "hub", F.col("seq").alias("line"), tracking_line().alias("text"))
    report = computed_once(digest.unionByName(tracking), "text-report")
    write_text(report.orderBy("listing", "hub", "line"), root, "text", ["listing", "hub"])
    return report


def pages_summary(pages: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Page name, hub, part (second key or ''), rows and the document, for a refresh summary."""
    part = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit("")
    return pages.select(F.lit(name).alias("page"), "hub", part.alias("part"), "rows", "html")
