"""Views over finished boards: halls, searches, re-sorts, pages and categories.

They never renumber: a board row keeps its ``index`` whatever is filtered
or re-sorted, as the board pages do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyboard import rules
from skyboard.functions import derive
from skyboard.plans.live import (
    ARRIVALS_BOARD_COLUMNS,
    DEPARTURES_BOARD_COLUMNS,
    build_arrivals_board,
    build_departures_board,
)

HALLS = ("iab", "fis")


def hall_rows(board: DataFrame) -> DataFrame:
    """One row per board row and hall whose flag is set; every fis row is also an iab row."""
    halls = F.filter(
        F.array(F.when(F.col("iab"), F.lit("iab")), F.when(F.col("fis"), F.lit("fis"))), lambda h: h.isNotNull()
    )
    flight = F.concat(F.col("IATA"), F.col("flightnumber"))
    status = F.col("status")
    return board.select("*", F.explode(halls).alias("hall")).select(
        "hub", "service_date", "hall", "index",
        F.coalesce(F.col("ArrivalTime"), F.lit("")).alias("time"),
        flight.alias("flight"),
        F.coalesce(F.col("city"), F.lit("")).alias("city"),
        F.coalesce(F.regexp_replace(status, "^Customs ", ""), F.lit("")).alias("status_text"),
        derive.hall_category(status).alias("category"),
        F.when(status.isin("InAir", "OutGate", "Landed"), F.concat(F.lit(rules.LIVE_FLIGHT_URL), flight)).alias(
            "tracking_url"
        ),
        F.when(F.col("hall") == "iab", F.coalesce(F.col("baggage_claim"), F.lit(""))).alias("bag"),
    )


def hall_board(spark: SparkSession, tables_dir: str, as_of: datetime | str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Customs-hall views (main and midfield) of the live arrivals board."""
    return hall_rows(build_arrivals_board(spark, tables_dir, as_of))


def exclude_status(board: DataFrame, statuses: Sequence[str] = ("Scheduled",)) -> DataFrame:
    """Hide rows whose status is exactly one of ``statuses``; null status stays."""
    return board.filter(F.col("status").isNull() | ~F.col("status").isin(list(statuses)))


def hide_status(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime | str = rules.DEFAULT_AS_OF,
    statuses: Sequence[str] = ("Scheduled",),
) -> DataFrame:
    board = build_arrivals_board(spark, tables_dir, as_of)
    return exclude_status(board, statuses).select("hub", "service_date", "index", "status")


def _truthy_text(c: Column, dtype: T.DataType) -> Column:
    """The text of a truthy value (not null, '', 0 or false), else null."""
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true"))
    if isinstance(dtype, T.NumericType):
        return F.when(c != 0, c.cast("string"))
    text = c.cast("string")
    return F.when(text != "", text)


def searched_texts(board: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The lower-case texts of a row's truthy fields, null for the others."""
    types = {f.name: f.dataType for f in board.schema.fields}
    return F.array(*[F.lower(_truthy_text(F.col(c), types[c])) for c in (columns or board.columns)])


def matches_any_column(board: DataFrame, term: str, columns: Sequence[str] | None = None) -> Column:
    """True when some truthy field's text contains ``term``, case-insensitively."""
    if term == "":
        return F.lit(True)
    needle = F.lit(term.lower())
    return F.exists(searched_texts(board, columns), lambda v: F.coalesce(v.contains(needle), F.lit(False)))


def search_any_column(
    spark: SparkSession, tables_dir: str, as_of: datetime | str = rules.DEFAULT_AS_OF, term: str = "ua"
) -> DataFrame:
    """Board search box over every field of the arrivals board."""
    board = build_arrivals_board(spark, tables_dir, as_of).select(*ARRIVALS_BOARD_COLUMNS)
    return board.filter(matches_any_column(board, term)).select("hub", "service_date", "index")


def matches_columns(patterns: Mapping[str, str], regex: bool) -> Column:
    """Every non-empty per-column pattern must match the column's text (null as '')."""
    cond = F.lit(True)
    for column, pattern in patterns.items():
        if not pattern:
            continue
        text = F.coalesce(F.col(column).cast("string"), F.lit(""))
        if regex:
            test = text.rlike("(?iu)" + pattern)
        else:
            test = F.upper(text).contains(F.lit(pattern.upper()))
        cond = cond & test
    return cond


DEFAULT_COLUMN_PATTERNS = {"IATA": "^u", "status": "sched|delay", "city": ""}


def search_columns(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime | str = rules.DEFAULT_AS_OF,
    patterns: Mapping[str, str] | None = None,
    regex: bool = True,
) -> DataFrame:
    """Per-column filters of the departures board, all ANDed."""
    board = build_departures_board(spark, tables_dir, as_of)
    cond = matches_columns(DEFAULT_COLUMN_PATTERNS if patterns is None else patterns, regex)
    return board.filter(cond).select("hub", "service_date", "index")


def sort_positions(board: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    """Position 1..n per board by one column; ties keep ascending index.

    ``index`` sorts numerically; every other column by its lower-cased text
    with null as ''.
    """
    if column == "index":
        key = F.col("index")
    else:
        key = F.lower(F.coalesce(F.col(column).cast("string"), F.lit("")))
    w = Window.partitionBy("hub", "service_date").orderBy(key.asc() if ascending else key.desc(), F.col("index").asc())
    return board.withColumn("position", F.row_number().over(w).cast("int"))


def sort_board_by_column(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime | str = rules.DEFAULT_AS_OF,
    column: str = "city",
    ascending: bool = True,
) -> DataFrame:
    board = build_arrivals_board(spark, tables_dir, as_of).select(*ARRIVALS_BOARD_COLUMNS)
    return sort_positions(board, column, ascending).select("hub", "service_date", "index", "position")


def pages(board: DataFrame, size: int = rules.PAGE_SIZE) -> DataFrame:
    """Page and row within page of each board row, from its index."""
    zero = F.col("index") - 1
    return board.withColumn("page", (F.floor(zero / size) + 1).cast("int")).withColumn(
        "row", (zero % size + 1).cast("int")
    )


def page_board(
    spark: SparkSession, tables_dir: str, as_of: datetime | str = rules.DEFAULT_AS_OF, size: int = rules.PAGE_SIZE
) -> DataFrame:
    board = build_arrivals_board(spark, tables_dir, as_of)
    return pages(board, size).select("hub", "service_date", "index", "page", "row")


def one_page(board: DataFrame, page: int, size: int = rules.PAGE_SIZE) -> DataFrame:
    """The rows of page ``page``: a filter on the index, no global sort."""
    return pages(board.filter(F.col("index").between((page - 1) * size + 1, page * size)), size)


def status_categories(
    spark: SparkSession, tables_dir: str, as_of: datetime | str = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Display category of every arrivals and departures board row."""
    arr = build_arrivals_board(spark, tables_dir, as_of).select(
        F.lit("arrival").alias("direction"), "hub", "service_date", "index", "status",
        derive.arrival_category(F.col("status")).alias("category"),
    )
    dep = build_departures_board(spark, tables_dir, as_of).select(
        F.lit("departure").alias("direction"), "hub", "service_date", "index", "status",
        derive.listed_category(F.col("status"), derive.DEPARTURE_CATEGORIES).alias("category"),
    )
    return arr.unionByName(dep)


__all__ = [
    "ARRIVALS_BOARD_COLUMNS",
    "DEPARTURES_BOARD_COLUMNS",
    "hall_board",
    "hide_status",
    "page_board",
    "search_any_column",
    "search_columns",
    "sort_board_by_column",
    "status_categories",
]
