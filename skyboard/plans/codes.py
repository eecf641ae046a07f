"""Airline codes scraped from stored web pages: extraction, lookup and CSV export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard import rules
from skyboard.config import new_work_dir
from skyboard.operators.feed import global_positions, latest_by_key
from skyboard.sinks import write_csv_file
from skyboard.sources import tables
from skyboard.sources.html_tables import extract_html_tables

EXPORT_HEADER = ("IATA", "ICAO", "Airline Name")


def extract_code_tables(
    spark: SparkSession, tables_dir: str, css_class: str = "wikitable", min_cells: int = 4
) -> DataFrame:
    """Cell texts of every data row of the pages' ``css_class`` tables."""
    return extract_html_tables(tables.code_pages(spark, tables_dir), css_class, min_cells)


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def valid_code_rows(rows: DataFrame) -> DataFrame:
    """Scraped rows with a usable IATA (no ``*``) and ICAO (not ``n/a``) code."""
    iata, icao = _cell(0), _cell(1)
    keep = (
        (F.coalesce(iata, F.lit("")) != "")
        & ~F.coalesce(iata.contains("*"), F.lit(False))
        & (F.coalesce(icao, F.lit("")) != "")
        & (F.lower(F.coalesce(icao, F.lit(""))) != "n/a")
    )
    return rows.filter(keep)


def scraped_lookup(rows: DataFrame, override: dict = rules.AIRLINE_OVERRIDE) -> DataFrame:
    """One row per IATA code: the manual override, else the latest scraped row."""
    spark = rows.sparkSession
    scraped = valid_code_rows(rows).select(
        _cell(0).alias("IATA"), _cell(1).alias("ICAO"), _cell(2).alias("name"), _cell(3).alias("callsign"),
        _cell(4).alias("country"), F.lit("page").alias("source"),
        F.lit(0).alias("_prio"), "page_id", "table_no", "row_no",
    )
    manual = spark.createDataFrame(
        [(override["IATA"], override["ICAO"], override["name"], override["callsign"], override["country"])],
        "IATA string, ICAO string, name string, callsign string, country string",
    ).select(
        "*", F.lit("override").alias("source"), F.lit(1).alias("_prio"),
        F.lit(None).cast("long").alias("page_id"), F.lit(None).cast("int").alias("table_no"),
        F.lit(None).cast("int").alias("row_no"),
    )
    both = scraped.unionByName(manual)
    latest = latest_by_key(both, ["IATA"], ["_prio", "page_id", "table_no", "row_no"])
    return latest.select("IATA", "ICAO", "name", "callsign", "country", "source")


def scraped_airline_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline lookup from the scraped code tables with the manual override row."""
    return scraped_lookup(extract_code_tables(spark, tables_dir))


def export_rows(rows: DataFrame) -> DataFrame:
    return valid_code_rows(rows).select(
        "page_id", "table_no", "row_no", _cell(0).alias("IATA"), _cell(1).alias("ICAO"),
        _cell(2).alias("airline_name"),
    )


def export_airline_codes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every valid scraped row as one headed CSV file and return the rows.

    The code pages are reference data of a fixed size, so gathering the export
    into a single file is bounded.
    """
    rows = export_rows(extract_code_tables(spark, tables_dir))
    path = out_dir or new_work_dir(spark, "airline-codes-csv")
    write_csv_file(rows, path, ["page_id", "table_no", "row_no"], EXPORT_HEADER)
    return rows


DETAIL_COLUMNS = ["IATA", "ICAO", "name", "callsign", "country"]


def detail_rows(rows: DataFrame, override: dict = rules.AIRLINE_OVERRIDE) -> DataFrame:
    """Scraped rows that have both codes, numbered by ``line`` in page order, then the manual row."""
    place = ["page_id", "table_no", "row_no"]
    cells = [F.coalesce(_cell(i), F.lit("")).alias(c) for i, c in enumerate(DETAIL_COLUMNS)]
    scraped = rows.select(F.lit(0).alias("manual"), *place, *cells).filter(
        ~F.lower("IATA").isin("", "n/a") & ~F.lower("ICAO").isin("", "n/a")
    )
    last = [(1, 0, 0, 0, *[override[c] for c in DETAIL_COLUMNS])]
    both = scraped.union(rows.sparkSession.createDataFrame(last, scraped.schema))
    numbered = global_positions(both, [F.col("manual"), *map(F.col, place)], "line")
    return numbered.select(F.col("line").cast("long").alias("line"), *DETAIL_COLUMNS)


def airline_details_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the scraped airlines with call sign and country as one CSV file without a header."""
    lines = detail_rows(extract_code_tables(spark, tables_dir, min_cells=len(DETAIL_COLUMNS)))
    write_csv_file(lines, out_dir or new_work_dir(spark, "airline-details-csv"), ["line"])
    return lines
