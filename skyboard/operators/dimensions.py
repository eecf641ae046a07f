"""Airline and airport lookups built from the code lists, and their stored tables.

The code lists are reference data of a fixed size (thousands of rows), so
the joins to them are left unhinted: the planner sees the lookup's size from
its scan statistics and broadcasts it while it is under
``spark.sql.autoBroadcastJoinThreshold``, falling back to a shuffle join
beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard import rules
from skyboard.config import new_work_dir
from skyboard.functions.derive import alliance_icao
from skyboard.functions.times import non_blank
from skyboard.operators.feed import latest_by_key
from skyboard.sources import tables
from skyboard.sources.code_files import airline_file, airport_file
from skyboard.stored import StoredTable


def _null_marker(c: str) -> Column:
    """The CSV's ``\\N`` marker read as null."""
    return F.when(F.col(c) == F.lit("\\N"), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)


def airline_lookup(codes: DataFrame, alliance: Sequence[str] = rules.ALLIANCE_ICAO) -> DataFrame:
    """One row per IATA code: the active line with both codes and the greatest line number."""
    cleaned = codes.select("line_no", *[_null_marker(c) for c in ("Name", "IATA", "ICAO", "Active")])
    kept = cleaned.filter(
        (F.col("Active").isNull() | (F.col("Active") != "N")) & non_blank("IATA") & non_blank("ICAO")
    )
    latest = latest_by_key(kept.select("IATA", "ICAO", "Name", "line_no"), ["IATA"], ["line_no"])
    return latest.select("IATA", "ICAO", "Name", "line_no", alliance_icao(F.col("ICAO"), alliance).alias("alliance"))


def airline_table_rows(codes: DataFrame, alliance: Sequence[str] = rules.ALLIANCE_ICAO) -> DataFrame:
    """The stored airline table's load rules: values as written, repeats kept."""

    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    keep = (
        (text("Active") != "N")
        & ~text("IATA").isin(list(rules.REJECTED_AIRLINE_IATA))
        & ~text("ICAO").isin(list(rules.REJECTED_AIRLINE_ICAO))
        & ~text("Name").contains("Cargo")
        & ~text("Name").isin(list(rules.REJECTED_AIRLINE_NAMES))
    )
    member = F.when(F.col("ICAO").isin(list(alliance)), F.lit(1)).otherwise(F.lit(0))
    return codes.filter(keep).select(
        "line_no", "Name", "IATA", "ICAO", "Callsign", "Country", "Active", member.alias("starAllianceMember")
    )


def airport_lookup(
    airports: DataFrame,
    preclearance: Sequence[str] = rules.PRECLEARANCE,
    domestic_countries: Sequence[str] = rules.DOMESTIC_COUNTRIES,
    excluded_types: Sequence[str] = rules.EXCLUDED_AIRPORT_TYPES,
) -> DataFrame:
    """One row per IATA code of a served airport, with its Dom/Int class; greatest id wins."""

    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    kept = airports.filter(
        (text("iata_code") != "") & ~text("type").isin(list(excluded_types)) & ~text("ident").rlike("[0-9]")
    )
    dom = text("iata_code").isin(list(preclearance)) | text("iso_country").isin(list(domestic_countries))
    classed = kept.select(
        "iata_code", "id", F.when(dom, F.lit("Dom")).otherwise(F.lit("Int")).alias("dom_int"),
        "local_code", "name", "municipality",
    )
    return latest_by_key(classed, ["iata_code"], ["id"]).select(
        "iata_code", "id", "dom_int", "local_code", "name", "municipality"
    )


def airport_table_rows(
    airports: DataFrame,
    preclearance: Sequence[str] = rules.PRECLEARANCE_TABLE,
    excluded_types: Sequence[str] = rules.EXCLUDED_AIRPORT_TYPES_TABLE,
) -> DataFrame:
    """The stored airport table's load rules: closed fields and repeated codes stay."""

    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    keep = (text("iata_code") != "") & ~text("type").isin(list(excluded_types))
    flag = F.when(text("iata_code").isin(list(preclearance)) | (text("iso_country") == "US"), F.lit(1)).otherwise(
        F.lit(0)
    )
    return airports.filter(keep).select(
        "id", "ident", "type", "name", "continent", "iso_country", "iso_region", "iata_code", "local_code",
        flag.alias("preclearance"),
    )


def _stored(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Make ``df`` the new version of the stored table and read it back."""
    return StoredTable(spark, out_dir or new_work_dir(spark, name), df.schema).replace(df)


def airline_dimension(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the stored airline lookup in full and return it."""
    return _stored(spark, airline_lookup(tables.airline_codes(spark, tables_dir)), out_dir, "airline-dimension")


def airline_table_sql(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop and reload the stored airline table with its load rules."""
    return _stored(spark, airline_table_rows(tables.airline_codes(spark, tables_dir)), out_dir, "airline-table")


def airport_dimension(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the stored airport lookup in full and return it."""
    return _stored(spark, airport_lookup(tables.airport_codes(spark, tables_dir)), out_dir, "airport-dimension")


def airport_table_sql(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop and reload the stored airport table with its preclearance flag."""
    return _stored(spark, airport_table_rows(tables.airport_codes(spark, tables_dir)), out_dir, "airport-table")


def airline_lookup_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airline_lookup(tables.airline_codes(spark, tables_dir))


def airport_lookup_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_lookup(tables.airport_codes(spark, tables_dir))


def refresh_codes(spark: SparkSession, airline_csv: str, airport_csv: str, out_dir: str | None = None) -> DataFrame:
    """Replace both stored lookups from their landed CSV files; the later record of a code wins.

    Returns the rows of both, told apart by ``kind``; empty fields are null.
    """
    root = out_dir or new_work_dir(spark, "code-lookups")
    airports = airport_file(spark, airport_csv).drop("id").withColumnRenamed("record", "id")
    airline = _stored(spark, airline_lookup(airline_file(spark, airline_csv)), f"{root}/airlines", "")
    airport = _stored(spark, airport_lookup(airports), f"{root}/airports", "")

    def text(c: str) -> Column:
        return F.nullif(F.col(c), F.lit("")).alias(c.lower())

    first = airline.select(
        F.lit("airline").alias("kind"), F.col("IATA").alias("code"), F.col("line_no").alias("record"), text("Name"),
        text("ICAO"), "alliance",
    )
    second = airport.select(
        F.lit("airport").alias("kind"), F.col("iata_code").alias("code"), F.col("id").alias("record"), text("name"),
        text("dom_int"), text("local_code"), text("municipality"),
    )
    return first.unionByName(second, allowMissingColumns=True)
