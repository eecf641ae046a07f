"""Operational metrics: hall and carousel loads, distinct flights, delays, origins, unknown codes.

Aggregations run as partial + final aggregates, so a hot carrier or hub
is pre-combined on every map task before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyboard.functions import derive
from skyboard.functions.times import feed_time, first_non_blank, non_blank
from skyboard.operators.dimensions import airline_lookup_of, airport_lookup_of
from skyboard.operators.feed import distinct_rows
from skyboard.plans.history import DIRECTIONS, feed_with_snapshots, flight_state
from skyboard.sources import tables


def _flight_time() -> F.Column:
    """actualtime unless blank, else publishedTime; null unless a well-formed feed time."""
    return feed_time(first_non_blank("actualtime", "publishedTime"))


def hall_arrivals_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """International arrivals per hub, day, hour and customs hall, from each flight's latest state."""
    t = _flight_time()
    international = derive.precleared_international()
    iab = derive.iab_flag(international)
    halls = F.filter(
        F.array(F.when(iab, F.lit("iab")), F.when(derive.fis_flag(iab), F.lit("fis"))), lambda h: h.isNotNull()
    )
    state = flight_state(spark, tables_dir, "arrival", "hub", "status", t.alias("t"), halls.alias("halls"))
    counted = state.filter(
        F.col("t").isNotNull() & (F.col("status").isNull() | (F.col("status") != "Cancelled"))
    ).select("hub", F.to_date("t").alias("day"), F.hour("t").alias("hour"), F.explode("halls").alias("hall"))
    return counted.groupBy("hub", "day", "hour", "hall").agg(F.count(F.lit(1)).alias("flights"))


def carousel_load_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per hub, day, hour and carousel (trimmed, distinct per flight)."""
    t = _flight_time()
    values = F.transform(
        F.array(*[F.col(c) for c in ("baggage", "claim", "claim1", "claim2", "claim3")]), lambda v: F.trim(v)
    )
    carousels = F.array_distinct(F.filter(values, lambda v: non_blank(v)))
    state = flight_state(spark, tables_dir, "arrival", "hub", t.alias("t"), carousels.alias("carousels"))
    used = state.filter("t is not null").select(
        "hub", F.to_date("t").alias("day"), F.hour("t").alias("hour"), F.explode("carousels").alias("carousel")
    )
    return used.groupBy("hub", "day", "hour", "carousel").agg(F.count(F.lit(1)).alias("flights"))


def carousel_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board carousel text of every flight and whether it is an international carousel."""
    carousel = F.coalesce(derive.desk_carousel(), F.lit(""))
    state = flight_state(spark, tables_dir, "arrival", "hub", carousel.alias("carousel"))
    return state.select("id", "hub", "carousel").withColumn(
        "international_carousel", derive.international_carousel(F.col("carousel"))
    )


# Relative standard error of the distinct-flight sketch: 2^14 registers.
DISTINCT_SKETCH_LG_K = 14


def approx_distinct_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct flights and exact distinct rows per hub, direction and service day.

    The estimate is a mergeable HyperLogLog sketch per group: exact in its
    small-set mode, within about 1% beyond it, and the sketches could be
    stored and merged across days or hubs.
    """
    parts = []
    for direction in DIRECTIONS:
        published = feed_time("publishedTime")
        rows = distinct_rows(feed_with_snapshots(spark, tables_dir, direction)).filter(
            published.isNotNull() & F.col("id").isNotNull()
        )
        parts.append(rows.select("hub", F.lit(direction).alias("direction"), F.to_date(published).alias("service_date"), "id"))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("hub", "direction", "service_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", DISTINCT_SKETCH_LG_K)).cast("double").alias("flights"),
        F.count(F.lit(1)).alias("rows"),
    )


# Rank accuracy of the delay quantiles: error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 arrival delay in minutes per carrier and hub."""
    state = flight_state(spark, tables_dir, "arrival", "IATA", "hub", "status", "publishedTime", "actualtime")
    published, actual = feed_time("publishedTime"), feed_time("actualtime")
    micros = F.unix_micros(actual.cast("timestamp")) - F.unix_micros(published.cast("timestamp"))
    delays = state.filter(
        published.isNotNull() & actual.isNotNull() & (F.col("status").isNull() | (F.col("status") != "Cancelled"))
    ).select("IATA", "hub", (micros / 60_000_000.0).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return delays.groupBy("IATA", "hub").agg(F.count(F.lit(1)).alias("flights"), q.alias("q")).select(
        "IATA", "hub", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def top_origins(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` origins per hub by distinct arriving flights, ties by code."""
    state = flight_state(spark, tables_dir, "arrival", "hub", "dep_airport_code").filter(F.col("dep_airport_code").isNotNull())
    counts = state.groupBy("hub", "dep_airport_code").agg(F.count(F.lit(1)).alias("flights"))
    w = Window.partitionBy("hub").orderBy(F.col("flights").desc(), F.col("dep_airport_code").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("hub", "rank", "dep_airport_code", "flights")


def _unknown_codes(spark: SparkSession, tables_dir: str, code_of: dict, lookup: DataFrame, name: str) -> DataFrame:
    """Feed rows whose code has no equal key in ``lookup``, counted per code."""
    parts = []
    for direction in DIRECTIONS:
        rows = tables.feed_rows(spark, tables_dir, direction).select(
            "snapshot_id", "seq", "id", F.col(code_of[direction]).alias(name)
        )
        unknown = rows.join(lookup, name, "left_anti")
        parts.append(distinct_rows(unknown).select(name, "id"))
    both = parts[0].unionByName(parts[1])
    return both.groupBy(name).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("flights"))


def unmatched_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier codes of the feeds that the airline lookup does not know."""
    lookup = airline_lookup_of(spark, tables_dir).select("IATA")
    return _unknown_codes(spark, tables_dir, {"arrival": "IATA", "departure": "IATA"}, lookup, "IATA")


def unmatched_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin and destination codes of the feeds that the airport lookup does not know."""
    lookup = airport_lookup_of(spark, tables_dir).select(F.col("iata_code").alias("code"))
    return _unknown_codes(
        spark, tables_dir, {"arrival": "dep_airport_code", "departure": "airportcode"}, lookup, "code"
    )


def codeshare_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every marketed codeshare number of a flight's latest state, mapped to the operating flight."""
    parts = []
    for direction in DIRECTIONS:
        state = flight_state(spark, tables_dir, direction, "hub", "IATA", "flightnumber", "publishedTime", "codeshare")
        entries = state.select(
            "id", "hub", "IATA", "flightnumber", "publishedTime", F.posexplode("codeshare").alias("position", "cs")
        ).filter(non_blank(F.col("cs.IATA")) & non_blank(F.col("cs.flightnumber")))
        parts.append(
            entries.select(
                F.lit(direction).alias("direction"), "id", F.col("position").cast("int").alias("position"), "hub",
                F.upper(F.regexp_replace(F.concat("cs.IATA", "cs.flightnumber"), " ", "")).alias("marketed"),
                F.concat(F.col("IATA"), F.lit(" "), F.col("flightnumber")).alias("operated_by"),
                "publishedTime",
            )
        )
    return parts[0].unionByName(parts[1])


