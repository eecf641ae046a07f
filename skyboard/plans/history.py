"""Feed history: clean typed rows, deduplicated tables, latest flight state, board replay."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyboard.config import new_work_dir
from skyboard.functions import nested
from skyboard.functions.times import feed_time
from skyboard.operators.feed import current_state, distinct_rows, latest_by_key, restrict_to_snapshots, with_snapshot
from skyboard.plans.live import arrival_board_columns, number_board, published_on
from skyboard.sinks import write_partitioned_parquet
from skyboard.sources import tables
from skyboard.sources.schemas import ARRIVAL_SCALARS, DEPARTURE_SCALARS
from skyboard.stored import StoredTable

DIRECTIONS = ("arrival", "departure")


def feed_with_snapshots(spark: SparkSession, tables_dir: str, direction: str, feed: str = "feed") -> DataFrame:
    """Every feed row of a direction with its snapshot's hub and time."""
    return with_snapshot(
        tables.feed_rows(spark, tables_dir, direction, feed), tables.feed_snapshots(spark, tables_dir, feed)
    )


TYPED_COLUMNS = [
    "snapshot_id", "seq", "hub", "snapshot_ts", "id", "IATA", "flightnumber", "status", "gate", "mod_gate",
    "published", "actual", "customs", "mwaa", "service_date", "codeShares", "aircraft_code", "tail_number",
    "weight_class", "remaining_time",
]


def typed_frame(rows: DataFrame) -> DataFrame:
    """Parsed times, service date and flattened nested fields of distinct feed rows.

    Rows are parsed before copies are removed, so that no raw JSON is shuffled.
    """
    published = feed_time("publishedTime")
    plane = nested.aircraft("aircraftInfo")
    return distinct_rows(rows.select(
        "snapshot_id", "seq", "hub", "snapshot_ts", "id", "IATA", "flightnumber", "status", "gate", "mod_gate",
        published.alias("published"),
        feed_time("actualtime").alias("actual"),
        feed_time("customsAt").alias("customs"),
        feed_time("mwaaTime").alias("mwaa"),
        F.to_date(published).alias("service_date"),
        nested.codeshares_complete("codeshare").alias("codeShares"),
        plane["aircraft_code"].alias("aircraft_code"),
        plane["tail_number"].alias("tail_number"),
        plane["weight_class"].alias("weight_class"),
        nested.first_remaining_time("arrivalInfo").alias("remaining_time"),
    ))


def _history(
    spark: SparkSession, tables_dir: str, root: str, build: Callable[[DataFrame], DataFrame], only_new: bool
) -> DataFrame:
    """Store what ``build`` makes of each snapshot's arrivals, by hub and service day; returns all that is stored.

    Beside each folder of the history lies the list of snapshots it covers.
    With ``only_new``, only snapshots in none of these lists are read and
    added, however late they landed; else the history is built anew.
    """
    schema = build(tables.empty_feed(spark, "arrival")).schema
    table = StoredTable(spark, root, schema, partitions=["hub", "service_date"])
    last, snapshots = table.version(), tables.feed_snapshots(spark, tables_dir)
    if only_new and last:
        known = spark.read.schema("snapshot_id bigint").parquet(*[f"{root}/snapshots/{f}" for f in last.folders])
        snapshots = snapshots.join(known, "snapshot_id", "left_anti")
    covered = f"{root}/snapshots/version={table.next_version()}"
    snapshots.select("snapshot_id", "hub", "snapshot_ts").write.mode("overwrite").parquet(covered)
    if not (only_new and last):
        return table.replace(build(feed_with_snapshots(spark, tables_dir, "arrival")))
    fresh = spark.read.parquet(covered)
    if fresh.isEmpty():
        return table.rows()
    return table.append(build(with_snapshot(restrict_to_snapshots(tables.feed_rows(spark, tables_dir, "arrival"), fresh), fresh)))


def typed_arrivals(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, only_new: bool = False
) -> DataFrame:
    """Store the typed arrivals by hub and service day, and return them; ``only_new`` adds new snapshots only."""
    root = out_dir or new_work_dir(spark, "typed-arrivals")
    return _history(spark, tables_dir, root, typed_frame, only_new).select(*TYPED_COLUMNS)


def deduplicated(rows: DataFrame) -> DataFrame:
    """One row per (snapshot_id, seq) with its copy count, then one listing per id and snapshot.

    Rows are dealt by snapshot, one poll of one airport, so that both steps
    share one shuffle. Rows without an id are all kept.
    """
    values = [c for c in rows.columns if c not in ("snapshot_id", "seq")]
    once = rows.repartition("snapshot_id").groupBy("snapshot_id", "seq").agg(
        F.count(F.lit(1)).alias("copies"), F.first(F.struct(*values)).alias("_row")
    ).select("snapshot_id", "seq", "copies", "_row.*")
    last_seq = F.max("seq").over(Window.partitionBy("snapshot_id", "id"))
    return once.withColumn("_last", last_seq).filter(
        F.col("id").isNull() | (F.col("seq") == F.col("_last"))
    ).drop("_last")


def dedupe_feed_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both deduplicated feed tables and return the kept rows with their copy counts."""
    root = out_dir or new_work_dir(spark, "deduplicated-feed")
    parts = []
    for direction in DIRECTIONS:
        kept = deduplicated(tables.feed_rows(spark, tables_dir, direction))
        path = f"{root}/{direction}s"
        write_partitioned_parquet(kept, path, [])
        parts.append(
            spark.read.parquet(path).select(F.lit(direction).alias("direction"), "snapshot_id", "seq", "id", "copies")
        )
    return parts[0].unionByName(parts[1])


CURRENT_ARRIVAL_COLUMNS = ["snapshot_id", "seq", "snapshot_ts", "hub", *ARRIVAL_SCALARS,
                           "incustoms", "international", "codeshare", "aircraftInfo", "arrivalInfo",
                           "diversion_status"]
CURRENT_DEPARTURE_COLUMNS = ["snapshot_id", "seq", "snapshot_ts", "hub", *DEPARTURE_SCALARS,
                             "international", "codeshare", "aircraftInfo", "departureInfo"]


def flight_state(
    spark: SparkSession, tables_dir: str, direction: str, *columns: str | Column, feed: str = "feed"
) -> DataFrame:
    """Latest state per flight id over all snapshots of a direction.

    With ``columns``, only these are read and carried through the aggregation, next to the flight's id.
    """
    rows = feed_with_snapshots(spark, tables_dir, direction, feed)
    if columns:
        rows = rows.select("id", "snapshot_ts", "snapshot_id", "seq", *columns)
    return current_state(rows)


def current_flight_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known state of every arrival flight, by snapshot time (late files never win)."""
    return flight_state(spark, tables_dir, "arrival").select(*CURRENT_ARRIVAL_COLUMNS)


def current_departure_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known state of every departure flight, by snapshot time."""
    return flight_state(spark, tables_dir, "departure").select(*CURRENT_DEPARTURE_COLUMNS)


SNAPSHOT_BOARD_COLUMNS = [
    "snapshot_id", "index", "hub", "service_date", "seq", "IATA", "flightnumber", "gate", "status", "iab", "fis",
    "GateArrivalTime",
]


def snapshot_boards(rows: DataFrame, with_time: bool = False) -> DataFrame:
    """The arrivals board of every snapshot, timed at its own snapshot time, which ``with_time`` keeps.

    Numbering is a window per snapshot: one feed poll of one airport.
    """
    clock = F.col("snapshot_ts")
    day = F.to_date(clock)
    today = published_on(rows, day)
    board = arrival_board_columns(today, clock, keep=("snapshot_ts",)).withColumn("service_date", day)
    return number_board(board if with_time else board.drop("snapshot_ts"), ["snapshot_id"], ("seq",))


def boards_by_snapshot(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, only_new: bool = False
) -> DataFrame:
    """Replay every snapshot's board, stored by hub and service day; ``only_new`` adds new snapshots only."""
    root = out_dir or new_work_dir(spark, "boards-by-snapshot")

    def build(rows: DataFrame) -> DataFrame:
        return snapshot_boards(rows).select(*SNAPSHOT_BOARD_COLUMNS)

    return _history(spark, tables_dir, root, build, only_new).select(*SNAPSHOT_BOARD_COLUMNS)


END_OF_DAY_COLUMNS = [
    "hub", "service_date", "index", "id", "status", "gate", "iab", "fis", "baggage_claim", "GateArrivalTime",
]


def end_of_day_frame(rows: DataFrame) -> DataFrame:
    """Each flight's last state seen in each hub's snapshots of a day, as that day's board."""
    dated = rows.filter(F.col("id").isNotNull()).withColumn("service_date", F.to_date("snapshot_ts"))
    last = latest_by_key(dated, ["hub", "service_date", "id"], ["snapshot_ts", "snapshot_id", "seq"])
    day_end = F.col("service_date").cast("timestamp_ntz") + F.expr("INTERVAL 23 HOURS 59 MINUTES 59 SECONDS")
    today = last.filter(F.to_date(feed_time("publishedTime")) == F.col("service_date"))
    board = arrival_board_columns(today, day_end, keep=("service_date",))
    return number_board(board, ["hub", "service_date"], ("id",))


def end_of_day_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final arrivals board of each hub and day."""
    rows = feed_with_snapshots(spark, tables_dir, "arrival")
    return end_of_day_frame(rows).select(*END_OF_DAY_COLUMNS)
