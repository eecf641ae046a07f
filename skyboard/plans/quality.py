"""Feed quality and change tracking: bad times, late files, outages, changes, drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard.config import new_work_dir
from skyboard.functions.times import blank, feed_time, seconds_between
from skyboard.operators.feed import distinct_rows
from skyboard.operators.sequence import with_neighbour
from skyboard.plans.history import DIRECTIONS, feed_with_snapshots
from skyboard.sinks import write_partitioned_parquet
from skyboard.sources import tables

# Optional time fields are bad only when set and malformed; publishedTime must be valid.
OPTIONAL_TIME_FIELDS = {
    "arrival": ("mwaaTime", "actualtime", "customsAt"),
    "departure": ("mwaaTime", "actualtime"),
}


def bad_time_fields(direction: str) -> F.Column:
    """Array of (field, value) structs of the row's malformed time fields."""

    def entry(name: str, bad: F.Column) -> F.Column:
        return F.when(bad, F.struct(F.lit(name).alias("field"), F.col(name).alias("value")))

    checks = [entry("publishedTime", feed_time("publishedTime").isNull())]
    for name in OPTIONAL_TIME_FIELDS[direction]:
        checks.append(entry(name, ~blank(name) & feed_time(name).isNull()))
    return F.filter(F.array(*checks), lambda e: e.isNotNull())


def invalid_time_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine feed rows with malformed times apart from the clean feed; list the bad fields."""
    root = out_dir or new_work_dir(spark, "time-validation")
    found = []
    for direction in DIRECTIONS:
        rows = distinct_rows(tables.feed_rows(spark, tables_dir, direction)).withColumn(
            "bad_fields", bad_time_fields(direction)
        )
        rows = rows.withColumn("_bad", F.size("bad_fields") > 0)
        write_partitioned_parquet(rows, f"{root}/{direction}s", ["_bad"])
        quarantined = spark.read.schema(rows.schema).parquet(f"{root}/{direction}s").filter("_bad")
        found.append(
            quarantined.select(
                F.lit(direction).alias("direction"), "snapshot_id", "seq", "id", F.explode("bad_fields").alias("b")
            ).select("direction", "snapshot_id", "seq", "b.field", "id", "b.value")
        )
    return found[0].unionByName(found[1])


def late_snapshots(spark: SparkSession, tables_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Snapshots that landed after a newer snapshot of the same hub.

    A newer snapshot that landed first was as a rule read between this one's
    read and landing times, so each snapshot is matched with those read in
    that span, through hour buckets: an equi-join on (hub, bucket) instead of
    comparing every pair of a hub's snapshots. The exceptions are files whose
    landing time lies before their own read time; what they overtook landed
    between these two times and is found the same way.
    """
    snaps = tables.feed_snapshots(spark, tables_dir).select("snapshot_id", "hub", "snapshot_ts", "landed_at")

    def bucket_of(c: str) -> F.Column:
        return F.floor(F.unix_micros(F.col(c).cast("timestamp")) / (bucket_seconds * 1_000_000)).cast("long")

    span = F.when(
        F.col("landed_at") >= F.col("snapshot_ts"), F.sequence(bucket_of("snapshot_ts"), bucket_of("landed_at"))
    ).otherwise(F.array().cast("array<long>"))
    overtook = (F.col("o_ts") > F.col("snapshot_ts")) & (F.col("o_landed") < F.col("landed_at"))
    others = snaps.select("hub", F.col("snapshot_ts").alias("o_ts"), F.col("landed_at").alias("o_landed"))
    usual = snaps.select("*", F.explode(span).alias("bucket")).join(
        others.withColumn("bucket", bucket_of("o_ts")), ["hub", "bucket"]
    ).filter(overtook)
    early = others.filter("o_landed < o_ts").withColumn(
        "bucket", F.explode(F.sequence(bucket_of("o_landed"), bucket_of("o_ts")))
    )
    found = (F.col("landed_at") >= F.col("snapshot_ts")) & (bucket_of("o_ts") <= bucket_of("landed_at"))
    rare = snaps.withColumn("bucket", bucket_of("landed_at")).join(early, ["hub", "bucket"]).filter(overtook & ~found)
    newer = usual.unionByName(rare)
    return newer.groupBy("snapshot_id", "hub", "snapshot_ts", "landed_at").agg(
        F.count(F.lit(1)).alias("newer_landed")
    ).select(
        "snapshot_id", "hub", "snapshot_ts", "landed_at", "newer_landed",
        seconds_between(F.col("snapshot_ts"), F.col("landed_at")).alias("delay_seconds"),
    )


def snapshot_neighbours(snapshots: DataFrame, following: bool) -> DataFrame:
    """Each snapshot with the previous (or next) snapshot of its hub by time, then id."""
    return with_neighbour(
        snapshots.select("snapshot_id", "hub", "snapshot_ts"),
        ["hub"], ["snapshot_ts", "snapshot_id"], F.to_date("snapshot_ts"), ["snapshot_id", "snapshot_ts"],
        prefix="next_" if following else "prev_", following=following,
    )


def feed_gaps(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Consecutive snapshots of a hub further apart than ``gap_minutes``."""
    pairs = snapshot_neighbours(tables.feed_snapshots(spark, tables_dir), following=False).filter(
        F.col("prev_snapshot_id").isNotNull()
    )
    micros = F.unix_micros(F.col("snapshot_ts").cast("timestamp")) - F.unix_micros(
        F.col("prev_snapshot_ts").cast("timestamp")
    )
    return pairs.filter(micros > gap_minutes * 60 * 1_000_000).select(
        "hub",
        F.col("prev_snapshot_id").alias("from_snapshot_id"),
        F.col("snapshot_id").alias("to_snapshot_id"),
        seconds_between(F.col("prev_snapshot_ts"), F.col("snapshot_ts")).alias("gap_seconds"),
    )


CHANGE_FIELDS = ("status", "gate", "mod_gate", "actualtime", "baggage", "claim1")


def changes(rows: DataFrame, fields=CHANGE_FIELDS) -> DataFrame:
    """One row per field that differs from the flight's previous row (null equals only null)."""
    flights = rows.filter(F.col("id").isNotNull())
    paired = with_neighbour(
        flights, ["id"], ["snapshot_ts", "snapshot_id", "seq"], F.to_date("snapshot_ts"), list(fields)
    ).filter(F.col("prev_exists"))
    entries = F.array(*[
        F.when(
            ~F.col(f).eqNullSafe(F.col(f"prev_{f}")),
            F.struct(F.lit(f).alias("field"), F.col(f"prev_{f}").alias("old_value"), F.col(f).alias("new_value")),
        )
        for f in fields
    ])
    return paired.select(
        "id", "snapshot_id", "seq", "snapshot_ts", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("c")
    ).select("id", "snapshot_id", "seq", "c.field", "snapshot_ts", "c.old_value", "c.new_value")


def flight_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of status, gates, actual time or carousel between a flight's consecutive rows."""
    rows = distinct_rows(feed_with_snapshots(spark, tables_dir, "arrival"))
    return changes(rows)


def dropped_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights listed in a snapshot of a hub but absent from the hub's next snapshot."""
    nexts = snapshot_neighbours(tables.feed_snapshots(spark, tables_dir), following=True).filter(
        F.col("next_snapshot_id").isNotNull()
    ).select("snapshot_id", "hub", "next_snapshot_id")
    out = []
    for direction in DIRECTIONS:
        listed = (
            tables.feed_rows(spark, tables_dir, direction)
            .filter(F.col("id").isNotNull())
            .select("snapshot_id", "id")
            .distinct()
        )
        still = listed.select(F.col("snapshot_id").alias("next_snapshot_id"), "id")
        gone = listed.join(nexts, "snapshot_id").join(still, ["next_snapshot_id", "id"], "left_anti")
        out.append(gone.select(F.lit(direction).alias("direction"), "hub", "snapshot_id", "next_snapshot_id", "id"))
    return out[0].unionByName(out[1])
