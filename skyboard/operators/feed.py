"""Feed selection, deduplication, latest state and row numbering.

The feed arrives as snapshots: each poll of a hub's feed lists its flights
with their position ``seq``. The same snapshot can land twice, so rows equal
in ``(snapshot_id, seq)`` are copies of one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyboard.config import checkpoint_root


def current_snapshots(snapshots: DataFrame, as_of: Column | None) -> DataFrame:
    """Each hub's current snapshot: the latest ``snapshot_ts <= as_of``, ties to the greater id.

    Without ``as_of`` it is the latest of all.

    One row per hub (hub, snapshot_id, snapshot_ts). A partial + final
    aggregate, so a hub with many polls never gathers in one task.
    """
    latest = F.max_by(F.struct("snapshot_id", "snapshot_ts"), F.struct("snapshot_ts", "snapshot_id"))
    return (
        (snapshots if as_of is None else snapshots.filter(F.col("snapshot_ts") <= as_of))
        .groupBy("hub")
        .agg(latest.alias("s"))
        .select("hub", F.col("s.snapshot_id").alias("snapshot_id"), F.col("s.snapshot_ts").alias("snapshot_ts"))
    )


def restrict_to_snapshots(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Filter feed rows to the range of the chosen snapshots' ids, which reaches the Parquet scan.

    Snapshots are numbered in time order, so the scan skips the row groups of
    all older and newer history; the join with the chosen snapshots does the
    rest. Only the two ends of the range are fetched, however many there are.
    """
    ends = chosen.agg(F.min("snapshot_id").alias("low"), F.max("snapshot_id").alias("high")).first()
    if ends.low is None:
        return rows.filter(F.lit(False))
    return rows.filter(F.col("snapshot_id").between(ends.low, ends.high))


def rows_of_snapshots(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Feed rows of the chosen snapshots, with the snapshot's hub and time.

    ``chosen`` holds one row per hub, so its size is bounded by the number of
    airports polled and it is broadcast: the large feed side is never shuffled
    for this join, and its scan reads only the chosen snapshots' row groups.
    """
    meta = chosen.select("snapshot_id", "hub", "snapshot_ts")
    return restrict_to_snapshots(rows, meta).join(F.broadcast(meta), "snapshot_id", "inner")


def with_snapshot(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Attach hub and snapshot time to every feed row (all snapshots).

    The snapshot table has one row per feed poll: far smaller than the rows
    it lists, but it grows with history, so the join strategy is left to AQE,
    which broadcasts it at runtime while it stays under the broadcast limit.
    """
    return rows.join(snapshots.select("snapshot_id", "hub", "snapshot_ts"), "snapshot_id", "inner")


def distinct_rows(rows: DataFrame, keys: Sequence[str] = ("snapshot_id", "seq")) -> DataFrame:
    """One row per ``(snapshot_id, seq)``: re-delivered copies count once."""
    return rows.dropDuplicates(list(keys))


def number_rows(
    rows: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    name: str = "index",
) -> DataFrame:
    """Number rows 1..n per partition in order, dropping exact copies on the way.

    ``order_by`` must end with the row key (``seq``, or ``snapshot_id`` and
    ``seq``) so that only copies of one row tie. Copies then share a dense
    rank and all but one are dropped (the one whose row number equals its
    rank). Numbering and deduplication share one window, so the board costs
    one shuffle on its key.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (
        rows.withColumn("_rank", F.rank().over(w))
        .withColumn("_row", F.row_number().over(w))
        .withColumn(name, F.dense_rank().over(w).cast("int"))
        .filter(F.col("_rank") == F.col("_row"))
        .drop("_rank", "_row")
    )


def latest_by_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The last row per key by ``order`` (greatest wins), all columns kept.

    ``max_by`` aggregates partially before the shuffle, so a key holding a
    third of all rows still spreads over every map task.
    """
    keys = list(keys)
    values = [c for c in rows.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    agg = F.max_by(F.struct(*values), F.struct(*order_cols)).alias("_latest")
    return rows.groupBy(*keys).agg(agg).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def current_state(rows_with_snapshot: DataFrame) -> DataFrame:
    """Latest state per flight id: greatest snapshot_ts, then snapshot_id, then seq.

    Rows without an id are ignored; re-delivered copies cannot change the
    result because they are equal in every column.
    """
    return latest_by_key(
        rows_with_snapshot.filter(F.col("id").isNotNull()), ["id"], ["snapshot_ts", "snapshot_id", "seq"]
    )


def global_positions(
    df: DataFrame, order_by: Sequence[Column], name: str = "position", kind: str = "int"
) -> DataFrame:
    """Number all rows 1..n in one global order without a single-partition window.

    The rows are range-partitioned and sorted by ``order_by`` (which must be
    unique), then each sorted partition counts its rows; a row's position
    is the rows of all earlier partitions plus its place in its own. Only
    the per-partition counts (one row per partition) are combined, so the
    numbering costs one sort and stays spread over every task. The sorted
    frame is checkpointed first so both passes see the same partitions.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(*order_by).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint()
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = counts.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    position = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mono") - F.col("_first")) + 1
    return numbered.select(*df.columns, position.cast(kind).alias(name))
