"""Operators against brute-force versions on rows built here and on the small tables."""

import math
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from skyboard.operators.feed import global_positions, latest_by_key, number_rows
from skyboard.operators.sequence import with_neighbour
from skyboard.plans import metrics, quality
from skyboard.sources import tables


def test_number_rows_drops_copies_only(spark):
    rows = [("A", 1, 5), ("A", 1, 5), ("A", 2, 3), ("B", 1, None), ("B", 2, 1), ("B", 2, 1), ("B", 2, 1)]
    df = spark.createDataFrame(rows, "hub string, seq long, t long")
    got = number_rows(df, ["hub"], [F.col("t").asc_nulls_last(), F.col("seq").asc()]).orderBy("hub", "index")
    assert [(r.hub, r.seq, r["index"]) for r in got.collect()] == [("A", 2, 1), ("A", 1, 2), ("B", 2, 1), ("B", 1, 2)]


def test_latest_by_key_keeps_whole_row(spark):
    rows = [("x", 1, "a"), ("x", 3, None), ("x", 2, "c"), ("y", 1, "d")]
    df = spark.createDataFrame(rows, "id string, ts long, v string")
    got = {r.id: (r.ts, r.v) for r in latest_by_key(df, ["id"], ["ts"]).collect()}
    assert got == {"x": (3, None), "y": (1, "d")}


def test_with_neighbour_matches_plain_lag(spark):
    base = datetime(2026, 3, 2)
    rows = []
    for hub in ("A", "B"):
        for i in range(40):
            rows.append((hub, i, base + timedelta(hours=7 * i + (3 if hub == "B" else 0))))
    rows.append(("C", 0, base))
    df = spark.createDataFrame(rows, "hub string, sid long, ts timestamp_ntz")
    for following in (False, True):
        got = with_neighbour(df, ["hub"], ["ts", "sid"], F.to_date("ts"), ["sid"], following=following)
        found = {(r.hub, r.sid): r.prev_sid for r in got.collect()}
        step = 1 if following else -1
        for hub, sid, _ in rows:
            n = sid + step
            expected = n if 0 <= n < (40 if hub != "C" else 1) else None
            assert found[(hub, sid)] == expected


def test_global_positions_is_a_dense_numbering(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit("v").alias("v")).repartition(7)
    got = global_positions(df, [F.col("k").asc()]).collect()
    assert sorted((r.k, r.position) for r in got) == [(k, k + 1) for k in range(5000)]


def test_late_snapshots_matches_pairwise_count(spark, odd):
    snaps = tables.feed_snapshots(spark, odd).collect()
    expected = {}
    for s in snaps:
        n = sum(1 for o in snaps if o.hub == s.hub and o.snapshot_ts > s.snapshot_ts and o.landed_at < s.landed_at)
        if n:
            expected[s.snapshot_id] = n
    got = {r.snapshot_id: r.newer_landed for r in quality.late_snapshots(spark, odd).collect()}
    assert got == expected


def test_late_snapshots_made_up_rows(spark, tmp_path):
    t = datetime(2026, 3, 2, 0, 0)
    rows = [
        (1, "H", t, t + timedelta(hours=30), "f1"),
        (2, "H", t + timedelta(minutes=15), t + timedelta(minutes=16), "f2"),
        (3, "H", t + timedelta(hours=5), t + timedelta(hours=5, minutes=1), "f3"),
        (4, "H", t + timedelta(hours=31), t + timedelta(hours=31), "f4"),
        (5, "K", t + timedelta(minutes=15), t + timedelta(minutes=20), "f5"),
    ]
    path = tmp_path / "feed_snapshots.parquet"
    spark.createDataFrame(rows, tables.TABLES["feed_snapshots"]).write.parquet(str(path))
    got = {r.snapshot_id: (r.newer_landed, r.delay_seconds) for r in quality.late_snapshots(spark, str(tmp_path)).collect()}
    assert got == {1: (2, 30 * 3600)}


def test_approx_distinct_is_close_and_exact_when_small(spark, sf001):
    got = metrics.approx_distinct_flights(spark, sf001).collect()
    feed = []
    for direction in ("arrival", "departure"):
        rows = tables.feed_rows(spark, sf001, direction).join(tables.feed_snapshots(spark, sf001), "snapshot_id")
        ok = rows.filter(F.col("publishedTime").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$") & F.col("id").isNotNull())
        exact = ok.groupBy("hub", F.to_date("publishedTime").alias("d")).agg(F.count_distinct("id").alias("n"))
        feed += [(r.hub, direction, r.d, r.n) for r in exact.collect()]
    exact = {(h, dr, d): n for h, dr, d, n in feed}
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r.hub, r.direction, r.service_date)]
        if n < 100:
            assert r.flights == n
        else:
            assert abs(r.flights - n) <= 0.05 * n


def test_delay_quantiles_are_exact_ranks(spark, sf001):
    from skyboard.plans.history import current_flight_state

    state = current_flight_state(spark, sf001).collect()
    groups = {}
    for r in state:
        try:
            p = datetime.strptime(r.publishedTime or "", "%Y-%m-%d %H:%M:%S")
            a = datetime.strptime(r.actualtime or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if r.status == "Cancelled":
            continue
        groups.setdefault((r.IATA, r.hub), []).append((a - p).total_seconds() / 60)
    got = metrics.delay_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.IATA, r.hub)])
        assert r.flights == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            allowed = {values[max(math.ceil(qq * len(values)), 1) - 1] for qq in (q - 0.01, q, q + 0.01) if 0 < qq <= 1}
            assert v in allowed
