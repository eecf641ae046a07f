"""Jobs that run again, on empty outcomes and after a failure; the small feeds are made up for the tests."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from skyboard.operators.feed import restrict_to_snapshots
from skyboard.plans import history, ingest, live, metrics, quality
from skyboard.sources import tables
from skyboard.sources.schemas import TABLES


def _write(spark, folder, name, rows):
    schema = TABLES[name]
    names = schema.fieldNames()
    spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _snapshot(number, hub, read, landed=None):
    at = datetime(2026, 3, 15) + timedelta(minutes=read)
    return {"snapshot_id": number, "hub": hub, "snapshot_ts": at, "landed_at": datetime(2026, 3, 15) + timedelta(minutes=read if landed is None else landed), "file_name": str(number)}


def test_second_day_returns_only_its_own_boards(spark, sf001, out_dir):
    live.arrivals_board(spark, sf001, "2026-03-14 15:00:00", out_dir).count()
    again = live.arrivals_board(spark, sf001, "2026-03-15 15:00:00", out_dir)
    fresh = live.arrivals_board(spark, sf001, "2026-03-15 15:00:00")
    assert again.count() == fresh.count() > 0
    assert [str(r[0]) for r in again.select("service_date").distinct().collect()] == ["2026-03-15"]


def test_typed_arrivals_replace_the_old_dataset(spark, sf001, odd, out_dir):
    history.typed_arrivals(spark, odd, out_dir).count()
    assert history.typed_arrivals(spark, sf001, out_dir).count() == history.typed_arrivals(spark, sf001).count()


def test_clean_feed_has_no_bad_fields(spark, out_dir):
    good = {"snapshot_id": 1, "seq": 0, "id": "a", "publishedTime": "2026-03-15 10:00:00"}
    _write(spark, out_dir, "feed_arrivals", [good])
    _write(spark, out_dir, "feed_departures", [good])
    _write(spark, out_dir, "feed_snapshots", [_snapshot(1, "IAD", 0)])
    assert quality.invalid_time_rows(spark, out_dir).collect() == []
    newline = {**good, "publishedTime": "2026-03-15 10:00:00\n"}
    _write(spark, out_dir, "feed_arrivals", [newline])
    assert [r.field for r in quality.invalid_time_rows(spark, out_dir).collect()] == ["publishedTime"]


def test_all_boards_empty(spark, out_dir):
    _write(spark, out_dir, "feed_arrivals", [{"snapshot_id": 1, "seq": 0, "id": "a", "publishedTime": "2026-01-01 10:00:00"}])
    _write(spark, out_dir, "feed_snapshots", [_snapshot(1, "IAD", 0)])
    assert history.boards_by_snapshot(spark, out_dir).collect() == []


def test_files_that_do_not_parse_give_no_rows(spark, out_dir):
    at = datetime(2026, 3, 15)
    bodies = ['{"arrivals": [{"id": "a"}]}<html>', "", None, "[1]"]
    rows = [(f"f{k}", "IAD", at, b) for k, b in enumerate(bodies)]
    _write(spark, out_dir, "feed_files", [dict(zip(("file_name", "hub", "landed_at", "body"), r, strict=True)) for r in rows])
    assert ingest.ingest_feed_files(spark, out_dir, f"{out_dir}/out").collect() == []
    assert spark.read.parquet(f"{out_dir}/out/quarantine").count() == 4


def test_late_snapshots_equal_all_pairs(spark, out_dir):
    times = [(0, 500), (30, 31), (60, 20), (90, 95), (300, 40), (310, 320), (400, 390), (1000, 30), (1100, 1200)]
    rows = [_snapshot(k, "IAD", a, b) for k, (a, b) in enumerate(times)]
    _write(spark, out_dir, "feed_snapshots", rows)
    want = {k: n for k, (a, b) in enumerate(times) if (n := sum(c > a and d < b for c, d in times))}
    assert {r.snapshot_id: r.newer_landed for r in quality.late_snapshots(spark, out_dir).collect()} == want


def test_scans_are_limited_by_a_range_and_few_columns(spark, sf001):
    rows = tables.feed_rows(spark, sf001, "arrival")
    for count in (1, 20_000):
        plan = restrict_to_snapshots(rows, spark.range(5, 5 + count).toDF("snapshot_id"))._jdf.queryExecution().toString()
        assert "GreaterThanOrEqual(snapshot_id,5)" in plan and f"LessThanOrEqual(snapshot_id,{4 + count})" in plan
    plan = metrics.top_origins(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "dep_airport_code" in plan and "aircraftInfo" not in plan
