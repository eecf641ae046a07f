"""Stored tables and streams that keep state: versions, touched buckets, batches that run again. All rows are made up."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyboard.plans import history, store
from skyboard.sources.schemas import ARRIVALS_STORE, FEED_SNAPSHOTS, TABLES
from skyboard.stored import ChangeLog, StoredTable

START = datetime(2026, 3, 15)


def _write(spark, folder, name, rows):
    schema = TABLES[name]
    table = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
    table.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _data_files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).glob("data/**/part-*.parquet")}


def test_failed_replacement_leaves_the_old_table(spark, out_dir):
    table = StoredTable(spark, out_dir, spark.range(1).schema)
    assert table.rows().collect() == [] and table.version() is None
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.replace(spark.range(5).select(F.when(F.col("id") < 9, F.raise_error(F.lit("broken"))).cast("bigint").alias("id")))
    assert table.rows().count() == 3
    assert table.replace(spark.range(4)).count() == 4 and table.rows(upto=0).count() == 3
    assert table.append(spark.range(2)).count() == 6
    assert table.replace(spark.range(0)).collect() == table.rows().collect() == []


def test_merge_rewrites_only_touched_buckets(spark, out_dir):
    rows = spark.range(200).select("id", F.lit("old").alias("state"))
    table = StoredTable(spark, out_dir, rows.schema, key="id", buckets=8)
    table.replace(rows)
    before = _data_files(out_dir)
    folders = set(table.version().folders)
    changes = spark.createDataFrame([(5, "new"), (999, "new")], rows.schema)

    def combine(old, new):
        return old.join(new, "id", "left_anti").unionByName(new)

    merged = {r.id: r.state for r in table.merge(changes, combine).collect()}
    assert merged == {**dict.fromkeys(range(200), "old"), 5: "new", 999: "new"}
    after = _data_files(out_dir)
    assert before.items() <= after.items()
    written = {p.parent.name for p in set(after) - set(before)}
    assert 1 <= len(written) <= 2 and len(folders & set(table.version().folders)) == 8 - len(written)
    assert table.merge(changes.limit(0), combine).count() == 201


def test_upsert_takes_the_newest_row_of_each_flight(spark, out_dir):
    def row(at, status, **other):
        return {"id": "a", "IATA": "UA", "status": status, "snapshot_ts": START + timedelta(hours=at), **other}

    # b is only stored; c is stored at the time of its feed row, which wins; d has no carrier.
    stored = [row(5, "stored", gate="B1"), row(1, "kept", id="b"), row(2, "stored", id="c")]
    _write(spark, out_dir, "arrivals_store", stored)
    feed = [(1, 0, "a", "UA", "old"), (3, 0, "a", "UA", "first"), (3, 1, "a", "UA", "last"), (2, 0, "c", "UA", "fed"), (3, 2, "d", "", "x"), (3, 2, "d", "", "x"), (3, 3, None, "UA", "x")]
    names = ("snapshot_id", "seq", "id", "IATA", "status")
    _write(spark, out_dir, "feed_arrivals", [dict(zip(names, r, strict=True)) for r in feed])
    _write(spark, out_dir, "feed_snapshots", [
        {"snapshot_id": k, "hub": "IAD", "snapshot_ts": START + timedelta(hours=at), "landed_at": START, "file_name": str(k)}
        for k, at in ((1, 1), (2, 2), (3, 6))
    ])
    want = {"a": ("last", None), "b": ("kept", None), "c": ("fed", None)}
    out = store.arrivals_store_upsert(spark, out_dir, f"{out_dir}/out")
    assert {r.id: (r.status, r.gate) for r in out.collect()} == want
    rejected = spark.read.parquet(f"{out_dir}/out/rejected")
    assert sorted((r.seq, r.id) for r in rejected.collect()) == [(2, "d"), (3, None)]

    # A second run with one newer row touches one bucket.
    _write(spark, out_dir, "feed_arrivals", [{"snapshot_id": 3, "seq": 9, "id": "b", "IATA": "UA", "status": "newer"}])
    before = _data_files(f"{out_dir}/out/store")
    again = store.arrivals_store_upsert(spark, out_dir, f"{out_dir}/out")
    assert {r.id: (r.status, r.gate) for r in again.collect()} == {**want, "b": ("newer", None)}
    assert len(set(_data_files(f"{out_dir}/out/store")) - set(before)) == 1
    assert again.schema.fieldNames() == ARRIVALS_STORE.fieldNames()


@pytest.mark.parametrize("compact_after", [1, 2, 50])
def test_change_log_equals_all_changes_at_once(spark, out_dir, compact_after):
    schema = "id bigint, at bigint"
    table = StoredTable(spark, out_dir, spark.createDataFrame([], schema).schema, key="id", buckets=4)
    log = ChangeLog(table, lambda rows: rows.groupBy("id").agg(F.max("at").alias("at")), compact_after)
    batches = [[(1, 5), (2, 1)], [(1, 3)], [(3, 3)], [(2, 8)], [(1, 6)]]
    seen = {}
    for number, rows in enumerate(batches):
        before = dict(seen)
        for _ in range(2):  # the second time stands for a batch that runs again
            assert {r.id: r["at"] for r in log.state(before=number).collect()} == before
            log.append(spark.createDataFrame(rows, schema), number)
        for key, at in rows:
            seen[key] = max(at, seen.get(key, 0))
        assert {r.id: r["at"] for r in log.state().collect()} == seen


def _land(spark, out_dir, states):
    """Three polls of one flight, each landed as a file of its own."""
    _write(spark, out_dir, "feed_arrivals", [
        {"snapshot_id": k, "seq": 0, "id": "a", "IATA": "UA", "status": s} for k, s in enumerate(states)
    ])
    for k in range(len(states)):
        row = (k, "IAD", START + timedelta(hours=k), START + timedelta(hours=k), str(k))
        names = ("snapshot_id", "hub", "snapshot_ts", "landed_at", "file_name")
        ordered = tuple(dict(zip(names, row, strict=True))[c] for c in FEED_SNAPSHOTS.fieldNames())
        spark.createDataFrame([ordered], FEED_SNAPSHOTS).coalesce(1).write.parquet(f"{out_dir}/landing/part={k}")
    return (spark, out_dir, f"{out_dir}/landing/*", f"{out_dir}/out", f"{out_dir}/checkpoint")


def _forget_last_commit(out_dir):
    """As after a failure between the last batch's output and its commit."""
    commits = sorted((p for p in Path(f"{out_dir}/checkpoint/commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for name in (commits[-1].name, f".{commits[-1].name}.crc"):
        (commits[-1].parent / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", [history.typed_arrivals, history.boards_by_snapshot])
def test_history_reads_only_new_snapshots(spark, out_dir, job):
    def row(k, seq, status):
        return {"snapshot_id": k, "seq": seq, "id": f"{k}-{seq}", "IATA": "UA", "status": status, "publishedTime": "2026-03-15 10:00:00"}

    def snapshot(k, hours):
        at = START + timedelta(hours=hours)
        return {"snapshot_id": k, "hub": "IAD", "snapshot_ts": at, "landed_at": START, "file_name": str(k)}

    def result(**settings):
        return sorted(map(tuple, job(spark, out_dir, **settings).collect()), key=str)

    first = [row(2, 0, "InAir"), row(2, 0, "InAir"), row(4, 0, "InAir")]
    snapshots = [snapshot(2, 2), snapshot(4, 4), snapshot(5, 5)]
    _write(spark, out_dir, "feed_arrivals", first)
    _write(spark, out_dir, "feed_snapshots", snapshots)
    old = result(out_dir=f"{out_dir}/out", only_new=True)
    assert old == result() and len(old) == 2
    # Snapshot 1 lands late. The rows of known snapshots are changed here only to show that they aren't read again.
    late = [row(1, 0, "Scheduled"), row(6, 0, "InGate"), row(6, 1, "InGate")]
    _write(spark, out_dir, "feed_arrivals", [{**r, "status": "changed"} for r in first] + late)
    _write(spark, out_dir, "feed_snapshots", [*snapshots, snapshot(1, 1), snapshot(6, 6)])
    extended = result(out_dir=f"{out_dir}/out", only_new=True)
    assert extended == result(out_dir=f"{out_dir}/out", only_new=True) and len(extended) == 5
    _write(spark, out_dir, "feed_arrivals", first + late)
    assert extended == result() == result(out_dir=f"{out_dir}/out")


def _land_polls(spark, out_dir, part, *polls):
    """One landed file of polls, each given by its number, its hub and its hour."""
    rows = [(k, hub, START + timedelta(hours=hours), START, str(k)) for k, hub, hours in polls]
    spark.createDataFrame(rows, FEED_SNAPSHOTS).coalesce(1).write.parquet(f"{out_dir}/landing/part={part}")
