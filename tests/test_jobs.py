"""Jobs that write: raw-file ingest, the arrivals store upsert, board publishing, pages."""

from datetime import datetime

from pyspark.sql import functions as F

from skyboard.plans import ingest, live, store, views
from skyboard.sources import tables
from skyboard.sources.feed_files import flight_rows, with_reason


def test_ingest_parses_objects_and_quarantines_the_rest(spark):
    # Made-up landed bodies: a good file, a truncated one, an HTML error page, empty and null bodies.
    good = (
        '{"arrivals": [{"id": "a1", "flightnumber": 947, "international": "1", "publishedTime": "2026-03-15 10:00:00"},'
        ' {"id": "a2", "international": 1.5, "publishedTime": "2026-03-15T10:00:00"}], "departures": null}'
    )
    files = spark.createDataFrame(
        [
            ("f1", "H", datetime(2026, 3, 15), good),
            ("f2", "H", datetime(2026, 3, 15), '{"arrivals": [{"id": "x"'),
            ("f3", "H", datetime(2026, 3, 15), "<html><body>503</body></html>"),
            ("f4", "H", datetime(2026, 3, 15), ""),
            ("f5", "H", datetime(2026, 3, 15), None),
            ("f6", "H", datetime(2026, 3, 15), '{"departures": [{"id": "d1", "international": 0}]}'),
        ],
        tables.TABLES["feed_files"],
    )
    checked = with_reason(files)
    reasons = {r.file_name: r.reason for r in checked.collect()}
    assert reasons["f1"] is None and reasons["f6"] is None
    assert all(reasons[f] for f in ("f2", "f3", "f4", "f5"))
    rows = {(r.file_name, r.direction, r.seq): r for r in flight_rows(checked.filter("reason is null")).collect()}
    assert set(rows) == {("f1", "arrival", 0), ("f1", "arrival", 1), ("f6", "departure", 0)}
    first = rows[("f1", "arrival", 0)]
    assert (first.flightnumber, first.international, str(first.service_date)) == ("947", 1, "2026-03-15")
    second = rows[("f1", "arrival", 1)]
    assert (second.international, second.service_date, second.IATA) == (None, None, None)
    assert rows[("f6", "departure", 0)].international == 0


def test_ingest_job_keeps_every_file_once(spark, sf001, out_dir):
    got = ingest.ingest_feed_files(spark, sf001, out_dir)
    assert got.count() == got.select("file_name", "direction", "seq").distinct().count()
    quarantined = spark.read.parquet(f"{out_dir}/quarantine").count()
    archived = spark.read.parquet(f"{out_dir}/archive").count()
    assert archived == tables.feed_files(spark, sf001).count()
    parsed = got.select("file_name").distinct().count()
    assert parsed + quarantined <= archived


def test_upsert_of_the_same_feed_changes_nothing(spark, odd, out_dir):
    first = sorted(map(tuple, store.arrivals_store_upsert(spark, odd, out_dir).collect()), key=str)
    again = sorted(map(tuple, store.arrivals_store_upsert(spark, odd, out_dir).collect()), key=str)
    assert first == again and len({r[0] for r in first}) == len(first) > 0


def test_empty_board_leaves_published_board(spark, sf001, out_dir):
    live.arrivals_board(spark, sf001, "2026-03-15 15:00:00", out_dir)
    before = spark.read.json(out_dir).count()
    assert before > 0
    live.arrivals_board(spark, sf001, "2020-01-01 00:00:00", out_dir)
    assert spark.read.json(out_dir).count() == before


def test_pages_split_by_index(spark, sf001):
    paged = views.page_board(spark, sf001, size=2).collect()
    for r in paged:
        assert r.page == (r["index"] - 1) // 2 + 1 and r.row == (r["index"] - 1) % 2 + 1
    board = live.build_arrivals_board(spark, sf001)
    one = views.one_page(board, 2, size=2).collect()
    assert {(r.hub, r["index"]) for r in one} == {(r.hub, r["index"]) for r in paged if r.page == 2}


def test_search_empty_term_matches_all(spark, sf001):
    board = live.build_arrivals_board(spark, sf001).select(*live.ARRIVALS_BOARD_COLUMNS)
    assert board.filter(views.matches_any_column(board, "")).count() == board.count()
    hits = board.filter(views.matches_any_column(board, "port calton")).collect()
    assert all("port calton" in (r.airline or "").lower() or "port calton" in str(r).lower() for r in hits)
