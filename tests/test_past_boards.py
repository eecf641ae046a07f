"""Search of archived boards: equal to a scan of all of them, without reading those that cannot match."""

import shutil

import pytest
from pyspark.sql import functions as F

from skyboard.plans import past_boards
from skyboard.plans.live import ARRIVALS_BOARD_COLUMNS
from skyboard.sinks import read_board_json


@pytest.fixture(scope="module")
def archive(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("archive"))
    past_boards.search_past_boards(spark, odd, archive_dir=root)
    return root


def plain_search(rows, term):
    found = set()
    for r in rows:
        texts = [str(r[c]).lower() for c in ARRIVALS_BOARD_COLUMNS if r[c]]
        if any(term.lower() in t for t in texts) or not term:
            found.add((r.hub, r.service_date, r["index"]))
    return found


def test_search_equals_a_scan_of_all_boards(spark, archive):
    rows = read_board_json(spark, f"{archive}/boards", past_boards.board_schema(spark)).collect()
    flight = next(r for r in rows if r.IATA and r.flightnumber and r.city)
    terms = [flight.city.lower(), flight.city[1:4], flight.city[:2], f"{flight.IATA}{flight.flightnumber}", "2026-03-", "", "%", "no such text"]
    for term in terms:
        got = past_boards.find_in_boards(spark, archive, term).collect()
        keys = {(r.hub, r.service_date, r["index"]) for r in got}
        assert keys == plain_search(rows, term) and len(keys) == len(got), term
    assert plain_search(rows, terms[0])


def _board(spark, hub, city, status="Scheduled"):
    """A made-up board of one flight."""
    given = {"hub": hub, "service_date": "2026-03-02", "index": "1", "city": city, "status": status}
    schema = past_boards.board_schema(spark)
    return spark.range(1).select(*[F.lit(given.get(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def test_boards_without_the_letters_stay_unread(spark, out_dir):
    past_boards.store_boards(_board(spark, "AAA", "LISBON").union(_board(spark, "BBB", "OSLO")), out_dir)
    found = past_boards.find_in_boards(spark, out_dir, "lisb")
    shutil.rmtree(f"{out_dir}/boards/board=BBB 2026-03-02")  # made by this test
    assert [r.hub for r in found.collect()] == ["AAA"]


def test_a_board_stored_again_replaces_the_old(spark, out_dir):
    past_boards.store_boards(_board(spark, "AAA", "LISBON").union(_board(spark, "BBB", "OSLO")), out_dir)
    past_boards.store_boards(_board(spark, "AAA", "PORTO"), out_dir)
    assert [past_boards.find_in_boards(spark, out_dir, t).count() for t in ("lisbon", "porto", "oslo", "sched")] == [0, 1, 1, 2]
