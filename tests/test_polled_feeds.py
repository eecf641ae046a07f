"""Jobs over feeds polled through the day, archives and code files; the small feeds are made up for the tests."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyboard.operators.dimensions import refresh_codes
from skyboard.plans import codes, hall_pages, operations, store, travelers
from skyboard.sinks import CSV_OPTIONS
from skyboard.sources.archive import archived_arrivals, archived_files
from skyboard.sources.schemas import TABLES


def _write(spark, folder, name, rows):
    schema = TABLES[name]
    spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _polls(spark, folder, arrivals=(), departures=(), zone="America/Denver"):
    at = datetime(2026, 3, 9, 15)
    _write(spark, folder, "poll_snapshots", [{"snapshot_id": 1, "hub": "IAD", "snapshot_ts": at, "landed_at": at, "file_name": "1", "zone": zone}])
    for name, rows in (("poll_arrivals", arrivals), ("poll_departures", departures)):
        day = {"snapshot_id": 1, "publishedTime": "2026-03-09 15:00:00"}
        _write(spark, folder, name, [{**day, "seq": k, "id": str(k), **r} for k, r in enumerate(rows)])


def test_tickets_match_whole_numbers_of_flight_and_codeshares(spark, out_dir):
    shared = [("LH", "9"), ("LH", "90"), ("LH", None), ("UA", "1")]
    _polls(spark, out_dir, [{"IATA": "UA", "flightnumber": "1", "codeshare": shared}, {"IATA": None, "flightnumber": "9"}])
    found = travelers.codeshare_search(spark, out_dir, ["lh 9", "UA1", "XX1"]).collect()
    assert sorted((r.ticket, r["index"], r.operating) for r in found) == [("LH9", 1, False), ("UA1", 1, True)]
    assert travelers.codeshare_search(spark, out_dir).count() == 3


def test_cities_sort_as_readers_expect(spark, out_dir):
    cities = ["b", "á", "A", "a", None, "1", "É", "f", "E", "a"]
    _polls(spark, out_dir, [{"city": c} for c in cities])
    up = travelers.locale_sorted_board(spark, out_dir).orderBy("position").collect()
    assert [r.value for r in up] == ["", "1", "a", "a", "A", "á", "b", "E", "É", "f"]
    assert [r["index"] for r in up][2:4] == [4, 10]
    down = travelers.locale_sorted_board(spark, out_dir, ascending=False).orderBy("position").collect()
    assert [r["index"] for r in down][-4:-2] == [4, 10] and down[-1].value == ""


def test_board_with_own_cleaning(spark, out_dir):
    _polls(spark, out_dir, departures=[{"status": "Cancelled"}, {"actualtime": "2026-03-09 16:00:00"}, {"actualtime": "TBD"}, {}])
    assert [(r["index"], r.seq) for r in travelers.custom_board(spark, out_dir).orderBy("index").collect()] == [(1, 3), (2, 1), (3, 2)]
    own = travelers.custom_board(spark, out_dir, lambda rows: rows.select("hub", "seq", F.lit(datetime(2026, 3, 9)).alias("t")), "t")
    assert [(r["index"], r.seq) for r in own.orderBy("index").collect()] == [(1, 0), (2, 1), (3, 2), (4, 3)]
    with pytest.raises(ValueError, match="seq"):
        travelers.custom_board(spark, out_dir, lambda rows: rows.select("hub", "publishedTime"), "publishedTime")


def test_links_need_all_their_parts(spark, out_dir):
    _write(spark, out_dir, "airline_codes", [{"line_no": 1, "Name": "U", "IATA": "UA", "ICAO": "UAL"}])
    _polls(spark, out_dir, [{"IATA": "UA", "flightnumber": "07", "aircraftInfo": '[{"tail_number": "N1"}]'}, {"IATA": "ZZ", "flightnumber": ""}])
    full, bare = travelers.flight_link_sheet(spark, out_dir).orderBy("seq").collect()
    assert full.history == "https://www.flightaware.com/live/flight/UAL07/history"
    assert full.aircraft == "https://www.flightradar24.com/data/aircraft/N1"
    assert full.dated == "https://www.flightstats.com/v2/flight-tracker/UA/07?year=2026&month=03&date=09"
    assert full.airport_page == "https://airport.example/flight/arrival/2026-03-09/UA/07"
    assert list(bare)[2:] == [None] * 7


def test_customs_lag_counts_a_midfield_flight_in_both_halls(spark, out_dir):
    at = {"international": 1, "actualtime": "2026-03-09 14:00:00"}
    lags = [("UA", "14:10:00"), ("BA", "14:20:30"), ("BA", "13:59:59")]
    _polls(spark, out_dir, [{**at, "IATA": i, "customsAt": f"2026-03-09 {t}"} for i, t in lags])
    got = {r.hall: (r.hour, r.flights, r.median_lag, r.longest_lag) for r in operations.customs_lag_by_hour(spark, out_dir).collect()}
    assert got == {"iab": (14, 2, 15.25, 20.5), "fis": (14, 1, 10.0, 10.0)}


def test_hall_pages_are_on_the_hubs_clock(spark, out_dir):
    _write(spark, out_dir, "airline_codes", [{"line_no": 1, "Name": "B", "IATA": "BA", "ICAO": "BAW"}])
    _write(spark, out_dir, "airport_codes", [{"id": 1, "ident": "EGLL", "type": "large_airport", "iata_code": "LHR", "iso_country": "GB"}])
    flight = {"IATA": "BA", "flightnumber": "1", "dep_airport_code": "LHR", "actualtime": "2026-03-09 14:00:00", "status": "InGate", "city": "<b>"}
    _polls(spark, out_dir, [flight])
    rows = hall_pages.afternoon_hall_pages(spark, out_dir, out_dir=f"{out_dir}/pages").collect()
    assert [(r.hall, r.color, r.updated) for r in rows] == [("iab", "#22CE83", "Mar 09, 2026 03:35 PM")]
    pages = {r.hall: r.value for r in spark.read.text(f"{out_dir}/pages").collect()}
    assert set(pages) == {"iab", "fis"} and "&lt;b&gt;" in pages["iab"] and "background:#22CE83" in pages["iab"]
    assert all(p.endswith("Updated Mar 09, 2026 03:35 PM</p></body></html>") for p in pages.values())
    # An hour earlier the only poll is still to come.
    assert hall_pages.afternoon_hall_pages(spark, out_dir, "2026-03-09 20:59:00").collect() == []


def test_store_is_rebuilt_from_archived_arrays(spark, out_dir):
    def land(number, clock, text):
        folder = Path(out_dir, "archive", f"snapshot_id={number}", f"snapshot_ts=2026-03-09 {clock}".replace(":", "%3A"))
        folder.mkdir(parents=True)
        (folder / "feed.json").write_text(text)

    flight = {"id": "a", "IATA": "UA", "gate": "B1", "aircraftInfo": {"tail_number": "N1"}, "codeshare": [{"IATA": "LH", "flightnumber": "9"}]}
    land(1, "10:00:00", json.dumps([flight, {"id": "b", "IATA": ""}]))
    land(2, "09:00:00", json.dumps([{**flight, "gate": "C9"}]))
    land(3, "11:00:00", "[]")
    land(4, "12:00:00", json.dumps([{**flight, "gate": "D1"}]) + "<html>")
    land(5, "12:00:00", json.dumps(flight))
    row, = store.rebuild_store(spark, f"{out_dir}/archive", f"{out_dir}/out").collect()
    assert (row.id, row.gate, row.tail_number, row.codeshare) == ("a", "B1", "N1", "LH9")
    assert sorted(r.snapshot_id for r in spark.read.parquet(f"{out_dir}/out/quarantine").collect()) == [4, 5]
    assert [r.id for r in spark.read.parquet(f"{out_dir}/out/rejected").collect()] == ["b"]


def test_one_pass_over_archived_files_finds_arrivals_and_unparsed_texts(spark, out_dir):
    texts = ['[{"id": "a", "IATA": "UA"}, null, {"id": "a", "IATA": "UA"}]', "[]", '[{"id": "b"}', '{"id": "c"}', '[{"id": "d"}] []']
    for number, text in enumerate(texts):
        folder = Path(out_dir, "archive", f"snapshot_id={number}", "snapshot_ts=2026-03-09 10%3A00%3A00")
        folder.mkdir(parents=True)
        (folder / "feed.json").write_text(text)
    rows = archived_arrivals(archived_files(spark, f"{out_dir}/archive"))
    found = sorted(((r.snapshot_id, r.seq, r.id, r.unparsed) for r in rows.collect()), key=str)
    assert found == [(0, 0, "a", None), (0, 1, None, None), (0, 2, "a", None), *((k, None, None, texts[k]) for k in (2, 3, 4))]
    store.rebuild_store(spark, f"{out_dir}/archive", f"{out_dir}/out")
    apart = spark.read.parquet(f"{out_dir}/out/quarantine")
    assert apart.columns == ["value", "snapshot_id", "snapshot_ts"] and sorted(r.value for r in apart.collect()) == sorted(texts[2:])
    assert [(r.snapshot_id, r.seq) for r in spark.read.parquet(f"{out_dir}/out/rejected").collect()] == [(0, 1)]


def test_code_files_keep_odd_texts(spark, out_dir):
    Path(out_dir, "airlines.csv").write_text('"A ""B"", \\\nC",UA,UAL,,,\nOld,LH,OLD,,,Y\n New ,LH,DLH,\\N,,Y\nGone,XX,XXX,,,N\n')
    names = TABLES["airport_codes"].fieldNames()
    airport = {"id": "7", "ident": "KIAD", "type": "large_airport", "name": '"Dulles, VA"', "iso_country": "US", "iata_code": "IAD"}
    Path(out_dir, "airports.csv").write_text(",".join(names) + "\n" + ",".join(airport.get(c, "") for c in names) + "\n")
    got = refresh_codes(spark, f"{out_dir}/airlines.csv", f"{out_dir}/airports.csv", f"{out_dir}/out").collect()
    assert sorted((r.code, r.record, r.name, r.alliance, r.dom_int) for r in got) == [
        ("IAD", 1, "Dulles, VA", None, "Dom"), ("LH", 3, " New ", True, None), ("UA", 1, 'A "B", \\\nC', True, None),
    ]


def test_exported_airlines_read_back_unchanged(spark, out_dir):
    cells = [["N3", "OLD", 'a "b", c', "", "x\ny"], ["A*", "n/A", "", "", ""], ["B*", "BBB", "\\", "c\rd", ""]]
    rows = spark.createDataFrame([(1, 0, k, c) for k, c in enumerate(cells, 1)], "page_id long, table_no int, row_no int, cells array<string>")
    lines = codes.detail_rows(rows)
    codes.write_csv_file(lines, f"{out_dir}/csv", ["line"])
    back = spark.read.schema("a string, b string, c string, d string, e string").options(multiLine=True, **CSV_OPTIONS).csv(f"{out_dir}/csv").fillna("")
    want = [cells[0], cells[2], ["N3", "VOS", "Volaris El Salvador", "VOLARIS", "El Salvador"]]
    assert [list(r) for r in back.collect()] == want
    assert [(r.line, r.IATA) for r in lines.orderBy("line").collect()] == [(1, "N3"), (2, "B*"), (3, "N3")]
