"""Delay chains, the site built from landed files, and the boarding stream; all rows and files are made up for the tests."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

from skyboard.plans import operations, site
from skyboard.sources.schemas import TABLES


def _write(spark, folder, name, rows):
    schema = TABLES[name]
    table = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
    table.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _time(text):
    try:
        return datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def plain_chain(rows, turnaround=timedelta(minutes=35)):
    once = {(r.snapshot_id, r.seq): r for r in rows}.values()
    newest = defaultdict(int)
    for r in once:
        newest[r.snapshot_id, r.direction, r.id] = max(newest[r.snapshot_id, r.direction, r.id], r.seq)
    days = defaultdict(list)
    for r in once:
        info = json.loads(r.aircraftInfo) if r.aircraftInfo else None
        info = (info or [None])[0] if isinstance(info, list) else info
        tail = info and info.get("tail_number")
        if tail and _time(r.publishedTime) and r.status != "Cancelled" and (r.id is None or newest[r.snapshot_id, r.direction, r.id] == r.seq):
            days[r.snapshot_id, tail].append(r)
    out = {}
    for (snapshot, tail), flights in days.items():
        before, late, ends, source = None, timedelta(0), None, None
        for r in sorted(flights, key=lambda r: (_time(r.publishedTime), r.direction == "departure", r.seq)):
            published, actual = _time(r.publishedTime), _time(r.actualtime)
            if actual:
                expected = actual
            elif r.direction == "departure" and before == "arrival":
                expected = max(published, ends + turnaround)
            else:
                expected = published + late
            late = max(expected - published, timedelta(0))
            if r.direction == "departure" and not actual and r.status not in ("OutGate", "InAir") and late:
                out[snapshot, r.seq] = (tail, expected, late // timedelta(minutes=1), source)
            before, ends, source = r.direction, expected, r.seq if actual else source
    return out


def test_delays_carry_through_the_day(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = spark.read.parquet(f"{folder}/turn_flights.parquet").collect()
        got = operations.inbound_delay_chain(spark, folder).collect()
        found = {(r.snapshot_id, r.seq): (r.tail_number, r.expected_time, r.late_minutes, r.source_seq) for r in got}
        assert found == plain_chain(rows) and len(got) == len(found) > 0


def _land(spark, folder, files):
    rows = [(body, name, hub, datetime(2026, 3, 15, hour)) for name, hub, hour, body in files]
    schema = "value string, file_name string, hub string, landed_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.mode("append").partitionBy("file_name", "hub", "landed_at").text(folder)


def test_site_shows_the_latest_file_with_flights(spark, out_dir):
    def body(number, **other):
        flight = {"IATA": "UA", "flightnumber": number, "publishedTime": "2026-03-15 10:00:00", "international": "1", **other}
        return json.dumps({"arrivals": [flight, {"IATA": "XX", "flightnumber": "9", "publishedTime": "2026-03-14 10:00:00"}]}, indent=1)

    custom = {"customsAt": "2026-03-15 10:30:00", "gate": "B1", "baggage": "7", "city": None}
    landed, out = f"{out_dir}/landed", f"{out_dir}/out"
    _land(spark, landed, [
        ("a/new.json", "IAD", 9, body(12, **custom)), ("a/old.json", "IAD", 8, body(11)), ("cut.json", "IAD", 11, body(13)[:-20]),
        ("page.json", "IAD", 11, "<html>"), ("empty.json", "IAD", 11, ""), ("none.json", "IAD", 10, '{"arrivals": []}'),
        ("x.json", "DEN", 9, body(21, international=0)),
    ])
    shown = {(r.hub, r.page): tuple(r)[2:] for r in site.publish_site(spark, landed, out).collect()}
    assert shown == {
        ("IAD", "arrivals"): (1, "a/new.json", "10:00 AM", "UA12", "", "Customs 10:30 AM", "B1", "7"),
        ("IAD", "iab"): (1, "a/new.json", "10:00 AM", "UA12", "", "10:30 AM", None, "7"),
        ("IAD", "fis"): (1, "a/new.json", "10:00 AM", "UA12", "", "10:30 AM", None, None),
        ("DEN", "arrivals"): (1, "x.json", "10:00 AM", "UA21", "", "", "", ""),
    }
    assert sorted(r.file_name for r in spark.read.parquet(f"{out}/quarantine").collect()) == ["cut.json", "empty.json", "page.json"]
    archived = spark.read.text(f"{out}/archive/arrivals").collect()
    assert len(archived) == 4 and str(archived[0].day) == "2026-03-15"
    assert sorted(json.loads(r.value)[0]["flightnumber"] for r in archived if r.value != "[]") == [11, 12, 21]
    # An older file that is read later changes nothing.
    late = f"{out_dir}/late"
    _land(spark, late, [("late.json", "IAD", 7, body(10)), ("z.json", "DEN", 10, body(22))])
    again = site.publish_site(spark, late, out).filter("page = 'arrivals'").collect()
    assert {(r.hub, r.flight) for r in again} == {("IAD", "UA12"), ("DEN", "UA22")}


def _document(minute):
    code = {"Code": "LocalEstimatedBoardStartDateTime", "Value": f"2026-03-15T09:{minute:02}:00"}
    segment = {"DepartureAirport": {"IATACode": "IAD"}, "BoardTime": None, "Characteristic": [code]}
    return json.dumps({"data": {"flightLegs": [{"OperationalFlightSegments": [segment]}]}}, indent=1)
