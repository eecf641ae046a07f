"""Rules of single boards on a small made-up feed, with expected rows worked out by hand."""

from datetime import date, datetime

import pytest

from skyboard.plans import  metrics, store, views
from skyboard.sources.schemas import TABLES

NOW = "2026-03-15 12:00:00"
DAY = date(2026, 3, 15)


def _write(spark, folder, name, rows):
    schema = TABLES[name]
    table = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
    table.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _code(code, value):
    return {"Code": code, "Value": value}


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("board-feed"))
    _write(spark, folder, "feed_snapshots", [
        {"snapshot_id": k, "hub": "IAD", "snapshot_ts": datetime(2026, 3, 15, h), "landed_at": datetime(2026, 3, 15, h), "file_name": str(k)}
        for k, h in ((1, 8), (2, 12), (3, 13))
    ])
    _write(spark, folder, "airline_codes", [
        {"line_no": 1, "Name": "United", "IATA": "UA", "ICAO": "UAL", "Callsign": "U", "Country": "US", "Active": "Y"},
        {"line_no": 2, "Name": "Lufthansa", "IATA": "LH", "ICAO": "DLH", "Callsign": "L", "Country": "DE", "Active": "Y"},
    ])
    _write(spark, folder, "airport_codes", [
        {"id": 1, "ident": "EDDF", "type": "large_airport", "name": "F", "iso_country": "DE", "iata_code": "FRA", "municipality": "Frankfurt"},
        {"id": 2, "ident": "KDEN", "type": "large_airport", "name": "D", "iso_country": "US", "iata_code": "DEN", "municipality": "Denver"},
    ])
    base = {"snapshot_id": 2, "dep_airport_code": "IAD", "status": "Scheduled"}
    _write(spark, folder, "feed_departures", [
        {**base, "seq": 0, "id": "d0", "IATA": "UA", "flightnumber": "1", "gate": "A1", "publishedTime": "2026-03-15 10:00:00"},  # two hours ago: out
        {**base, "seq": 1, "id": "d1", "IATA": "UA", "flightnumber": "2", "gate": "A1", "mod_gate": "B2", "publishedTime": "2026-03-15 10:30:00", "airportcode": "DEN", "city": "DENVER"},
        {**base, "seq": 2, "id": "d2", "IATA": "LH", "flightnumber": "3", "mod_gate": "", "publishedTime": "2026-03-15 21:59:59", "codeshare": [("UA", " 9 3"), ("UA", None)]},
        {**base, "seq": 3, "id": "d3", "IATA": "UA", "flightnumber": "4", "gate": "C1", "publishedTime": "2026-03-15 22:00:00"},  # ten hours ahead: out
        {**base, "seq": 4, "id": "d4", "IATA": None, "flightnumber": "5", "gate": "C2", "publishedTime": "2026-03-15 12:00:00", "status": "InGate"},
        {**base, "seq": 5, "id": "d5", "IATA": "UA", "flightnumber": "6", "publishedTime": "2026-03-15 13:00:00"},  # no gate
        {**base, "seq": 6, "id": "d6", "IATA": "UA", "flightnumber": "7", "gate": "C3", "actualtime": "", "publishedTime": "2026-03-15 13:00:00"},
    ])
    base = {"snapshot_id": 2, "airportcode": "IAD", "publishedTime": "2026-03-15 11:00:00"}
    _write(spark, folder, "feed_arrivals", [
        {**base, "seq": 0, "id": "a0", "IATA": "UA", "flightnumber": "10", "dep_airport_code": "FRA", "international": 1, "status": "InGate", "customsAt": "2026-03-15 11:20:00", "claim1": "3", "claim2": "", "gate": "C4", "city": "FRANKFURT"},
        {**base, "seq": 1, "id": "a1", "IATA": "AF", "flightnumber": "11", "dep_airport_code": "DEN", "international": 1, "status": "InAir", "claim": "5", "gate": "D4", "publishedTime": "2026-03-15 13:05:00"},
        {**base, "seq": 2, "id": "a2", "IATA": "LH", "flightnumber": "12", "dep_airport_code": "DEN", "international": 0, "status": "Cancelled", "baggage": "7", "gate": "B1", "publishedTime": "2026-03-15 14:00:00"},
        {**base, "seq": 3, "id": "a3", "IATA": "LH", "flightnumber": "13", "status": "On time", "publishedTime": "2026-03-14 14:00:00"},
        {**base, "seq": 9, "id": "x", "IATA": "UA", "flightnumber": "99", "snapshot_id": 1},
    ])
    segment = {"DepartureAirport": {"IATACode": "IAD"}, "BoardTime": "11:45:00", "Characteristic": [
        _code("LocalEstimatedBoardStartDateTime", "TBD"), _code("LocalEstimatedBoardStartDateTime", "2026-03-15T09:50:00"),
        _code("LocalScheduledBoardStartDateTime", "2026-03-15T09:40:00"), _code("LocalEstimatedBoardEndDateTime", "2026-03-15T10:15:00"),
    ]}
    other = {"DepartureAirport": {"IATACode": "DEN"}, "BoardTime": None, "Characteristic": None}
    document = {"IATA": "UA", "flightnumber": "2", "service_date": DAY, "fetched_at": datetime(2026, 3, 15, 6)}
    _write(spark, folder, "status_docs", [
        {**document, "doc_id": 1, "data": {"flightLegs": [{"OperationalFlightSegments": [other]}]}},
        {**document, "doc_id": 2, "data": {"flightLegs": [{"OperationalFlightSegments": [segment, other]}]}},
        {**document, "doc_id": 3, "flightnumber": "7", "data": {"flightLegs": [{"OperationalFlightSegments": [other]}]}},
    ])
    _write(spark, folder, "arrivals_store", [
        {"snapshot_ts": datetime(2026, 3, 15), "id": "s1", "IATA": "UA", "flightnumber": "1", "publishedTime": "2026-03-15 09:00:00", "actualtime": "2026-03-15 13:01:30", "gate": "A", "mod_gate": "", "claim1": "1", "claim3": "3", "status": "x", "tail_number": "N1"},
        {"snapshot_ts": datetime(2026, 3, 15), "id": "s2", "IATA": "LH", "flightnumber": "2", "publishedTime": "2026-03-15 09:00:00", "claim": "", "mod_status": "late"},
        {"snapshot_ts": datetime(2026, 3, 15), "id": "s3", "IATA": "QQ", "publishedTime": "2026-03-15 09:00:00"}, {"snapshot_ts": datetime(2026, 3, 15), "id": "s4", "IATA": "UA", "publishedTime": "2026-03-16 09:00:00"},
    ])
    return folder


def _rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_halls_filters_and_categories(spark, feed):
    halls = views.hall_board(spark, feed, NOW).orderBy("index", "hall")
    assert _rows(halls, "hall", "index", "flight", "status_text", "category", "tracking_url", "bag") == [
        ("fis", 1, "UA10", "11:20 AM", "customs", None, None), ("iab", 1, "UA10", "11:20 AM", "customs", None, "3"),
        ("iab", 2, "AF11", "InAir", "inair", "https://www.flightradar24.com/AF11", "5"),
    ]
    categories = views.status_categories(spark, feed, NOW).filter("direction = 'arrival'").orderBy("index")
    assert _rows(categories, "category") == [("InGate",), ("InAir",), ("Cancelled",)]
    departures = views.status_categories(spark, feed, NOW).filter("direction = 'departure' and status = 'InGate'")
    assert _rows(departures, "category") == [(None,)]
    found = views.search_any_column(spark, feed, NOW, term="frankf")
    assert _rows(found, "index") == [(1,)] and views.search_any_column(spark, feed, NOW, term="no such text").collect() == []


def test_codeshares_name_their_operating_flight(spark, feed):
    rows = metrics.codeshare_lookup(spark, feed)
    assert _rows(rows, "direction", "id", "position", "marketed", "operated_by") == [("departure", "d2", 0, "UA93", "LH 3")]


def test_day_report(spark, feed):
    report = store.arrivals_report(spark, feed, NOW).orderBy("position")
    assert _rows(report, "position", "id", "arrivaltime", "actual_gate", "mod_claim", "status2", "equipment_history", "TimeDifference") == [
        (1, "s2", "2026-03-15 09:00:00", None, "", "late", None, None),
        (2, "s1", "2026-03-15 13:01:30", "", "13", "x", "https://www.flightradar24.com/data/aircraft/N1", "In 01:01"),
    ]
