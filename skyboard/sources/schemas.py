"""Declared schemas of every input table.

Inputs are always read with these schemas: no inference, and a column that
changes type upstream fails at the scan rather than deep inside a board.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()

CODESHARE = T.ArrayType(T.StructType([T.StructField("IATA", S), T.StructField("flightnumber", S)]))
ARRIVAL_INFO = T.ArrayType(T.StructType([T.StructField("remaining_time", S)]))

AIRCRAFT = T.StructType([
    T.StructField("aircraft_code", S),
    T.StructField("tail_number", S),
    T.StructField("weight_class", S),
])


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


FEED_SNAPSHOTS = _struct(
    ("snapshot_id", L), ("hub", S), ("snapshot_ts", TS), ("landed_at", TS), ("file_name", S)
)

# Polls made through the day also carry the hub's time zone.
POLL_SNAPSHOTS = T.StructType([*FEED_SNAPSHOTS.fields, T.StructField("zone", S)])

# Lists of a whole day's flights, both directions together.
TURN_SNAPSHOTS = _struct(("snapshot_id", L), ("hub", S), ("snapshot_ts", TS))
TURN_FLIGHTS = _struct(("snapshot_id", L), ("seq", L), *[(c, S) for c in (
    "direction", "id", "IATA", "flightnumber", "airportcode", "dep_airport_code", "status", "publishedTime",
    "actualtime", "aircraftInfo",
)])

# The scalar arrival fields in feed order.
ARRIVAL_SCALARS = [
    "id", "IATA", "flightnumber", "airline", "airportcode", "dep_airport_code", "city",
    "status", "mod_status", "gate", "mod_gate", "dep_gate", "dep_terminal", "arr_terminal",
    "publishedTime", "mwaaTime", "actualtime", "customsAt", "baggage", "claim", "claim1",
    "claim2", "claim3",
]

FEED_ARRIVALS = _struct(
    ("snapshot_id", L), ("seq", L),
    *[(c, S) for c in ARRIVAL_SCALARS],
    ("incustoms", L), ("international", L), ("codeshare", CODESHARE), ("aircraftInfo", S),
    ("arrivalInfo", ARRIVAL_INFO), ("diversion_status", S),
)

DEPARTURE_SCALARS = [
    "id", "IATA", "flightnumber", "airline", "dep_airport_code", "airportcode", "city",
    "status", "mod_status", "gate", "mod_gate", "arr_gate", "dep_terminal", "arr_terminal",
    "publishedTime", "mwaaTime", "actualtime", "baggage",
]

FEED_DEPARTURES = _struct(
    ("snapshot_id", L), ("seq", L),
    *[(c, S) for c in DEPARTURE_SCALARS],
    ("international", L), ("codeshare", CODESHARE), ("aircraftInfo", S), ("departureInfo", S),
)

ARRIVALS_STORE = _struct(
    *[(c, S) for c in ARRIVAL_SCALARS],
    ("incustoms", L), ("international", L), ("codeshare", S),
    ("aircraft_code", S), ("tail_number", S), ("weight_class", S), ("snapshot_ts", TS),
)

CHARACTERISTIC = T.ArrayType(_struct(("Code", S), ("Value", S)))
SEGMENT = _struct(
    ("DepartureAirport", _struct(("IATACode", S))), ("BoardTime", S), ("Characteristic", CHARACTERISTIC)
)
STATUS_DATA = _struct(("flightLegs", T.ArrayType(_struct(("OperationalFlightSegments", T.ArrayType(SEGMENT))))))

STATUS_DOCS = _struct(
    ("doc_id", L), ("IATA", S), ("flightnumber", S), ("service_date", T.DateType()),
    ("fetched_at", TS), ("data", STATUS_DATA),
)

FEED_FILES = _struct(("file_name", S), ("hub", S), ("landed_at", TS), ("body", S))

AIRLINE_CODES = _struct(
    ("line_no", L), ("Name", S), ("IATA", S), ("ICAO", S), ("Callsign", S), ("Country", S), ("Active", S)
)

AIRPORT_CODES = _struct(
    ("id", L), ("ident", S), ("type", S), ("name", S), ("latitude_deg", T.DoubleType()),
    ("longitude_deg", T.DoubleType()), ("elevation_ft", L), ("continent", S), ("iso_country", S),
    ("iso_region", S), ("municipality", S), ("scheduled_service", S), ("gps_code", S),
    ("iata_code", S), ("local_code", S), ("home_link", S), ("wikipedia_link", S), ("keywords", S),
)

CODE_PAGES = _struct(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S))

# The fields a raw feed file body may carry, by exact key. Every value is
# read as text first, so a number in a text field keeps its decimal form.
RAW_FLIGHT_KEYS = [
    "id", "IATA", "flightnumber", "airportcode", "dep_airport_code", "status", "gate",
    "publishedTime", "actualtime", "international",
]

TABLES = {
    "feed_snapshots": FEED_SNAPSHOTS,
    "feed_arrivals": FEED_ARRIVALS,
    "feed_departures": FEED_DEPARTURES,
    "poll_snapshots": POLL_SNAPSHOTS,
    "poll_arrivals": FEED_ARRIVALS,
    "poll_departures": FEED_DEPARTURES,
    "turn_snapshots": TURN_SNAPSHOTS,
    "turn_flights": TURN_FLIGHTS,
    "arrivals_store": ARRIVALS_STORE,
    "status_docs": STATUS_DOCS,
    "feed_files": FEED_FILES,
    "airline_codes": AIRLINE_CODES,
    "airport_codes": AIRPORT_CODES,
    "code_pages": CODE_PAGES,
}
