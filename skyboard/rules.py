"""Business rules of the boards: code lists, windows and link templates.

The lists are parameters: every operator that uses one takes it as an
argument with these values as the default, so a desk at another airport can
pass its own.
"""

from __future__ import annotations

from datetime import datetime

# Airports with US customs preclearance: arrivals from them are domestic.
PRECLEARANCE = (
    "AUH", "DUB", "SNN", "AUA", "BDA", "NAS", "YYC", "YYZ", "YEG",
    "YHZ", "YUL", "YOW", "YVR", "YYJ", "YWG", "SJU", "STT",
)

# Preclearance list of the stored airport table (no SJU, STT).
PRECLEARANCE_TABLE = (
    "SNN", "DUB", "AUH", "NAS", "AUA", "BDA", "YYC", "YEG",
    "YHZ", "YUL", "YOW", "YYZ", "YVR", "YYJ", "YWG",
)

# Countries whose airports count as domestic in the airport lookup.
DOMESTIC_COUNTRIES = ("US", "AS", "GU", "MP", "PR")

# Carriers cleared in the midfield hall, by IATA code (live boards).
ALLIANCE_IATA = ("OS", "DL", "UA", "SAB", "CA", "NH", "SK", "LX", "SN", "LH")

# The same alliance by ICAO code (lookups and stored tables).
ALLIANCE_ICAO = ("AUA", "DLH", "UAL", "SAB", "CCA", "ANA", "SAS", "SWR", "BEL")

# Airport types that never serve a board.
EXCLUDED_AIRPORT_TYPES = ("heliport", "closed", "seaplane_base", "balloonport")
EXCLUDED_AIRPORT_TYPES_TABLE = ("heliport", "seaplane_base")

# Load rules of the stored airline table.
REJECTED_AIRLINE_IATA = ("", "\\N", "-", "&T", "--")
REJECTED_AIRLINE_ICAO = ("", "\\N")
REJECTED_AIRLINE_NAMES = ("Jayrow", "Avilu", "U.S. Air")

# Manual airline row added to scraped code tables; it wins over a scraped row.
AIRLINE_OVERRIDE = {
    "IATA": "N3",
    "ICAO": "VOS",
    "name": "Volaris El Salvador",
    "callsign": "VOLARIS",
    "country": "El Salvador",
}

# Meeting point by the first letter of a domestic gate.
MEETING_POINTS = {"A": "train 6-7", "C": "train 6-7", "B": "train 10-11", "Z": "walk 8", "D": "bus 8"}
INTERNATIONAL_MEETING_POINT = "Cafè Americana"

# Carousels above this number are in the international baggage hall.
INTERNATIONAL_CAROUSEL_ABOVE = 14

# The hub carrier split out on the carrier departures board.
HUB_CARRIER = "UA"

# Link templates.
LIVE_FLIGHT_URL = "https://www.flightradar24.com/"
AIRCRAFT_HISTORY_URL = "https://www.flightradar24.com/data/aircraft/"
ICAO_FLIGHT_URL = "https://www.flightaware.com/live/flight/"
ICAO_UNKNOWN_URL = "https://www.flightaware.com/live"
DATED_TRACKER_URL = "https://www.flightstats.com/v2/flight-tracker/"
PLANE_FINDER_URL = "https://planefinder.net/flight/"
CARRIER_STATUS_URL = "https://www.united.com/api/flight/status/"

# Status codes read from carrier status documents.
EST_BOARD_START = "LocalEstimatedBoardStartDateTime"
SCHED_BOARD_START = "LocalScheduledBoardStartDateTime"
EST_BOARD_END = "LocalEstimatedBoardEndDateTime"
SCHED_BOARD_END = "LocalScheduledBoardEndDateTime"

# Boards are paged in pages of this many rows.
PAGE_SIZE = 600

# Default clock of the batch entry points: a mid-afternoon moment inside the
# span of the stored feeds. Operators never read the wall clock.
DEFAULT_AS_OF = datetime(2026, 3, 15, 15, 0, 0)

# Time zones of the hubs; a hub whose zone is none of these is on the first one's clock.
HUB_ZONES = ("America/New_York", "America/Chicago", "America/Denver", "America/Phoenix", "America/Los_Angeles")

# Row colors of the afternoon hall pages by feed status.
HALL_COLORS = {"InAir": "#ADDFFF", "Landed": "#AF9B60", "InGate": "#22CE83", "Cancelled": "#ff4d4d"}
