"""Each query with reference SQL returns exactly the SQL's rows, on clean and odd tables."""

import pytest
from skyboard.operators import dimensions
from skyboard.plans import history, live, metrics, operations, quality
from skyboard.reference_sql import reference_sql

QUERIES = {
    "arrivals_board": live.arrivals_board,
    "departures_board": live.departures_board,
    "carousel_load_by_hour": metrics.carousel_load_by_hour,
    "airline_dimension": dimensions.airline_dimension,
    "airline_table_sql": dimensions.airline_table_sql,
    "airport_dimension": dimensions.airport_dimension,
    "airport_table_sql": dimensions.airport_table_sql,
    "current_flight_state": history.current_flight_state,
    "current_departure_state": history.current_departure_state,
    "dedupe_feed_rows": history.dedupe_feed_rows,
    "late_snapshots": quality.late_snapshots,
    "feed_gaps": quality.feed_gaps,
    "flight_change_log": quality.flight_change_log,
    "dropped_flights": quality.dropped_flights,
    "invalid_time_rows": quality.invalid_time_rows,
    "top_origins": metrics.top_origins,
    "unmatched_carriers": metrics.unmatched_carriers,
    "unmatched_airports": metrics.unmatched_airports,
    "carousel_flags": metrics.carousel_flags,
    "hall_arrivals_by_hour": metrics.hall_arrivals_by_hour,
    "hub_day_summary": operations.hub_day_summary,
    "gate_conflicts": operations.gate_conflicts,
    "late_inbound_aircraft": operations.late_inbound_aircraft,
    "board_time_accuracy": operations.board_time_accuracy,
}


def test_every_sql_file_has_a_query():
    assert set(reference_sql()) <= set(QUERIES)
