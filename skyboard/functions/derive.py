"""Business-rule columns: gates, statuses, halls, carousels and links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyboard import rules
from skyboard.functions.times import blank, clock_12h, clock_24h, col_of, feed_time, first_non_blank, non_blank


def null_str() -> Column:
    return F.lit(None).cast("string")


def live_gate(gate: str = "gate", mod_gate: str = "mod_gate") -> Column:
    """Live boards prefer the assigned gate; a blank one falls back to the changed gate."""
    return first_non_blank(gate, mod_gate)


def changed_gate_first(gate: str = "gate", mod_gate: str = "mod_gate") -> Column:
    """Desk boards and reports prefer a changed gate whenever it is not null."""
    return F.coalesce(F.col(mod_gate), F.col(gate))


def live_status(status: str = "status", mod_status: str = "mod_status") -> Column:
    return first_non_blank(status, mod_status)


def customs_status(customs_at: str = "customsAt", status: str = "status", mod_status: str = "mod_status") -> Column:
    """``Customs 4:20 PM`` once a valid customs time exists, else the live status."""
    customs = feed_time(customs_at)
    return F.when(customs.isNotNull(), F.concat(F.lit("Customs "), clock_12h(customs))).otherwise(
        live_status(status, mod_status)
    )


def precleared_international(
    international: str = "international",
    origin: str = "dep_airport_code",
    preclearance: Sequence[str] = rules.PRECLEARANCE,
) -> Column:
    """The feed's international flag, set to 0 for precleared origins."""
    return F.when(F.col(origin).isin(list(preclearance)), F.lit(0).cast("long")).otherwise(F.col(international))


def iab_flag(international: Column) -> Column:
    """Main international hall: every international arrival (never null)."""
    return F.coalesce(international == 1, F.lit(False))


def fis_flag(iab: Column, iata: str = "IATA", alliance: Sequence[str] = rules.ALLIANCE_IATA) -> Column:
    """Midfield hall: international arrivals of alliance carriers; a subset of iab."""
    return iab & F.coalesce(F.col(iata).isin(list(alliance)), F.lit(False))


def dom_int_digest(
    international: str = "international",
    origin: str = "dep_airport_code",
    preclearance: Sequence[str] = rules.PRECLEARANCE,
) -> Column:
    """``Int`` for an international flag of 1 from a non-precleared origin, else ``Dom``."""
    is_int = (F.col(international) == 1) & ~F.coalesce(F.col(origin).isin(list(preclearance)), F.lit(False))
    return F.when(F.coalesce(is_int, F.lit(False)), F.lit("Int")).otherwise(F.lit("Dom"))


def dom_int_flag(international: str = "international") -> Column:
    return F.when(F.coalesce(F.col(international) == 1, F.lit(False)), F.lit("Int")).otherwise(F.lit("Dom"))


def desk_carousel(baggage: str = "baggage", claim: str = "claim", claim1: str = "claim1", claim2: str = "claim2") -> Column:
    """``claim1,claim2`` less trailing commas when baggage and claim are blank, else baggage.

    Null claims read as ``''``; baggage is kept as it is, also when it is blank.
    """
    fallback = F.regexp_replace(
        F.concat(F.coalesce(F.col(claim1), F.lit("")), F.lit(","), F.coalesce(F.col(claim2), F.lit(""))), ",+$", ""
    )
    return F.when(blank(baggage) & blank(claim), fallback).otherwise(F.col(baggage))


def tracking_carousel(baggage: str = "baggage", claim: str = "claim", claim1: str = "claim1", claim2: str = "claim2") -> Column:
    """As the desk rule, but only a claim of exactly ``''`` (not null) is blank."""
    fallback = F.regexp_replace(
        F.concat(F.coalesce(F.col(claim1), F.lit("")), F.lit(","), F.coalesce(F.col(claim2), F.lit(""))), ",+$", ""
    )
    return F.when(blank(baggage) & (F.col(claim) == F.lit("")), fallback).otherwise(
        F.coalesce(F.col(baggage), F.lit(""))
    )


def international_carousel(carousel: Column, above: int = rules.INTERNATIONAL_CAROUSEL_ABOVE) -> Column:
    """True when the carousel is a plain integer above the threshold, or lists two carousels."""
    numeric = F.when(carousel.rlike(r"^[0-9]+\z"), carousel.try_cast("decimal(38,0)"))
    return F.coalesce(numeric > above, F.lit(False)) | F.coalesce(carousel.contains(","), F.lit(False))


def meeting_point(dom_int: Column, gate: str = "gate") -> Column:
    """Where the desk meets a passenger: the café for Int, else by the gate's first letter."""
    points = F.create_map(*[x for k, v in rules.MEETING_POINTS.items() for x in (F.lit(k), F.lit(v))])
    by_gate = F.try_element_at(points, F.substring(F.col(gate), 1, 1))
    return F.when(F.coalesce(dom_int == "Int", F.lit(False)), F.lit(rules.INTERNATIONAL_MEETING_POINT)).otherwise(by_gate)


def progress_label(
    status: str = "status", mod_status: str = "mod_status", actual: str = "actualtime", customs_at: str = "customsAt"
) -> Column:
    """Hall progress: ``16:32 C`` in customs, ``13:58 G`` at the gate, ``L`` landed, or the status."""
    customs = feed_time(customs_at)
    act = feed_time(actual)
    st = F.col(status)
    return (
        F.when(non_blank(mod_status) & customs.isNotNull(), F.concat(clock_24h(customs), F.lit(" C")))
        .when(st.contains("InGate"), F.concat(clock_24h(act), F.lit(" G")))
        .when(st.contains("Landed"), F.concat(clock_24h(act), F.lit(" L")))
        .when(st.contains("Delayed") | st.contains("InAir") | st.contains("OutGate"), st)
        .otherwise(null_str())
    )


def arrival_category(status: Column) -> Column:
    """Arrivals page row category: customs → InGate; blank or with a space → Scheduled."""
    return (
        F.when(F.lower(status).contains("customs"), F.lit("InGate"))
        .when(blank(status) | status.contains(" "), F.lit("Scheduled"))
        .otherwise(status)
    )


DEPARTURE_CATEGORIES = ("InAir", "OutGate", "Delayed", "Scheduled", "Proposed", "Cancelled")
CARRIER_BOARD_CATEGORIES = ("InAir", "Delayed", "Scheduled", "Cancelled")


def listed_category(status: Column, categories: Sequence[str]) -> Column:
    return F.when(status.isin(list(categories)), status).otherwise(null_str())


def hall_category(status: Column) -> Column:
    return (
        F.when(status.startswith("Customs"), F.lit("customs"))
        .when(status.isin("InAir", "OutGate", "Scheduled"), F.lit("inair"))
        .when(status == "Cancelled", F.lit("cancelled"))
        .otherwise(null_str())
    )


def alliance_icao(icao: Column, members: Sequence[str] = rules.ALLIANCE_ICAO) -> Column:
    return F.coalesce(icao.isin(list(members)), F.lit(False))


def link(prefix: str, *parts: Column | str) -> Column:
    """A link from a template prefix and parts; a null part gives a null link."""
    return F.concat(F.lit(prefix), *[col_of(p) for p in parts])


def dated_tracker_link(iata: Column | str, number: Column | str, ts: Column) -> Column:
    return F.concat(
        F.lit(rules.DATED_TRACKER_URL), col_of(iata), F.lit("/"), col_of(number),
        F.lit("?year="), F.date_format(ts, "yyyy"), F.lit("&month="), F.date_format(ts, "MM"),
        F.lit("&date="), F.date_format(ts, "dd"),
    )
