"""Flattening of the feed's nested fields with higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyboard.functions.times import blank, col_of, non_blank
from skyboard.sources.schemas import AIRCRAFT


def codeshares_complete(codeshare: Column | str, sep: str = ", ") -> Column:
    """``LH9, OS7``: entries with both code and number, in order, duplicates kept.

    A null or empty list gives ``''``.
    """
    cs = col_of(codeshare)
    kept = F.filter(cs, lambda e: non_blank(e["IATA"]) & non_blank(e["flightnumber"]))
    joined = F.array_join(F.transform(kept, lambda e: F.concat(e["IATA"], e["flightnumber"])), sep)
    return F.coalesce(joined, F.lit(""))


def ticket_number(iata: Column | str, number: Column | str) -> Column:
    """A flight number as compared with tickets: upper case, no spaces; null when a part is blank."""
    whole = F.upper(F.replace(F.concat(col_of(iata), col_of(number)), F.lit(" "), F.lit("")))
    return F.when(non_blank(iata) & non_blank(number), whole)


def codeshares_all(codeshare: Column | str, sep: str) -> Column:
    """Every entry as code and number, a missing part as ``''``; ``''`` for none."""
    cs = col_of(codeshare)
    joined = F.array_join(
        F.transform(cs, lambda e: F.concat(F.coalesce(e["IATA"], F.lit("")), F.coalesce(e["flightnumber"], F.lit("")))),
        sep,
    )
    return F.coalesce(joined, F.lit(""))


def merged_claims(*fields: Column | str) -> Column:
    """Distinct non-blank carousel values, sorted as text (``18,2``), comma-joined."""
    values = F.array(*[col_of(f) for f in fields])
    kept = F.filter(values, lambda v: non_blank(v))
    return F.array_join(F.array_sort(F.array_distinct(kept)), ",")


def one_json_value(text: Column) -> Column:
    """Whether a text is one JSON value with nothing after it; the JSON parser alone ignores what follows."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def aircraft(aircraft_info: Column | str) -> Column:
    """The aircraft struct from raw JSON: an object, or a list's first object.

    Parsing as an array of structs accepts both shapes; ``[]``, null and
    unparsable text give null.
    """
    text = col_of(aircraft_info)
    return F.when(one_json_value(text), F.get(F.from_json(text, T.ArrayType(AIRCRAFT)), 0))


def first_remaining_time(arrival_info: Column | str) -> Column:
    return F.get(col_of(arrival_info), 0)["remaining_time"]


def trimmed_flightnumber(c: Column | str) -> Column:
    """Flight number compared without spaces or leading zeros (``0947`` = ``947``)."""
    trimmed = F.regexp_replace(F.trim(col_of(c)), r"^0+(?=.)", "")
    return F.when(blank(c), col_of(c)).otherwise(trimmed)
