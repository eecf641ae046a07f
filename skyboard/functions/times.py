"""Time parsing, clock labels and relative times, as built-in expressions.

Feed times are zone-less wall-clock text ``YYYY-MM-DD HH:MM:SS``. A value is
valid only in exactly that form and naming a real date and time; anything
else (a bare date, the ISO ``T`` form, ``''``, ``TBD``) is treated as
missing. Spark's cast alone also accepts a bare date or a ``T``, so the text
is checked by pattern before the cast.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_column(as_of: Column | datetime | str) -> Column:
    """A board clock as a zone-less timestamp column (literal or per row)."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def date_literal(day: date | str) -> Column:
    if isinstance(day, str):
        day = date.fromisoformat(day)
    return F.lit(day)


def blank(c: Column | str) -> Column:
    """Null or the empty text: both mean "missing" on the boards."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def non_blank(c: Column | str) -> Column:
    c = col_of(c)
    return c.isNotNull() & (c != F.lit(""))


def first_non_blank(first: Column | str, fallback: Column | str) -> Column:
    """``first`` unless it is null or ``''``, else ``fallback`` as it is."""
    return F.when(blank(first), col_of(fallback)).otherwise(col_of(first))


def feed_time(c: Column | str) -> Column:
    """Feed text → TIMESTAMP_NTZ, null unless exactly ``YYYY-MM-DD HH:MM:SS``."""
    c = col_of(c)
    return F.when(c.rlike(FEED_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def iso_time(c: Column | str) -> Column:
    """ISO text ``YYYY-MM-DDTHH:MM:SS`` → TIMESTAMP_NTZ, else null."""
    c = col_of(c)
    return F.when(c.rlike(ISO_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def is_feed_time(c: Column | str) -> Column:
    """True when the text is a well-formed feed time; null input gives false."""
    return F.coalesce(feed_time(c).isNotNull(), F.lit(False))


def clock_12h(ts: Column) -> Column:
    """``5:55 PM``: hour without a leading zero."""
    return F.date_format(ts, "h:mm a")


def clock_12h_padded(ts: Column) -> Column:
    """``05:55 PM``."""
    return F.date_format(ts, "hh:mm a")


def clock_12h_bare(ts: Column) -> Column:
    """``5:55`` without AM/PM, as the hall boards show it."""
    return F.date_format(ts, "h:mm")


def clock_24h(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm")


def seconds_between(start: Column, end: Column) -> Column:
    """Signed whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def live_relative(ts: Column, as_of: Column) -> Column:
    """``in 1h 5m``, ``in 5m``, ``5m ago``, ``1h 1m ago``; zero is ``0m ago``.

    Hours do not wrap into days. Null when ``ts`` is null.
    """
    s, hours, mins = _hours_minutes(ts, as_of)
    ahead = F.when(
        hours > 0, F.format_string("in %dh %dm", hours, mins)
    ).otherwise(F.format_string("in %dm", mins))
    behind = F.when(
        hours > 0, F.format_string("%dh %dm ago", hours, mins)
    ).otherwise(F.format_string("%dm ago", mins))
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(s > 0, ahead).otherwise(behind)


def _hours_minutes(ts: Column, as_of: Column) -> tuple[Column, Column, Column]:
    s = seconds_between(as_of, ts)
    total_minutes = F.floor(F.abs(s) / 60).cast("long")
    return s, F.floor(total_minutes / 60).cast("long"), total_minutes % 60


def desk_relative(ts: Column, as_of: Column) -> Column:
    """``03/28 18:06 In 1:05`` or ``03/28 18:06 1:05 ago``; equal is ``In 0:00``.

    Hours are total hours, minutes two digits, both truncated.
    """
    s, hours, mins = _hours_minutes(ts, as_of)
    stamp = F.date_format(ts, "MM/dd HH:mm")
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(
        s >= 0, F.format_string("%s In %d:%02d", stamp, hours, mins)
    ).otherwise(F.format_string("%s %d:%02d ago", stamp, hours, mins))


def report_countdown(ts: Column, as_of: Column) -> Column:
    """``In 01:05`` when not negative, else `` 01:05 Ago``; null without a time."""
    s, hours, mins = _hours_minutes(ts, as_of)
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(
        s >= 0, F.format_string("In %02d:%02d", hours, mins)
    ).otherwise(F.format_string(" %02d:%02d Ago", hours, mins))


def second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
