"""Event time rules: ISO 8601 text to an instant and a calendar date.

A time string must look like `YYYY-MM-DD`, `T` or a space, `HH:MM:SS`, an
optional fraction of 1 to 6 digits and an optional `Z` or `+HH:MM`/`-HH:MM`
offset, and must name a real instant.  No offset means UTC.  The event date
is the calendar date as written, in the event's own offset, so
`2026-06-01T23:30:00-05:00` belongs to June 1 although its UTC instant falls
on June 2.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offsets run to 23:59; \z, unlike $, refuses a final line break.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
_OFFSET = r"([+-])(\d{2}):(\d{2})\z"


def as_timestamp(value) -> Column:
    """A timestamp column from a Column, a datetime or ISO text (UTC if no offset)."""
    if isinstance(value, Column):
        return value
    if not isinstance(value, dt.datetime):
        value = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.isoformat()).cast("timestamp")


def parse_iso(text: Column) -> Column:
    """The instant named by well-formed ISO text, else NULL."""
    shaped = F.coalesce(text.rlike(ISO_TIME), F.lit(False))
    # The wall clock is read as UTC and the offset taken off by arithmetic, as
    # timestamp casts refuse offsets beyond 18 hours.
    clock = F.regexp_replace(text, r"(Z|[+-]\d{2}:\d{2})\z", "")
    hours, minutes = (F.regexp_extract(text, _OFFSET, i).try_cast("bigint") for i in (2, 3))
    east = F.when(F.regexp_extract(text, _OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.coalesce(east * (hours * 60 + minutes), F.lit(0)) * F.lit(60_000_000)
    utc = F.concat(clock, F.lit("Z")).try_cast("timestamp")
    return F.when(shaped, F.timestamp_micros(F.unix_micros(utc) - offset))


def date_as_written(text: Column) -> Column:
    """The calendar date of ISO text, taken from its first ten characters."""
    return F.substring(text, 1, 10).try_cast("date")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (sessions run with a UTC time zone)."""
    return F.to_date(ts)


def iso_utc(ts: Column) -> Column:
    """An instant as ISO text in UTC, `+00:00` offset, microseconds only when non-zero."""
    micros = F.unix_micros(ts) - F.unix_seconds(ts) * F.lit(1000000)
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))
