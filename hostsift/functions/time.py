"""Time expressions: ISO-8601 text parsing and whole elapsed days.

Stored state keeps dates as ISO-8601 text.  Most carry ``+00:00``; some use ``Z``; some have no
offset, which we read as UTC; empty or unparsable text means "never" (NULL).  Parsing never
depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

_HAS_OFFSET = r"(?i)(z|[+-]\d{2}(:?\d{2})?)$"


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text to a timestamp; a missing offset means UTC, bad or empty text gives NULL."""
    trimmed = F.trim(text)
    with_offset = F.when(trimmed.rlike(_HAS_OFFSET), trimmed).otherwise(F.concat(trimmed, F.lit("+00:00")))
    return F.when(trimmed == "", F.lit(None).cast("timestamp")).otherwise(with_offset.try_cast("timestamp"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour days from ``start`` to ``end`` (floor), independent of calendars and zones."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))).cast("double")


def utc(value: str | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime from text like '2026-04-06 01:00:00' or a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def from_micros(micros: int | None) -> dt.datetime | None:
    """The UTC instant of microseconds since 1970; collected timestamps would be in the driver's zone."""
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, whatever the session time zone."""
    return F.lit(utc(value)).cast("timestamp")
