"""Time parsing, formatting and day ranges, all in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Row keys and cell values carry times as ISO text without a zone.
KEY_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# The wire format of the payment stream.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

WIRE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
KEY_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def utc(value) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime, date or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def day(value) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return utc(value).date()
    return value


def ts_lit(value) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(utc(value))


def day_start(value) -> dt.datetime:
    d = day(value)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def in_days(ts: Column, first, last) -> Column:
    """``ts`` from ``first`` 00:00:00 to before the day after ``last``."""
    lo = day_start(first)
    hi = day_start(last) + dt.timedelta(days=1)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def in_range(ts: Column, start, end) -> Column:
    """Half-open ``[start, end)`` on a timestamp column."""
    return (ts >= ts_lit(start)) & (ts < ts_lit(end))


def key_time_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, plus ``.ffffff`` when microseconds are non-zero."""
    base = F.date_format(ts, KEY_TIME_FORMAT)
    frac = F.date_format(ts, "SSSSSS")
    return F.when(frac == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), frac))


def parse_key_time(text: Column) -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ss`` as a UTC timestamp; anything else is null."""
    return F.when(text.rlike(KEY_TIME_PATTERN),
                  F.try_to_timestamp(text, F.lit(KEY_TIME_FORMAT)))


def parse_wire_time(text: Column) -> Column:
    """Read exactly ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, else null."""
    return F.when(text.rlike(WIRE_TIME_PATTERN),
                  F.try_to_timestamp(text, F.lit(WIRE_TIME_FORMAT)))


def parse_event_time(text: Column) -> Column:
    """Wire format, or ISO 8601 with ``T``, optional fraction and offset (UTC if none)."""
    iso = F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp"))
    return F.coalesce(parse_wire_time(text), iso)


def millis_between(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / 1000)).otherwise(-F.floor(-micros / 1000)).cast("long")
