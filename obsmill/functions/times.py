"""Helpers for parsing, formatting and bucketing UTC timestamps."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsmill.functions.columns import floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Feed timestamp formats: whole seconds in UTC, and microseconds with no time zone (receipt times).
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):\d\d"


def parse_timestamp(text: Column) -> Column:
    """Parse a full timestamp with optional fractional seconds and offset, or null if invalid.

    A plain cast would also accept date-only strings, surrounding whitespace and time zone names,
    and would reject offsets beyond 18 hours, which RFC 3339 allows.
    """
    utc_ts = F.regexp_extract(text, rf"{_LOCAL_TIME_PATTERN}(?=Z?\z)", 0).try_cast(
        "timestamp"
    )
    local_ts = F.regexp_extract(
        text, rf"{_LOCAL_TIME_PATTERN}(?={_OFFSET_PATTERN}\z)", 0
    ).try_cast("timestamp")
    return F.coalesce(
        utc_ts, local_ts - F.substring(text, -6, 6).try_cast("interval hour to minute")
    )


def clock_time(as_of: datetime | None) -> Column:
    """Return `as_of` as a literal, or the query's current timestamp if it is None."""
    return F.current_timestamp() if as_of is None else F.lit(as_of)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference `end - start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def slot_number(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width slot containing `timestamp`, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def slot_start(slot_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the slot with the given index."""
    return F.timestamp_micros(slot_index * to_micros(width))
