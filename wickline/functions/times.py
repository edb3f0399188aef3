"""Helpers for ISO 8601 timestamps and candle intervals. The session time zone must be UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The exchange's interval codes with their durations in microseconds; a month has no fixed duration.
INTERVALS = {
    "1m": MINUTE,
    "5m": 5 * MINUTE,
    "15m": 15 * MINUTE,
    "30m": 30 * MINUTE,
    "1h": HOUR,
    "4h": 4 * HOUR,
    "1d": DAY,
    "1w": 7 * DAY,
    "1M": None,
}
_FIRST_MONDAY = 4 * DAY


def parse_iso(text: Column, exact: bool = False) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` string as a timestamp, or return null if it is invalid.

    A space may replace the T, and fractional seconds and a Z or an offset may follow. Digits
    beyond microseconds are truncated, or rejected if ``exact`` is set.
    """
    fraction = r"\.\d{1,6}" if exact else r"\.\d+"
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:{fraction})?(?:Z|[+-]\d\d:\d\d)?\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))


def format_iso(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, appending microseconds only if non-zero."""
    is_whole_second = F.unix_micros(ts) % SECOND == 0
    return F.when(
        is_whole_second, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    ).otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add a number of microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def window_start(ts: Column | str, duration_us: int) -> Column:
    """Return the start of the left-closed tumbling window of ``duration_us`` that contains ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros - F.pmod(micros - _FIRST_MONDAY, F.lit(duration_us))
    )


def bucket_start(ts: Column | str, interval: str) -> Column:
    """Return the start of the left-closed bucket that contains ``ts``. Weeks begin on Monday."""
    duration_us = INTERVALS[interval]
    return (
        F.date_trunc("month", ts)
        if duration_us is None
        else window_start(ts, duration_us)
    )
