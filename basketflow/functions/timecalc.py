"""Timestamp arithmetic on ``timestamp_ntz`` values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def time_text(col: Column, chars: int) -> Column:
    """The first ``chars`` characters of ``yyyy-MM-dd HH:mm:ss``: 7 for the month, 16 for the minute, 19 for the second.

    Times without a zone stay as they are; formatting functions would move them through the session's zone.
    """
    return F.substring(col.cast("string"), 1, chars)


def ts_literal(value: dt.datetime | str | None) -> Column:
    """A ``timestamp_ntz`` literal that no session time zone can move."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (26 hours is 1)."""
    return F.timestamp_diff("DAY", start, end)


def days_before(ts: Column, days: int) -> Column:
    """``ts`` minus ``days`` exact days, time of day kept."""
    return ts - F.make_dt_interval(F.lit(days))


def days_after(ts: Column, days: int) -> Column:
    """``ts`` plus ``days`` exact days, time of day kept."""
    return ts + F.make_dt_interval(F.lit(days))


def shift(value: dt.datetime, days: int) -> dt.datetime:
    """Driver-side shift of a resolved anchor time."""
    return value + dt.timedelta(days=days)
