"""Epoch-millisecond time helpers that do not depend on the session time zone.

Source tables store instants as BIGINT epoch milliseconds. Converting through
``TIMESTAMP_NTZ`` keeps every calendar computation independent of
``spark.sql.session.timeZone``: the epoch is added as wall-clock arithmetic in
UTC, and ``convert_timezone`` shifts that wall time into the service's zone.
Window filters are turned into plain millisecond bounds computed on the driver,
so they reach the Parquet scan as pushed-down range predicates.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of the ride-booking service; callers can pass any IANA zone.
DEFAULT_TZ = "Asia/Kolkata"

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_time(ms: Column | str) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) of an epoch-millisecond column."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.to_timestamp_ntz(F.lit(_EPOCH_NTZ)))


def local_wall_time(ms: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock time in ``tz`` (TIMESTAMP_NTZ) of an epoch-millisecond column."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_time(ms))


def local_date(ms: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date in ``tz`` of an epoch-millisecond column."""
    return F.to_date(local_wall_time(ms, tz))


def local_hour(ms: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Hour of day (0-23) in ``tz`` of an epoch-millisecond column."""
    return F.hour(local_wall_time(ms, tz))


def local_month(ms: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """First day of the calendar month in ``tz`` of an epoch-millisecond column."""
    return F.trunc(local_date(ms, tz), "month")


def utc_year(ms: Column | str) -> Column:
    """UTC calendar year of an epoch-millisecond column (works before 1970)."""
    return F.year(utc_wall_time(ms))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def local_midnight_ms(day: dt.date | str, tz: str = DEFAULT_TZ) -> int:
    """Epoch milliseconds of 00:00 local time on ``day`` in ``tz``."""
    d = as_date(day)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(tz))
    return int(start.timestamp() * 1000)


def window_bounds_ms(from_date, to_date, tz: str = DEFAULT_TZ) -> tuple[int, int]:
    """Half-open epoch-ms range [start, end) covering local dates from..to inclusive."""
    start = local_midnight_ms(from_date, tz)
    end = local_midnight_ms(as_date(to_date) + dt.timedelta(days=1), tz)
    return start, end


def in_date_window(ms: Column | str, from_date, to_date, tz: str = DEFAULT_TZ) -> Column:
    """True when the instant falls on a local date in [from_date, to_date].

    Written as a raw range on the stored column, so Parquet row groups are
    pruned by min/max statistics. A null instant never qualifies.
    """
    start, end = window_bounds_ms(from_date, to_date, tz)
    c = _col(ms)
    return (c >= F.lit(start)) & (c < F.lit(end))
