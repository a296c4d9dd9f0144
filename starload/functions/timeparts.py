"""Time helpers over epoch-millisecond columns.

Everything stays in ``timestamp_ntz``: the values are UTC wall times, and the
calendar fields must not move with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """1970-01-01 00:00:00 as a timestamp without zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ms: Column | str) -> Column:
    """Whole seconds of an epoch-millisecond value, truncated toward zero."""
    return F.call_function("div", _col(ms).cast("bigint"), F.lit(1000))


def start_time(ms: Column | str) -> Column:
    """The epoch plus ``ms div 1000`` seconds, as a timestamp without zone."""
    return F.timestamp_add("SECOND", epoch_seconds(ms), epoch())


def event_time(ms: Column | str) -> Column:
    """The epoch plus ``ms`` milliseconds, exact to the millisecond, without zone."""
    return F.timestamp_add("MILLISECOND", _col(ms).cast("bigint"), epoch())


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return event_time(ms).cast("date")


def extract_hour(t: Column | str) -> Column:
    return F.hour(_col(t))


def extract_day(t: Column | str) -> Column:
    return F.dayofmonth(_col(t))


def extract_week(t: Column | str) -> Column:
    """ISO week number, taken alone: 2018-12-31 is week 1 of year 2018."""
    return F.weekofyear(_col(t))


def extract_month(t: Column | str) -> Column:
    return F.month(_col(t))


def extract_year(t: Column | str) -> Column:
    return F.year(_col(t))


def extract_weekday(t: Column | str) -> Column:
    """Day of week, Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(t))


def calendar_fields(t: Column | str) -> list[Column]:
    """The six calendar columns of the time dimension, in table order."""
    return [
        extract_hour(t).alias("hour"),
        extract_day(t).alias("day"),
        extract_week(t).alias("week"),
        extract_month(t).alias("month"),
        extract_year(t).alias("year"),
        extract_weekday(t).alias("weekday"),
    ]
