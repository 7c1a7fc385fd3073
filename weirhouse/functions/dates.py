"""Date and time expressions. Timestamps are ``timestamp_ntz`` in UTC; nothing depends on the session time zone."""

import datetime as dt

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    dayofyear,
    floor,
    hour,
    lit,
    make_date,
    month,
    timestamp_add,
    timestamp_seconds,
    to_date,
    unix_micros,
    year,
)

from weirhouse.functions.columns import ColumnOrName, as_column

_EPOCH = dt.datetime(1970, 1, 1)


def timestamp_ntz_literal(value: dt.date | str) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp_ltz``, the type that watermarks require."""
    since_epoch = (as_column(timestamp) - timestamp_ntz_literal(_EPOCH)).cast(
        "interval second"
    )
    return timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp_ltz`` to a UTC ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_literal(_EPOCH)
    )


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), to_date(timestamp).cast("timestamp_ntz")
    )


def date_key(date: ColumnOrName) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def day_name(date: ColumnOrName) -> Column:
    """Return the full English name of the day of the week."""
    return date_format(date, "EEEE")


def is_leap_year(date: ColumnOrName) -> Column:
    """Return whether the date falls in a leap year."""
    return dayofyear(make_date(year(date), lit(12), lit(31))) == 366


def calendar_years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar years, ignoring month and day."""
    return year(end) - year(start)


def completed_years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar years, minus one if ``end`` is before that year's anniversary of ``start``."""
    return floor((date_key(end) - date_key(start)) / 10_000).cast("int")


def in_interval(
    timestamp: ColumnOrName, start: dt.date | None = None, end: dt.date | None = None
) -> Column:
    """Return whether ``start <= timestamp < end``. An omitted bound is unbounded; a null timestamp never matches."""
    timestamp = as_column(timestamp)
    condition = timestamp.isNotNull()
    if start is not None:
        condition &= timestamp >= timestamp_ntz_literal(start)
    if end is not None:
        condition &= timestamp < timestamp_ntz_literal(end)
    return condition


def in_periods(timestamp: ColumnOrName, first: str, last: str | None = None) -> Column:
    """Whether the time lies in a period such as ``'2023'``, ``'2024-05'`` or ``'2024-01-15 10:30'``.

    With ``last`` the range includes the whole of that period. Both ends are plain bounds, which reach the scan.
    """
    return in_interval(
        timestamp,
        pd.Period(first).start_time,
        (pd.Period(last or first) + 1).start_time,
    )


def in_time_of_day_range(
    timestamp: ColumnOrName, start: dt.time, end: dt.time
) -> Column:
    """Return whether the time of day is between ``start`` and ``end``, inclusive. The range may span midnight."""
    since_midnight = as_column(timestamp) - to_date(timestamp).cast("timestamp_ntz")
    start_offset, end_offset = (
        lit(dt.datetime.combine(_EPOCH, bound) - _EPOCH) for bound in (start, end)
    )
    if start <= end:
        return since_midnight.between(start_offset, end_offset)
    return (since_midnight >= start_offset) | (since_midnight <= end_offset)
