"""Date and time arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

These functions do not depend on the session time zone, so results are the same on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_format,
    datediff,
    dayofmonth,
    expr,
    extract,
    format_string,
    lit,
    make_date,
    month,
    weekofyear,
    year,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def int_div(dividend: Column | str, divisor: int) -> Column:
    """Perform integer division, returning a bigint."""
    return call_function("div", _to_column(dividend), lit(divisor))


def to_calendar_date(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def date_key(timestamp: Column | str) -> Column:
    """Return the yyyyMMdd integer key used to join facts to the date dimension."""
    day = to_calendar_date(timestamp)
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_from_key(key: Column | str) -> Column:
    key = _to_column(key)
    return make_date(int_div(key, 10000), int_div(key, 100) % 100, key % 100)


def month_start_from_key(key: Column | str) -> Column:
    """Return the first day of the month for a date key."""
    key = _to_column(key)
    return make_date(int_div(key, 10000), int_div(key, 100) % 100, lit(1))


def year_month(day: Column | str) -> Column:
    return date_format(to_calendar_date(day), "yyyy-MM")


def iso_year_week(day: Column | str) -> Column:
    """Format a date as its ISO week-year and week, e.g. 2024-12-30 becomes 2025-W01."""
    day = to_calendar_date(day)
    return format_string("%04d-W%02d", extract(lit("YEAROFWEEK"), day), weekofyear(day))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar days, e.g. 23:59 to 00:01 is one day."""
    return datediff(to_calendar_date(end), to_calendar_date(start)).cast("long")


def to_whole_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since 0001-01-01. The early epoch makes truncation round down."""
    return (_to_column(timestamp) - expr("timestamp_ntz '0001-01-01'")).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Count the second boundaries crossed, e.g. 0.9 s to 1.1 s is one second."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)").cast(
        "double"
    ) / 3600
