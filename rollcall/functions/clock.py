"""UTC day, hour and slot bucketing, computed from epoch time to be independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds. A slot is the interval between two scheduled runs.
SECOND = 1_000_000
MINUTE = 60 * SECOND
SLOT = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods between the Unix epoch and `timestamp`."""
    return floor_div(unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period."""
    return timestamp_micros(period_number(timestamp, period_micros) * period_micros)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def on_utc_day(time_col: str, day: date) -> Column:
    """Return whether `time_col` falls on the given UTC day, using a range filter for predicate pushdown."""
    start = (day - date(1970, 1, 1)).days * DAY
    return (col(time_col) >= timestamp_micros(lit(start))) & (
        col(time_col) < timestamp_micros(lit(start + DAY))
    )
