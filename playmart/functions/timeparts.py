"""UTC calendar arithmetic on epoch milliseconds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    lit,
    month,
    pmod,
    timestamp_add,
    timestamp_diff,
    weekofyear,
    year,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# 1970-01-01 was a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def truncated_div(value: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", value, lit(divisor))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact floor division, so that timestamps before 1970 fall in the correct period."""
    value = col(value) if isinstance(value, str) else value
    return truncated_div(value - pmod(value, lit(divisor)), divisor)


def to_utc_timestamp_ntz(epoch_ms: Column | str) -> Column:
    """UTC wall time, without a zone, cut toward zero to whole seconds."""
    return timestamp_add(
        "SECOND",
        truncated_div(epoch_ms, SECOND_MS),
        expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
    )


def epoch_seconds(timestamp: Column | str) -> Column:
    """The whole seconds from the start of 1970 to a UTC wall time."""
    return timestamp_diff(
        "SECOND", expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), timestamp
    )


def epoch_day(epoch_ms: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return floor_div(epoch_ms, DAY_MS).cast("int")


def utc_date(epoch_ms: Column | str) -> Column:
    return date_from_unix_date(epoch_day(epoch_ms))


def week_start(epoch_ms: Column | str) -> Column:
    """Return the Monday of the UTC week."""
    day = epoch_day(epoch_ms)
    return date_from_unix_date(day - pmod(day + _EPOCH_WEEKDAY, lit(7)))


def weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(timestamp) - 1


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension columns. ``week`` is the ISO week, but ``year`` is the calendar year."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "weekday": weekday(timestamp),
    }
