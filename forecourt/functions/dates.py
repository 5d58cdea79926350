"""Date and time expressions. Timestamps are wall-clock time, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_calendar_date(name: str) -> Column:
    """Cast a timestamp or date column to a date."""
    return F.col(name).cast("date")


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the wall-clock hour. A row with a date but no time is treated as midnight."""
    return F.coalesce(F.hour(timestamp), F.lit(0))


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday). Spark's ``dayofweek`` starts on Sunday instead."""
    return F.weekday(day) + 1


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_label(day: Column) -> Column:
    """Format a date as a year-month string, such as ``2025-03``."""
    date_str = day.cast("string")
    return F.left(date_str, F.length(date_str) - len("-31"))


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional wall-clock hours from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600


def follows_within_days(
    later: Column | str, earlier: Column | str, days: int
) -> Column:
    """Return 1 if ``later`` is 1 to ``days`` days after ``earlier``, and 0 otherwise or if either is null."""
    return F.when(F.datediff(later, earlier).between(1, days), 1).otherwise(0)


def in_trailing_window(day: Column, t0: Column, months: int) -> Column:
    """Return whether a date before ``t0`` is within the trailing ``months`` window. The lower bound is exclusive."""
    return day > F.add_months(t0, -months)


def trailing_window_exit(day: Column, months: int) -> Column:
    """Return the first anchor date whose trailing window no longer contains ``day``.

    This is ``months`` months later, plus one day if the target month is too short to have the same day of month.
    """
    shifted_date = F.add_months(day, months)
    return F.when(
        in_trailing_window(day, shifted_date, months), F.date_add(shifted_date, 1)
    ).otherwise(shifted_date)
