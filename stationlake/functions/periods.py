"""Dates, times of day, month windows and the monthly schedule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Year-month-day text: four-digit year, one- or two-digit month and day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Time of day H:MM or HH:MM from 00:00 to 23:59.
TIME_TEXT = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
DEFAULT_TIME_FROM = "00:00"
DEFAULT_TIME_TO = "23:59"

# The monthly schedule: first and last month start, both included.
SCHEDULE_START = dt.date(2023, 1, 1)
SCHEDULE_END = dt.date(2025, 11, 1)


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, independent of the session time zone.

    ``F.lit(datetime)`` makes a session-zone timestamp; the readings are
    wall-clock times, so bounds are built from text instead.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Date from ``yyyy-M-d`` text; null for other formats or impossible dates."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))


def valid_time(text: Column) -> Column:
    return text.rlike(TIME_TEXT)


def minutes_of_day(text: Column) -> Column:
    """Minutes since midnight of an ``H:MM`` text; null when it does not parse."""
    hours = F.regexp_extract(text, r"^([0-9]{1,2}):", 1).try_cast("int")
    minutes = F.regexp_extract(text, r":([0-9]{2})$", 1).try_cast("int")
    return hours * 60 + minutes


def at_time(date: Column, time_text: Column) -> Column:
    """Wall-clock timestamp of a date at an ``H:MM`` time of day."""
    return F.timestamp_add("MINUTE", minutes_of_day(time_text), date.cast("timestamp_ntz"))


def period_start(date_from: Column, time_from: Column) -> Column:
    """Inclusive start of a request period."""
    return at_time(date_from, time_from)


def period_end(date_to: Column, time_to: Column) -> Column:
    """Exclusive end of a request period: the last minute counts in full."""
    return F.timestamp_add("MINUTE", F.lit(1), at_time(date_to, time_to))


def month_window_end(start: Column) -> Column:
    """Last day of the inclusive one-month window starting at ``start``.

    The day before the same day one month later; when that day does not exist
    the later month's last day is taken first (2024-01-31 gives 2024-02-28).
    """
    return F.date_sub(F.add_months(start, 1), 1)


def month_window(start: Column) -> Column:
    return F.struct(start.alias("date_from"), month_window_end(start).alias("date_to"))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(ts.cast("date"), "month")


def month_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every first of the month from ``start``'s month to ``end``, both included."""
    first = start.replace(day=1)
    if first > end:
        return spark.range(0).select(F.lit(first).alias("month_start")).limit(0)
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first), F.lit(end), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start")
    )


def month_starts_between(start_ts: Column, end_ts: Column) -> Column:
    """Array of month starts touched by the half-open period ``[start, end)``.

    Empty for an empty or reversed period.
    """
    first = month_start(start_ts)
    last = month_start(F.timestamp_add("MICROSECOND", F.lit(-1), end_ts))
    return F.when(
        start_ts < end_ts, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))
