"""Operators on the readings feed.

Raw rows are ``station, ts, parameter, value, loaded_at``. The feed repeats
rows exactly and re-sends readings with another value later, so most work
starts from :func:`latest_readings`, which keeps one current row per
``station, ts, parameter``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions import periods

READING_KEY = ["station", "ts", "parameter"]


def _latest_choice() -> Column:
    """Struct whose maximum is the current row: latest load, then a value over null, then the greatest value."""
    return F.struct(
        F.col("loaded_at").alias("loaded_at"),
        F.col("value").isNotNull().alias("has_value"),
        F.col("value").alias("value"),
    )


def latest_readings(
    raw: DataFrame, extra_keys: Sequence[str] = (), keys: Sequence[str] = tuple(READING_KEY)
) -> DataFrame:
    """One current row per reading, which ``keys`` tell apart.

    The row with the latest ``loaded_at`` wins; among rows tied on it the
    greatest value wins and a null value loses to any number. A later null does
    replace an earlier number. ``n_raw`` counts all raw rows of the key.

    One aggregation takes the ``max`` of a ``(loaded_at, has_value, value)``
    struct. It is partially aggregated before the shuffle, so repeated and
    re-sent copies of a reading are combined map-side: a reading delivered a
    huge number of times never gathers in one task. ``extra_keys`` are
    columns that depend only on the reading key (a day, a month) and are
    carried along as grouping keys.
    """
    keys = [*keys, *extra_keys]
    best = raw.groupBy(*keys).agg(F.max(_latest_choice()).alias("_best"), F.count(F.lit(1)).alias("n_raw"))
    return best.select(
        *keys,
        F.col("_best.value").alias("value"),
        F.col("_best.loaded_at").alias("loaded_at"),
        "n_raw",
    )


def period_bounds(
    date_from: str, date_to: str, time_from: str | None = None, time_to: str | None = None
) -> tuple[dt.datetime, dt.datetime]:
    """Half-open ``[start, end)`` of a request period given as text."""
    start_day = dt.date.fromisoformat(date_from)
    end_day = dt.date.fromisoformat(date_to)
    h0, m0 = (time_from or periods.DEFAULT_TIME_FROM).split(":")
    h1, m1 = (time_to or periods.DEFAULT_TIME_TO).split(":")
    start = dt.datetime.combine(start_day, dt.time(int(h0), int(m0)))
    end = dt.datetime.combine(end_day, dt.time(int(h1), int(m1))) + dt.timedelta(minutes=1)
    return start, end


def filter_period(
    readings: DataFrame,
    date_from: str,
    date_to: str,
    time_from: str | None = None,
    time_to: str | None = None,
) -> DataFrame:
    """Readings from the start date and time through the end date and time.

    One continuous interval, not a daily time band; the last minute counts in
    full. Literal bounds push down into the Parquet scan.
    """
    start, end = period_bounds(date_from, date_to, time_from, time_to)
    return readings.where((F.col("ts") >= periods.wall_clock(start)) & (F.col("ts") < periods.wall_clock(end)))


def filter_station(readings: DataFrame, station: str) -> DataFrame:
    """Readings of one resolved station name, matched as exact text."""
    return readings.where(F.col("station") == F.lit(station))


def filter_parameters(readings: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Readings whose parameter equals one of ``codes`` exactly (case counts)."""
    return readings.where(F.col("parameter").isin(list(codes)))


def latest_wide(raw: DataFrame, codes: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Current readings of ``codes`` in the export's shape, straight from raw rows.

    One aggregation per ``keys`` and ``ts`` keeps, for each code, the max of
    the current-row struct among that code's raw rows, so the dedupe and the
    pivot share one shuffle and copies are combined map-side.
    """
    picked = raw.where(F.col("parameter").isin(list(codes)))
    best = picked.groupBy(*keys, "ts").agg(
        *[F.max(F.when(F.col("parameter") == F.lit(c), _latest_choice())).alias(c) for c in codes]
    )
    return best.select(*keys, "ts", *[F.col(f"{c}.value").alias(c) for c in codes])


def to_wide(rows: DataFrame, codes: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """The export's table shape: one row per ``keys`` and ``ts``, one column per code.

    Columns follow ``codes`` order; a missing or null reading is null. ``rows``
    must hold at most one row per keys, ts and parameter (current readings).
    """
    picked = rows.where(F.col("parameter").isin(list(codes)))
    return picked.groupBy(*keys, "ts").agg(
        *[F.max(F.when(F.col("parameter") == F.lit(c), F.col("value"))).alias(c) for c in codes]
    )


def reading_gaps(current: DataFrame, min_gap_hours: float = 6.0) -> DataFrame:
    """Neighbouring readings of a station and parameter more than ``min_gap_hours`` apart.

    ``current`` holds ``station, parameter, ts, day`` (``day`` the date of
    ``ts``), one row per reading. A station's series is split by day so that no
    task holds a whole series: gaps inside a day come from a window over the
    day, and gaps across days from a window over one summary row per
    non-empty day (its first reading and the day's last reading).
    """
    in_day = Window.partitionBy("station", "parameter", "day").orderBy("ts")
    whole_day = Window.partitionBy("station", "parameter", "day")
    marked = current.select(
        "station",
        "parameter",
        "day",
        "ts",
        F.lag("ts").over(in_day).alias("prev_ts"),
        F.max("ts").over(whole_day).alias("day_last"),
    )
    inside = marked.where(F.col("prev_ts").isNotNull()).select(
        "station", "parameter", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end")
    )
    days = Window.partitionBy("station", "parameter").orderBy("day")
    across = (
        marked.where(F.col("prev_ts").isNull())
        .select(
            "station",
            "parameter",
            F.lag("day_last").over(days).alias("gap_start"),
            F.col("ts").alias("gap_end"),
        )
        .where(F.col("gap_start").isNotNull())
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end")) / F.lit(
        3_600_000_000.0
    )
    return (
        inside.unionByName(across)
        .withColumn("gap_hours", hours)
        .where(F.col("gap_hours") > F.lit(float(min_gap_hours)))
    )


def is_late(loaded_at: Column, ts: Column, hours: int = 24) -> Column:
    """A row is late when it reached the feed more than ``hours`` after ``ts``."""
    return loaded_at > F.timestamp_add("HOUR", F.lit(hours), ts)
