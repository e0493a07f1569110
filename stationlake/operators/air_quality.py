"""Measures that air-quality work takes from current readings.

All operators take current readings (one row per station, ts and parameter, as
:func:`stationlake.operators.readings.latest_readings` gives them) unless they
say otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions import families, periods
from stationlake.operators.readings import latest_wide

WIND_DIRECTION = "DD"
#: Parameters with a plain mean; a direction has none.
AVERAGED = [c for c in families.WEATHER_PARAMETERS + families.POLLUTANT_PARAMETERS if c != WIND_DIRECTION]
SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]
SERIES = ["station", "parameter"]


def is_finite(value: Column) -> Column:
    """True for a number; false or null for null, NaN and the infinities."""
    return F.abs(value) < F.lit(float("inf"))


def near_zero_as_zero(value: Column) -> Column:
    """0 in place of a value within 1e-9 of it, which rounding leaves behind where terms cancel."""
    return F.when(F.abs(value) <= F.lit(1e-9), F.lit(0.0)).otherwise(value)


def hourly_means(current: DataFrame) -> DataFrame:
    """Mean of each station and parameter per hour: ``station, hour_start, parameter, n_values, mean_value``.

    Wind directions and values that are no finite number are left out; an hour
    without values has no row.
    """
    usable = current.where(F.col("parameter").isin(AVERAGED) & is_finite(F.col("value")))
    hour = F.date_trunc("hour", "ts").cast("timestamp_ntz")
    return usable.groupBy("station", hour.alias("hour_start"), "parameter").agg(
        F.count("*").alias("n_values"), near_zero_as_zero(F.avg("value")).alias("mean_value")
    )


def daily_max_running_means(
    hourly: DataFrame, start: dt.datetime, end: dt.datetime, hours: int = 8, least_hours: int = 6
) -> DataFrame:
    """Each day's highest running mean over ``hours`` hours: ``station, parameter, day, n_means, max_mean``.

    ``hourly`` is the result of :func:`hourly_means`. The mean at hour h covers
    h and the hours before it, counts each hourly mean once and needs at least
    ``least_hours`` of them; h itself may be missing. It belongs to the date of
    h, which lies in ``[start, end)``.

    Every hourly mean is handed to the running means it is part of, so they are
    sums by key and no task holds a station's series.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))
    parts = hourly.select(*SERIES, "hour_start", "mean_value", ahead.alias("ahead")).select(
        *SERIES, F.timestamp_add("HOUR", F.col("ahead"), F.col("hour_start")).alias("hour"), "mean_value"
    )
    running = (
        parts.where((F.col("hour") >= periods.wall_clock(start)) & (F.col("hour") < periods.wall_clock(end)))
        .groupBy(*SERIES, "hour")
        .agg(F.count("*").alias("n"), F.avg("mean_value").alias("mean"))
        .where(F.col("n") >= least_hours)
    )
    return running.groupBy(*SERIES, F.to_date("hour").alias("day")).agg(
        F.count("*").alias("n_means"), F.max("mean").alias("max_mean")
    )


def wind_sector(degrees: Column) -> Column:
    """Name of the 45-degree sector centred on its direction, lower edge included; 360 is 0."""
    place = F.floor((degrees + F.lit(22.5)) / F.lit(45.0)) % F.lit(len(SECTORS))
    return F.element_at(F.array(*[F.lit(s) for s in SECTORS]), place.cast("int") + 1)


def pollution_by_wind(raw: DataFrame, pollutants: Sequence[str] = families.POLLUTANT_PARAMETERS) -> DataFrame:
    """Mean of each pollutant per wind sector: ``station, parameter, sector, n_pairs, mean_value``.

    ``raw`` holds readings as delivered. A pollutant's current reading is paired
    with the wind direction (0 to 360 degrees) of the same station and ts;
    without one it doesn't count. Choosing the current readings and pairing
    them takes one shuffle, since both happen per station and ts.
    """
    wide = latest_wide(raw, [WIND_DIRECTION, *pollutants], ["station"])
    blowing = wide.where(F.col(WIND_DIRECTION).between(0.0, 360.0))
    pairs = blowing.select(
        "station",
        wind_sector(F.col(WIND_DIRECTION)).alias("sector"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("parameter"), F.col(c).alias("value")) for c in pollutants])).alias("p"),
    ).select("station", "sector", "p.parameter", "p.value")
    return (
        pairs.where(is_finite(F.col("value")))
        .groupBy(*SERIES, "sector")
        .agg(F.count("*").alias("n_pairs"), F.avg("value").alias("mean_value"))
    )


def yearly_trends(current: DataFrame) -> DataFrame:
    """Seasonal trend of each station and parameter: ``station, parameter, n_slopes, trend_per_year``.

    The median of the slopes between monthly means of the same calendar month
    in different years, so that seasons cancel out and single odd months don't
    count for much. A calendar month has one mean per year, which bounds the
    list that its pairs are made from.
    """
    monthly = (
        current.where(is_finite(F.col("value")))
        .groupBy(*SERIES, F.year("ts").alias("year"), F.month("ts").alias("month"))
        .agg(F.avg("value").alias("mean"))
    )
    years = monthly.groupBy(*SERIES, "month").agg(F.collect_list(F.struct("year", "mean")).alias("years"))
    pairs = years.select(*SERIES, "years", F.explode("years").alias("late")).select(
        *SERIES, "late", F.explode(F.filter("years", lambda early: early["year"] < F.col("late.year"))).alias("early")
    )
    slope = (F.col("late.mean") - F.col("early.mean")) / (F.col("late.year") - F.col("early.year"))
    return (
        pairs.select(*SERIES, slope.alias("slope"))
        .groupBy(*SERIES)
        .agg(F.count("*").alias("n_slopes"), near_zero_as_zero(F.median("slope")).alias("trend_per_year"))
    )


def constant_runs(current: DataFrame, least_readings: int = 12) -> DataFrame:
    """Stretches in which a series keeps one value: ``station, parameter, run_start, run_end, value, n_readings``.

    ``current`` also holds ``day``, the date of ``ts``. A null or NaN belongs to
    no run and ends the one before it; missing times don't. Runs have at least
    ``least_readings`` readings and may last for any number of days.

    Runs are found within each day first, in one sort of its readings: a run ends
    before the next one's first reading. Only a day's first and last run can go on
    in another day, so the window over a whole series sees two rows a day at most.
    """
    in_day, whole_day = Window.partitionBy(*SERIES, "day").orderBy("ts"), Window.partitionBy(*SERIES, "day")
    value = F.nanvl("value", F.lit(None).cast("double"))
    marked = current.select(*SERIES, "day", "ts", value.alias("value")).select(
        "*",
        F.row_number().over(in_day).alias("n"),
        F.lag("ts").over(in_day).alias("ts_before"),
        F.coalesce(F.col("value") == F.lag("value").over(in_day), F.lit(False)).alias("goes_on"),
        F.count("*").over(whole_day).alias("day_n"),
        F.max("ts").over(whole_day).alias("day_last"),
    )
    first_readings = marked.where(~F.col("goes_on")).select(
        "*", F.lead("n").over(in_day).alias("next_n"), F.lead("ts_before").over(in_day).alias("last_ts")
    )
    runs = first_readings.select(
        *SERIES,
        "day",
        F.col("ts").alias("run_start"),
        F.coalesce("last_ts", "day_last").alias("run_end"),
        "value",
        (F.coalesce("next_n", F.col("day_n") + 1) - F.col("n")).alias("n_readings"),
        ((F.col("n") == 1) | F.col("next_n").isNull()).alias("at_edge"),
    )
    result = [*SERIES, "run_start", "run_end", "value", "n_readings"]
    inside = runs.where(~F.col("at_edge")).select(*result)
    series = Window.partitionBy(*SERIES).orderBy("run_start")
    joins = (F.col("value") == F.lag("value").over(series)) & (F.col("day") > F.lag("day").over(series))
    across = (
        runs.where("at_edge")
        .withColumn("starts", F.when(F.coalesce(joins, F.lit(False)), 0).otherwise(1))
        .withColumn("long_run", F.sum("starts").over(series))
        .groupBy(*SERIES, "long_run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.min("value").alias("value"),
            F.sum("n_readings").alias("n_readings"),
        )
        .select(*result)
    )
    return inside.unionByName(across).where(F.col("value").isNotNull() & (F.col("n_readings") >= least_readings))
