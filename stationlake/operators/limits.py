"""Readings and means against what is possible and what is allowed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.operators.air_quality import daily_max_running_means, is_finite
from stationlake.operators.network import ROUNDING, day_means
from stationlake.operators.readings import READING_KEY
from stationlake.session import cut_lineage

#: Legal limits: name, parameter, the figure it refers to, highest allowed value, exceedances allowed in a year.
AIR_LIMITS = [
    ("PM10_DAY", "PM10", "day", 50.0, 35),
    ("PM10_YEAR", "PM10", "year", 40.0, 0),
    ("PM25_YEAR", "PM25", "year", 25.0, 0),
    ("NO2_HOUR", "NO2", "hour", 200.0, 18),
    ("NO2_YEAR", "NO2", "year", 40.0, 0),
    ("SO2_HOUR", "SO2", "hour", 350.0, 24),
    ("SO2_DAY", "SO2", "day", 125.0, 3),
    ("O3_8H", "O3", "8 hours", 120.0, 25),
    ("CO_8H", "CO", "8 hours", 10.0, 0),
]


def limit_report(hourly: DataFrame, start: dt.datetime, end: dt.datetime, limits: list[tuple] = AIR_LIMITS) -> DataFrame:
    """Per station, year and limit: ``station, year, limit_name, n_figures, n_over, is_met``.

    ``hourly`` is the result of :func:`stationlake.operators.air_quality.hourly_means`.
    Figures are hourly means, day and year means of those, and each day's highest
    8-hour mean between ``start`` and ``end``. A limit without a figure in a year
    has no row.
    """
    rules = hourly.sparkSession.createDataFrame(
        limits, "limit_name string, parameter string, figure string, highest double, allowed long"
    )
    hourly = cut_lineage(hourly.where(F.col("parameter").isin(sorted({r[1] for r in limits}))))
    eight = hourly.where(F.col("parameter").isin(sorted({r[1] for r in limits if r[2] == "8 hours"})))
    year = F.year("hour_start").alias("year")
    figures = [
        ("hour", hourly.select("station", "parameter", year, F.col("mean_value").alias("value"))),
        ("day", day_means(hourly).select("station", "parameter", F.year("day").alias("year"), F.col("mean").alias("value"))),
        ("year", hourly.groupBy("station", "parameter", year).agg(F.avg("mean_value").alias("value"))),
        ("8 hours", daily_max_running_means(eight, start, end).select("station", "parameter", F.year("day").alias("year"), F.col("max_mean").alias("value"))),
    ]
    judged = None
    for name, rows in figures:
        own = rows.join(F.broadcast(rules.where(F.col("figure") == name)), "parameter")
        judged = own if judged is None else judged.unionByName(own)
    counts = judged.groupBy("station", "year", "limit_name", "allowed").agg(
        F.count("*").alias("n_figures"), F.count_if(F.col("value") > F.col("highest") + ROUNDING).alias("n_over")
    )
    return counts.select("station", "year", "limit_name", "n_figures", "n_over", (F.col("n_over") <= F.col("allowed")).alias("is_met"))


def is_impossible(value: Column, lowest: Column, highest: Column) -> Column:
    """True for a value that is no finite number or lies outside its bounds; a null bound excludes nothing."""
    outside = F.coalesce(value < lowest, F.lit(False)) | F.coalesce(value > highest, F.lit(False))
    return value.isNotNull() & (~is_finite(value) | outside)


def impossible_readings(raw: DataFrame, units: DataFrame) -> DataFrame:
    """Current readings that can't be real: ``station, ts, parameter, value, unit, replacement``.

    ``raw`` holds readings as delivered, ``units`` one row for each parameter
    with its ``unit, min_value, max_value``. The replacement is the value that would be
    current if nothing impossible or null had been delivered; null if nothing else was.
    """
    checked = raw.join(F.broadcast(units.select("parameter", "unit", "min_value", "max_value")), "parameter")
    bad = is_impossible(F.col("value"), F.col("min_value"), F.col("max_value"))
    delivered = F.struct("loaded_at", F.col("value").isNotNull().alias("has_value"), "value", bad.alias("bad"), "unit")
    best = checked.groupBy(*READING_KEY).agg(
        F.max(delivered).alias("current"),
        F.max(F.when(F.col("value").isNotNull() & ~bad, F.struct("loaded_at", "value"))).alias("real"),
    )
    return best.where("current.bad").select(*READING_KEY, "current.value", "current.unit", F.col("real.value").alias("replacement"))
