"""Stations against each other: daily levels, jumps, likeness and forecasts.

Everything here works on day means, one row per station, parameter and date. A
series therefore grows with the days it covers, not with its readings, and fits
one task; the number of series is what grows with the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions import families
from stationlake.operators.air_quality import SERIES, near_zero_as_zero
from stationlake.session import cut_lineage

#: Differences up to this are rounding.
ROUNDING = 1e-9

#: Stations compared with as many others in one task.
BLOCK = 256


def day_means(hourly: DataFrame) -> DataFrame:
    """Mean of the hourly means of each date: ``station, parameter, day, mean``."""
    return hourly.groupBy(*SERIES, F.to_date("hour_start").alias("day")).agg(F.avg("mean_value").alias("mean"))


def network_offsets(days: DataFrame) -> DataFrame:
    """Day means less the mean of all other stations': ``station, parameter, day, offset``.

    Days on which no other station measured drop out."""
    days = cut_lineage(days)
    network = days.groupBy("parameter", "day").agg(F.sum("mean").alias("total"), F.count("*").alias("n")).where("n > 1")
    others = (F.col("total") - F.col("mean")) / (F.col("n") - 1)
    return days.join(network, ["parameter", "day"]).select(*SERIES, "day", (F.col("mean") - others).alias("offset"))


def steady_stretches(values: np.ndarray, least: int = 30, score: float = 25.0) -> list[tuple[int, int]]:
    """Cut a series where its level jumps; gives the half-open ranges between the jumps.

    A cut's score is the series' length times the share of its squared deviations
    that the two sides' own means explain. The best one with ``least`` values on
    each side is taken, the earliest if several are, as long as it reaches
    ``score``; then both sides are cut alike. Running sums score all cuts at once.
    """
    open_, done = [(0, len(values))], []
    while open_:
        start, end = open_.pop()
        own = values[start:end] - values[start:end].mean()
        n, total = len(own), float(own @ own)
        if n >= 2 * least and total >= ROUNDING:
            left = np.arange(least, n - least + 1)
            scores = n * (np.cumsum(own)[left - 1] ** 2 * n / (left * (n - left))) / total
            best = scores.max()
            if best >= score:
                cut = start + int(left[np.argmax(scores >= best - ROUNDING)])
                open_ += [(start, cut), (cut, end)]
                continue
        done.append((start, end))
    return sorted(done)


def level_shifts(offsets: DataFrame, least_days: int = 30, score: float = 25.0) -> DataFrame:
    """Stretches of steady level: ``station, parameter, first_day, last_day, n_days, mean_offset``.

    ``offsets`` is the result of :func:`network_offsets`. A station that never
    jumps has one stretch; see :func:`steady_stretches` for where it is cut.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        values = series["offset"].to_numpy()
        rows = [
            (series["station"][0], series["parameter"][0], series["day"][a], series["day"][b - 1], b - a, values[a:b].mean())
            for a, b in steady_stretches(values, least_days, score)
        ]
        return pd.DataFrame(rows, columns=["station", "parameter", "first_day", "last_day", "n_days", "mean_offset"])

    found = offsets.groupBy(*SERIES).applyInPandas(
        cut, "station string, parameter string, first_day date, last_day date, n_days long, mean_offset double"
    )
    return found.withColumn("mean_offset", near_zero_as_zero(F.col("mean_offset")))


def correlations(values: np.ndarray, others: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each row with each of the others, and the number of columns both have.

    NaN marks a missing value, and in the result two rows that can't be compared:
    fewer than ``least`` common columns, or one that is constant over them."""

    def parts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        has = ~np.isnan(rows)
        centre = np.where(has, rows, 0).sum(axis=1, keepdims=True) / np.maximum(1, has.sum(axis=1, keepdims=True))
        return has.astype(float), np.where(has, rows - centre, 0)

    (has_x, x), (has_y, y) = parts(values), parts(others)
    n = has_x @ has_y.T
    shared = np.maximum(n, 1)
    sum_x, sum_y, square_x, square_y = x @ has_y.T, has_x @ y.T, (x * x) @ has_y.T, has_x @ (y * y).T
    spread_x, spread_y = square_x - sum_x**2 / shared, square_y - sum_y**2 / shared
    enough = n >= least
    # Where next to nothing is left of the squares, only the values themselves tell whether they differ.
    doubtful = enough & ((spread_x <= 1e-9 * (1 + square_x)) | (spread_y <= 1e-9 * (1 + square_y)))
    result = np.full(n.shape, np.nan)
    clear = enough & ~doubtful
    result[clear] = ((x @ y.T - sum_x * sum_y / shared)[clear]) / np.sqrt(spread_x[clear] * spread_y[clear])
    for i, j in zip(*np.nonzero(doubtful), strict=True):
        both = (has_x[i] * has_y[j]) > 0
        a, b = values[i, both], others[j, both]
        if np.ptp(a) > ROUNDING and np.ptp(b) > ROUNDING:
            a, b = a - a.mean(), b - b.mean()
            result[i, j] = (a @ b) / np.sqrt((a @ a) * (b @ b))
    return result, n.astype(np.int64)


def most_similar(days: DataFrame, least_days: int = 30) -> DataFrame:
    """The station that moves most alike: ``station, parameter, similar_station, n_days, correlation``.

    ``days`` is the result of :func:`day_means`. Stations are compared over the
    dates both have, at least ``least_days``; a station that can't be compared
    with any has no row. Among correlations that differ by rounding only, the
    first name wins.

    Series are cut into blocks of stations. A task compares one block with
    another by matrix products and gives back the best of each station, so pairs
    are never written out and every pair is looked at.
    """
    series = days.groupBy(*SERIES).agg(F.sort_array(F.collect_list(F.struct("day", "mean"))).alias("days"))
    series = cut_lineage(series.withColumn("day", F.col("days.day")).withColumn("mean", F.col("days.mean")).drop("days"))
    sizes = series.groupBy("parameter").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = series.join(F.broadcast(sizes), "parameter").withColumn("own", F.pmod(F.xxhash64("station"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    met = dealt.select("*", other).select(
        *SERIES, "day", "mean", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )

    def compare(table: pd.DataFrame) -> pd.DataFrame:
        first = min(d[0] for d in table["day"])
        places = [np.array([(day - first).days for day in d]) for d in table["day"]]
        values = np.full((len(table), 1 + max(p[-1] for p in places)), np.nan)
        for row, place, mean in zip(values, places, table["mean"], strict=True):
            row[place] = mean
        likeness, n = correlations(values, values, least_days)
        np.fill_diagonal(likeness, np.nan)
        best = np.where(np.isnan(likeness), -np.inf, likeness).max(axis=1)
        a, b = np.nonzero(likeness >= best[:, None] - ROUNDING)
        names = table["station"].to_numpy()
        return pd.DataFrame(
            {"station": names[a], "parameter": table["parameter"].iloc[0], "similar_station": names[b], "n_days": n[a, b], "correlation": likeness[a, b]}
        )

    found = met.groupBy("parameter", "i", "j").applyInPandas(
        compare, "station string, parameter string, similar_station string, n_days long, correlation double"
    )
    best = F.max("correlation").over(Window.partitionBy(*SERIES))
    close = found.withColumn("best", best).where(F.col("correlation") >= F.col("best") - ROUNDING)
    chosen = close.groupBy(*SERIES).agg(F.min(F.struct("similar_station", "n_days", "correlation")).alias("chosen"))
    return chosen.select(*SERIES, "chosen.*")


def next_day_forecasts(
    days: DataFrame, start: dt.date, end: dt.date, parameters: Sequence[str] = families.POLLUTANT_PARAMETERS
) -> DataFrame:
    """Forecast of each day mean from earlier days: ``station, parameter, day, actual, forecast``.

    ``days`` is the result of :func:`day_means`; rows are its days from ``start``
    to ``end``. A forecast begins at the series' mean of the last four weeks and
    moves towards yesterday's and last week's level, by weights that days before
    ``start`` teach for each parameter. A series that was silent for four weeks
    gets its mean so far, a new one the network's, and the first of all 0.
    """
    known = days.where(F.col("parameter").isin(list(parameters)) & (F.col("day") <= F.lit(end)))
    number = F.datediff("day", F.lit("2000-01-01").cast("date"))
    series = Window.partitionBy(*SERIES).orderBy(number)
    last = {name: F.avg("mean").over(series.rangeBetween(-n, -1)) for name, n in (("yesterday", 1), ("week", 7), ("month", 28))}
    ever = F.avg("mean").over(series.rangeBetween(Window.unboundedPreceding, -1)).alias("ever")
    rows = cut_lineage(known.select(*SERIES, "day", "mean", *[c.alias(n) for n, c in last.items()], ever))
    recent, weekly = F.col("yesterday") - F.col("month"), F.col("week") - F.col("month")
    moves = rows.where((F.col("day") < F.lit(start)) & recent.isNotNull()).select(
        "parameter", recent.alias("a"), weekly.alias("b"), (F.col("mean") - F.col("month")).alias("y")
    )
    products = {p: F.sum(F.col(p[0]) * F.col(p[1])).alias(p) for p in ("aa", "ab", "bb", "ay", "by")}
    weights = []
    for r in moves.groupBy("parameter").agg(*products.values()).collect():  # one row for each parameter
        solved, *_ = np.linalg.lstsq(np.array([[r.aa, r.ab], [r.ab, r.bb]]), np.array([r.ay, r.by]), rcond=1e-9)
        weights.append((r.parameter, float(solved[0]), float(solved[1])))
    learned = rows.sparkSession.createDataFrame(weights, "parameter string, to_yesterday double, to_week double")

    network = rows.groupBy("parameter", "day").agg(F.sum("mean").alias("total"), F.count("*").alias("n"))
    before = Window.partitionBy("parameter").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    network = network.select("parameter", "day", (F.sum("total").over(before) / F.sum("n").over(before)).alias("everywhere"))
    moved = (
        F.col("month")
        + F.coalesce(F.col("to_yesterday"), F.lit(0.5)) * F.coalesce(recent, weekly, F.lit(0.0))
        + F.coalesce(F.col("to_week"), F.lit(0.0)) * F.coalesce(weekly, F.lit(0.0))
    )
    return (
        rows.where(F.col("day") >= F.lit(start))
        .join(network, ["parameter", "day"])
        .join(F.broadcast(learned), "parameter", "left")
        .select(*SERIES, "day", F.col("mean").alias("actual"), F.coalesce(moved, "ever", "everywhere", F.lit(0.0)).alias("forecast"))
    )
