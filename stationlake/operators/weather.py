"""What the weather was before a reading, and what pollution does without its influence."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions import families
from stationlake.operators.air_quality import AVERAGED, SERIES, is_finite, near_zero_as_zero
from stationlake.operators.readings import latest_wide, to_wide
from stationlake.session import cut_lineage

#: Weather with a plain mean, which pollution is described by.
INFLUENCES = [c for c in families.WEATHER_PARAMETERS if c in AVERAGED]
DAYS_A_YEAR = 365.25


def weather_before(
    raw: DataFrame,
    weather: Sequence[str] = families.WEATHER_PARAMETERS,
    pollutants: Sequence[str] = families.POLLUTANT_PARAMETERS,
) -> DataFrame:
    """Each pollutant reading with the last earlier value of every weather parameter.

    ``raw`` holds readings as delivered. The result has ``station, ts,
    parameter, value, weather_ts`` and one column per weather parameter, each
    looked up on its own however long ago it was measured; a value at the same
    ts doesn't count. ``weather_ts`` is the latest time used. Values that are no
    finite number are treated as absent.

    A station's series is cut by day: within a day the last value comes from a
    window over that day, and what earlier days leave behind from a window over
    one row a day.
    """
    wide = cut_lineage(latest_wide(raw, [*weather, *pollutants], ["station"]).withColumn("day", F.to_date("ts")))
    measured = {c: F.when(is_finite(F.col(c)), F.struct("ts", F.col(c).alias("value"))) for c in weather}
    earlier = Window.partitionBy("station", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    today = wide.select("station", "day", "ts", *pollutants, *[F.last(m, True).over(earlier).alias(c) for c, m in measured.items()])
    days = wide.groupBy("station", "day").agg(*[F.max(m).alias(c) for c, m in measured.items()])
    earlier_days = Window.partitionBy("station").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("station", "day", *[F.last(c, True).over(earlier_days).alias(f"carried_{c}") for c in weather])
    known = today.join(carried, ["station", "day"]).select(
        "station", "ts", *pollutants, *[F.coalesce(c, f"carried_{c}").alias(c) for c in weather]
    )
    readings = F.array(*[F.struct(F.lit(c).alias("parameter"), F.col(c).alias("value")) for c in pollutants])
    return (
        known.withColumn("reading", F.explode(readings))
        .where(is_finite(F.col("reading.value")))
        .select("station", "ts", "reading.*", F.greatest(*[F.col(f"{c}.ts") for c in weather]).alias("weather_ts"), *[F.col(f"{c}.value").alias(c) for c in weather])
    )


def _slope(spread: np.ndarray) -> float | None:
    """How the last variable changes with the first, the ones between held fixed, from their covariances.

    None where the first one follows from those between, so that any slope fits as well."""
    scale = np.sqrt(np.diag(spread))
    moves = scale > 0
    shares = np.where(np.outer(moves, moves), spread / np.where(np.outer(scale, scale) > 0, np.outer(scale, scale), 1), 0)
    between = shares[1:-1, 1:-1]
    weights = shares[0, 1:-1] @ np.linalg.pinv(between, rcond=1e-10, hermitian=True)
    own = shares[0, 0] - weights @ shares[0, 1:-1]
    if own < 1e-9:
        return None
    return float((shares[0, -1] - weights @ shares[1:-1, -1]) / own * scale[-1] / scale[0])


def weather_adjusted_slopes(hourly: DataFrame, pollutants: Sequence[str] = families.POLLUTANT_PARAMETERS, least_hours: int = 30) -> DataFrame:
    """Yearly rise or fall of each pollutant at equal weather: ``station, parameter, n_hours, trend_per_year``.

    ``hourly`` is the result of :func:`stationlake.operators.air_quality.hourly_means`.
    Over the hours that have the pollutant and all of ``INFLUENCES``, its mean is
    described as a constant plus a multiple of the time and of each influence,
    with the least sum of squares. The trend is null where time can't be told
    from the weather. Spark sums up the covariances in one pass; only those, one
    row for each series, are solved.
    """
    wide = to_wide(hourly.withColumnsRenamed({"hour_start": "ts", "mean_value": "value"}), [*INFLUENCES, *pollutants], ["station"])
    readings = F.array(*[F.struct(F.lit(c).alias("parameter"), F.col(c).alias("value")) for c in pollutants])
    years = F.timestamp_diff("HOUR", F.lit("2020-01-01").cast("timestamp_ntz"), F.col("ts")) / (24 * DAYS_A_YEAR)
    rows = wide.dropna(subset=INFLUENCES).select("station", years.alias("years"), *INFLUENCES, F.explode(readings).alias("reading"))
    rows = rows.select("station", "reading.*", "years", *INFLUENCES).where("value is not null")
    variables = ["years", *INFLUENCES, "value"]
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    spreads = F.array(*[F.covar_pop(variables[a], variables[b]) for a, b in pairs])
    sums = rows.groupBy(*SERIES).agg(F.count("*").alias("n_hours"), spreads.alias("spreads")).where(F.col("n_hours") >= least_hours)

    def solve(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            slopes = []
            for values in table.pop("spreads"):
                spread = np.zeros((len(variables), len(variables)))
                for (a, b), value in zip(pairs, values, strict=True):
                    spread[a, b] = spread[b, a] = value
                slopes.append(_slope(spread))
            yield table.assign(trend_per_year=pd.array(slopes, "Float64"))

    solved = sums.mapInPandas(solve, "station string, parameter string, n_hours long, trend_per_year double")
    return solved.withColumn("trend_per_year", near_zero_as_zero(F.col("trend_per_year")))
