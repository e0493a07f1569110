"""Stored monthly summaries of readings, from which longer periods are put together.

One KLL sketch for each station, parameter and month takes the place of its
readings. Sketches merge, so a year needs twelve of them and no reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.air_quality import SERIES

#: Size of the sketches; ranks are off by 0.4 % of the readings at most, with 99 % confidence.
SKETCH_SIZE = 800


def store_month_summaries(values: DataFrame, target: str) -> None:
    """Summarize ``values`` (``station, parameter, ts, value``) by month into the table ``target``.

    Months that occur in ``values`` are replaced whole; all others stay as they are."""
    months = values.groupBy(*SERIES, F.year("ts").alias("year"), F.month("ts").alias("month"))
    summaries = months.agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    summaries.repartition("year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "year", "month"
    ).parquet(target)


def yearly_quantiles(spark: SparkSession, target: str, shares: Sequence[float]) -> DataFrame:
    """``station, parameter, year, n, quantiles`` from stored summaries alone, one quantile for each share."""
    merged = (
        spark.read.parquet(target)
        .groupBy(*SERIES, "year")
        .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    )
    ranks = F.array(*[F.lit(float(s)) for s in shares])
    return merged.select(*SERIES, "year", "n", F.kll_sketch_get_quantile_double("sketch", ranks).alias("quantiles"))
