"""Answer many requests against the readings in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions import families, periods
from stationlake.functions.naming import KEY_COLUMNS
from stationlake.operators.joins import broadcast_if_small


#: What a reading and a request that may cover it have in common.
BUCKET = ["station", "pollutant", "bucket"]


def request_buckets(keyed: DataFrame) -> DataFrame:
    """One row per request and calendar month its period touches.

    ``keyed`` holds ``seq, station, family, start_ts, end_ts`` and the key
    columns. ``pollutant`` tells which of the two parameter lists a request
    selects, so that it needs no row for each parameter. A reversed or empty
    period has no months and selects nothing.
    """
    return keyed.select(
        "seq",
        "station",
        *KEY_COLUMNS,
        "start_ts",
        "end_ts",
        families.selects_pollutants(F.col("family")).alias("pollutant"),
        F.explode(periods.month_starts_between(F.col("start_ts"), F.col("end_ts"))).alias("bucket"),
    )


def with_bucket(readings: DataFrame) -> DataFrame:
    """Readings with the parameter list and the month that requests are matched by."""
    return readings.withColumns(
        {"pollutant": families.is_pollutant(F.col("parameter")), "bucket": periods.month_start(F.col("ts"))}
    )


def extract(current: DataFrame, keyed: DataFrame) -> DataFrame:
    """Tag each current reading with every request that covers it.

    ``current`` holds ``station, ts, parameter, value`` (one row per reading
    key). A request covers a reading of its resolved station, of a parameter in
    its family's list, with ``start_ts <= ts < end_ts``. Output: ``seq``, the
    request's key columns, ``ts, parameter, value``. The key comes from the
    request's start date even when ``ts`` lies in a later month.

    The range condition becomes an equi-join on station, parameter list and month
    bucket plus a residual filter. The request side is broadcast when its
    checked row count is small; otherwise both sides shuffle on the join keys
    and AQE splits skewed buckets.
    """
    buckets = broadcast_if_small(request_buckets(keyed))
    rows = with_bucket(current.select("station", "ts", "parameter", "value"))
    joined = rows.join(buckets, BUCKET).where(
        (F.col("ts") >= F.col("start_ts")) & (F.col("ts") < F.col("end_ts"))
    )
    return joined.select("seq", *KEY_COLUMNS, "ts", "parameter", "value")
