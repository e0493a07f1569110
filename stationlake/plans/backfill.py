"""Landing jobs: monthly backfill, catch-up, forced reruns and request batches.

Every job follows the same steps for any number of stations and months:
plan or take requests, key them, drop what is already landed, extract the
current readings for what is left in one join, write bronze, then the
manifest. Nothing loops over months or stations on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions import families, periods
from stationlake.functions.naming import KEY_COLUMNS
from stationlake.operators import extraction, landing
from stationlake.operators import readings as rd
from stationlake.operators import requests as rq
from stationlake.operators.joins import broadcast_if_small
from stationlake.session import cut_lineage

ALL_CODES = families.WEATHER_PARAMETERS + families.POLLUTANT_PARAMETERS


def planned_keys(
    spark: SparkSession,
    catalog: DataFrame,
    start: dt.date = periods.SCHEDULE_START,
    end: dt.date = periods.SCHEDULE_END,
    months: Sequence[dt.date] | None = None,
    kept_only: bool = True,
) -> DataFrame:
    """The schedule's whole-month requests, keyed.

    ``seq, station, family, date_from, date_to, start_ts, end_ts`` and the key
    columns. Stations whose slug is empty or shared are left out unless
    ``kept_only`` is false. ``months`` narrows the plan to chosen month starts.
    The plan (stations x months x families rows) is materialized once in the
    checkpoint folder, since every later step joins or counts it.
    """
    plan = rq.plan_monthly_requests(spark, catalog, start, end)
    if months is not None:
        plan = plan.where(F.col("date_from").isin([m.replace(day=1) for m in months]))
    slugs = rq.kept_stations(catalog) if kept_only else rq.station_slugs(catalog)
    kept = broadcast_if_small(slugs.select("station", "station_slug"))
    keyed = plan.join(kept, "station")
    return cut_lineage(keyed.select(
        "seq",
        "station",
        "family",
        "date_from",
        "date_to",
        periods.period_start(F.col("date_from"), F.col("time_from")).alias("start_ts"),
        periods.period_end(F.col("date_to"), F.col("time_to")).alias("end_ts"),
        F.year("date_from").alias("year"),
        F.month("date_from").alias("month"),
        "station_slug",
    ))


def current_readings_for(raw: DataFrame, keyed: DataFrame, codes: Sequence[str] = ALL_CODES) -> DataFrame:
    """Current readings that ``keyed`` requests can select.

    The raw feed is narrowed before the dedupe shuffle: to the family codes and
    the requests' overall time span (literal bounds that reach the Parquet
    scan), and to the stations, parameter lists and months that requests ask for (a
    semi join, broadcast when small), so keys that are done cost no shuffle.
    All filters are on the reading key and do not change which row is current.
    """
    span = keyed.agg(F.min("start_ts").alias("lo"), F.max("end_ts").alias("hi")).first()
    narrowed = raw.where(F.col("parameter").isin(list(codes)))
    if span is not None and span["lo"] is not None:
        lo, hi = periods.wall_clock(span["lo"]), periods.wall_clock(span["hi"])
        narrowed = narrowed.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    asked = broadcast_if_small(extraction.request_buckets(keyed).select(*extraction.BUCKET).distinct())
    return rd.latest_readings(extraction.with_bucket(narrowed).join(asked, extraction.BUCKET, "left_semi"))


def land_requests(spark: SparkSession, raw: DataFrame, keyed: DataFrame, root: str) -> DataFrame:
    """Extract and land keyed requests (one per key); returns their manifest rows."""
    current = current_readings_for(raw, keyed)
    rows = extraction.extract(current, keyed)
    keys = keyed.select(*KEY_COLUMNS, "seq", "date_from", "date_to")
    return landing.land_rows(spark, root, rows, keys)


def manifest_for(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """Manifest rows of ``keys`` as recorded under ``root``."""
    return landing.read_manifest(spark, root).join(keys.select(*KEY_COLUMNS), KEY_COLUMNS, "left_semi")


def monthly_backfill(
    spark: SparkSession,
    catalog: DataFrame,
    raw: DataFrame,
    root: str,
    start: dt.date = periods.SCHEDULE_START,
    end: dt.date = periods.SCHEDULE_END,
    months: Sequence[dt.date] | None = None,
    done: DataFrame | None = None,
    force: bool = False,
) -> DataFrame:
    """Land every kept station's weather and pollutant months that are pending.

    A key is pending unless the manifest under ``root`` holds it (or, with
    ``force``, always) and unless ``done`` (key columns) lists it. With nothing
    pending nothing is written. Returns the manifest rows of the planned keys
    after the run: ``K, seq, date_from, date_to, n_rows``.
    """
    plan = planned_keys(spark, catalog, start, end, months)
    pending = plan
    if not force:
        pending = pending.join(landing.read_manifest(spark, root).select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
    if done is not None:
        pending = pending.join(done.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_anti")
    pending = cut_lineage(pending)
    if not pending.isEmpty():
        land_requests(spark, raw, pending, root)
    return manifest_for(spark, root, plan)


def catch_up(spark: SparkSession, catalog: DataFrame, raw: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """Land the planned keys whose scheduler task never succeeded.

    Keys landed by an earlier catch-up under ``root`` are done too, so an
    immediate restart lands nothing. Returns the manifest rows landed now.
    """
    from stationlake.operators.runs import done_keys

    done = done_keys(runs, catalog).select("station", "year", "month", "family")
    plan = planned_keys(spark, catalog)
    pending = plan.join(done, ["station", "year", "month", "family"], "left_anti").join(
        landing.read_manifest(spark, root).select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti"
    )
    pending = cut_lineage(pending)
    if pending.isEmpty():
        return landing.read_manifest(spark, root).limit(0)
    return land_requests(spark, raw, pending, root)


def forced_rerun(
    spark: SparkSession, catalog: DataFrame, raw: DataFrame, root: str, months: Sequence[dt.date]
) -> DataFrame:
    """Re-land ``months`` for all kept stations, replacing exactly those keys.

    Bronze of each rerun key is replaced (cleared when it now has no rows) and
    its manifest row rewritten; all other keys are left as they are. Returns
    the new manifest rows.
    """
    keyed = planned_keys(spark, catalog, months=months)
    if keyed.isEmpty():
        return landing.read_manifest(spark, root).limit(0)
    return land_requests(spark, raw, keyed, root)


def run_request_queue(
    spark: SparkSession, requests: DataFrame, catalog: DataFrame, raw: DataFrame, root: str
) -> DataFrame:
    """Process a request table as one batch.

    Requests with an error (normalization, station resolution or an empty
    slug) go to ``root/quarantine/requests`` with their reason. Among the
    rest, the highest ``seq`` per landing key wins; its period and family
    select the key's rows, even across months. Bronze partitions of winning
    keys are replaced, then the manifest is written. Returns the winners'
    manifest rows.
    """
    bad = rq.request_errors(requests, catalog)
    bad.write.mode("overwrite").parquet(f"{root.rstrip('/')}/quarantine/requests")
    keyed = rq.landing_keys(requests, catalog)
    winners = rq.latest_per_key(
        keyed.select("seq", "station", "family", "date_from", "date_to", "start_ts", "end_ts", *KEY_COLUMNS),
        KEY_COLUMNS,
        ["seq"],
    )
    winners = cut_lineage(winners)
    if winners.isEmpty():
        return landing.read_manifest(spark, root).limit(0)
    return land_requests(spark, raw, winners, root)


def rebuild_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the manifest from bronze after it was lost, and write it back.

    One row per key with at least one bronze row, dated with its calendar
    month. Keys that landed empty cannot be told from keys never landed, so a
    later catch-up treats them as pending.
    """
    counts = landing.read_bronze(spark, root).groupBy(*KEY_COLUMNS).count()
    first = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    rebuilt = counts.select(
        *KEY_COLUMNS,
        F.lit(None).cast("long").alias("seq"),
        first.alias("date_from"),
        F.last_day(first).alias("date_to"),
        F.col("count").alias("n_rows"),
    )
    rebuilt = cut_lineage(rebuilt)
    landing.update_manifest(spark, root, rebuilt)
    return rebuilt
