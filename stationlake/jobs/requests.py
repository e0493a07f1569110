"""Jobs over extraction requests: validation, resolution, keys and plan checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions import periods
from stationlake.functions.naming import KEY_COLUMNS, landing_key
from stationlake.functions.text import compare_form
from stationlake.operators import requests as rq
from stationlake.operators.joins import broadcast_if_small
from stationlake.operators.runs import successful_tasks
from stationlake.sources.tables import Tables

EPOCH = dt.datetime(1970, 1, 1)


def normalize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed request fields as family, dates, default times, a period and an error."""
    n = rq.normalize_requests(Tables(spark, root).scrape_requests)
    return n.select(
        "seq", "family", "date_from", "date_to", "time_from", "time_to", "start_ts", "end_ts", "error"
    )


def resolve_station_text(spark: SparkSession, root: str) -> DataFrame:
    """Each request's typed station text replaced by the one catalog name containing it."""
    t = Tables(spark, root)
    r = rq.resolve_stations(t.scrape_requests, t.station_catalog)
    return r.select("seq", "station", "n_matches", F.col("station_error").alias("error"))


def expand_request_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Each request's family as its ordered parameter list, one row per parameter."""
    requests = Tables(spark, root).scrape_requests.select("seq", F.upper("family").alias("family"))
    return rq.expand_parameters(requests).select("seq", "family", "parameter", "position")


def plan_monthly_requests(spark: SparkSession, root: str) -> DataFrame:
    """One whole-month request per month 2023-01 to 2025-11, catalog station and family."""
    plan = rq.plan_monthly_requests(spark, Tables(spark, root).station_catalog)
    return plan.select("seq", "station", "family", "date_from", "date_to", "time_from", "time_to")


def station_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog station's ASCII-safe slug, the file stem of its exports."""
    return rq.station_slugs(Tables(spark, root).station_catalog)


def request_landing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each valid request's landing key, from its start date, family and resolved station."""
    t = Tables(spark, root)
    return rq.landing_keys(t.scrape_requests, t.station_catalog).select(*["seq"] + KEY_COLUMNS + ["key"])


MONTH_WINDOWS_SQL = """
SELECT DISTINCT d AS date_from, CAST(d + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS date_to
FROM (SELECT CAST(try_strptime(date_from, '%Y-%m-%d') AS DATE) AS d FROM scrape_requests
      WHERE regexp_full_match(date_from, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'))
WHERE d IS NOT NULL"""


def month_windows(spark: SparkSession, root: str) -> DataFrame:
    """The inclusive one-month window of each distinct parsable start date."""
    starts = Tables(spark, root).scrape_requests.select(periods.parse_date(F.col("date_from")).alias("date_from"))
    distinct = starts.where(F.col("date_from").isNotNull()).distinct()
    return distinct.select("date_from", periods.month_window_end(F.col("date_from")).alias("date_to"))


def request_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Every request that cannot be run, with the first reason it fails."""
    t = Tables(spark, root)
    return rq.request_errors(t.scrape_requests, t.station_catalog)


def ambiguous_station_texts(spark: SparkSession, root: str) -> DataFrame:
    """Typed station texts that name no catalog station or several, with the names matched."""
    t = Tables(spark, root)
    texts = t.scrape_requests.where(F.col("station").isNotNull()).groupBy(F.col("station").alias("text")).agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    matches = rq.match_station_texts(texts.select("text"), t.station_catalog)
    per_text = matches.groupBy("text").agg(
        F.count(F.lit(1)).alias("n_matches"), F.sort_array(F.collect_list("station")).alias("matches")
    )
    out = texts.join(per_text, "text", "left").select(
        F.col("text").alias("station_text"),
        "n_requests",
        F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
        F.coalesce("matches", F.array().cast("array<string>")).alias("matches"),
    )
    return out.where(F.col("n_matches") != 1)


REPEATED_REQUESTS_SQL = """
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_requests,
       station, family, date_from, date_to, time_from, time_to
FROM scrape_requests
GROUP BY station, family, date_from, date_to, time_from, time_to HAVING count(*) > 1"""

TYPED_FIELDS = ["station", "family", "date_from", "date_to", "time_from", "time_to"]


def repeated_requests(spark: SparkSession, root: str) -> DataFrame:
    """Groups of requests that repeat one another field for field (null equals null)."""
    grouped = Tables(spark, root).scrape_requests.groupBy(*TYPED_FIELDS).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("n_requests")
    )
    return grouped.where(F.col("n_requests") > 1).select("first_seq", "last_seq", "n_requests", *TYPED_FIELDS)


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rq.landing_keys(t.scrape_requests, t.station_catalog)


def overlapping_request_periods(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of valid requests for one station and family whose periods overlap under different keys."""
    return rq.overlapping_periods(_keyed(spark, root))


def landing_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Landing keys that valid requests for different stations would overwrite."""
    keyed = _keyed(spark, root)
    per_station = keyed.groupBy("key", "station").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_station.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.sort_array(F.collect_list("station")).alias("stations"),
        F.sum("n").alias("n_requests"),
    )
    return per_key.where(F.col("n_stations") > 1)


def partial_period_requests(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests whose period is not one whole calendar month.

    ``replaces_full`` says whether an earlier request for the same key had a
    whole-month period, so landing this one shrinks what that key holds.
    """
    keyed = _keyed(spark, root)
    first = periods.month_start(F.col("start_ts")).cast("timestamp_ntz")
    whole = (F.col("start_ts") == first) & (F.col("end_ts") == F.add_months(first.cast("date"), 1).cast("timestamp_ntz"))
    flagged = keyed.withColumn("whole", whole)
    first_full = flagged.where("whole").groupBy("key").agg(F.min("seq").alias("first_full_seq"))
    partial = flagged.where(~F.col("whole")).join(first_full, "key", "left")
    return partial.select(
        "seq",
        "key",
        "start_ts",
        "end_ts",
        (F.col("first_full_seq").isNotNull() & (F.col("first_full_seq") < F.col("seq"))).alias("replaces_full"),
    )


def unrequested_plan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the monthly schedule that no valid request has asked for."""
    t = Tables(spark, root)
    plan = rq.plan_monthly_requests(spark, t.station_catalog)
    slugs = broadcast_if_small(rq.station_slugs(t.station_catalog).select("station", "station_slug"))
    planned = plan.join(slugs, "station").where(F.col("station_slug") != F.lit(""))
    planned = planned.select(
        "station",
        F.year("date_from").alias("year"),
        F.month("date_from").alias("month"),
        "family",
        landing_key(F.year("date_from"), F.month("date_from"), F.col("family"), F.col("station_slug")).alias("key"),
    )
    asked = rq.landing_keys(t.scrape_requests, t.station_catalog).select("key").distinct()
    return planned.join(asked, "key", "left_anti").select("station", "year", "month", "family", "key")


def catalog_load_validation(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with slugs, slug collisions and names contained in other names."""
    catalog = Tables(spark, root).station_catalog
    slugs = rq.station_slugs(catalog)
    same = slugs.groupBy("station_slug").agg(F.count(F.lit(1)).alias("n_same_slug"))
    forms = catalog.select("station_id", compare_form(F.col("station")).alias("sub"))
    containing = (
        forms.join(rq.substring_index(catalog, rq.typed_lengths(forms)), "sub").groupBy("station_id").agg(F.count(F.lit(1)).alias("n_containing"))
    )
    out = slugs.join(same, "station_slug").join(containing, "station_id", "left")
    return out.select(
        "station_id",
        "station",
        "station_slug",
        "n_same_slug",
        F.coalesce("n_containing", F.lit(0)).alias("n_containing"),
        ((F.col("station_slug") != F.lit("")) & (F.col("n_same_slug") == 1)).alias("usable"),
    )


def request_backlog_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Pending landing keys with their number of requests and the latest one's age in hours.

    Ages count up to the latest submission in the whole request table, so they
    don't depend on when the job runs.
    """
    t = Tables(spark, root)
    keyed = rq.landing_keys(t.scrape_requests, t.station_catalog)
    now = t.scrape_requests.agg(F.max("submitted_at")).first()[0]
    per_key = keyed.groupBy("key").agg(F.count("*").alias("n_requests"), F.max("submitted_at").alias("last_submitted_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("last_submitted_at"), periods.wall_clock(now or EPOCH)) / F.lit(3.6e9)
    return _pending(t, keyed).join(per_key, "key").select(
        "key", "seq", "n_requests", "last_submitted_at", age.alias("age_hours")
    )


def _pending(t: Tables, keyed: DataFrame) -> DataFrame:
    """The latest of the ``keyed`` requests for each key that the scheduler has not finished."""
    winners = rq.latest_per_key(keyed.select("key", "seq", "station", *KEY_COLUMNS), ["key"], ["seq"])
    done = successful_tasks(t.run_history).select("station", "year", "month", "family").distinct()
    return winners.join(done, ["station", "year", "month", "family"], "left_anti")


def pending_requests(spark: SparkSession, root: str) -> DataFrame:
    """Catch-up: the latest valid request of each key the scheduler has not finished."""
    t = Tables(spark, root)
    keyed = rq.landing_keys(t.scrape_requests, t.station_catalog)
    return _pending(t, keyed).select("seq", *KEY_COLUMNS, "key")


def requests_without_download(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests with no usable download yet (empty content counts as one)."""
    t = Tables(spark, root)
    keyed = rq.landing_keys(t.scrape_requests, t.station_catalog)
    fetched = t.downloads.where(F.col("content").isNotNull()).select("seq").distinct()
    return keyed.join(fetched, "seq", "left_anti").select("seq", "key", "submitted_at")
