"""Jobs over the scheduler's run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import runs
from stationlake.operators.joins import broadcast_if_small
from stationlake.sources.tables import Tables

RUN_HISTORY_LATEST_STATE_SQL = """
SELECT dag_id, run_id, task_id, station, logical_date, try_number, state, start_date, end_date, n_attempts
FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, run_id, task_id ORDER BY try_number DESC) AS rn,
             count(*) OVER (PARTITION BY dag_id, run_id, task_id) AS n_attempts
      FROM (SELECT DISTINCT * FROM run_history))
WHERE rn = 1"""


def run_history_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every scheduled task: its latest attempt and the attempt count."""
    latest = runs.latest_task_state(Tables(spark, root).run_history)
    return latest.select(
        "dag_id", "run_id", "task_id", "station", "logical_date", "try_number", "state", "start_date", "end_date", "n_attempts"
    )


def blocked_pollutant_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Monthly runs whose weather task has not succeeded, blocking the pollutant task."""
    return runs.blocked_pollutant_tasks(Tables(spark, root).run_history).select(
        "dag_id", "run_id", "station", "logical_date", "meteo_state", "contaminante_state"
    )


STALE_KEYS_FOR_RERUN_SQL = """
WITH landed AS (
  SELECT station, CAST(year(logical_date) AS INT) AS year, CAST(month(logical_date) AS INT) AS month,
         CASE task_id WHEN 'web_scrapers.scraper_meteo' THEN 'METEO' ELSE 'CONTAMINANTE' END AS family,
         max(end_date) AS landed_at
  FROM run_history
  WHERE state = 'success' AND end_date IS NOT NULL
    AND task_id IN ('web_scrapers.scraper_meteo', 'web_scrapers.scraper_contaminante')
  GROUP BY 1, 2, 3, 4)
SELECT l.station, l.year, l.month, l.family, l.landed_at, count(*) AS n_late, max(r.loaded_at) AS last_loaded_at
FROM landed l
JOIN (SELECT DISTINCT parameter, family FROM parameter_codes) p ON p.family = l.family
JOIN sensor_readings r ON r.station = l.station AND r.parameter = p.parameter
  AND year(r.ts) = l.year AND month(r.ts) = l.month AND r.loaded_at > l.landed_at
GROUP BY 1, 2, 3, 4, 5"""


def stale_keys_for_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Station-month-family keys that landed before some of their readings arrived.

    The landed keys (one per successful task) are small and broadcast; the
    feed is joined map-side and counted with partial aggregation.
    """
    t = Tables(spark, root)
    landed = (
        runs.successful_tasks(t.run_history)
        .where(F.col("end_date").isNotNull())
        .groupBy("station", "year", "month", "family")
        .agg(F.max("end_date").alias("landed_at"))
    )
    codes = broadcast_if_small(t.parameter_codes.select("parameter", "family").dropDuplicates(["parameter"]))
    raw = t.sensor_readings.join(codes, "parameter").select(
        "station", "family", F.year("ts").alias("year"), F.month("ts").alias("month"), "loaded_at"
    )
    late = raw.join(broadcast_if_small(landed), ["station", "year", "month", "family"]).where(
        F.col("loaded_at") > F.col("landed_at")
    )
    return late.groupBy("station", "year", "month", "family", "landed_at").agg(
        F.count(F.lit(1)).alias("n_late"), F.max("loaded_at").alias("last_loaded_at")
    )
