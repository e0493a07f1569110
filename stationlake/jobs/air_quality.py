"""Jobs that turn the readings feed into tables for air-quality work.

The SQL constants state the same results for DuckDB over views named as the
input tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions import families, periods
from stationlake.jobs.readings import LATEST_CTE
from stationlake.operators import air_quality as aq
from stationlake.operators import readings as rd
from stationlake.operators.joins import broadcast_if_small
from stationlake.session import landing_root
from stationlake.sources.tables import Tables

#: The monthly schedule's months, January 2023 to November 2025.
START, END = dt.datetime(2023, 1, 1), dt.datetime(2025, 12, 1)
#: Pollutants whose limits refer to 8-hour means.
EIGHT_HOUR_POLLUTANTS = ["O3", "CO"]


def _raw(t: Tables, codes: list[str]) -> DataFrame:
    """Readings of catalog stations with one of ``codes``, as delivered."""
    stations = broadcast_if_small(t.station_catalog.select("station"))
    return rd.filter_parameters(t.sensor_readings, codes).join(stations, "station", "left_semi")


def _in_schedule(raw: DataFrame) -> DataFrame:
    return raw.where((F.col("ts") >= periods.wall_clock(START)) & (F.col("ts") < periods.wall_clock(END)))


HOURLY_CTE = f"""{LATEST_CTE},
hourly AS (
  SELECT station, date_trunc('hour', ts) AS hour_start, parameter, count(*) AS n_values,
    CASE WHEN abs(avg(value)) <= 1e-9 THEN 0 ELSE avg(value) END AS mean_value
  FROM latest
  WHERE station IN (SELECT station FROM station_catalog) AND isfinite(value)
    AND parameter IN ('R', 'VV', 'TMP', 'PRB', 'HR', 'PM10', 'PM25', 'NO2', 'O3', 'SO2', 'CO', 'CO2')
    AND ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-12-01'
  GROUP BY 1, 2, 3)"""

PUBLISH_HOURLY_MEANS_SQL = f"WITH {HOURLY_CTE} SELECT * FROM hourly"


def publish_hourly_means_into(
    spark: SparkSession, root: str, target: str, loaded_before: dt.datetime | None = None
) -> DataFrame:
    """Write the hourly means as a new edition of the table ``target`` and read it back.

    With ``loaded_before`` the edition sees only what had arrived by then.

    Editions are folders ``edition=<UTC time>-<random>``, split by year. Earlier
    ones stay, so jobs that still read them aren't disturbed; see
    :func:`published_hourly_means`.
    """
    raw = _in_schedule(_raw(Tables(spark, root), aq.AVERAGED))
    if loaded_before:
        raw = raw.where(F.col("loaded_at") < periods.wall_clock(loaded_before))
    hourly = aq.hourly_means(rd.latest_readings(raw))
    edition = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = f"{target.rstrip('/')}/edition={edition}"
    hourly.withColumn("year", F.year("hour_start")).repartition("year", "station").write.partitionBy("year").parquet(path)
    return spark.read.parquet(path).drop("year")


def published_hourly_means(spark: SparkSession, target: str) -> DataFrame:
    """The latest edition of the hourly table in the folder ``target``."""
    editions = spark.read.parquet(target)
    latest = editions.agg(F.max("edition")).first()[0]
    return editions.where(F.col("edition") == latest).drop("edition", "year")


def publish_hourly_means(spark: SparkSession, root: str) -> DataFrame:
    """Publish one mean per station, hour and parameter as a table under the landing root."""
    return publish_hourly_means_into(spark, root, f"{landing_root(spark)}/hourly_means")


DAILY_MAX_8H_MEANS_SQL = f"""WITH {HOURLY_CTE},
running AS (
  SELECT station, parameter, hour_start + to_hours(CAST(k AS INT)) AS h, avg(mean_value) AS m
  FROM hourly, range(8) t(k) WHERE parameter IN ('O3', 'CO')
  GROUP BY 1, 2, 3 HAVING count(*) >= 6)
SELECT station, parameter, CAST(h AS DATE) AS day, count(*) AS n_means, max(m) AS max_8h_mean
FROM running WHERE h < TIMESTAMP '2025-12-01' GROUP BY 1, 2, 3"""


def daily_max_8h_means(spark: SparkSession, root: str) -> DataFrame:
    """Each day's highest 8-hour running mean of ozone and carbon monoxide per station."""
    hourly = aq.hourly_means(rd.latest_readings(_in_schedule(_raw(Tables(spark, root), EIGHT_HOUR_POLLUTANTS))))
    return aq.daily_max_running_means(hourly, START, END).withColumnRenamed("max_mean", "max_8h_mean")


POLLUTION_ROSE_SQL = f"""WITH {LATEST_CTE},
wind AS (SELECT station, ts, CASE WHEN value = 360 THEN 0 ELSE value END AS d FROM latest
         WHERE parameter = 'DD' AND value >= 0 AND value <= 360)
SELECT l.station, l.parameter,
  CASE WHEN d < 22.5 OR d >= 337.5 THEN 'N' WHEN d < 67.5 THEN 'NE' WHEN d < 112.5 THEN 'E' WHEN d < 157.5 THEN 'SE'
       WHEN d < 202.5 THEN 'S' WHEN d < 247.5 THEN 'SW' WHEN d < 292.5 THEN 'W' ELSE 'NW' END AS sector,
  count(*) AS n_pairs, avg(l.value) AS mean_value
FROM latest l JOIN wind w ON w.station = l.station AND w.ts = l.ts
WHERE l.station IN (SELECT station FROM station_catalog) AND isfinite(l.value)
  AND l.parameter IN ('PM10', 'PM25', 'NO2', 'O3', 'SO2', 'CO', 'CO2')
GROUP BY 1, 2, 3"""


def pollution_rose(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each pollutant per station and wind sector, to show where pollution comes from."""
    codes = [aq.WIND_DIRECTION, *families.POLLUTANT_PARAMETERS]
    return aq.pollution_by_wind(_raw(Tables(spark, root), codes)).select(
        "station", "parameter", "sector", "n_pairs", "mean_value"
    )


POLLUTANT_YEARLY_TRENDS_SQL = f"""WITH {LATEST_CTE},
monthly AS (
  SELECT station, parameter, year(ts) AS y, month(ts) AS m, avg(value) AS mean FROM latest
  WHERE station IN (SELECT station FROM station_catalog) AND isfinite(value)
    AND parameter IN ('PM10', 'PM25', 'NO2', 'O3', 'SO2', 'CO', 'CO2')
    AND ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-12-01'
  GROUP BY 1, 2, 3, 4),
slopes AS (
  SELECT a.station, a.parameter, (b.mean - a.mean) / (b.y - a.y) AS slope
  FROM monthly a JOIN monthly b ON a.station = b.station AND a.parameter = b.parameter AND a.m = b.m AND a.y < b.y)
SELECT station, parameter, count(*) AS n_slopes,
  CASE WHEN abs(median(slope)) <= 1e-9 THEN 0 ELSE median(slope) END AS trend_per_year
FROM slopes GROUP BY 1, 2"""


def pollutant_yearly_trends(spark: SparkSession, root: str) -> DataFrame:
    """How much each pollutant rises or falls per year at each station, whatever the season."""
    raw = _in_schedule(_raw(Tables(spark, root), families.POLLUTANT_PARAMETERS))
    return aq.yearly_trends(rd.latest_readings(raw))


STUCK_SENSOR_RUNS_SQL = f"""WITH {LATEST_CTE},
marked AS (
  SELECT station, parameter, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
    row_number() OVER (PARTITION BY station, parameter ORDER BY ts) AS place
  FROM latest
  WHERE station IN (SELECT station FROM station_catalog) AND parameter IN (SELECT parameter FROM parameter_codes)),
placed AS (
  SELECT *, place - row_number() OVER (PARTITION BY station, parameter, v ORDER BY ts) AS run
  FROM marked)
SELECT station, parameter, min(ts) AS run_start, max(ts) AS run_end, v AS value, count(*) AS n_readings
FROM placed WHERE v IS NOT NULL
GROUP BY station, parameter, v, run HAVING count(*) >= 12"""


def stuck_sensor_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of 12 readings or more in which a station reports exactly the same value."""
    codes = families.WEATHER_PARAMETERS + families.POLLUTANT_PARAMETERS
    raw = _raw(Tables(spark, root), codes).withColumn("day", F.to_date("ts"))
    return aq.constant_runs(rd.latest_readings(raw, extra_keys=["day"]))
