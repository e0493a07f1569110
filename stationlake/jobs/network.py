"""Jobs that set readings against the weather, the limits, other stations and earlier editions.

The SQL constants state the same results for DuckDB over views named as the
input tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions import families, periods
from stationlake.jobs.air_quality import END, HOURLY_CTE, START, _in_schedule, _raw, publish_hourly_means_into
from stationlake.jobs.readings import LATEST_CTE
from stationlake.operators import air_quality as aq
from stationlake.operators import editions, limits, network, weather
from stationlake.operators import readings as rd
from stationlake.plans import summaries
from stationlake.session import landing_root
from stationlake.sources.tables import Tables

ALL_CODES = families.WEATHER_PARAMETERS + families.POLLUTANT_PARAMETERS
#: Days that the forecast job forecasts.
FORECAST_DAYS = dt.date(2025, 7, 1), dt.date(2025, 11, 30)
#: Arrival time up to which the older of two compared editions sees the feed.
OLD_EDITION = dt.datetime(2025, 12, 1)

DAYS_CTE = f"""{HOURLY_CTE},
days AS (SELECT station, parameter, CAST(hour_start AS DATE) AS day, avg(mean_value) AS mean FROM hourly GROUP BY 1, 2, 3)"""


def _hourly(spark: SparkSession, root: str) -> DataFrame:
    return aq.hourly_means(rd.latest_readings(_in_schedule(_raw(Tables(spark, root), aq.AVERAGED))))


_BEFORE = """(SELECT max_by(w.value, w.ts) FROM weather w WHERE w.station = p.station AND w.parameter = '{0}' AND w.ts < p.ts) AS "{0}\""""
WEATHER_BEFORE_READING_SQL = f"""WITH {LATEST_CTE},
weather AS (SELECT * FROM latest WHERE isfinite(value) AND parameter IN ('R', 'DD', 'VV', 'TMP', 'PRB', 'HR'))
SELECT p.station, p.ts, p.parameter, p.value,
  (SELECT max(w.ts) FROM weather w WHERE w.station = p.station AND w.ts < p.ts) AS weather_ts,
  {", ".join(_BEFORE.format(c) for c in families.WEATHER_PARAMETERS)}
FROM latest p
WHERE isfinite(p.value) AND p.station IN (SELECT station FROM station_catalog)
  AND p.parameter IN ('PM10', 'PM25', 'NO2', 'O3', 'SO2', 'CO', 'CO2')"""


def weather_before_reading(spark: SparkSession, root: str) -> DataFrame:
    """Each pollutant reading with the weather last measured before it."""
    return weather.weather_before(_raw(Tables(spark, root), ALL_CODES))


def weather_adjusted_trends(spark: SparkSession, root: str) -> DataFrame:
    """How much each pollutant rises or falls per year once the weather's influence is taken out."""
    return weather.weather_adjusted_slopes(_hourly(spark, root))


YEARLY_LIMIT_REPORT_SQL = f"""WITH {DAYS_CTE},
running AS (
  SELECT station, parameter, hour_start + to_hours(CAST(k AS INT)) AS h, avg(mean_value) AS m
  FROM hourly, range(8) t(k) WHERE parameter IN ('O3', 'CO') GROUP BY 1, 2, 3 HAVING count(*) >= 6),
figures AS (
  SELECT station, year(hour_start) AS year, parameter || '_HOUR' AS limit_name, mean_value AS v FROM hourly
  UNION ALL SELECT station, year(day), parameter || '_DAY', mean FROM days
  UNION ALL SELECT station, year(hour_start), parameter || '_YEAR', avg(mean_value) FROM hourly GROUP BY station, year(hour_start), parameter
  UNION ALL SELECT station, year(h), parameter || '_8H', max(m) FROM running WHERE h < TIMESTAMP '2025-12-01'
    GROUP BY station, parameter, year(h), CAST(h AS DATE)),
limits(limit_name, highest, allowed) AS (VALUES ('PM10_DAY', 50, 35), ('PM10_YEAR', 40, 0), ('PM25_YEAR', 25, 0),
  ('NO2_HOUR', 200, 18), ('NO2_YEAR', 40, 0), ('SO2_HOUR', 350, 24), ('SO2_DAY', 125, 3), ('O3_8H', 120, 25), ('CO_8H', 10, 0))
SELECT station, year, limit_name, count(*) AS n_figures, count(*) FILTER (v > highest + 1e-9) AS n_over,
  count(*) FILTER (v > highest + 1e-9) <= any_value(allowed) AS is_met
FROM figures JOIN limits USING (limit_name) GROUP BY 1, 2, 3"""


def yearly_limit_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether each station's air met the legal limits in each year, and how often it didn't."""
    return limits.limit_report(_hourly(spark, root), START, END)


IMPOSSIBLE_READINGS_SQL = f"""WITH {LATEST_CTE},
checked AS (
  SELECT r.*, u.unit, NOT isfinite(value) OR coalesce(value < min_value, false) OR coalesce(value > max_value, false) AS bad
  FROM sensor_readings r JOIN parameter_units u USING (parameter) WHERE value IS NOT NULL),
good AS (SELECT station, ts, parameter, max(struct_pack(l := loaded_at, v := value)).v AS replacement FROM checked WHERE NOT bad GROUP BY 1, 2, 3)
SELECT l.station, l.ts, l.parameter, l.value, u.unit, g.replacement
FROM latest l JOIN parameter_units u USING (parameter) LEFT JOIN good g ON g.station = l.station AND g.ts = l.ts AND g.parameter = l.parameter
WHERE l.value IS NOT NULL AND (NOT isfinite(l.value) OR coalesce(l.value < min_value, false) OR coalesce(l.value > max_value, false))"""


def impossible_readings(spark: SparkSession, root: str) -> DataFrame:
    """Current readings whose value can't be real, and the latest real one that could stand in."""
    t = Tables(spark, root)
    return limits.impossible_readings(t.sensor_readings, t.parameter_units)


def sensor_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of steady level against the rest of the network; a new one begins where a sensor jumps."""
    return network.level_shifts(network.network_offsets(network.day_means(_hourly(spark, root))))


SIMILAR_STATIONS_SQL = f"""WITH {DAYS_CTE},
pairs AS (
  SELECT a.station, a.parameter, b.station AS similar_station, count(*) AS n_days, corr(a.mean, b.mean) AS correlation
  FROM days a JOIN days b ON a.parameter = b.parameter AND a.day = b.day AND a.station <> b.station
  GROUP BY 1, 2, 3 HAVING count(*) >= 30 AND max(a.mean) - min(a.mean) > 1e-9 AND max(b.mean) - min(b.mean) > 1e-9),
best AS (SELECT *, max(correlation) OVER (PARTITION BY station, parameter) AS top FROM pairs)
SELECT station, parameter, similar_station, n_days, correlation FROM best WHERE correlation >= top - 1e-9
QUALIFY row_number() OVER (PARTITION BY station, parameter ORDER BY similar_station) = 1"""


def similar_stations(spark: SparkSession, root: str) -> DataFrame:
    """For each station and parameter, the other station whose day means move most alike."""
    return network.most_similar(network.day_means(_hourly(spark, root)))


def next_day_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of each station's next day, beside what was measured then."""
    return network.next_day_forecasts(network.day_means(_hourly(spark, root)), *FORECAST_DAYS)


def store_summaries_into(spark: SparkSession, root: str, target: str, first: dt.datetime = START, end: dt.datetime = END) -> None:
    """Summarize the months from ``first`` up to ``end`` into ``target``; other months stay."""
    raw = _raw(Tables(spark, root), aq.AVERAGED).where((F.col("ts") >= periods.wall_clock(first)) & (F.col("ts") < periods.wall_clock(end)))
    summaries.store_month_summaries(rd.latest_readings(raw).where(aq.is_finite(F.col("value"))), target)


def yearly_quantiles_from_months(spark: SparkSession, root: str) -> DataFrame:
    """Yearly median and 98th percentile per station and parameter, from summaries stored by month."""
    target = f"{landing_root(spark)}/month_summaries"
    store_summaries_into(spark, root, target)
    found = summaries.yearly_quantiles(spark, target, [0.5, 0.98])
    return found.select("station", "parameter", "year", "n", F.get("quantiles", F.lit(0)).alias("p50"), F.get("quantiles", F.lit(1)).alias("p98"))


_OLD_CTE, _NEW_CTE = (
    HOURLY_CTE.replace("sensor_readings", source).replace("latest", f"{name}_latest").replace("hourly AS", f"{name} AS")
    for name, source in (("old", "(SELECT * FROM sensor_readings WHERE loaded_at < TIMESTAMP '2025-12-01')"), ("new", "sensor_readings"))
)
HOURLY_EDITION_CHANGES_SQL = f"""WITH {_OLD_CTE}, {_NEW_CTE}
SELECT station, hour_start, parameter,
  CASE WHEN o.n_values IS NULL THEN 'added' WHEN n.n_values IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.n_values AS old_n_values, o.mean_value AS old_mean, n.n_values AS new_n_values, n.mean_value AS new_mean
FROM old o FULL JOIN new n USING (station, hour_start, parameter)
WHERE o.n_values IS NULL OR n.n_values IS NULL OR o.n_values <> n.n_values OR abs(o.mean_value - n.mean_value) > 1e-9"""


def hourly_edition_changes(spark: SparkSession, root: str) -> DataFrame:
    """Publish the hourly table as it was on 1 December 2025 and as it is now, and list what differs."""
    target = f"{landing_root(spark)}/compared-{uuid.uuid4().hex}"
    old = publish_hourly_means_into(spark, root, target, loaded_before=OLD_EDITION)
    return editions.edition_changes(old, publish_hourly_means_into(spark, root, target))
