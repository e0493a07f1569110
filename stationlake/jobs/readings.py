"""Jobs over the readings feed: current readings, filters, shapes and profiles.

Each job takes ``(spark, tables_root)`` and returns a DataFrame. The SQL
constants beside them state the same results for DuckDB over views named as
the input tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions import families, periods
from stationlake.functions.naming import KEY_COLUMNS, key_string
from stationlake.operators import extraction
from stationlake.operators import readings as rd
from stationlake.operators import requests as rq
from stationlake.operators.joins import broadcast_if_small
from stationlake.plans import backfill
from stationlake.session import landing_root
from stationlake.sources.tables import Tables

ALL_CODES = families.WEATHER_PARAMETERS + families.POLLUTANT_PARAMETERS
# The station sampled far more often than the others: the default workload.
HOT_STATION = "Avda. de la Alameda Baja (El Cañaveral)"
# Example station filter: a name that is also a prefix of another station's name.
EXAMPLE_STATION = "Plaza Mirasol"
# Example request period with non-default times.
EXAMPLE_PERIOD = ("2025-09-01", "2025-09-30", "08:00", "20:00")

# Current reading per station, ts and parameter (a CTE the other SQL reuses).
LATEST_CTE = """
latest AS (
  SELECT station, ts, parameter, value, loaded_at, n_raw FROM (
    SELECT *,
      row_number() OVER (PARTITION BY station, ts, parameter
                         ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn,
      count(*) OVER (PARTITION BY station, ts, parameter) AS n_raw
    FROM sensor_readings) WHERE rn = 1
)"""

READINGS_LATEST_VERSION_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"


def _codes(t: Tables) -> DataFrame:
    return broadcast_if_small(t.parameter_codes.select("family", "parameter", "position").dropDuplicates(["parameter"]))


def readings_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """One current reading per station, time and parameter, with its raw count."""
    t = Tables(spark, root)
    return rd.latest_readings(t.sensor_readings).select(
        "station", "ts", "parameter", "value", "loaded_at", "n_raw"
    )


FILTER_PERIOD_SQL = """
SELECT * FROM sensor_readings
WHERE ts >= TIMESTAMP '2025-09-01 08:00:00' AND ts < TIMESTAMP '2025-09-30 20:01:00'"""


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings inside one request period (2025-09-01 08:00 to 2025-09-30 20:00)."""
    return rd.filter_period(Tables(spark, root).sensor_readings, *EXAMPLE_PERIOD)


FILTER_STATION_SQL = "SELECT * FROM sensor_readings WHERE station = 'Plaza Mirasol'"


def filter_station(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings of one exact station name."""
    return rd.filter_station(Tables(spark, root).sensor_readings, EXAMPLE_STATION)


FILTER_FAMILY_PARAMETERS_SQL = """
SELECT * FROM sensor_readings
WHERE parameter IN (SELECT parameter FROM parameter_codes WHERE family = 'CONTAMINANTE')"""


def filter_family_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings of the pollutant family's codes, matched exactly."""
    t = Tables(spark, root)
    codes = t.parameter_codes.where(F.col("family") == F.lit(families.POLLUTANT)).select("parameter").distinct()
    return t.sensor_readings.join(broadcast_if_small(codes), "parameter", "left_semi").select(
        "station", "ts", "parameter", "value", "loaded_at"
    )


def _wide_sql(codes: list[str]) -> str:
    cols = ",\n  ".join(f"max(value) FILTER (WHERE parameter = '{c}') AS {c}" for c in codes)
    in_list = ", ".join(f"'{c}'" for c in codes)
    return f"""WITH {LATEST_CTE}
SELECT station, ts,
  {cols}
FROM latest WHERE parameter IN ({in_list}) GROUP BY station, ts"""


WIDE_READINGS_SQL = _wide_sql(families.POLLUTANT_PARAMETERS)
WEATHER_WIDE_BY_STATION_SQL = _wide_sql(families.WEATHER_PARAMETERS)


def _wide(spark: SparkSession, root: str, codes: list[str]) -> DataFrame:
    return rd.latest_wide(Tables(spark, root).sensor_readings, codes, ["station"])


def wide_readings(spark: SparkSession, root: str) -> DataFrame:
    """Pollutant readings in the export's shape: one row per station and ts."""
    return _wide(spark, root, families.POLLUTANT_PARAMETERS)


def weather_wide_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Weather readings in the export's shape: one row per station and ts."""
    return _wide(spark, root, families.WEATHER_PARAMETERS)


CONFLICTING_READINGS_SQL = f"""WITH {LATEST_CTE}
SELECT r.station, r.ts, r.parameter, count(*) AS n_raw,
  count(DISTINCT r.value) + max(CASE WHEN r.value IS NULL THEN 1 ELSE 0 END) AS n_values,
  min(r.value) AS min_value, max(r.value) AS max_value,
  min(r.loaded_at) AS first_loaded_at, max(r.loaded_at) AS last_loaded_at,
  any_value(l.value) AS final_value
FROM sensor_readings r JOIN latest l USING (station, ts, parameter)
GROUP BY r.station, r.ts, r.parameter
HAVING count(DISTINCT r.value) + max(CASE WHEN r.value IS NULL THEN 1 ELSE 0 END) > 1"""


def conflicting_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings delivered more than once with different values, and the value kept.

    Grouping by reading key and value first makes the distinct-value count a
    plain count; both aggregations combine copies map-side before they shuffle.
    """
    raw = Tables(spark, root).sensor_readings
    per_value = raw.groupBy(*rd.READING_KEY, "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    grouped = per_value.groupBy(*rd.READING_KEY).agg(
        F.sum("n").alias("n_raw"),
        F.count(F.lit(1)).alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.max(F.struct("last_loaded_at", F.col("value").isNotNull().alias("has_value"), "value")).alias("_final"),
    )
    return grouped.where(F.col("n_values") > 1).withColumn("final_value", F.col("_final.value")).drop("_final")


OUT_OF_WINDOW_READINGS_SQL = """
SELECT station, CAST(date_trunc('month', ts) AS DATE) AS month_start, count(*) AS n_rows
FROM sensor_readings
WHERE ts < TIMESTAMP '2023-01-01' OR ts >= TIMESTAMP '2025-12-01'
GROUP BY ALL"""


def out_of_window_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows outside the monthly schedule, per station and month."""
    start = dt.datetime.combine(periods.SCHEDULE_START, dt.time())
    end_month = periods.SCHEDULE_END
    end = dt.datetime(end_month.year + end_month.month // 12, end_month.month % 12 + 1, 1)
    raw = Tables(spark, root).sensor_readings
    outside = raw.where((F.col("ts") < periods.wall_clock(start)) | (F.col("ts") >= periods.wall_clock(end)))
    return outside.groupBy("station", periods.month_start(F.col("ts")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


UNKNOWN_PARAMETER_READINGS_SQL = """
SELECT parameter, count(*) AS n_rows, count(DISTINCT station) AS n_stations,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM sensor_readings WHERE parameter NOT IN (SELECT parameter FROM parameter_codes)
GROUP BY parameter"""


def unknown_parameter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Profile of parameter codes that belong to neither family."""
    t = Tables(spark, root)
    unknown = t.sensor_readings.join(_codes(t).select("parameter"), "parameter", "left_anti")
    per_station = unknown.groupBy("parameter", "station").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return per_station.groupBy("parameter").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_stations"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


FEED_ARRIVALS_BY_DAY_SQL = """
SELECT CAST(loaded_at AS DATE) AS arrival_date, count(*) AS n_rows,
  count(*) FILTER (WHERE loaded_at > ts + INTERVAL 24 HOUR) AS n_late,
  count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM sensor_readings GROUP BY 1"""


def feed_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows, late rows and null values per arrival day."""
    raw = Tables(spark, root).sensor_readings
    return raw.groupBy(F.col("loaded_at").cast("date").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(rd.is_late(F.col("loaded_at"), F.col("ts")), 1)).alias("n_late"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_values"),
    )


PARAMETER_COUNTS_BY_MONTH_SQL = f"""WITH {LATEST_CTE}
SELECT l.station, CAST(date_trunc('month', l.ts) AS DATE) AS month_start, l.parameter,
  any_value(p.family) AS family, count(*) AS n_readings, count(*) FILTER (WHERE l.value IS NULL) AS n_null
FROM latest l
JOIN (SELECT DISTINCT parameter, family FROM parameter_codes) p USING (parameter)
WHERE l.station IN (SELECT station FROM station_catalog)
GROUP BY 1, 2, 3"""


def _catalog_current(t: Tables, extra_keys=()) -> DataFrame:
    """Current readings of catalog stations and family codes, with the code's family."""
    codes = _codes(t)
    stations = broadcast_if_small(t.station_catalog.select("station"))
    raw = t.sensor_readings.join(stations, "station", "left_semi").join(
        codes.select("parameter"), "parameter", "left_semi"
    )
    if extra_keys:
        raw = raw.withColumns(extra_keys)
    current = rd.latest_readings(raw, extra_keys=list(extra_keys))
    return current.join(codes.select("parameter", "family"), "parameter")


def parameter_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Current readings and nulls per catalog station, month and family parameter."""
    t = Tables(spark, root)
    current = _catalog_current(t)
    return current.groupBy("station", periods.month_start(F.col("ts")).alias("month_start"), "parameter").agg(
        F.first("family").alias("family"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
    )


STATION_SERVICE_COVERAGE_SQL = f"""WITH {LATEST_CTE}
SELECT c.station_id, c.station,
  count(*) FILTER (WHERE c.opened IS NOT NULL AND CAST(l.ts AS DATE) < c.opened) AS n_before_opened,
  count(*) FILTER (WHERE c.retired IS NOT NULL AND CAST(l.ts AS DATE) >= c.retired) AS n_after_retired
FROM latest l JOIN station_catalog c USING (station)
GROUP BY 1, 2 HAVING n_before_opened > 0 OR n_after_retired > 0"""


def station_service_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Catalog stations with current readings outside their service life."""
    t = Tables(spark, root)
    catalog = broadcast_if_small(t.station_catalog.select("station_id", "station", "opened", "retired"))
    raw = t.sensor_readings.join(catalog.select("station"), "station", "left_semi")
    current = rd.latest_readings(raw).join(catalog, "station")
    day = F.col("ts").cast("date")
    counted = current.groupBy("station_id", "station").agg(
        F.count(F.when(F.col("opened").isNotNull() & (day < F.col("opened")), 1)).alias("n_before_opened"),
        F.count(F.when(F.col("retired").isNotNull() & (day >= F.col("retired")), 1)).alias("n_after_retired"),
    )
    return counted.where((F.col("n_before_opened") > 0) | (F.col("n_after_retired") > 0))


READING_GAP_RUNS_SQL = f"""WITH {LATEST_CTE},
cur AS (
  SELECT station, parameter, ts FROM latest
  WHERE station IN (SELECT station FROM station_catalog)
    AND parameter IN (SELECT parameter FROM parameter_codes)),
seqd AS (
  SELECT station, parameter, lag(ts) OVER (PARTITION BY station, parameter ORDER BY ts) AS gap_start,
         ts AS gap_end FROM cur)
SELECT station, parameter, gap_start, gap_end,
  (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM seqd WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 6 HOUR"""


def reading_gap_runs(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of more than six hours between neighbouring current readings.

    The day rides along as a grouping key of the dedupe, so the per-day
    window partitions the deduplicated rows without recomputing it.
    """
    t = Tables(spark, root)
    current = _catalog_current(
        t, extra_keys={"day": F.col("ts").cast("date")}
    )
    gaps = rd.reading_gaps(current.select("station", "parameter", "day", "ts"))
    return gaps.select("station", "parameter", "gap_start", "gap_end", "gap_hours")


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile per family parameter and month.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation), so no group is gathered whole; with accuracy 10,000 the rank
    error stays far inside 1% of ``n``.
    """
    t = Tables(spark, root)
    current = _catalog_current(t).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95], 10_000)
    out = current.groupBy("parameter", periods.month_start(F.col("ts")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return out.select("parameter", "month_start", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


READINGS_INGEST_VALIDATION_SQL = f"""WITH {LATEST_CTE}
SELECT l.station, l.ts, l.parameter, p.family, l.value, l.loaded_at, l.n_raw AS n_copies
FROM latest l
JOIN (SELECT DISTINCT parameter, family FROM parameter_codes) p USING (parameter)
WHERE l.station IN (SELECT station FROM station_catalog)"""


def validate_readings(spark: SparkSession, root: str, quarantine_path: str) -> DataFrame:
    """Clean current readings, with unusable raw rows quarantined at ``quarantine_path``.

    A raw row is unusable when its station is not a catalog name or its code is
    in neither family; it is written with all columns and a ``reason``. Every
    raw row ends in exactly one side: usable rows are counted in ``n_copies``.
    """
    t = Tables(spark, root)
    codes = _codes(t).select("parameter", "family")
    stations = broadcast_if_small(t.station_catalog.select("station").distinct()).withColumn("known", F.lit(True))
    checked = t.sensor_readings.join(stations, "station", "left").join(codes, "parameter", "left")
    reason = F.when(F.col("known").isNull(), F.lit("unknown_station")).when(
        F.col("family").isNull(), F.lit("unknown_parameter")
    )
    checked = checked.withColumn("reason", reason)
    checked.where(F.col("reason").isNotNull()).select(
        "station", "ts", "parameter", "value", "loaded_at", "reason"
    ).write.mode("overwrite").parquet(quarantine_path)
    usable = checked.where(F.col("reason").isNull()).select("station", "ts", "parameter", "value", "loaded_at")
    current = rd.latest_readings(usable).join(codes, "parameter")
    return current.select(
        "station", "ts", "parameter", "family", "value", "loaded_at", F.col("n_raw").alias("n_copies")
    )


def readings_ingest_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validate the raw feed into clean readings and a quarantine of unusable rows."""
    return validate_readings(spark, root, f"{landing_root(spark)}/quarantine/readings")


def _extract_for(spark: SparkSession, t: Tables, keyed: DataFrame) -> DataFrame:
    current = backfill.current_readings_for(t.sensor_readings, keyed)
    return extraction.extract(current, keyed)


def extract_requested_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every valid request's readings in one pass, tagged with request and key."""
    t = Tables(spark, root)
    keyed = rq.landing_keys(t.scrape_requests, t.station_catalog)
    return _extract_for(spark, t, keyed)


def multi_month_request_keys(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests whose period reaches past their start month, with misplaced rows."""
    t = Tables(spark, root)
    keyed = rq.landing_keys(t.scrape_requests, t.station_catalog)
    last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end_ts"))
    covered = F.months_between(periods.month_start(last), periods.month_start(F.col("start_ts"))).cast("int") + 1
    multi = keyed.where(periods.month_start(last) > periods.month_start(F.col("start_ts"))).withColumn(
        "months_covered", covered
    )
    rows = _extract_for(spark, t, multi)
    other = (F.year("ts") != F.col("year")) | (F.month("ts") != F.col("month"))
    counts = rows.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(other, 1)).alias("n_rows_other_month")
    )
    return (
        multi.select("seq", "key", "months_covered")
        .join(counts, "seq", "left")
        .select(
            "seq",
            "key",
            "months_covered",
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            F.coalesce("n_rows_other_month", F.lit(0)).alias("n_rows_other_month"),
        )
    )


def single_request(
    spark: SparkSession,
    root: str,
    station: str,
    family: str,
    date_from: str,
    date_to: str,
    time_from: str = periods.DEFAULT_TIME_FROM,
    time_to: str = periods.DEFAULT_TIME_TO,
) -> DataFrame:
    """Answer one request with its export table, tagged with the landing key string."""
    t = Tables(spark, root)
    request = spark.createDataFrame(
        [(1, station, family, date_from, date_to, time_from, time_to)],
        "seq long, station string, family string, date_from string, date_to string, "
        "time_from string, time_to string",
    )
    keyed = rq.landing_keys(request, t.station_catalog)
    codes = families.POLLUTANT_PARAMETERS if family.upper() == families.POLLUTANT else families.WEATHER_PARAMETERS
    rows = _extract_for(spark, t, keyed).withColumn("key", key_string())
    return rd.to_wide(rows, codes, ["key"]).select("key", "ts", *codes)


def single_request_extract(spark: SparkSession, root: str) -> DataFrame:
    """One weather request of the hot station for September 2025, in export shape."""
    return single_request(spark, root, HOT_STATION, families.WEATHER, "2025-09-01", "2025-09-30")


def _plan_wide(spark: SparkSession, t: Tables, family: str, catalog: DataFrame, kept_only: bool) -> DataFrame:
    keyed = backfill.planned_keys(spark, catalog, kept_only=kept_only).where(F.col("family") == F.lit(family))
    codes = families.FAMILY_PARAMETERS[family]
    current = backfill.current_readings_for(t.sensor_readings, keyed, codes)
    rows = extraction.extract(current, keyed)
    return rd.to_wide(rows, codes, KEY_COLUMNS).select(*KEY_COLUMNS, "ts", *codes)


def minimum_slice_weather_wide(spark: SparkSession, root: str) -> DataFrame:
    """The default weather workload: the hot station's whole schedule in export shape."""
    t = Tables(spark, root)
    catalog = t.station_catalog.where(F.col("station") == F.lit(HOT_STATION))
    return _plan_wide(spark, t, families.WEATHER, catalog, kept_only=False)


def backfill_pollutant_wide(spark: SparkSession, root: str) -> DataFrame:
    """Pollutant export tables of a whole backfill, every kept station and month."""
    t = Tables(spark, root)
    return _plan_wide(spark, t, families.POLLUTANT, t.station_catalog, kept_only=True)


def _plan_rows(spark: SparkSession, t: Tables) -> tuple[DataFrame, DataFrame]:
    keyed = backfill.planned_keys(spark, t.station_catalog)
    current = backfill.current_readings_for(t.sensor_readings, keyed)
    return keyed, extraction.extract(current, keyed)


def key_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """What each planned landing key holds: rows, nulls, times, parameters, span."""
    t = Tables(spark, root)
    keyed, rows = _plan_rows(spark, t)
    # Distinct counts without expanding rows: aggregate per key and ts first
    # (distinct ts is then a row count), and keep the parameters seen as a
    # bit mask over the 13 family codes (distinct parameters is its bit count).
    code_list = ", ".join(f"'{c}'" for c in ALL_CODES)
    bit = F.expr(f"shiftleft(1L, CAST(array_position(array({code_list}), parameter) - 1 AS INT))")
    per_ts = rows.groupBy(*KEY_COLUMNS, "ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.bit_or(bit).alias("params"),
    )
    stats = per_ts.groupBy(*KEY_COLUMNS).agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_null").alias("n_null_values"),
        F.count(F.lit(1)).alias("n_ts"),
        F.bit_count(F.bit_or("params")).cast("long").alias("n_parameters"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    out = keyed.select(*KEY_COLUMNS).join(stats, KEY_COLUMNS, "left")
    return out.select(
        *KEY_COLUMNS,
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["n_rows", "n_null_values", "n_ts", "n_parameters"]],
        "first_ts",
        "last_ts",
    )


EPOCH = dt.datetime(1970, 1, 1)


def approx_distinct_timestamps_per_key(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct timestamps per planned key with rows.

    A DataSketches HLL sketch (``hll_sketch_agg``, 2^16 registers) per key is
    built map-side and merged, so no key's timestamps are gathered; small
    keys are counted almost exactly (the sketch keeps exact coupons until it
    fills) and large ones within about 0.4% relative standard error.
    """
    t = Tables(spark, root)
    _, rows = _plan_rows(spark, t)
    micros = F.timestamp_diff("MICROSECOND", periods.wall_clock(EPOCH), F.col("ts"))
    sketch = F.hll_sketch_agg(micros, 16)
    return rows.groupBy(*KEY_COLUMNS).agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_ts"))


# Readings are expected on a 10-minute grid: 144 slots a day.
SLOT_MINUTES = 10

STATION_MONTH_COMPLETENESS_SQL = f"""WITH {LATEST_CTE}
SELECT l.station, CAST(date_trunc('month', l.ts) AS DATE) AS month_start, l.parameter, any_value(p.family) AS family,
  count(DISTINCT (epoch_us(l.ts) // 600000000)) AS n_slots,
  CAST(144 * dayofmonth(last_day(any_value(l.ts))) AS BIGINT) AS expected_slots,
  count(DISTINCT (epoch_us(l.ts) // 600000000)) / (144.0 * dayofmonth(last_day(any_value(l.ts)))) AS completeness
FROM latest l
JOIN (SELECT DISTINCT parameter, family FROM parameter_codes) p USING (parameter)
WHERE l.value IS NOT NULL AND l.station IN (SELECT station FROM station_catalog)
GROUP BY 1, 2, 3"""


def station_month_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of a month's 10-minute slots that hold a current, non-null reading.

    Per catalog station, calendar month and family parameter: ``n_slots``
    (distinct 10-minute slots with a value), ``expected_slots`` (144 per day
    of the month) and ``completeness``, so months can be ranked by how much of
    their series is missing. Slots are counted exactly with a two-level
    aggregation (slot, then month), each combined map-side.
    """
    t = Tables(spark, root)
    current = _catalog_current(t).where(F.col("value").isNotNull())
    minutes = F.timestamp_diff("MINUTE", periods.wall_clock(EPOCH), F.col("ts"))
    slots = current.select(
        "station",
        periods.month_start(F.col("ts")).alias("month_start"),
        "parameter",
        "family",
        F.floor(minutes / F.lit(SLOT_MINUTES)).alias("slot"),
    ).distinct()
    per_month = slots.groupBy("station", "month_start", "parameter").agg(
        F.first("family").alias("family"), F.count(F.lit(1)).alias("n_slots")
    )
    expected = (F.dayofmonth(F.last_day("month_start")) * F.lit(24 * 60 // SLOT_MINUTES)).cast("long")
    return per_month.select(
        "station",
        "month_start",
        "parameter",
        "family",
        "n_slots",
        expected.alias("expected_slots"),
        (F.col("n_slots") / expected).alias("completeness"),
    )
