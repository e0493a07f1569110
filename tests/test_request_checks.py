"""Request and landing reports against brute-force versions built in pandas and DuckDB."""

import datetime as dt
import hashlib
import itertools

import pandas as pd
import pytest
from tablecheck import expected_slug, duck_for, norm
from stationlake.jobs import readings as reading_jobs
from stationlake.jobs import requests as request_jobs

SF = "sf0.1"


@pytest.fixture(scope="module")
def keyed(spark, data_dir):
    cols = ["seq", "station", "family", "year", "month", "station_slug", "key", "start_ts", "end_ts", "submitted_at"]
    keys = request_jobs._keyed(spark, str(data_dir / SF)).select(*cols).toPandas()
    return keys


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def expected(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def test_overlapping_periods_brute_force(spark, data_dir, keyed):
    want = []
    k = keyed[keyed.start_ts < keyed.end_ts]
    for (_, a), (_, b) in itertools.combinations(k.sort_values("seq").iterrows(), 2):
        if a.station == b.station and a.family == b.family and a.key != b.key:
            lo, hi = max(a.start_ts, b.start_ts), min(a.end_ts, b.end_ts)
            if lo < hi:
                want.append((a.seq, b.seq, a.key, b.key, lo.isoformat(), hi.isoformat()))
    assert rows_of(request_jobs.overlapping_request_periods(spark, str(data_dir / SF))) == expected(want)


def test_partial_periods_brute_force(spark, data_dir, keyed):
    def whole(r):
        first = r.start_ts.to_pydatetime()
        nxt = dt.datetime(first.year + first.month // 12, first.month % 12 + 1, 1)
        return first.day == 1 and first.time() == dt.time() and r.end_ts.to_pydatetime() == nxt

    flags = {r.seq: whole(r) for r in keyed.itertuples()}
    want = []
    for r in keyed.itertuples():
        if not flags[r.seq]:
            earlier = keyed[(keyed.key == r.key) & (keyed.seq < r.seq)]
            want.append((r.seq, r.key, r.start_ts.isoformat(), r.end_ts.isoformat(), any(flags[s] for s in earlier.seq)))
    assert rows_of(request_jobs.partial_period_requests(spark, str(data_dir / SF))) == expected(want)


def test_collisions_and_unrequested_keys(spark, data_dir, keyed):
    want = []
    for key, g in keyed.groupby("key"):
        stations = sorted(set(g.station))
        if len(stations) > 1:
            want.append((key, len(stations), tuple(stations), len(g)))
    assert rows_of(request_jobs.landing_key_collisions(spark, str(data_dir / SF))) == expected(want)
    catalog = pd.read_parquet(data_dir / SF / "station_catalog.parquet")
    asked = set(keyed.key)
    want = []
    for month in pd.date_range("2023-01-01", "2025-11-01", freq="MS"):
        for station in catalog.station:
            slug = expected_slug(station)
            for family in ("METEO", "CONTAMINANTE"):
                key = f"{month.year}/{month.month}/{family}/{slug}.xlsx"
                if slug and key not in asked:
                    want.append((station, month.year, month.month, family, key))
    assert rows_of(request_jobs.unrequested_plan_keys(spark, str(data_dir / SF))) == expected(want)


def test_requests_without_download_and_pending(spark, data_dir, keyed):
    downloads = pd.read_parquet(data_dir / SF / "downloads.parquet")
    fetched = set(downloads[downloads.content.notna()].seq)
    want = [(r.seq, r.key, r.submitted_at.isoformat()) for r in keyed.itertuples() if r.seq not in fetched]
    assert rows_of(request_jobs.requests_without_download(spark, str(data_dir / SF))) == expected(want)
    runs = pd.read_parquet(data_dir / SF / "run_history.parquet")
    task = {"web_scrapers.scraper_meteo": "METEO", "web_scrapers.scraper_contaminante": "CONTAMINANTE"}
    done = {
        (r.station, r.logical_date.year, r.logical_date.month, task[r.task_id])
        for r in runs.itertuples()
        if r.state == "success" and r.task_id in task
    }
    winners = keyed.sort_values("seq").groupby("key").tail(1)
    want = [
        (r.seq, r.year, r.month, r.family, r.station_slug, r.key)
        for r in winners.itertuples()
        if (r.station, r.year, r.month, r.family) not in done
    ]
    assert rows_of(request_jobs.pending_requests(spark, str(data_dir / SF))) == expected(want)


def test_single_request_and_minimum_slice_against_sql(spark, data_dir):
    con = duck_for(data_dir / SF)
    wide = ", ".join(f"max(value) FILTER (WHERE parameter = '{c}') AS {c}" for c in ["R", "DD", "VV", "TMP", "PRB", "HR"])
    base = f"""WITH {reading_jobs.LATEST_CTE}
        SELECT ts, {wide} FROM latest
        WHERE station = 'Avda. de la Alameda Baja (El Cañaveral)' AND parameter IN ('R','DD','VV','TMP','PRB','HR')
          AND ts >= TIMESTAMP '{{lo}}' AND ts < TIMESTAMP '{{hi}}' GROUP BY ts"""
    want = expected(con.execute(base.format(lo="2025-09-01", hi="2025-10-01")).fetchall())
    got = reading_jobs.single_request_extract(spark, str(data_dir / SF))
    assert {r.key for r in got.select("key").distinct().collect()} == {"2025/9/METEO/Avda_de_la_Alameda_Baja_El_Canaveral.xlsx"}
    assert rows_of(got.drop("key")) == want
    want = expected(con.execute(base.format(lo="2023-01-01", hi="2025-12-01")).fetchall())
    sliced = reading_jobs.minimum_slice_weather_wide(spark, str(data_dir / SF))
    assert rows_of(sliced.drop("year", "month", "family", "station_slug")) == want
    assert sliced.where("year != year(ts) OR month != month(ts)").count() == 0


def test_ingest_validation_accounts_for_every_row(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    clean = reading_jobs.validate_readings(spark, root, scratch + "/quarantine")
    quarantined = spark.read.parquet(scratch + "/quarantine")
    raw = spark.read.parquet(root + "/sensor_readings.parquet").count()
    assert clean.agg({"n_copies": "sum"}).first()[0] + quarantined.count() == raw
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {"unknown_station", "unknown_parameter"}


PLAN_SQL = """
months AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-11-01', INTERVAL 1 MONTH)) AS m),
kept AS (SELECT station, slug FROM slugs WHERE slug <> '' AND slug IN (SELECT slug FROM slugs GROUP BY slug HAVING count(*) = 1)),
codes AS (SELECT DISTINCT family, parameter FROM parameter_codes),
plan AS (SELECT k.station, k.slug, CAST(m AS DATE) AS m, f.family FROM kept k, months, (VALUES ('METEO'), ('CONTAMINANTE')) f(family))
SELECT CAST(year(p.m) AS INT) AS year, CAST(month(p.m) AS INT) AS month, p.family, p.slug AS station_slug,
       l.ts, l.parameter, l.value
FROM plan p
JOIN codes c ON c.family = p.family
LEFT JOIN latest l ON l.station = p.station AND l.parameter = c.parameter
  AND l.ts >= p.m AND l.ts < p.m + INTERVAL 1 MONTH"""


def test_coverage_and_pollutant_wide_brute_force(spark, data_dir):
    root = data_dir / SF
    con = duck_for(root)
    catalog = pd.read_parquet(root / "station_catalog.parquet")
    con.register("slugs", pd.DataFrame({"station": catalog.station, "slug": [expected_slug(s) for s in catalog.station]}))
    con.execute(f"CREATE TEMP TABLE rows AS WITH {reading_jobs.LATEST_CTE}, {PLAN_SQL}")
    coverage = con.execute(
        """SELECT year, month, family, station_slug, count(ts), count(ts) FILTER (WHERE ts IS NOT NULL AND value IS NULL),
                  count(DISTINCT ts), count(DISTINCT parameter), min(ts), max(ts)
           FROM rows GROUP BY ALL"""
    ).fetchall()
    assert rows_of(reading_jobs.key_coverage_report(spark, str(root))) == expected(coverage)
    codes = ["PM10", "PM25", "NO2", "O3", "SO2", "CO", "CO2"]
    cols = ", ".join(f"max(value) FILTER (WHERE parameter = '{c}')" for c in codes)
    wide = con.execute(
        f"""SELECT year, month, family, station_slug, ts, {cols} FROM rows
            WHERE family = 'CONTAMINANTE' AND ts IS NOT NULL GROUP BY year, month, family, station_slug, ts"""
    ).fetchall()
    assert rows_of(reading_jobs.backfill_pollutant_wide(spark, str(root))) == expected(wide)


def test_request_queue_quarantines_exactly_the_failing_requests(spark, data_dir, scratch):
    from stationlake.plans import backfill as plans
    from stationlake.sources.tables import Tables

    root = str(data_dir / "odd")
    t = Tables(spark, root)
    plans.run_request_queue(spark, t.scrape_requests, t.station_catalog, t.sensor_readings, scratch)
    quarantined = spark.read.parquet(f"{scratch}/quarantine/requests")
    assert rows_of(quarantined.select("seq", "station", "family", "error")) == rows_of(
        request_jobs.request_error_report(spark, root)
    )
    assert quarantined.count() > 0
