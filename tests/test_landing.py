"""Landing round trips: exports at exact keys, bronze reruns, manifests and catch-up."""

import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from stationlake.functions.naming import KEY_COLUMNS
from stationlake.operators import landing
from stationlake.plans import backfill

READINGS = "station string, ts timestamp_ntz, parameter string, value double, loaded_at timestamp_ntz"
CATALOG = "station_id long, station string, opened date, retired date"


def test_exports_land_at_exact_keys_and_replace(spark, scratch):
    payloads = [("2025/9/METEO/Puerto_Lirio.xlsx", b"first"), ("2025/10/CONTAMINANTE/A_B.xlsx", b"")]
    df = spark.createDataFrame(payloads, "key string, content binary")
    target = os.path.join(scratch, "exports")
    stored = {r.key: r for r in landing.land_exports(df, target).collect()}
    for key, data in payloads:
        with open(os.path.join(target, key), "rb") as f:
            assert f.read() == data
        assert stored[key].length == len(data)
        assert stored[key].md5 == hashlib.md5(data).hexdigest()
    again = spark.createDataFrame([("2025/9/METEO/Puerto_Lirio.xlsx", b"second")], "key string, content binary")
    landing.land_exports(again, target).collect()
    with open(os.path.join(target, "2025/9/METEO/Puerto_Lirio.xlsx"), "rb") as f:
        assert f.read() == b"second"
    names = [n for _, _, files in os.walk(target) for n in files]
    assert sorted(names) == ["A_B.xlsx", "Puerto_Lirio.xlsx"]


def test_bronze_keeps_key_text_and_rows(spark, scratch):
    rows = spark.createDataFrame(
        [(2025, 9, "METEO", "007", dt.datetime(2025, 9, 1), "R", 1.0), (2025, 9, "METEO", "007", dt.datetime(2025, 9, 2), "R", None)],
        "year int, month int, family string, station_slug string, ts timestamp_ntz, parameter string, value double",
    )
    landing.write_bronze(rows, scratch)
    back = landing.read_bronze(spark, scratch)
    assert back.schema["station_slug"].dataType.simpleString() == "string"
    assert sorted(back.collect(), key=lambda r: r.ts) == sorted(rows.select(*landing.BRONZE_COLUMNS).collect(), key=lambda r: r.ts)


def small_world(spark):
    catalog = spark.createDataFrame(
        [(1, "Puerto Lirio", None, None), (2, "Colina Alta", None, None), (3, "Paseo A-B", None, None), (4, "Paseo A B", None, None)],
        CATALOG,
    )
    rows = []
    for station in ("Puerto Lirio", "Colina Alta", "Paseo A-B"):
        for day in range(0, 120, 3):
            ts = dt.datetime(2025, 8, 1) + dt.timedelta(days=day, hours=1)
            for code in ("R", "NO2", "NOX"):
                rows.append((station, ts, code, float(day), ts + dt.timedelta(minutes=5)))
    # a re-sent reading, an exact repeat and rows outside the schedule
    rows.append(("Puerto Lirio", dt.datetime(2025, 8, 1, 1), "R", 99.0, dt.datetime(2025, 9, 5)))
    rows.append(rows[0])
    rows.append(("Puerto Lirio", dt.datetime(2025, 12, 3), "R", 1.0, dt.datetime(2025, 12, 3)))
    return catalog, spark.createDataFrame(rows, READINGS)


MONTHS = dict(start=dt.date(2025, 8, 1), end=dt.date(2025, 12, 1))


def manifest_map(df):
    return {(r.year, r.month, r.family, r.station_slug): r.n_rows for r in df.collect()}


def test_backfill_lands_keys_and_second_run_changes_nothing(spark, scratch):
    catalog, raw = small_world(spark)
    first = manifest_map(backfill.monthly_backfill(spark, catalog, raw, scratch, **MONTHS))
    slugs = {k[3] for k in first}
    assert slugs == {"Puerto_Lirio", "Colina_Alta"}
    assert len(first) == 2 * 5 * 2
    assert first[(2025, 8, "METEO", "Puerto_Lirio")] == 11
    assert first[(2025, 12, "METEO", "Puerto_Lirio")] == 1
    assert first[(2025, 12, "CONTAMINANTE", "Puerto_Lirio")] == 0
    bronze = landing.read_bronze(spark, scratch)
    assert bronze.count() == sum(first.values())
    assert bronze.where((F.col("parameter") == "R") & (F.col("ts") == dt.datetime(2025, 8, 1, 1))).first().value == 99.0
    files_before = sorted(os.path.join(d, f) for d, _, fs in os.walk(scratch) for f in fs if "bronze" in d or "manifest" in d)
    mtimes = {p: os.path.getmtime(p) for p in files_before}
    second = manifest_map(backfill.monthly_backfill(spark, catalog, raw, scratch, **MONTHS))
    assert second == first
    files_after = sorted(os.path.join(d, f) for d, _, fs in os.walk(scratch) for f in fs if "bronze" in d or "manifest" in d)
    assert files_after == files_before
    assert all(os.path.getmtime(p) == mtimes[p] for p in files_after)


def test_forced_rerun_replaces_only_its_keys_and_clears_empty_ones(spark, scratch):
    catalog, raw = small_world(spark)
    backfill.monthly_backfill(spark, catalog, raw, scratch, **MONTHS)
    before = landing.read_bronze(spark, scratch)
    other = sorted(before.where(F.col("month") != 9).collect())
    # September's readings of one station disappear from the feed.
    trimmed = raw.where(~((F.col("station") == "Colina Alta") & (F.month("ts") == 9)))
    new = manifest_map(backfill.forced_rerun(spark, catalog, trimmed, scratch, [dt.date(2025, 9, 1)]))
    assert set(k[1] for k in new) == {9}
    assert new[(2025, 9, "METEO", "Colina_Alta")] == 0
    after = landing.read_bronze(spark, scratch)
    assert after.where((F.col("month") == 9) & (F.col("station_slug") == "Colina_Alta")).count() == 0
    assert sorted(after.where(F.col("month") != 9).collect()) == other
    manifest = manifest_map(landing.read_manifest(spark, scratch))
    assert manifest[(2025, 9, "METEO", "Colina_Alta")] == 0
    assert manifest[(2025, 8, "METEO", "Colina_Alta")] == 11


def test_catch_up_lands_only_unfinished_keys_once(spark, scratch):
    catalog, raw = small_world(spark)
    runs = spark.createDataFrame(
        [
            ("d1", "r1", dt.datetime(2025, 8, 1), "Puerto Lirio", "web_scrapers.scraper_meteo", 1, "success", None, None),
            ("d1", "r1", dt.datetime(2025, 8, 1), "Puerto Lirio", "web_scrapers.scraper_contaminante", 1, "failed", None, None),
            ("d1", "r1", dt.datetime(2025, 8, 1), "Puerto Lirio", "web_scrapers.scraper_contaminante", 2, "running", None, None),
        ],
        "dag_id string, run_id string, logical_date timestamp_ntz, station string, task_id string, try_number int, "
        "state string, start_date timestamp_ntz, end_date timestamp_ntz",
    )
    landed_now = manifest_map(backfill.catch_up(spark, catalog, raw, runs, scratch))
    assert (2025, 8, "METEO", "Puerto_Lirio") not in landed_now
    assert (2025, 8, "CONTAMINANTE", "Puerto_Lirio") in landed_now
    assert len(landed_now) == 35 * 2 * 2 - 1
    assert manifest_map(backfill.catch_up(spark, catalog, raw, runs, scratch)) == {}


def test_rebuilt_manifest_matches_bronze(spark, scratch):
    catalog, raw = small_world(spark)
    original = manifest_map(backfill.monthly_backfill(spark, catalog, raw, scratch, **MONTHS))
    rebuilt = backfill.rebuild_manifest(spark, scratch).collect()
    assert {(r.year, r.month, r.family, r.station_slug): r.n_rows for r in rebuilt} == {
        k: v for k, v in original.items() if v > 0
    }
    assert all(r.date_from.day == 1 and (r.date_to + dt.timedelta(days=1)).day == 1 for r in rebuilt)
    assert set(KEY_COLUMNS) <= set(landing.read_manifest(spark, scratch).columns)


def test_backfill_extraction_plan_pushes_filters_and_broadcasts_requests(spark, data_dir):
    from stationlake.operators import extraction
    from stationlake.sources.tables import Tables

    t = Tables(spark, str(data_dir / "sf0.01"))
    keyed = backfill.planned_keys(spark, t.station_catalog)
    rows = extraction.extract(backfill.current_readings_for(t.sensor_readings, keyed), keyed)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "BroadcastHashJoin" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "sensor_readings" in line][0]
    assert "GreaterThanOrEqual(ts" in scan and "LessThan(ts" in scan and "In(parameter" in scan
    assert "loaded_at" in scan and "ReadSchema" in scan


def test_empty_family_reads_back_as_text(spark, scratch):
    rows = spark.createDataFrame(
        [(2025, 8, family, "Colina_Alta", dt.datetime(2025, 8, 1), "O3", 1.0) for family in ("", "METEO")],
        "year int, month int, family string, station_slug string, ts timestamp_ntz, parameter string, value double",
    )
    landing.write_bronze(rows, scratch)
    back = landing.read_bronze(spark, scratch)
    assert sorted(back.collect()) == sorted(rows.collect())
    assert back.where("family = ''").count() == 1
