"""Current readings, wide shapes, gaps and extraction, on rows the tests build."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from stationlake.functions import families
from stationlake.operators import extraction
from stationlake.operators import readings as rd
from stationlake.operators import requests as rq

RAW = "station string, ts timestamp_ntz, parameter string, value double, loaded_at timestamp_ntz"
T0 = dt.datetime(2025, 9, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_latest_reading_rules(spark):
    rows = [
        # exact repeats
        ("A", at(0), "NO2", 1.0, at(5)),
        ("A", at(0), "NO2", 1.0, at(5)),
        # re-sent later with another value
        ("A", at(10), "NO2", 1.0, at(11)),
        ("A", at(10), "NO2", 2.0, at(50)),
        # a later null replaces a number
        ("A", at(20), "NO2", 3.0, at(21)),
        ("A", at(20), "NO2", None, at(60)),
        # tied loaded_at: greatest value wins, null loses
        ("A", at(30), "NO2", 4.0, at(31)),
        ("A", at(30), "NO2", None, at(31)),
        ("A", at(30), "NO2", 7.0, at(31)),
        # only nulls
        ("A", at(40), "NO2", None, at(41)),
        # unknown station and code are kept
        ("Z", at(0), "NOX", 9.0, at(1)),
    ]
    out = {(r.station, r.ts, r.parameter): r for r in rd.latest_readings(spark.createDataFrame(rows, RAW)).collect()}
    assert out[("A", at(0), "NO2")].value == 1.0 and out[("A", at(0), "NO2")].n_raw == 2
    assert out[("A", at(10), "NO2")].value == 2.0 and out[("A", at(10), "NO2")].loaded_at == at(50)
    assert out[("A", at(20), "NO2")].value is None
    assert out[("A", at(30), "NO2")].value == 7.0 and out[("A", at(30), "NO2")].n_raw == 3
    assert out[("A", at(40), "NO2")].value is None
    assert out[("Z", at(0), "NOX")].value == 9.0
    assert len(out) == 6


def test_to_wide_orders_columns_and_fills_nulls(spark):
    rows = [("A", at(0), "CO2", 4.0), ("A", at(0), "CO", None), ("A", at(10), "PM10", 1.0), ("A", at(10), "R", 5.0)]
    df = spark.createDataFrame(rows, "station string, ts timestamp_ntz, parameter string, value double")
    wide = rd.to_wide(df, families.POLLUTANT_PARAMETERS, ["station"])
    assert wide.columns == ["station", "ts"] + families.POLLUTANT_PARAMETERS
    got = {r.ts: r for r in wide.collect()}
    assert got[at(0)].CO2 == 4.0 and got[at(0)].CO is None and got[at(0)].PM10 is None
    assert got[at(10)].PM10 == 1.0


def test_gaps_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for station in ("A", "B"):
        t = T0
        for _ in range(400):
            t += dt.timedelta(minutes=rng.choice([10, 10, 10, 30, 400, 2000, 5000]))
            rows.append((station, "NO2", t))
    df = spark.createDataFrame(rows, "station string, parameter string, ts timestamp_ntz").withColumn(
        "day", F.col("ts").cast("date")
    )
    got = sorted((r.station, r.gap_start, r.gap_end, round(r.gap_hours, 9)) for r in rd.reading_gaps(df).collect())
    pdf = pd.DataFrame(rows, columns=["station", "parameter", "ts"]).sort_values(["station", "ts"])
    want = []
    for station, g in pdf.groupby("station"):
        ts = list(g.ts)
        for a, b in zip(ts, ts[1:]):
            hours = (b - a).total_seconds() / 3600
            if hours > 6:
                want.append((station, a.to_pydatetime(), b.to_pydatetime(), round(hours, 9)))
    assert got == sorted(want)
    assert len(got) > 10


def test_requests_are_matched_by_month_without_a_row_for_each_parameter(spark):
    requests = [
        (1, "A", 2025, 8, "METEO", "a", dt.datetime(2025, 8, 1), dt.datetime(2025, 9, 1)),
        (2, "A", 2025, 8, "CONTAMINANTE", "a", dt.datetime(2025, 8, 15), dt.datetime(2025, 10, 15)),
        (3, "A", 2025, 9, "METEO", "a", dt.datetime(2025, 9, 30), dt.datetime(2025, 9, 1)),
    ]
    columns = "seq long, station string, year int, month int, family string, station_slug string"
    keyed = spark.createDataFrame(requests, f"{columns}, start_ts timestamp_ntz, end_ts timestamp_ntz")
    assert sorted((r.seq, r.pollutant) for r in extraction.request_buckets(keyed).collect()) == [(1, False)] + [(2, True)] * 3


def test_extract_equals_request_by_request(spark):
    rng = random.Random(3)
    stations = ["Puerto Lirio", "Colina Alta"]
    codes = families.WEATHER_PARAMETERS + families.POLLUTANT_PARAMETERS + ["NOX"]
    rows = []
    for _ in range(3000):
        ts = dt.datetime(2025, 7, 1) + dt.timedelta(minutes=10 * rng.randrange(0, 14000))
        rows.append((rng.choice(stations), ts, rng.choice(codes), rng.choice([None, rng.random()])))
    current = spark.createDataFrame(rows, "station string, ts timestamp_ntz, parameter string, value double")
    current = current.dropDuplicates(["station", "ts", "parameter"])
    catalog = spark.createDataFrame([(i, s) for i, s in enumerate(stations)], "station_id long, station string")
    requests = [
        (1, "Puerto Lirio", "METEO", "2025-08-01", "2025-08-31", None, None),
        (2, "Puerto Lirio", "CONTAMINANTE", "2025-08-15", "2025-10-14", "08:00", "20:00"),
        (3, "colina alta", "Contaminantes", "2025-09-01", "2025-09-30", None, None),
        (4, "Puerto Lirio", "METEO", "2025-09-30", "2025-09-01", None, None),
        (5, "Puerto Lirio", "METEO", "2025-09-10", "2025-09-10", "10:00", "10:00"),
    ]
    req = spark.createDataFrame(
        requests,
        "seq long, station string, family string, date_from string, date_to string, time_from string, time_to string",
    )
    keyed = rq.landing_keys(req, catalog)
    got = sorted(
        (r.seq, r.month, r.ts, r.parameter) for r in extraction.extract(current, keyed).collect()
    )
    want = []
    for k in keyed.collect():
        plist = families.POLLUTANT_PARAMETERS if k.family == "CONTAMINANTE" else families.WEATHER_PARAMETERS
        one = rd.filter_parameters(rd.filter_station(current, k.station), plist)
        one = one.where((F.col("ts") >= F.lit(k.start_ts)) & (F.col("ts") < F.lit(k.end_ts)))
        want += [(k.seq, k.month, r.ts, r.parameter) for r in one.collect()]
    assert got == sorted(want)
    by_seq = {s for s, *_ in got}
    assert 4 not in by_seq and {1, 2, 3} <= by_seq
    assert {m for s, m, *_ in got if s == 2} == {8}


def test_copies_combine_before_the_shuffle(spark):
    rows = [("A", at(0), "NO2", 1.0, at(5))] * 50 + [("B", at(1), "R", 2.0, at(6))]
    df = rd.latest_readings(spark.createDataFrame(rows, RAW))
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange")
    assert "partial_max" in plan[exchange:]
    assert plan.count("Exchange") == 1
    assert {(r.station, r.n_raw) for r in df.collect()} == {("A", 50), ("B", 1)}


def test_month_completeness_counts_slots(spark, scratch):
    import os

    from stationlake.jobs import readings as reading_jobs

    base = dt.datetime(2025, 10, 1)
    rows = []
    for minute in range(0, 60, 2):
        rows.append(("A", base + dt.timedelta(minutes=minute), "NO2", 1.0, base))
    rows.append(("A", base + dt.timedelta(hours=5), "NO2", None, base))
    rows.append(("A", base + dt.timedelta(hours=6), "NO2", 2.0, base))
    rows.append(("A", base + dt.timedelta(hours=6), "NO2", None, base + dt.timedelta(days=1)))
    rows.append(("A", base + dt.timedelta(hours=7), "NOX", 2.0, base))
    rows.append(("Z", base, "NO2", 2.0, base))
    root = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, RAW).write.parquet(f"{root}/sensor_readings.parquet")
    spark.createDataFrame([(1, "A", None, None)], "station_id long, station string, opened date, retired date").write.parquet(
        f"{root}/station_catalog.parquet"
    )
    spark.createDataFrame([("CONTAMINANTE", "NO2", 2)], "family string, parameter string, position int").write.parquet(
        f"{root}/parameter_codes.parquet"
    )
    out = reading_jobs.station_month_completeness(spark, root).collect()
    assert [(r.station, r.parameter, r.n_slots, r.expected_slots) for r in out] == [("A", "NO2", 6, 31 * 144)]
    assert abs(out[0].completeness - 6 / (31 * 144)) < 1e-12
