"""Air-quality measures: against SQL on the shipped tables, and by hand on small series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tablecheck import duck_for

from stationlake.jobs import air_quality as jobs
from stationlake.operators import air_quality as aq

CASES = [
    (jobs.publish_hourly_means, jobs.PUBLISH_HOURLY_MEANS_SQL),
    (jobs.daily_max_8h_means, jobs.DAILY_MAX_8H_MEANS_SQL),
    (jobs.pollution_rose, jobs.POLLUTION_ROSE_SQL),
    (jobs.pollutant_yearly_trends, jobs.POLLUTANT_YEARLY_TRENDS_SQL),
    (jobs.stuck_sensor_runs, jobs.STUCK_SENSOR_RUNS_SQL),
]
T0 = dt.datetime(2025, 3, 1)
NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    got = job(spark, str(data_dir / folder))
    con = duck_for(data_dir / folder)
    columns = [c[0] for c in con.execute(sql).description]
    assert sorted(got.columns) == sorted(columns)
    exact = lambda row: [v for v in row if not isinstance(v, float)]
    order = lambda row: repr(exact(row))
    mine = sorted((tuple(r) for r in got.select(*columns).collect()), key=order)
    want = sorted(con.execute(sql).fetchall(), key=order)
    assert [exact(r) for r in mine] == [exact(r) for r in want]
    floats = lambda rows: [v for r in rows for v in r if isinstance(v, float)]
    assert floats(mine) == pytest.approx(floats(want), rel=1e-9, abs=1e-9)


def readings(spark, rows):
    df = spark.createDataFrame(rows, "station string, ts timestamp_ntz, parameter string, value double")
    return df.withColumn("day", F.to_date("ts"))


def test_latest_edition_is_read(spark, data_dir, scratch):
    first = jobs.publish_hourly_means_into(spark, str(data_dir / "odd"), scratch)
    n = first.count()
    second = jobs.publish_hourly_means_into(spark, str(data_dir / "odd"), scratch)
    back = jobs.published_hourly_means(spark, scratch)
    assert first.count() == second.count() == back.count() == n
    assert set(back.columns) == {"station", "hour_start", "parameter", "n_values", "mean_value"}


def test_hourly_means_leave_out_what_is_no_number(spark):
    rows = [("a", T0, "O3", 1.0), ("a", T0 + dt.timedelta(minutes=59), "O3", 4.0), ("a", T0, "DD", 3.0), ("a", T0, "CO", NAN), ("a", T0, "R", INF), ("a", T0, "HR", None)]
    assert [tuple(r) for r in aq.hourly_means(readings(spark, rows)).collect()] == [("a", T0, "O3", 2, 2.5)]


def test_running_means_need_six_hours_and_reach_back_a_day(spark):
    # Hours 18 to 23 of one day: six values, so the means at 23:00 and at 0:00 and 1:00 of the next day exist.
    rows = [("a", T0 + dt.timedelta(hours=18 + k), "O3", 1, float(k)) for k in range(6)]
    hourly = spark.createDataFrame(rows, "station string, hour_start timestamp_ntz, parameter string, n_values long, mean_value double")
    got = aq.daily_max_running_means(hourly, T0, T0 + dt.timedelta(days=9)).orderBy("day").collect()
    assert [tuple(r)[2:] for r in got] == [(dt.date(2025, 3, 1), 1, 2.5), (dt.date(2025, 3, 2), 2, 2.5)]


def test_sector_edges(spark):
    edges = {0.0: "N", 22.4: "N", 22.5: "NE", 67.5: "E", 180.0: "S", 337.4: "NW", 337.5: "N", 360.0: "N"}
    got = spark.createDataFrame([(d,) for d in edges], "d double").select("d", aq.wind_sector(F.col("d"))).collect()
    assert {r[0]: r[1] for r in got} == edges


def test_runs_cross_days_and_end_at_gaps_in_value(spark):
    hour = lambda k: T0 + dt.timedelta(hours=k)
    values = [5.0] * 30 + [None] + [5.0] * 3 + [NAN] + [2.0] * 4 + [5.0] * 4
    rows = [("a", hour(k), "R", v) for k, v in enumerate(values)]
    rows += [("a", hour(24 * k), "CO", 0.0) for k in range(5)]  # one reading a day
    # A day that begins and ends with the same value, with another between.
    rows += [("b", hour(k), "R", 1.0 if k != 5 else 2.0) for k in range(10)]
    got = {tuple(r) for r in aq.constant_runs(readings(spark, rows), 3).collect()}
    assert got == {
        ("a", "R", hour(0), hour(29), 5.0, 30),
        ("a", "R", hour(31), hour(33), 5.0, 3),
        ("a", "R", hour(35), hour(38), 2.0, 4),
        ("a", "R", hour(39), hour(42), 5.0, 4),
        ("a", "CO", hour(0), hour(96), 0.0, 5),
        ("b", "R", hour(0), hour(4), 1.0, 5),
        ("b", "R", hour(6), hour(9), 1.0, 4),
    }


def test_runs_within_a_day_need_no_group_for_each_run(spark):
    """Most runs are one reading long: grouped by run, a task would hold all its readings twice more."""
    schema = "station string, parameter string, ts timestamp_ntz, value double, day date"
    plan = aq.constant_runs(spark.createDataFrame([], schema).repartition("station"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Aggregate(") == 2  # those that join runs over several days
