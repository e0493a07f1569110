"""Weather, levels, likeness, forecasts and summaries against plain versions, on rows made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.operators import editions, network, weather
from stationlake.plans import summaries

RAW = "station string, ts timestamp_ntz, parameter string, value double, loaded_at timestamp_ntz"
HOURLY = "station string, hour_start timestamp_ntz, parameter string, n_values long, mean_value double"
DAYS = "station string, parameter string, day date, mean double"
NOON = dt.datetime(2025, 3, 1, 12)


def test_weather_before_looks_past_midnight_and_ignores_the_same_moment(spark):
    def row(hours, parameter, value):
        return "A", NOON + dt.timedelta(hours=hours), parameter, value, NOON

    rows = [row(-50, "TMP", 5.0), row(-50, "R", 1.0), row(-30, "TMP", math.nan), row(-1, "R", 2.0), row(0, "R", 9.0), row(0, "O3", 40.0)]
    rows += [row(-60, "CO", 1.0), row(1, "CO", None), row(1, "NO2", math.inf)]
    found = {r.parameter: r for r in weather.weather_before(spark.createDataFrame(rows, RAW)).collect()}
    assert set(found) == {"O3", "CO"}
    assert (found["O3"].R, found["O3"].TMP, found["O3"].weather_ts) == (2.0, 5.0, NOON - dt.timedelta(hours=1))
    assert (found["CO"].R, found["CO"].weather_ts) == (None, None)


def _weather_hours(trend, warmer=0.0, tmp_is_time=False):
    r = random.Random(5)
    rows, features, values = [], [], []
    for k in range(400):
        hour = NOON + dt.timedelta(hours=17 * k)
        years = 17 * k / 24 / 365.25
        own = {c: r.gauss(0, 1) for c in weather.INFLUENCES}
        own["PRB"] += 940
        own["TMP"] = 3 * years + 1 if tmp_is_time else own["TMP"] + warmer
        value = trend * years + 2 * (own["TMP"] - warmer) - own["HR"] + r.gauss(0, 0.1)
        rows += [("A", hour, c, 1, v) for c, v in own.items()] + [("A", hour, "O3", 1, value)]
        features.append([1, years, *(own[c] for c in weather.INFLUENCES)])
        values.append(value)
    return rows, np.linalg.lstsq(np.array(features), np.array(values), rcond=None)[0][1]


def test_adjusted_trend_is_the_least_squares_solution(spark):
    rows, want = _weather_hours(1.5)
    (found,) = weather.weather_adjusted_slopes(spark.createDataFrame(rows, HOURLY)).collect()
    assert (found.station, found.parameter, found.n_hours) == ("A", "O3", 400)
    assert found.trend_per_year == pytest.approx(want, abs=1e-7) and abs(want - 1.5) < 0.3
    warmer = weather.weather_adjusted_slopes(spark.createDataFrame(_weather_hours(1.5, warmer=20.0)[0], HOURLY)).first()
    assert warmer.trend_per_year == pytest.approx(want, abs=1e-7)


def test_trend_is_null_where_time_cannot_be_told_from_weather(spark):
    rows, _ = _weather_hours(1.5, tmp_is_time=True)
    assert weather.weather_adjusted_slopes(spark.createDataFrame(rows, HOURLY)).first().trend_per_year is None


def _plain_stretches(values, start=0):
    n, best = len(values), (-1.0, 0)
    total = sum((v - np.mean(values)) ** 2 for v in values)
    for cut in range(30, n - 29):
        within = sum(((s - s.mean()) ** 2).sum() for s in (values[:cut], values[cut:]))
        score = n * (1 - within / total) if total >= 1e-9 else -1
        if score > best[0] + 1e-9:
            best = score, cut
    if best[0] < 25:
        return [(start, start + n)]
    return _plain_stretches(values[: best[1]], start) + _plain_stretches(values[best[1] :], start + best[1])


def test_stretches_end_where_the_level_jumps():
    r = np.random.default_rng(2)
    for jumps in ([], [100], [50, 140], [31]):
        values = r.normal(0, 1, 200)
        for at in jumps:
            values[at:] += 6
        found = network.steady_stretches(values)
        assert found == _plain_stretches(values)
        assert len(found) == len(jumps) + 1
    assert network.steady_stretches(np.full(100, 3.0)) == [(0, 100)]


def _days(values):
    """Rows of day means from ``{station: [mean or None, ...]}``."""
    day = dt.date(2025, 1, 1)
    return [(s, "O3", day + dt.timedelta(days=k), v) for s, vs in values.items() for k, v in enumerate(vs) if v is not None]


def test_a_moved_sensor_has_two_stretches(spark):
    r = random.Random(1)
    values = {s: [20 + r.gauss(0, 1) for _ in range(90)] for s in "ABCD"}
    values["A"][40:] = [v + 15 for v in values["A"][40:]]
    shifts = network.level_shifts(network.network_offsets(spark.createDataFrame(_days(values), DAYS))).collect()
    own = sorted((s.first_day, s.n_days) for s in shifts if s.station == "A")
    assert own == [(dt.date(2025, 1, 1), 40), (dt.date(2025, 2, 10), 50)]
    alone = network.network_offsets(spark.createDataFrame(_days({"A": [1.0, 2.0]}), DAYS))
    assert alone.count() == 0


def test_correlations_leave_out_missing_days_and_constant_series():
    r = np.random.default_rng(3)
    values = r.normal(500, 10, (6, 80))
    values[r.random(values.shape) < 0.3] = np.nan
    values[5, :] = 7.0
    found, n = network.correlations(values, values, 30)
    for i in range(6):
        for j in range(6):
            both = ~np.isnan(values[i]) & ~np.isnan(values[j])
            assert n[i, j] == both.sum()
            if 5 in (i, j) or both.sum() < 30:
                assert np.isnan(found[i, j])
            else:
                assert found[i, j] == pytest.approx(np.corrcoef(values[i, both], values[j, both])[0, 1], abs=1e-9)


def test_most_similar_is_the_same_for_any_size_of_blocks(spark, monkeypatch):
    r = random.Random(4)
    values = {f"S{k}": [r.gauss(0, 1) for _ in range(50)] for k in range(9)}
    values["S3"] = [v * 2 + 1 for v in values["S7"]]
    values["Twin"] = values["S7"]
    days = spark.createDataFrame(_days(values), DAYS)
    whole = sorted(network.most_similar(days).collect())
    monkeypatch.setattr(network, "BLOCK", 2)
    assert [r[:4] for r in sorted(network.most_similar(days).collect())] == [r[:4] for r in whole]
    chosen = {r.station: r.similar_station for r in whole}
    assert (chosen["S7"], chosen["S3"], chosen["Twin"]) == ("S3", "S7", "S3")


def test_forecasts_know_nothing_of_later_days_and_beat_yesterday(spark):
    r = random.Random(6)
    values = {}
    for s in "ABCD":
        level, series = 0.0, []
        for _ in range(240):
            level = 0.5 * level + r.gauss(0, 3)
            series.append(30 + level + r.gauss(0, 2))
        values[s] = series
    values["New"] = [None] * 200 + [10.0] * 40
    rows = _days(values)
    start, end = dt.date(2025, 5, 1), dt.date(2025, 8, 28)
    found = {(f.station, f.day): f for f in network.next_day_forecasts(spark.createDataFrame(rows, DAYS), start, end).collect()}
    known = {(s, d): v for s, _, d, v in rows}
    assert len(found) == sum(start <= r[2] <= end for r in rows)
    before = {k: known.get((k[0], k[1] - dt.timedelta(days=1))) for k in found}
    pairs = [(abs(f.forecast - f.actual), abs(before[k] - f.actual)) for k, f in found.items() if before[k] is not None and k[0] != "New"]
    assert sum(a for a, _ in pairs) < sum(b for _, b in pairs)
    cut = dt.date(2025, 7, 1)
    changed = spark.createDataFrame([(s, p, d, 1e6 if d >= cut else v) for s, p, d, v in rows], DAYS)
    again = {(f.station, f.day): f.forecast for f in network.next_day_forecasts(changed, start, end).collect()}
    assert all(again[k] == pytest.approx(f.forecast) for k, f in found.items() if k[1] <= cut)
    first = spark.createDataFrame([("A", "O3", start, 5.0)], DAYS)
    assert network.next_day_forecasts(first, start, end).first().forecast == 0.0


def test_yearly_quantiles_come_from_stored_months(spark, scratch):
    r = random.Random(7)

    def rows(month, n, shift=0.0):
        return [("A", "O3", dt.datetime(2025, month, 1) + dt.timedelta(minutes=k), shift + r.random()) for k in range(n)]

    schema = "station string, parameter string, ts timestamp_ntz, value double"
    january, may = rows(1, 20_000), rows(5, 9_000)
    summaries.store_month_summaries(spark.createDataFrame(january + may, schema), f"{scratch}/months")
    may = rows(5, 15_000, shift=0.5)
    summaries.store_month_summaries(spark.createDataFrame(may, schema), f"{scratch}/months")
    (found,) = summaries.yearly_quantiles(spark, f"{scratch}/months", [0.5, 0.98]).collect()
    values = sorted(v for *_, v in january + may)
    assert found.n == len(values)
    for share, value in zip([0.5, 0.98], found.quantiles, strict=True):
        assert value in values
        assert abs(values.index(value) + 1 - math.ceil(share * len(values))) <= 0.01 * len(values)


@pytest.mark.parametrize("n", [1, 2, 3, 4, 49, 50, 51, 99])
def test_quantiles_of_few_readings_are_exact(spark, scratch, n):
    values = [("A", "O3", NOON + dt.timedelta(days=k % 3 * 30), float(k)) for k in range(1, n + 1)]
    summaries.store_month_summaries(spark.createDataFrame(values, "station string, parameter string, ts timestamp_ntz, value double"), f"{scratch}/m")
    found = summaries.yearly_quantiles(spark, f"{scratch}/m", [0.5, 0.98]).first()
    assert found.quantiles == [math.ceil(0.5 * n), math.ceil(0.98 * n)]


def test_edition_changes_turn_the_old_edition_into_the_new(spark):
    def edition(values):
        return spark.createDataFrame([(s, dt.datetime(2025, m, 1), "O3", n, v) for (s, m), (n, v) in values.items()], HOURLY)

    old = {("A", 1): (2, 5.0), ("A", 2): (2, 5.0), ("B", 1): (1, 1.0), ("B", 2): (1, 1.0)}
    new = {("A", 1): (2, 5.0), ("A", 2): (2, 6.0), ("B", 1): (1, 1.0 + 1e-12), ("C", 3): (1, 1.0)}
    assert {(r.station, r.month.month) for r in editions.changed_months(edition(old), edition(new)).collect()} == {("A", 2), ("B", 1), ("B", 2), ("C", 3)}
    changes = editions.edition_changes(edition(old), edition(new)).select("station", F.month("hour_start"), "change").collect()
    assert sorted(map(tuple, changes)) == [("A", 2, "changed"), ("B", 2, "removed"), ("C", 3, "added")]
