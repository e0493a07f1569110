"""Request normalization, station resolution, parameter lists, keys and the plan."""

import datetime as dt

from pyspark.sql import functions as F

from stationlake.functions import families
from stationlake.operators import requests as rq

# A catalog made up for these tests: names that contain the same word, accents, brackets.
STATIONS = [
    "Puerto Lirio",
    "Colina Alta",
    "Mirador Viejo",
    "Mirador de la Sal (Dársena)",
    "Dársena Norte",
    "Nueva Dársena Sur",
    "Lirio Blanco km. 3",
]

REQUEST_COLUMNS = (
    "seq long, station string, family string, date_from string, date_to string, time_from string, time_to string"
)


def catalog(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(STATIONS)], "station_id long, station string")


def requests_df(spark, rows):
    return spark.createDataFrame(rows, REQUEST_COLUMNS)


def test_station_match_cases(spark):
    texts = ["puerto", "colina   alta", "Lirio", "Mirador", "Dársena", "Darsena", "", None, "blanco\u00a0km. 3"]
    rows = [(i, t, "METEO", "2025-09-01", "2025-09-30", None, None) for i, t in enumerate(texts)]
    rows += [(100 + i, s, "METEO", "2025-09-01", "2025-09-30", None, None) for i, s in enumerate(STATIONS)]
    out = {r.seq: r for r in rq.resolve_stations(requests_df(spark, rows), catalog(spark)).collect()}
    assert (out[0].station, out[0].n_matches) == ("Puerto Lirio", 1)
    assert (out[1].station, out[1].n_matches) == ("Colina Alta", 1)
    assert (out[8].station, out[8].n_matches) == ("Lirio Blanco km. 3", 1)
    for seq, n in ((2, 2), (3, 2), (4, 3), (6, 7)):
        assert (out[seq].n_matches, out[seq].station_error) == (n, "ambiguous_station")
    assert (out[5].n_matches, out[5].station_error) == (0, "unknown_station")
    assert (out[7].n_matches, out[7].station_error) == (None, "missing_station")
    for i, s in enumerate(STATIONS):
        assert (out[100 + i].station, out[100 + i].n_matches, out[100 + i].station_error) == (s, 1, None)


def test_decomposed_text_does_not_match_composed_name(spark):
    # Made up for the test: the same name typed in decomposed form (a + combining acute).
    decomposed = "Da\u0301rsena Norte"
    rows = [(1, decomposed, "METEO", "2025-09-01", "2025-09-30", None, None)]
    out = rq.resolve_stations(requests_df(spark, rows), catalog(spark)).collect()[0]
    assert out.station_error == "unknown_station"


def test_normalize_errors_and_defaults(spark):
    rows = [
        (1, "Puerto Lirio", "meteo", "2025-09-01", "2025-09-30", None, None),
        (2, "Puerto Lirio", None, "2025-09-01", "2025-09-30", None, None),
        (3, "Puerto Lirio", "A/B", "2025-09-01", "2025-09-30", None, None),
        (4, "Puerto Lirio", "METEO", "2025-02-30", "2025-03-31", None, None),
        (5, "Puerto Lirio", "METEO", "2025-09-01", "2025-09-30", "25:00", None),
        (6, "Puerto Lirio", "METEO", "2025-9-1", "2025-09-10", "8:00", "20:00"),
        (7, "Puerto Lirio", "METEO", "2025-10-01", "2025-09-01", None, None),
        (8, "Puerto Lirio", None, None, "2025-09-01", "99:99", None),
        (9, "Puerto Lirio", " Meteo ", "01/03/2024", "2024-03-31", None, None),
    ]
    out = {r.seq: r for r in rq.normalize_requests(requests_df(spark, rows)).collect()}
    assert out[1].family == "METEO" and out[1].error is None
    assert (out[1].time_from, out[1].time_to) == ("00:00", "23:59")
    assert out[1].start_ts == dt.datetime(2025, 9, 1)
    assert out[1].end_ts == dt.datetime(2025, 10, 1)
    assert out[2].error == "missing_family"
    assert out[3].error == "bad_family"
    assert out[4].error == "bad_date" and out[4].start_ts is None
    assert out[5].error == "bad_time" and out[5].end_ts is None
    assert out[6].error is None and out[6].start_ts == dt.datetime(2025, 9, 1, 8)
    assert out[6].end_ts == dt.datetime(2025, 9, 10, 20, 1)
    assert out[7].error is None and out[7].start_ts > out[7].end_ts
    assert out[8].error == "missing_family"
    assert out[9].family == " METEO " and out[9].error == "bad_date"


def test_keys_and_parameter_lists(spark):
    rows = [
        (1, "Puerto Lirio", "meteo", "2025-09-01", "2025-09-30", None, None),
        (2, "Puerto Lirio", "Contaminante", "2025-10-01", "2025-10-31", None, None),
        (3, "Puerto Lirio", "contaminantes", "2025-09-01", "2025-09-30", None, None),
        (4, "Puerto Lirio", "METEO", "2024-12-15", "2025-02-10", None, None),
        (5, "Puerto Lirio", "METEO", "2025-9-1", "2025-09-10", None, None),
        (6, "Puerto Lirio", "METEO", "2025-02-30", "2025-03-31", None, None),
        (7, "Puerto Lirio", None, "2025-09-01", "2025-09-30", None, None),
    ]
    keyed = {r.seq: r.key for r in rq.landing_keys(requests_df(spark, rows), catalog(spark)).collect()}
    assert keyed == {
        1: "2025/9/METEO/Puerto_Lirio.xlsx",
        2: "2025/10/CONTAMINANTE/Puerto_Lirio.xlsx",
        3: "2025/9/CONTAMINANTES/Puerto_Lirio.xlsx",
        4: "2024/12/METEO/Puerto_Lirio.xlsx",
        5: "2025/9/METEO/Puerto_Lirio.xlsx",
    }
    fams = requests_df(spark, rows).select("seq", F.upper("family").alias("family"))
    params = {}
    for r in rq.expand_parameters(fams).orderBy("seq", "position").collect():
        params.setdefault(r.seq, []).append(r.parameter)
    assert params[2] == families.POLLUTANT_PARAMETERS
    assert params[1] == params[3] == families.WEATHER_PARAMETERS
    assert 7 not in params
    errors = {r.seq: r.error for r in rq.request_errors(requests_df(spark, rows), catalog(spark)).collect()}
    assert errors == {6: "bad_date", 7: "missing_family"}


def test_empty_slug_is_an_error(spark):
    cat = spark.createDataFrame([(1, "北京"), (2, "Puerto Lirio")], "station_id long, station string")
    rows = [(1, "北京", "METEO", "2025-09-01", "2025-09-30", None, None)]
    errors = rq.request_errors(requests_df(spark, rows), cat).collect()
    assert [(r.seq, r.error) for r in errors] == [(1, "empty_slug")]
    assert rq.landing_keys(requests_df(spark, rows), cat).count() == 0


def test_plan_counts_and_order(spark):
    plan = rq.plan_monthly_requests(spark, catalog(spark)).orderBy("seq").collect()
    assert len(plan) == 35 * len(STATIONS) * 2
    assert [r.seq for r in plan] == list(range(1, len(plan) + 1))
    assert (plan[0].station, plan[0].family, plan[1].family) == (STATIONS[0], "METEO", "CONTAMINANTE")
    assert plan[2].station == STATIONS[1]
    assert plan[-1].date_from == dt.date(2025, 11, 1) and plan[-1].date_to == dt.date(2025, 11, 30)
    assert {(r.time_from, r.time_to) for r in plan} == {("00:00", "23:59")}


def test_kept_stations_drop_shared_and_empty_slugs(spark):
    cat = spark.createDataFrame(
        [(1, "Paseo Fuente-Nueva"), (2, "Paseo Fuente Nueva"), (3, "北京"), (4, "Puerto Lirio")],
        "station_id long, station string",
    )
    assert [r.station for r in rq.kept_stations(cat).collect()] == ["Puerto Lirio"]


def test_latest_per_key_keeps_greatest(spark):
    df = spark.createDataFrame(
        [("k", 1, dt.datetime(2025, 1, 1), 10), ("k", 2, dt.datetime(2025, 1, 1), 5), ("k", 2, dt.datetime(2025, 1, 2), 3)],
        "key string, seq long, at timestamp_ntz, id long",
    )
    out = rq.latest_per_key(df, ["key"], ["seq", "at", "id"]).collect()
    assert [(r.seq, r.id) for r in out] == [(2, 3)]


def test_overlapping_periods_match_brute_force(spark):
    rows = [
        (1, "Puerto Lirio", "METEO", "2025-09-01", "2025-09-30", None, None),
        (2, "Puerto Lirio", "METEO", "2025-09-01", "2025-09-30", None, None),
        (3, "Puerto Lirio", "METEO", "2025-09-01", "2025-09-30", None, None),
        (4, "Puerto Lirio", "METEO", "2025-08-15", "2025-09-14", None, None),
        (5, "Puerto Lirio", "METEO", "2025-07-20", "2025-10-05", None, None),
        (6, "Puerto Lirio", "CONTAMINANTE", "2025-09-10", "2025-09-12", None, None),
        (7, "Colina Alta", "METEO", "2025-09-01", "2025-09-30", None, None),
        (8, "Puerto Lirio", "METEO", "2025-10-01", "2025-10-31", None, None),
        (9, "Puerto Lirio", "METEO", "2025-09-30", "2025-09-01", None, None),
        (10, "Puerto Lirio", "METEO", "2025-08-15", "2025-09-14", "08:00", "09:00"),
    ]
    keyed = rq.landing_keys(requests_df(spark, rows), catalog(spark))
    local = keyed.select("seq", "station", "family", "key", "start_ts", "end_ts").collect()
    want = set()
    for a in local:
        for b in local:
            if a.seq < b.seq and a.station == b.station and a.family == b.family and a.key != b.key:
                lo, hi = max(a.start_ts, b.start_ts), min(a.end_ts, b.end_ts)
                if lo < hi:
                    want.add((a.seq, b.seq, a.key, b.key, lo, hi))
    got = {tuple(r) for r in rq.overlapping_periods(keyed).collect()}
    assert got == want
    assert (1, 4, "2025/9/METEO/Puerto_Lirio.xlsx", "2025/8/METEO/Puerto_Lirio.xlsx", dt.datetime(2025, 9, 1), dt.datetime(2025, 9, 15)) in got
    assert len(got) > 8
