"""Slugs, landing keys, month windows and request periods."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationlake.functions import naming, periods
from stationlake.operators import readings as rd
from tablecheck import expected_slug

SLUG_CASES = [
    ("Nº 5", "No_5"),
    ("ﬁn", "fin"),
    ("½", "12"),
    ("a\u00a0b", "a_b"),  # no-break space
    ("a…b", "ab"),
    ("Da\u0301rsena", "Darsena"),  # decomposed on purpose
    ("Straße", "Strae"),
    ("A–B", "AB"),
    ("A-B", "A_B"),
    ("__a__b__", "a_b"),
    ("北京", ""),
    (None, None),
    ("Muelle C.N. Bahía", "Muelle_CN_Bahia"),
    ("Mirador de la Sal (Dársena)", "Mirador_de_la_Sal_Darsena"),
    ("Glorieta del Ñandú (C.E.I.P. Aurora)", "Glorieta_del_Nandu_CEIP_Aurora"),
    ("Ronda Sur – Km. 2", "Ronda_Sur_Km_2"),
    ("Camino de l’Olivar", "Camino_de_lOlivar"),
]


def test_slug_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(SLUG_CASES)], "i int, name string")
    got = dict(df.select("i", naming.station_slug(F.col("name")).alias("slug")).collect())
    for i, (_, want) in enumerate(SLUG_CASES):
        assert got[i] == want, SLUG_CASES[i]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=60))
def test_slug_laws(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    once = df.select("name", naming.station_slug(F.col("name")).alias("s"))
    twice = once.select("name", "s", naming.station_slug(F.col("s")).alias("s2")).collect()
    for row in twice:
        assert row.s == row.s2
        assert re.fullmatch(naming.SLUG_PATTERN, row.s)
        assert row.s == expected_slug(row.name)


def test_landing_key_is_unpadded_and_null_safe(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 9, 1), "METEO", "Puerto_Lirio"), (dt.date(2025, 10, 1), None, "x")],
        "d date, family string, slug string",
    )
    keys = [
        r.k
        for r in df.select(
            naming.landing_key(F.year("d"), F.month("d"), F.col("family"), F.col("slug")).alias("k")
        ).collect()
    ]
    assert keys == ["2025/9/METEO/Puerto_Lirio.xlsx", None]


WINDOWS = [
    ("2023-01-01", "2023-01-31"),
    ("2023-02-01", "2023-02-28"),
    ("2024-02-01", "2024-02-29"),
    ("2024-12-01", "2024-12-31"),
    ("2025-11-01", "2025-11-30"),
    ("2025-09-15", "2025-10-14"),
    ("2024-01-31", "2024-02-28"),
]


def test_month_windows(spark):
    df = spark.createDataFrame([(dt.date.fromisoformat(a),) for a, _ in WINDOWS], "start date")
    got = [r.end.isoformat() for r in df.select(periods.month_window_end(F.col("start")).alias("end")).collect()]
    assert got == [b for _, b in WINDOWS]


def test_consecutive_month_windows_tile_time(spark):
    spine = periods.month_spine(spark, dt.date(2023, 1, 1), dt.date(2025, 11, 1))
    rows = spine.select("month_start", periods.month_window_end(F.col("month_start")).alias("end")).orderBy(
        "month_start"
    ).collect()
    assert len(rows) == 35
    for a, b in zip(rows, rows[1:]):
        assert a.end + dt.timedelta(days=1) == b.month_start


def test_month_spine_reversed_is_empty(spark):
    assert periods.month_spine(spark, dt.date(2025, 1, 1), dt.date(2024, 1, 1)).count() == 0


def test_parse_dates(spark):
    texts = ["2025-09-01", "2025-9-1", "2024-02-30", "2023-13-01", "01/03/2024", None, "2024-2-29", " 2024-02-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(periods.parse_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2025, 9, 1), dt.date(2025, 9, 1), None, None, None, None, dt.date(2024, 2, 29), None]


PERIOD_TS = [
    (dt.datetime(2025, 8, 31, 23, 59, 59), False, False),
    (dt.datetime(2025, 9, 1, 0, 0, 0), True, False),
    (dt.datetime(2025, 9, 15, 3, 0, 0), True, True),
    (dt.datetime(2025, 9, 15, 12, 0, 0), True, True),
    (dt.datetime(2025, 9, 30, 23, 59, 0), True, False),
    (dt.datetime(2025, 9, 30, 23, 59, 59, 500000), True, False),
    (dt.datetime(2025, 10, 1, 0, 0, 0), False, False),
]


def test_period_is_one_interval_with_full_last_minute(spark):
    df = spark.createDataFrame([(i, ts) for i, (ts, _, _) in enumerate(PERIOD_TS)], "i int, ts timestamp_ntz")
    default = {r.i for r in rd.filter_period(df, "2025-09-01", "2025-09-30").collect()}
    banded = {r.i for r in rd.filter_period(df, "2025-09-01", "2025-09-30", "08:00", "20:00").collect()}
    assert default == {i for i, (_, a, _) in enumerate(PERIOD_TS) if a}
    assert banded == {i for i, (_, _, b) in enumerate(PERIOD_TS) if b}
