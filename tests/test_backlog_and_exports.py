"""Catch-up backlog and the comparison of manifest and export files, on tables made up for the tests."""

import datetime as dt

import pytest

from stationlake.jobs import requests
from stationlake.sources.tables import SCHEMAS

NOW = dt.datetime(2025, 12, 31, 12)


@pytest.fixture()
def tables(spark, scratch):
    month = ("2025-09-01", "2025-09-30", None, None)
    rows = {
        "station_catalog": [(1, "Puerto Lirio", None, None)],
        "scrape_requests": [
            (1, "puerto lirio", "meteo", *month, NOW - dt.timedelta(hours=2)),
            (2, "Puerto", "METEO", *month, NOW - dt.timedelta(hours=3)),
            (3, "Puerto Lirio", "CONTAMINANTE", *month, NOW - dt.timedelta(hours=9)),
            (4, "", "CONTAMINANTE", "2025-10-01", "2025-10-31", None, None, NOW - dt.timedelta(minutes=30)),
            (5, "Nowhere", "METEO", *month, NOW),
        ],
        "run_history": [
            ("d", "r", dt.datetime(2025, 9, 1), "Puerto Lirio", "web_scrapers.scraper_contaminante", 1, "success", NOW, NOW)
        ],
        "sensor_readings": [("Puerto Lirio", dt.datetime(2025, m, 2), "R", 1.0, NOW) for m in (9, 10)],
        "landed_objects": [
            (f"file:/srv/landing/air/2025/{key}.xlsx", NOW, n, b"x" * n)
            for key, n in [("9/METEO/Puerto_Lirio", 3), ("8/METEO/Puerto_Lirio", 0), ("9/METEO/puerto_lirio", 4), ("09/METEO/Puerto_Lirio", 5)]
        ],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_backlog_ages_count_up_to_the_latest_submission(spark, tables):
    # The latest submission names an unknown station; an empty text names the only station there is.
    got = {tuple(r) for r in requests.request_backlog_by_age(spark, tables).collect()}
    assert got == {
        ("2025/9/METEO/Puerto_Lirio.xlsx", 2, 2, NOW - dt.timedelta(hours=2), 2.0),
        ("2025/10/CONTAMINANTE/Puerto_Lirio.xlsx", 4, 1, NOW - dt.timedelta(minutes=30), 0.5),
    }
