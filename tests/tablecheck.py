"""Helpers shared by the tests: DuckDB views over the tables and row normalization."""

import datetime as dt
import decimal
import math
import unicodedata
from pathlib import Path

import duckdb

TABLES = [
    "station_catalog",
    "parameter_codes",
    "parameter_units",
    "sensor_readings",
    "scrape_requests",
    "downloads",
    "landed_objects",
    "run_history",
]


def duck_for(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder / (t + '.parquet')}')")
    return con


def expected_slug(name: str | None) -> str | None:
    """The slug by its rules, a character at a time."""
    if name is None:
        return None
    kept = [c for c in unicodedata.normalize("NFKD", name) if ord(c) < 128 and c != "."]
    return "_".join("".join(c if c.isalnum() else " " for c in kept).split())


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
