"""Station slugs and landing keys.

A landing key is ``{year}/{month}/{FAMILY}/{slug}.xlsx`` with the month not
zero-padded. Year and month come from the request's start date only, so a
request spanning several months lands whole under its first month.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLUG_PATTERN = r"^([A-Za-z0-9]+(_[A-Za-z0-9]+)*)?$"
KEY_COLUMNS = ["year", "month", "family", "station_slug"]
EXPORT_SUFFIX = ".xlsx"


@F.pandas_udf(T.StringType())
def _nfkd(text: pd.Series) -> pd.Series:
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFKD", s))


def station_slug(name: Column) -> Column:
    """ASCII-safe file stem of a station name; case is kept, may be empty.

    Steps, in order: NFKD; drop non-ASCII characters; drop dots; replace each
    run of characters outside ``A-Za-z0-9`` with one ``_``; trim ``_``.
    Only NFKD runs in Python (an Arrow-batched UDF); the rest stays JVM-side.
    Apply it to station dimensions, never to the readings themselves.
    """
    ascii_only = F.regexp_replace(_nfkd(name), r"[^\x00-\x7F]", "")
    no_dots = F.regexp_replace(ascii_only, r"\.", "")
    joined = F.regexp_replace(no_dots, r"[^A-Za-z0-9]+", "_")
    return F.regexp_replace(joined, r"^_+|_+$", "")


def landing_key(year: Column, month: Column, family: Column, slug: Column) -> Column:
    """``year/month/FAMILY/slug.xlsx``; null if any part is null."""
    return F.concat(
        year.cast("string"),
        F.lit("/"),
        month.cast("string"),
        F.lit("/"),
        family,
        F.lit("/"),
        slug,
        F.lit(EXPORT_SUFFIX),
    )


def key_columns(start_date: Column, family: Column, slug: Column) -> list[Column]:
    """The four landing key columns from a start date, family and slug."""
    return [
        F.year(start_date).alias("year"),
        F.month(start_date).alias("month"),
        family.alias("family"),
        slug.alias("station_slug"),
    ]


def key_string() -> Column:
    """Landing key string of a DataFrame that carries the key columns."""
    return landing_key(F.col("year"), F.col("month"), F.col("family"), F.col("station_slug"))
