"""Input tables, read with declared schemas.

Each table is one Parquet dataset ``{root}/{name}.parquet``. Reading with a
declared schema keeps types fixed (timestamps stay wall-clock
``timestamp_ntz``) and lets Catalyst prune columns and push filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATION_CATALOG = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("opened", T.DateType()),
        T.StructField("retired", T.DateType()),
    ]
)

PARAMETER_CODES = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

PARAMETER_UNITS = T.StructType(
    [
        T.StructField("parameter", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
    ]
)

SENSOR_READINGS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SCRAPE_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("date_from", T.StringType()),
        T.StructField("date_to", T.StringType()),
        T.StructField("time_from", T.StringType()),
        T.StructField("time_to", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)

DOWNLOADS = T.StructType(
    [
        T.StructField("download_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("downloaded_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

LANDED_OBJECTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

RUN_HISTORY = T.StructType(
    [
        T.StructField("dag_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("logical_date", T.TimestampNTZType()),
        T.StructField("station", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("end_date", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "station_catalog": STATION_CATALOG,
    "parameter_codes": PARAMETER_CODES,
    "parameter_units": PARAMETER_UNITS,
    "sensor_readings": SENSOR_READINGS,
    "scrape_requests": SCRAPE_REQUESTS,
    "downloads": DOWNLOADS,
    "landed_objects": LANDED_OBJECTS,
    "run_history": RUN_HISTORY,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
