"""Sinks: bronze rows, the manifest, and export objects at exact keys.

Layout under a landing root:

- ``bronze/``: rows partitioned by ``year, month, family, station_slug``. A run
  replaces exactly the partitions of the keys it lands (dynamic partition
  overwrite). A key that had rows and lost them in a rerun holds an empty file.
- ``manifest/``: one row per landed key (``n_rows`` included, 0 too),
  partitioned by ``year, month``. It is written after the data, and rows of keys
  landed again have a null ``n_rows`` meanwhile, so a stop leaves keys pending.
- export objects: ``{root}/{year}/{month}/{FAMILY}/{slug}.xlsx``, written
  unchanged by executor tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.functions.naming import KEY_COLUMNS
from stationlake.session import cut_lineage
from stationlake.sources.landed import open_store, store_object
from stationlake.sources.storage import exists, read_partitions

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("family", T.StringType()),
        T.StructField("station_slug", T.StringType()),
    ]
)
BRONZE_COLUMNS = KEY_COLUMNS + ["ts", "parameter", "value"]

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("station_slug", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)
MANIFEST_COLUMNS = KEY_COLUMNS + ["seq", "date_from", "date_to", "n_rows"]


def bronze_path(root: str) -> str:
    return f"{root.rstrip('/')}/bronze"


def manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/manifest"


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows with their declared schema; key columns keep their text form.

    Partition values are typed from the declared schema, never inferred, so a
    slug ``007`` stays ``"007"``. An empty family, which a folder name can't tell
    from null, reads back as empty text: no key has a null family.
    """
    df = read_partitions(spark, bronze_path(root), BRONZE_SCHEMA, ["year", "month", "family"])
    if df is None:
        return spark.createDataFrame([], BRONZE_SCHEMA).select(*BRONZE_COLUMNS)
    return df.select(*BRONZE_COLUMNS).withColumn("family", F.coalesce("family", F.lit("")))


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    path = manifest_path(root)
    if not exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA).select(*MANIFEST_COLUMNS)
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(path).select(*MANIFEST_COLUMNS)
    return rows.where(F.col("n_rows").isNotNull())


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_bronze(rows: DataFrame, root: str) -> None:
    """Replace the bronze partitions of the keys present in ``rows``.

    ``rows`` holds the key columns, ``ts, parameter, value``. Keys not in
    ``rows`` are left untouched. Rows are range partitioned by key and time
    first: each task writes contiguous runs of few keys (about one file per
    key), and a key with very many rows is split across tasks by time.
    """
    clustered = rows.select(*BRONZE_COLUMNS).repartitionByRange(*KEY_COLUMNS, "ts")
    replace_partitions(clustered, bronze_path(root), KEY_COLUMNS)


def count_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``keys`` with ``n_rows``, the number of ``rows`` under each (0 included)."""
    counts = rows.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return keys.join(counts, KEY_COLUMNS, "left").withColumn(
        "n_rows", F.coalesce(F.col("n"), F.lit(0)).cast("long")
    ).drop("n")


def clear_empty_keys(spark: SparkSession, root: str, manifest_rows: DataFrame) -> None:
    """Leave no row under landed keys that had rows and now have none.

    Only the months of such keys are looked at. An emptied key's folder is
    overwritten with an empty table, which every Parquet reader takes for no rows.
    """
    empty = manifest_rows.where(F.col("n_rows") == 0).select(*KEY_COLUMNS)
    months = [(r["year"], r["month"]) for r in empty.select("year", "month").distinct().collect()]
    if not months or not exists(spark, bronze_path(root)):
        return
    in_months = F.col("year").isin([y for y, _ in months]) & (F.col("year") * 12 + F.col("month")).isin([y * 12 + m for y, m in months])
    held = read_bronze(spark, root).where(in_months).select(*KEY_COLUMNS, F.input_file_name().alias("file"))
    folders = held.join(empty, KEY_COLUMNS, "left_semi").select(F.regexp_extract("file", "^(.*)/", 1).alias("folder")).distinct()
    columns = T.StructType([f for f in BRONZE_SCHEMA if f.name not in KEY_COLUMNS])
    for row in folders.collect():
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(unquote(row["folder"]))


def upsert_partitions(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    key_cols: list[str],
    partition_cols: list[str],
    schema: T.StructType,
) -> None:
    """Upsert ``rows`` by ``key_cols`` into a table partitioned by ``partition_cols``.

    Only the partitions that ``rows`` touch are rewritten; their other rows are
    kept. The merged partitions are checkpointed first, since they are read
    from the folder they replace, and each partition is written by one task
    (manifest-sized rows), so it holds one file.
    """
    if exists(spark, path):
        old = spark.read.schema(schema).parquet(path).select(*rows.columns)
        touched = rows.select(*partition_cols).distinct()
        kept = old.join(touched, partition_cols, "left_semi").join(rows.select(*key_cols), key_cols, "left_anti")
        rows = cut_lineage(kept.unionByName(rows))
    replace_partitions(rows.repartition(*partition_cols), path, partition_cols)


def update_manifest(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Upsert manifest ``rows`` by key; rows of other keys are kept unchanged."""
    upsert_partitions(
        spark, manifest_path(root), rows.select(*MANIFEST_COLUMNS), KEY_COLUMNS, ["year", "month"], MANIFEST_SCHEMA
    )


def mark_pending(spark: SparkSession, root: str, keys: DataFrame) -> None:
    """Take landed keys back to pending before their bronze changes: their manifest rows lose ``n_rows``."""
    landed = read_manifest(spark, root).join(keys.select(*KEY_COLUMNS), KEY_COLUMNS, "left_semi")
    pending = cut_lineage(landed.withColumn("n_rows", F.lit(None).cast("long")))
    if not pending.isEmpty():
        update_manifest(spark, root, pending)


def land_rows(spark: SparkSession, root: str, rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Land extracted ``rows`` for the landing ``keys`` and record them.

    ``keys`` holds ``K, seq, date_from, date_to``, one row per key landed in
    this run, with or without rows. The rows are computed once, into the shared
    checkpoint folder, for the bronze write and the per-key counts. Keys that had
    rows and came out empty lose them. Keys landed before are pending from the
    start until the manifest is written, last of all, so a stop in between
    never looks finished.
    Returns the new manifest rows.
    """
    mark_pending(spark, root, keys)
    rows = cut_lineage(rows.select(*BRONZE_COLUMNS))
    write_bronze(rows, root)
    counted = cut_lineage(count_rows(rows, keys))
    clear_empty_keys(spark, root, counted)
    update_manifest(spark, root, counted)
    return counted.select(*MANIFEST_COLUMNS)


EXPORT_RESULT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("md5", T.StringType()),
    ]
)


# Exports are up to a few hundred KB each; small Arrow batches keep a writer
# task's memory bounded whatever the number of exports.
ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
EXPORTS_PER_BATCH = 64


def _object_writer(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_store(root)
        for batch in batches:
            out = []
            for key, content in zip(batch["key"], batch["content"]):
                data = bytes(content)
                store_object(filesystem, f"{base}/{key}", data)
                out.append((key, len(data), hashlib.md5(data).hexdigest()))
            yield pd.DataFrame(out, columns=["key", "length", "md5"])

    return write


def land_exports(exports: DataFrame, root: str) -> DataFrame:
    """Store each export's bytes unchanged at ``root/key``; one object per key.

    ``exports`` holds ``key, content`` with one row per key (pick winners
    first). Executor tasks write each object under a temporary name beside it
    and rename it into place, replacing any earlier object; a retried task
    rewrites the same bytes. Returns ``key, length, md5`` of what was stored,
    computed from the bytes written. Runs eagerly.
    """
    spark = exports.sparkSession
    stored = exports.select("key", "content").repartition("key").mapInPandas(_object_writer(root), EXPORT_RESULT)
    previous = spark.conf.get(ARROW_BATCH_CONF, None)
    spark.conf.set(ARROW_BATCH_CONF, str(EXPORTS_PER_BATCH))
    try:
        return cut_lineage(stored)
    finally:
        if previous is None:
            spark.conf.unset(ARROW_BATCH_CONF)
        else:
            spark.conf.set(ARROW_BATCH_CONF, previous)
