"""Merge the small files that repeated landings leave under a key into one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.naming import KEY_COLUMNS
from stationlake.operators import landing
from stationlake.operators.joins import broadcast_if_small
from stationlake.session import cut_lineage
from stationlake.sources.storage import complete_tables, delete_folder


def files_per_key(spark: SparkSession, root: str) -> DataFrame:
    """``K, n_rows, n_files`` of each key with bronze rows; reads no column of the rows but ``ts``."""
    rows = landing.read_bronze(spark, root).select(*KEY_COLUMNS, F.input_file_name().alias("file"))
    files = rows.groupBy(*KEY_COLUMNS, "file").agg(F.count("*").alias("n"))
    return files.groupBy(*KEY_COLUMNS).agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_files"))


def _replace(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Write each key of ``rows`` as one file in place of all it has."""
    one_task_a_key = rows.select(*landing.BRONZE_COLUMNS).repartition(*KEY_COLUMNS).sortWithinPartitions(*KEY_COLUMNS, "ts", "parameter")
    landing.replace_partitions(one_task_a_key, landing.bronze_path(root), KEY_COLUMNS)


def _finish_stopped(spark: SparkSession, root: str, folder: str) -> None:
    """Put back the keys that a stopped compaction left without some of their rows.

    Its copy of them stays; a ``done`` mark beside it says that it isn't needed again."""
    done = {path.rsplit("/", 1)[1] for path in complete_tables(spark, f"{folder}/done")}
    for path in complete_tables(spark, f"{folder}/rows"):
        name = path.rsplit("/", 1)[1]
        if name in done:
            continue
        copy = spark.read.schema(landing.BRONZE_SCHEMA).parquet(path)
        held = copy.groupBy(*KEY_COLUMNS).agg(F.count("*").alias("n"))
        now = files_per_key(spark, root).select(*KEY_COLUMNS, "n_rows")
        short = held.join(now, KEY_COLUMNS, "left").where(F.coalesce("n_rows", F.lit(0)) < F.col("n"))
        short = cut_lineage(short.select(*KEY_COLUMNS))
        if not short.isEmpty():
            _replace(spark, root, copy.join(broadcast_if_small(short), KEY_COLUMNS, "left_semi"))
        spark.range(0).write.parquet(f"{folder}/done/{name}")


def compact_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Leave every key of bronze with one data file and the same rows.

    Keys that have one file already aren't touched. The rows of the others are
    copied aside before their files are replaced, and a run that follows a
    stopped one first puts back what that one was replacing; repeat a stopped
    compaction before the next landing. Returns ``K, n_rows, n_files_before,
    n_files_after``, one row for each key with rows.
    """
    folder = f"{root.rstrip('/')}/compaction"
    _finish_stopped(spark, root, folder)
    before = cut_lineage(files_per_key(spark, root))
    many = before.where("n_files > 1").select(*KEY_COLUMNS)
    if not many.isEmpty():
        copy = f"{folder}/rows/{uuid.uuid4().hex}"
        landing.read_bronze(spark, root).join(broadcast_if_small(many), KEY_COLUMNS, "left_semi").write.parquet(copy)
        _replace(spark, root, spark.read.schema(landing.BRONZE_SCHEMA).parquet(copy))
        delete_folder(spark, copy)
    after = files_per_key(spark, root).withColumnRenamed("n_files", "n_files_after")
    counts = before.select(*KEY_COLUMNS, F.col("n_files").alias("n_files_before"))
    return after.join(counts, KEY_COLUMNS).select(*KEY_COLUMNS, "n_rows", "n_files_before", "n_files_after")
