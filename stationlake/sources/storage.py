"""Small steps on the folders of any storage that Spark reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Number of folders up to which Spark lists them one after the other, each crowded one in a job of its own.
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def _at(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    system, place = _at(spark, path)
    return system.exists(place)


def count_files(spark: SparkSession, folder: str) -> int:
    """The data files directly below ``folder``; names that begin with ``_`` or ``.`` are none."""
    system, place = _at(spark, f"{folder.rstrip('/')}/[^_.]*")
    return len(system.globStatus(place) or [])


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, levels: list[str]) -> DataFrame | None:
    """The table at ``path``, partitioned by ``levels`` first; ``None`` when it has no partition.

    All its files are listed by a single job with a task for each folder of the last
    level given. Left to itself, Spark runs a job for each folder that has many
    folders below, and a task for each of those, so listing takes longer than reading.
    """
    folders = f"{path.rstrip('/')}/{'/'.join(f'{level}=*' for level in levels)}"
    system, place = _at(spark, folders)
    if not system.globStatus(place):
        return None
    previous = spark.conf.get(LISTING_CONF)
    spark.conf.set(LISTING_CONF, "0")
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(folders)
    finally:
        spark.conf.set(LISTING_CONF, previous)


def complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """The tables directly below ``folder`` whose write was finished."""
    system, place = _at(spark, f"{folder.rstrip('/')}/*/_SUCCESS")
    return sorted(str(f.getPath().getParent()) for f in system.globStatus(place) or [])


def first_complete(spark: SparkSession, folder: str) -> str | None:
    """A table directly below ``folder`` whose write was finished, if there is one."""
    found = complete_tables(spark, folder)
    return found[0] if found else None


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself in this run.

    The mark of a finished write goes first, since some storage deletes a folder
    file by file: what a stop leaves behind must not pass for a whole table."""
    system, place = _at(spark, f"{path.rstrip('/')}/_SUCCESS")
    system.delete(place, False)
    system.delete(place.getParent(), True)
