"""Consecutive numbers for the rows of a sorted table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.session import cut_lineage


def with_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in the given order, which must leave no ties.

    Rows are range partitioned and numbered within their partition, from where
    the partitions before it end; only one count per partition reaches the
    driver.
    """
    dealt = cut_lineage(df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()))
    counts = {r["__part"]: r["count"] for r in dealt.groupBy("__part").count().collect()}
    parts = sorted(counts)
    starts = accumulate((counts[p] for p in parts[:-1]), initial=0) if parts else []
    start = F.create_map(*[F.lit(x) for pair in zip(parts, starts, strict=True) for x in pair]) if parts else None
    own = F.row_number().over(Window.partitionBy("__part").orderBy(*order)) - 1
    return dealt.withColumn(name, (own + (start[F.col("__part")] if parts else F.lit(0))).cast("long")).drop("__part")
