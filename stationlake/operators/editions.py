"""What changed between two editions of a published table.

Editions are compared as a tree: a checksum for each station and month first, and
row by row only below those that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.joins import broadcast_if_small
from stationlake.operators.network import ROUNDING
from stationlake.session import cut_lineage

ROW = ["station", "hour_start", "parameter"]
FIGURES = ["n_values", "mean_value"]


def _with_month(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("month", F.trunc("hour_start", "month"))


def changed_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """``station, month`` of the branches whose rows aren't the same in both editions."""
    sums = [F.count("*").alias("n"), F.bit_xor(F.xxhash64(*ROW, *FIGURES)).alias("checksum")]
    before, after = (_with_month(e).groupBy("station", "month").agg(*sums) for e in (old, new))
    same = before.join(after, ["station", "month", "n", "checksum"], "left_semi")
    both = before.select("station", "month").unionByName(after.select("station", "month")).distinct()
    return both.join(same, ["station", "month"], "left_anti")


def edition_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, removed or changed from one edition of the hourly means to the next.

    ``station, hour_start, parameter, change`` and each edition's figures, null
    where it lacks the row. Means that differ by rounding alone are the same.
    """
    changed = broadcast_if_small(cut_lineage(changed_months(old, new)))
    sides = []
    for name, edition in (("old", old), ("new", new)):
        below = _with_month(edition).join(changed, ["station", "month"], "left_semi")
        sides.append(below.select(*ROW, F.col("n_values").alias(f"{name}_n_values"), F.col("mean_value").alias(f"{name}_mean")))
    moved = (F.col("old_n_values") != F.col("new_n_values")) | (F.abs(F.col("old_mean") - F.col("new_mean")) > ROUNDING)
    change = (
        F.when(F.col("old_n_values").isNull(), "added").when(F.col("new_n_values").isNull(), "removed").when(moved, "changed")
    )
    both = sides[0].join(sides[1], ROW, "full").withColumn("change", change).where("change is not null")
    return both.select(*ROW, "change", "old_n_values", "old_mean", "new_n_values", "new_mean")
