"""Downloaded exports: which one each landing key keeps, and which are unusable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.requests import latest_per_key

# Winner order: highest seq, then latest downloaded_at, then highest download_id.
WINNER_ORDER = ["seq", "downloaded_at", "download_id"]


def counted_downloads(downloads: DataFrame, keyed: DataFrame) -> DataFrame:
    """Downloads with content whose request has a landing key: ``key, seq, downloaded_at, download_id``."""
    usable = downloads.where(F.col("content").isNotNull()).select("download_id", "seq", "downloaded_at")
    return usable.join(keyed.select("seq", "key"), "seq")


def latest_downloads(downloads: DataFrame, keyed: DataFrame) -> DataFrame:
    """Per landing key, the download a sequence of uploads would leave in place.

    ``key, seq, download_id, downloaded_at, n_downloads, n_requests``. Content
    is not carried through the choice; join it back by ``download_id``.
    """
    counted = counted_downloads(downloads, keyed)
    winners = latest_per_key(counted.select("key", *WINNER_ORDER), ["key"], WINNER_ORDER)
    per_seq = counted.groupBy("key", "seq").agg(F.count(F.lit(1)).alias("n"))
    counts = per_seq.groupBy("key").agg(F.sum("n").alias("n_downloads"), F.count(F.lit(1)).alias("n_requests"))
    return winners.join(counts, "key").select(
        "key", "seq", "download_id", "downloaded_at", "n_downloads", "n_requests"
    )


def unusable_downloads(downloads: DataFrame, keyed: DataFrame) -> DataFrame:
    """Downloads that landing will not store: ``download_id, seq, reason``.

    Reasons in order: ``null_content``, ``invalid_request`` (no landing key for
    its seq), ``superseded``.
    """
    winners = latest_downloads(downloads, keyed).select("download_id", F.lit(True).alias("winner"))
    valid = keyed.select("seq").distinct().withColumn("valid", F.lit(True))
    empty = F.col("content").isNull().alias("empty")
    marked = downloads.select("download_id", "seq", empty).join(winners, "download_id", "left").join(
        valid, "seq", "left"
    )
    reason = (
        F.when(F.col("empty"), F.lit("null_content"))
        .when(F.col("valid").isNull(), F.lit("invalid_request"))
        .otherwise(F.lit("superseded"))
    )
    return marked.where(F.col("winner").isNull()).select("download_id", "seq", reason.alias("reason"))
