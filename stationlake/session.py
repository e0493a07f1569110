"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark setting naming the shared folder where landing jobs keep bronze,
# manifests and exports when a job is not given an explicit root.
LANDING_ROOT_CONF = "spark.stationlake.landing.root"


def build_session(master: str | None = None, app_name: str = "stationlake") -> SparkSession:
    """A session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh private folder, so that tests and local runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationlake-ckpt-"))
    return sc.getCheckpointDir()


def landing_root(spark: SparkSession) -> str:
    """The folder that landing jobs write to.

    ``spark.stationlake.landing.root`` as it stands when set, so that a later
    run finds what an earlier one landed; else a fresh folder under the shared
    checkpoint folder.
    """
    lasting = spark.conf.get(LANDING_ROOT_CONF, None)
    return lasting.rstrip("/") if lasting else f"{checkpoint_dir(spark).rstrip('/')}/landing-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage.

    Used before overwriting a table that the same plan reads, and to keep
    lineage short in long runs. The data survives executor loss.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """Filesystem path of a ``file:`` URI or plain path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
