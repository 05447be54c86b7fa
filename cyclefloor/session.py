"""Spark session and shared work folder.

Jobs that cut lineage or write intermediate tables do so under the cluster's shared folder named by
``spark.checkpoint.dir``. It is read from the session; only a local session without one gets a fresh
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Session settings the jobs are written for: AQE re-plans joins and coalesces small shuffles at
# run time, and the Arrow path serves the grouped maps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "cyclefloor", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session for development and tests, with the UI off.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``, the folder jobs use for saved
    intermediate tables; without one, the first job that needs it makes a fresh folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables of jobs run in this session.

    Uses ``spark.checkpoint.dir``. A local session without one gets a fresh folder, which is also
    set as its checkpoint folder; a cluster session without one is an error, since a folder local
    to the driver machine is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cyclefloor-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_id() -> str:
    """A sortable identifier of one run: UTC time to the microsecond and a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, name: str) -> str:
    """Default output folder of a job under the session's work folder."""
    return os.path.join(work_dir(spark), name) if "://" not in work_dir(spark) else f"{work_dir(spark)}/{name}"


def materialize(df):
    """Cut the lineage of ``df`` by checkpointing it to the session's shared work folder.

    Used where one expensive frame feeds several branches of a plan (a self-join, several sinks),
    so the branches read the saved rows instead of recomputing them. Executors lost later do not
    force a recomputation, because the rows are in reliable storage.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
