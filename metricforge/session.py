"""Spark session construction and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "metricforge") -> SparkSession:
    """Session with the settings the jobs assume: AQE on, UTC, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, outbox entries and stream checkpoints below
    this folder so that they survive the loss of an executor.  On a cluster
    the setting must name shared storage; only a local-mode session without
    the setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running metricforge jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="metricforge-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """Folder for one job's output below the checkpoint root.

    ``fresh`` gives a new, unique folder (used for stream checkpoints of a
    one-off run); otherwise the folder is stable, so reruns find their table.
    """
    root = checkpoint_root(spark)
    if fresh:
        name = f"{name}-{uuid.uuid4().hex[:12]}"
    path = f"{root}/{name}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
