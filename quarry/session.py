"""Session helpers: shared work folders and a configured session for scripts.

Jobs that write tables or keep streaming progress need a folder that every
executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the running session and only set
here when the session has none (local runs and tests).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or None


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output.

    Uses ``spark.checkpoint.dir`` when the session names one. Otherwise the
    session's warehouse folder gets a ``_checkpoints`` child, which becomes the
    context's checkpoint folder so that ``DataFrame.checkpoint`` works too.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root.

    Each run gets its own folder, so concurrent or repeated runs never write
    into each other's output and nothing has to be deleted first.
    """
    return f"{shared_root(spark)}/quarry/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str) -> str:
    """A stable folder for ``job`` under the shared root (same across runs)."""
    return f"{shared_root(spark)}/quarry/{job}"


def get_session(app_name: str = "quarry", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Build a session with the settings the jobs assume.

    UTC session time, adaptive execution with skew-join splitting, Kryo, and no
    web UI. ``master`` and ``shuffle_partitions`` fall back to the
    ``QUARRY_MASTER`` and ``QUARRY_SHUFFLE_PARTITIONS`` environment settings;
    on a cluster leave ``master`` unset so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    master = master or os.environ.get("QUARRY_MASTER")
    if master:
        builder = builder.master(master)
    partitions = shuffle_partitions or os.environ.get("QUARRY_SHUFFLE_PARTITIONS")
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    return (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.serializer", "org.apache.spark.serializer.KryoSerializer")
        .getOrCreate()
    )
