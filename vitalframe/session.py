"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "vitalframe", driver_memory: str = "8g"
) -> SparkSession:
    """A session with the settings every job here relies on.

    UTC session time zone (document times are zoned, app logs are wall time), ANSI on, AQE on
    so shuffle partition counts and skewed joins are re-planned at run time, UI off. ``driver_memory`` only
    applies when this call starts the JVM (local runs).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
    )
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. A scratch one is set only if there is none and Spark runs on this machine alone."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    path = tempfile.mkdtemp(prefix="vitalframe-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def read_table(spark: SparkSession, root: str, name: str):
    """Read one Parquet table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder path for one job run, inside the shared checkpoint folder of the cluster."""
    import uuid

    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
