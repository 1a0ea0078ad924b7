"""Session helpers.

Library functions never change session settings; these helpers are for
scripts and tests that create their own local session, and for jobs that
need a folder every executor can reach.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "millrace") -> SparkSession:
    """A local session with the settings the jobs are written for.

    AQE re-plans joins at run time (broadcast when a side proves small,
    split skewed partitions), and the session clock is UTC so that
    timestamps without zone read and write unchanged.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's checkpoint directory.

    The checkpoint directory is the shared storage the cluster names in
    ``spark.checkpoint.dir``; every executor can read what is written there,
    so it survives the loss of any single machine. Raises when the setting
    is absent: callers pass an explicit folder instead.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; pass a folder explicitly")
    path = os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint directory, setting ``fallback`` only when unset."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback
