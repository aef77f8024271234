"""Spark session settings the jobs are tuned for, and the shared work area.

Jobs never change the caller's session.  :func:`local_session` is for tests
and single-machine runs; on a cluster the session comes from the platform.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution (runtime join selection,
# partition coalescing and skew splitting) and UTC for timestamp display.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tillroll") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def has_shared_dir(spark: SparkSession) -> bool:
    """Whether the session names a shared folder."""
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``); jobs never fall back to a
    machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh location under the shared folder for one run's written tables."""
    return os.path.join(shared_dir(spark), "tillroll", *parts, uuid.uuid4().hex)


def job_path(spark: SparkSession, kind: str, source: str) -> str:
    """A stable location under the shared folder for ``kind`` output built from ``source``.

    Re-running a job over the same source writes to the same place, so an
    overwrite replaces the previous result instead of leaving a second copy.
    """
    import hashlib

    digest = hashlib.sha1(os.path.abspath(source).encode() if "://" not in source else source.encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "tillroll", kind, digest)
