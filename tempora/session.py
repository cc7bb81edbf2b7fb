"""Spark session settings and the shared working folder.

Every job runs on a caller-supplied ``SparkSession``.  ``build_session`` is a
convenience for scripts and tests; on a cluster the platform's session is used
as is, and only settings that are unset get a default.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# coalescing, skew-join splitting, broadcast conversion from measured sizes).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tempora") -> SparkSession:
    """A session for scripts and tests; clusters pass their own session instead."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_session_defaults(spark)
    return spark


def ensure_session_defaults(spark: SparkSession) -> None:
    """Apply ``SESSION_DEFAULTS`` only where the session leaves them unset."""
    for key, value in SESSION_DEFAULTS.items():
        if key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"):
            spark.conf.set(key, value)
        elif spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is the durable, executor-visible folder; lineage cuts and
    written tables live under it.  Only when the session names none (a local
    test) is a fresh folder created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tempora-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared root for one run of one job."""
    root = shared_root(spark)
    path = f"{root}/tempora/{purpose}/{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[5:], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
