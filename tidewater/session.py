"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: wall-clock UTC, ANSI casts, adaptive execution.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Files of several partitions are written side by side instead of sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tidewater") -> SparkSession:
    """A local session for tests and small runs; the web UI stays off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in SESSION_DEFAULTS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the settings the jobs rely on in an existing session."""
    for k, v in SESSION_DEFAULTS.items():
        spark.conf.set(k, v)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write their logs, mirrors and staging tables below it, so every
    executor sees them and they outlive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job below the shared root."""
    return f"{shared_root(spark)}/tidewater/{job}/{uuid.uuid4().hex}"
