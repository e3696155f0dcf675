"""Session settings the jobs depend on, and where they keep their tables.

All times in the landed data are UTC, and calendar parts (date, year,
Sunday-based week) must be taken in UTC, so every job pins the session time
zone.  Tables are written below a warehouse root taken from the session:
``repopulse.warehouse.dir`` when set, else Spark's own
``spark.sql.warehouse.dir``.  Streaming progress and state lie beside the
tables they maintain; other checkpoints go below ``spark.checkpoint.dir``
when the cluster names one.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "repopulse.warehouse.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for written tables, from the session's settings."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints: ``spark.checkpoint.dir`` when set.

    Without it the jobs keep their checkpoints inside the warehouse root,
    which is the cluster's shared table storage as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable; returns the folder in use."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """A checkpoint of ``df`` whose shuffle files go as soon as it is written.
    Otherwise they stay on disk until the driver collects garbage, and a job of
    several steps holds the files of all steps at once."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")  # since Spark 4.1; without effect in 4.0
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return df.select("*").checkpoint()  # a query takes the setting on when it is made
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def dataset_key(data_dir: str) -> str:
    """Stable short name for a landing folder, used to keep the tables and
    stream state derived from different landing folders apart."""
    norm = os.path.normpath(data_dir.rstrip("/"))
    digest = hashlib.md5(norm.encode("utf-8")).hexdigest()[:10]
    name = re.sub(r"[^\w.-]+", "_", os.path.basename(norm))  # a pattern's signs would be read as one again
    return f"{name or 'data'}-{digest}"


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Warehouse folder holding the tables built from ``data_dir``."""
    return f"{warehouse_root(spark)}/{dataset_key(data_dir)}"


def stream_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Checkpoint folder of one streaming job over one landing folder.  It is
    kept with the job's table, so that a new warehouse starts both afresh."""
    return f"{dataset_root(spark, data_dir)}/streaming/_progress/{job}"
