"""Landed API pages: what an extraction run received, page by page.

A page is a JSON array of up to 100 objects.  Each run has a folder of its own,
``<root>/run_date=<yyyy-MM-dd>``, which holds its pages as rows of a Parquet
log (:func:`read_page_log`) or as one JSON file each (:func:`read_page_files`).
Both readers take all runs below ``root`` in one scan and give the same
columns: ``endpoint`` ('commits', 'pulls' or 'issues'), ``repo``, ``run_date``,
``page``, ``fetched_at`` and ``body``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_LOG = "endpoint STRING, repo STRING, page BIGINT, fetched_at TIMESTAMP, body STRING, run_date DATE"


def read_page_log(spark: SparkSession, root: str) -> DataFrame:
    """Pages kept as rows; suits many small pages better than a file each."""
    return spark.read.schema(PAGE_LOG).parquet(root)


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Pages kept as files, ``endpoint=<e>/repo=<owner%2Fname>/page=<n>/*.json``
    below the run's folder; a page landed when its file was written."""
    files = spark.read.option("pathGlobFilter", "*.json").text(root, wholetext=True)
    return files.select(
        F.col("endpoint").cast("string").alias("endpoint"),
        F.col("repo").cast("string").alias("repo"),
        F.col("run_date").cast("date").alias("run_date"),
        F.col("page").cast("long").alias("page"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def read_landed_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rows ``repo, fetched_at, payload`` from JSON Lines files (one object
    per line) under ``<root>/repo=<owner%2Fname>/``."""
    return (
        spark.read.option("pathGlobFilter", "*.jsonl")
        .text(root)
        .where(F.length(F.trim("value")) > 0)
        .select(
            F.col("repo").cast("string").alias("repo"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.col("value").alias("payload"),
        )
    )
