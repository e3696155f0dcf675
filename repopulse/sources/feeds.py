"""Reading the landed feeds and the repository catalog.

Each feed is a Parquet table of ``(repo, fetched_at, payload)``: one row per
API object per landing run.  Feeds are read with the declared schema so the
scan never infers types, and only the columns a job selects are read.

A landing folder may hold a feed in several files, and ``data_dir`` may be a
pattern over several folders (``/landing/2024-*``, ``/landing/{east,west}``).
Batch jobs and streams find their input in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.schemas import CATALOG_SCHEMA, FEED_SCHEMA

COMMIT_FEED = "commit_feed"
PULL_FEED = "pull_feed"
ISSUE_FEED = "issue_feed"
REVIEW_FEED = "review_feed"
REPO_CATALOG = "repo_catalog"
FEEDS = (COMMIT_FEED, PULL_FEED, ISSUE_FEED)


def landings(data_dir: str, name: str) -> str:
    """Pattern of all Parquet files and folders that hold landings of a table:
    ``<name>.parquet`` and any others named after it."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All landings of one feed, repeated rows included."""
    return spark.read.schema(FEED_SCHEMA).parquet(landings(data_dir, name))


def stream_feed(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The rows of :func:`read_feed` as a stream: every file that appears is
    one more landing, however old its date, since backfills and copies keep
    the times of their files."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landings(data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog of watched repositories; what several folders hold alike
    counts once."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(landings(data_dir, REPO_CATALOG)).distinct()
