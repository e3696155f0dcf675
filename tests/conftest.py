"""Shared fixtures: one local Spark session, scratch folders and the test
data root (from the TEST_DATA_DIR environment variable)."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from repopulse.schemas import FEED_SCHEMA


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    """A new scratch folder for this test run."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("repopulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.local.dir", f"{scratch}/local")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def feed_frame(spark, rows):
    """A feed DataFrame from (repo, fetched_at text, payload) tuples; a dict
    payload is serialised to JSON, text is kept as given."""
    import datetime as dt

    data = []
    for repo, fetched, payload in rows:
        ts = dt.datetime.fromisoformat(fetched.replace("Z", "+00:00"))
        text = payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
        data.append((repo, ts, text))
    return spark.createDataFrame(data, FEED_SCHEMA)


def write_landing(spark, folder: str, feeds: dict[str, list], catalog_rows=None) -> str:
    """Write a small landing folder (feeds and catalog) and return it."""
    from repopulse.schemas import CATALOG_SCHEMA

    for name, rows in feeds.items():
        feed_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    for name in ("commit_feed", "pull_feed", "issue_feed"):
        if name not in feeds:
            spark.createDataFrame([], FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
                f"{folder}/{name}.parquet"
            )
    spark.createDataFrame(catalog_rows or [], CATALOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/repo_catalog.parquet"
    )
    return folder
