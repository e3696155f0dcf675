"""Loading the layers a job needs from a landing folder.

Every layer is a lazy DataFrame built from the landed feeds, so a job's
whole chain (scan, parse, snapshot, staging, aggregate) is one plan that
Catalyst optimises end to end: only the payload fields a job uses are
parsed, and only the feed columns it needs are scanned.  ``as_of`` limits
the feeds to rows landed by that instant, for time travel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import flatten, reviews, snapshot, staging
from repopulse.session import dataset_root, ensure_utc
from repopulse.sources.feeds import COMMIT_FEED, ISSUE_FEED, PULL_FEED, REVIEW_FEED, read_catalog, read_feed
from repopulse.sources.tables import replace_table

AsOf = dt.datetime | str | None


def start(spark: SparkSession) -> None:
    """Session settings every job relies on."""
    ensure_utc(spark)


def feed(spark: SparkSession, data_dir: str, name: str, as_of: AsOf = None) -> DataFrame:
    df = read_feed(spark, data_dir, name)
    return snapshot.landed_by(df, as_of) if as_of is not None else df


def commit_rows(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return flatten.commit_rows(feed(spark, data_dir, COMMIT_FEED, as_of))


def pull_rows(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return flatten.pull_request_rows(feed(spark, data_dir, PULL_FEED, as_of))


def issue_rows(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return flatten.issue_rows(feed(spark, data_dir, ISSUE_FEED, as_of))


def commit_snapshot(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return snapshot.commit_snapshot(commit_rows(spark, data_dir, as_of))


def pull_snapshot(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return snapshot.pull_request_snapshot(pull_rows(spark, data_dir, as_of))


def issue_snapshot(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return snapshot.issue_snapshot(issue_rows(spark, data_dir, as_of))


def review_snapshot(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return reviews.raw_reviews(reviews.review_rows(feed(spark, data_dir, REVIEW_FEED, as_of)))


def stg_commits(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return staging.stage_commits(snapshot.raw_commits(commit_snapshot(spark, data_dir, as_of)))


def stg_pull_requests(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return staging.stage_pull_requests(snapshot.raw_pull_requests(pull_snapshot(spark, data_dir, as_of)))


def stg_issues(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return staging.stage_issues(snapshot.raw_issues(issue_snapshot(spark, data_dir, as_of)))


def staging_views(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three staging views.  The current state is also published as temp
    views ``stg_commits``, ``stg_pull_requests`` and ``stg_issues``; a past
    state never replaces them."""
    c = stg_commits(spark, data_dir, as_of)
    p = stg_pull_requests(spark, data_dir, as_of)
    i = stg_issues(spark, data_dir, as_of)
    if as_of is None:
        c.createOrReplaceTempView("stg_commits")
        p.createOrReplaceTempView("stg_pull_requests")
        i.createOrReplaceTempView("stg_issues")
    return c, p, i


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog(spark, data_dir)


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Where the table built from ``data_dir`` is written."""
    return f"{dataset_root(spark, data_dir)}/{table}"


def stored(spark: SparkSession, data_dir: str, table: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as a table, replacing the previous one, and return it as
    stored, so that later passes do not start from the feeds again."""
    return replace_table(rows, table_path(spark, data_dir, table))
