"""Snapshots: the current version of every commit, pull request and issue.

A feed holds one row per version of an item per landing run, with repeats
and late landings of older versions.  A snapshot keeps, per key, the version
updated last (a NULL update time counts as earliest), then the one landed
last, then the greatest payload text (byte order of UTF-8, which is code
point order).  That order is total, so the choice does not depend on landing
order, batch boundaries or partitioning.

The choice is a ``row_number`` window partitioned by the item key.  Keys are
per item (repository and number or sha), so even the busiest repository's
rows spread over all shuffle partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.time import parse_api_time
from repopulse.schemas import RAW_COMMIT_COLUMNS, RAW_ISSUE_COLUMNS, RAW_PULL_COLUMNS

COMMIT_KEY = ["repo", "sha"]
PULL_KEY = ["repo", "pr_number"]
ISSUE_KEY = ["repo", "issue_number"]


def commit_order() -> list[Column]:
    """Version order of commits (which carry no update time): landed last,
    then greatest payload text."""
    return [F.col("_fetched_at").desc(), F.col("_payload").desc()]


def item_order() -> list[Column]:
    """Version order of pull requests and issues: updated last (NULL
    earliest), then landed last, then greatest payload text."""
    return [
        F.col("_updated_ts").desc_nulls_last(),
        F.col("_fetched_at").desc(),
        F.col("_payload").desc(),
    ]


def latest_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; rows with a NULL in
    their key are dropped.  ``rn = 1`` lets Spark cut each key to one row
    inside every map task, before the shuffle."""
    for name in key:
        rows = rows.where(F.col(name).isNotNull())
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def commit_snapshot(commit_rows: DataFrame) -> DataFrame:
    """Current row per (repo, sha), version columns kept."""
    return latest_per_key(commit_rows, COMMIT_KEY, commit_order())


def pull_request_snapshot(pull_rows: DataFrame) -> DataFrame:
    """Latest version per (repo, pr_number), version columns kept."""
    return latest_per_key(pull_rows, PULL_KEY, item_order())


def issue_snapshot(issue_rows: DataFrame) -> DataFrame:
    """Latest version per (repo, issue_number), version columns kept."""
    return latest_per_key(issue_rows, ISSUE_KEY, item_order())


def raw_commits(snapshot: DataFrame) -> DataFrame:
    """The raw_commits columns of a commit snapshot."""
    return snapshot.select(*RAW_COMMIT_COLUMNS)


def raw_pull_requests(snapshot: DataFrame) -> DataFrame:
    """The raw_pull_requests columns of a pull-request snapshot."""
    return snapshot.select(*RAW_PULL_COLUMNS)


def raw_issues(snapshot: DataFrame) -> DataFrame:
    """The raw_issues columns of an issue snapshot."""
    return snapshot.select(*RAW_ISSUE_COLUMNS)


def landed_by(feed: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Feed rows landed at or before ``as_of``; the predicate reaches the
    Parquet scan, so later row groups are skipped."""
    return feed.where(F.col("fetched_at") <= instant(as_of))


def commit_lookback(
    snapshot: DataFrame, as_of: dt.datetime | str, days_back: int = 90
) -> DataFrame:
    """Snapshot commits whose commit date (committer date, else author date)
    is at or after ``as_of`` minus ``days_back`` days.  Later dates are kept;
    commits with neither date are dropped."""
    start = instant(as_of) - F.make_interval(days=F.lit(int(days_back)))
    return snapshot.where(parse_api_time(F.col("_commit_date_text")) >= start)


def state_filter(snapshot: DataFrame, state: str = "closed") -> DataFrame:
    """Items in the requested state (exact text); ``'all'`` keeps every row."""
    if state == "all":
        return snapshot
    return snapshot.where(F.col("state") == F.lit(state))


def recent_items_per_repo(snapshot: DataFrame, n: int = 500) -> DataFrame:
    """Per repo, the ``n`` most recently updated pull requests (update time
    descending, NULL last, then number descending) with a 1-based rank.

    The rank filter on ``row_number`` lets Spark cut each repository to
    ``n`` rows inside every map task before the shuffle, so a repository
    holding a large share of the rows does not flood one task.
    """
    w = Window.partitionBy("repo").orderBy(
        F.col("_updated_ts").desc_nulls_last(), F.col("pr_number").desc()
    )
    return (
        snapshot.select("repo", "pr_number", "_updated_ts", "state")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= int(n))
        .select(
            "repo",
            "pr_number",
            F.col("_updated_ts").alias("updated_at"),
            "state",
            F.col("rank").cast("int").alias("rank"),
        )
    )


def instant(value: dt.datetime | str) -> Column:
    """An instant parameter as a TIMESTAMP literal (text is read as UTC)."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast(
            "timestamp"
        )
    return F.to_timestamp(F.lit(str(value)))
