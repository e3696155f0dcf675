"""Staging views: typed projections of the raw snapshots.

Each is a narrow projection of its snapshot, so it adds no shuffle; the
times in the raw tables are API text and become UTC instants here.  Raw
snapshots never hold a NULL key (the snapshot drops those rows), so the
views apply no key filter of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.time import calendar_year, parse_api_time, sunday_week


def stage_commits(raw_commits: DataFrame) -> DataFrame:
    """Commits with the commit time as an instant, its UTC date, year and
    Sunday-based week (NULL when the time is)."""
    ts = parse_api_time(F.col("committed_at"))
    return (
        raw_commits.withColumn("committed_at", ts)
        .select(
            "sha",
            "repo",
            "author_login",
            "author_name",
            "message",
            "committed_at",
            F.to_date("committed_at").alias("commit_date"),
            sunday_week(F.col("committed_at")).alias("commit_week"),
            calendar_year(F.col("committed_at")).alias("commit_year"),
        )
    )


def stage_pull_requests(raw_pull_requests: DataFrame) -> DataFrame:
    """Pull requests with typed times and a never-NULL ``is_merged``."""
    merged = parse_api_time(F.col("merged_at"))
    return raw_pull_requests.select(
        "pr_number",
        "repo",
        "title",
        "state",
        "author_login",
        parse_api_time(F.col("created_at")).alias("created_at"),
        merged.alias("merged_at"),
        parse_api_time(F.col("closed_at")).alias("closed_at"),
        "cycle_time_hours",
        "review_comments",
        "commits",
        "additions",
        "deletions",
        merged.isNotNull().alias("is_merged"),
    )


def stage_issues(raw_issues: DataFrame) -> DataFrame:
    """Issues with typed creation and close times."""
    return raw_issues.select(
        "issue_number",
        "repo",
        "title",
        "state",
        "author_login",
        "labels",
        parse_api_time(F.col("created_at")).alias("created_at"),
        parse_api_time(F.col("closed_at")).alias("closed_at"),
        "resolution_hours",
        "comments",
    )
