"""Declared schemas: landed feeds and the tables built from them.

Explicit schemas keep a table's types fixed even when an input is empty or a
column is all NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("repo", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("repo_id", T.LongType(), True),
        T.StructField("repo", T.StringType(), True),
        T.StructField("owner_login", T.StringType(), True),
        T.StructField("short_name", T.StringType(), True),
        T.StructField("tracked", T.BooleanType(), True),
        T.StructField("default_branch", T.StringType(), True),
        T.StructField("added_at", T.TimestampType(), True),
    ]
)

RAW_COMMIT_COLUMNS = [
    "repo",
    "sha",
    "author_login",
    "author_name",
    "message",
    "committed_at",
    "extracted_at",
]

RAW_PULL_COLUMNS = [
    "repo",
    "pr_number",
    "title",
    "state",
    "author_login",
    "created_at",
    "merged_at",
    "closed_at",
    "cycle_time_hours",
    "review_comments",
    "commits",
    "additions",
    "deletions",
    "extracted_at",
]

RAW_ISSUE_COLUMNS = [
    "repo",
    "issue_number",
    "title",
    "state",
    "author_login",
    "labels",
    "created_at",
    "closed_at",
    "resolution_hours",
    "comments",
    "extracted_at",
]

DEVELOPER_METRICS_COLUMNS = [
    "repo",
    "author_login",
    "total_prs",
    "merged_prs",
    "avg_cycle_time_hours",
    "avg_review_comments",
    "merge_rate",
    "total_issues_opened",
    "avg_issue_resolution_hours",
]

REPO_HEALTH_COLUMNS = [
    "repo",
    "total_prs",
    "merged_prs",
    "avg_pr_cycle_time_hours",
    "prs_merged_within_24h",
    "total_issues",
    "avg_resolution_hours",
    "issues_resolved_within_48h",
    "total_merges_to_main",
    "avg_weekly_deploys",
]

# The eight model features, in model order.
FEATURES = [
    "review_comments",
    "commits",
    "additions",
    "deletions",
    "author_avg_cycle_time",
    "author_merge_rate",
    "author_avg_review_comments",
    "author_total_prs",
]

RAW_REVIEW_COLUMNS = [
    "repo",
    "review_id",
    "pr_number",
    "reviewer_login",
    "state",
    "submitted_at",
    "extracted_at",
]
