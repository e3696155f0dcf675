"""Landed feeds in, written tables out."""

from repopulse.sources.feeds import (
    COMMIT_FEED,
    FEEDS,
    ISSUE_FEED,
    PULL_FEED,
    REPO_CATALOG,
    REVIEW_FEED,
    read_catalog,
    read_feed,
    stream_feed,
)
from repopulse.sources.pages import read_landed_json_lines, read_page_files, read_page_log
from repopulse.sources.tables import publish, read_table, table_exists, write_snapshot

__all__ = [
    "COMMIT_FEED",
    "FEEDS",
    "ISSUE_FEED",
    "PULL_FEED",
    "REPO_CATALOG",
    "REVIEW_FEED",
    "publish",
    "read_catalog",
    "read_feed",
    "read_landed_json_lines",
    "read_page_files",
    "read_page_log",
    "read_table",
    "stream_feed",
    "table_exists",
    "write_snapshot",
]
