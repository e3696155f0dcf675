"""Ingest jobs: flatten the landed feeds, build the raw snapshots, set bad
rows aside, and the snapshot variants (time travel, look-back, state, cap).

Each function takes a session and a landing folder holding
``commit_feed``, ``pull_feed``, ``issue_feed`` and ``repo_catalog``.
Jobs that write tables put them under the warehouse folder kept for that
landing folder (``repopulse.session.dataset_root``) and return the table as
written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import flatten, history, pages, profile, reviews, snapshot
from repopulse.plans import common
from repopulse.schemas import RAW_COMMIT_COLUMNS, RAW_ISSUE_COLUMNS, RAW_PULL_COLUMNS, RAW_REVIEW_COLUMNS
from repopulse.sources.feeds import COMMIT_FEED, FEEDS, ISSUE_FEED, PULL_FEED, REVIEW_FEED
from repopulse.sources.pages import read_page_log
from repopulse.sources.tables import publish, write_snapshot

# Defaults of the snapshot variants.
DEFAULT_AS_OF = "2024-01-01T00:00:00Z"
LOOKBACK_AS_OF = "2024-04-01T00:00:00Z"
LOOKBACK_DAYS = 90
EXTRACTION_CAP = 500  # five pages of 100 items


def flatten_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed commit object as a raw commit row, repeats kept."""
    common.start(spark)
    return flatten.flatten_commits(common.feed(spark, data_dir, COMMIT_FEED))


def flatten_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed pull-request object as a raw row with cycle time."""
    common.start(spark)
    return flatten.flatten_pull_requests(common.feed(spark, data_dir, PULL_FEED))


def flatten_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed issue object as a raw row, pull requests excluded."""
    common.start(spark)
    return flatten.flatten_issues(common.feed(spark, data_dir, ISSUE_FEED))


def ingest_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write raw_commits: the current row per (repo, sha)."""
    common.start(spark)
    rows = common.commit_rows(spark, data_dir)
    return publish(
        spark,
        snapshot.raw_commits(snapshot.commit_snapshot(rows)),
        common.table_path(spark, data_dir, "raw_commits"),
        probe=rows.where(F.col("sha").isNotNull()),
        columns=RAW_COMMIT_COLUMNS,
    )


def ingest_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write raw_pull_requests: the latest landed version of each
    pull request over all landing runs."""
    common.start(spark)
    rows = common.pull_rows(spark, data_dir)
    return publish(
        spark,
        snapshot.raw_pull_requests(snapshot.pull_request_snapshot(rows)),
        common.table_path(spark, data_dir, "raw_pull_requests"),
        probe=rows.where(F.col("pr_number").isNotNull()),
        columns=RAW_PULL_COLUMNS,
    )


def ingest_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write raw_issues: the latest landed version of each issue."""
    common.start(spark)
    rows = common.issue_rows(spark, data_dir)
    return publish(
        spark,
        snapshot.raw_issues(snapshot.issue_snapshot(rows)),
        common.table_path(spark, data_dir, "raw_issues"),
        probe=rows.where(F.col("issue_number").isNotNull()),
        columns=RAW_ISSUE_COLUMNS,
    )


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write raw_reviews: the current state of each review."""
    common.start(spark)
    rows = reviews.review_rows(common.feed(spark, data_dir, REVIEW_FEED))
    return publish(
        spark,
        reviews.raw_reviews(rows),
        common.table_path(spark, data_dir, "raw_reviews"),
        probe=rows.where(F.col("review_id").isNotNull()),
        columns=RAW_REVIEW_COLUMNS,
    )


def pull_request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each pull request with its validity span."""
    common.start(spark)
    versions = history.pull_request_versions(common.pull_rows(spark, data_dir))
    return common.stored(spark, data_dir, "pull_request_history", versions)


def extract_configured_repositories(
    spark: SparkSession, data_dir: str, state: str = "closed", days_back: int = LOOKBACK_DAYS,
    as_of: str = LOOKBACK_AS_OF,
) -> DataFrame:
    """The extraction run over the catalog's tracked repositories: their
    recent commits, and their pull requests and issues in ``state``.

    Writes one table per kind with all columns of its snapshot (a kind
    without items keeps its previous table) and returns one row per item.
    """
    common.start(spark)
    tracked = common.catalog(spark, data_dir).where("tracked").select("repo").distinct()
    commits = snapshot.commit_lookback(common.commit_snapshot(spark, data_dir), as_of, days_back)
    pulls = snapshot.state_filter(common.pull_snapshot(spark, data_dir), state)
    issues = snapshot.state_filter(common.issue_snapshot(spark, data_dir), state)
    items = None
    for kind, key, rows in (
        ("commit", "sha", snapshot.raw_commits(commits)),
        ("pull_request", "pr_number", snapshot.raw_pull_requests(pulls)),
        ("issue", "issue_number", snapshot.raw_issues(issues)),
    ):
        # kept for the emptiness test, the write and the returned rows
        chosen = rows.join(tracked, "repo", "left_semi").persist()
        try:
            write_snapshot(chosen, common.table_path(spark, data_dir, f"extracted/{kind}"))
            part = common.stored(spark, data_dir, f"extracted/items_{kind}", chosen.select(
                F.lit(kind).alias("kind"), "repo", F.col(key).cast("string").alias("item_key"),
                "author_login", "extracted_at"))
        finally:
            chosen.unpersist()
        items = part if items is None else items.unionByName(part)
    return items


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed rows that cannot be flattened or keyed, with a
    reason, to the quarantine table, and return them."""
    common.start(spark)
    bad = None
    for name in FEEDS:
        part = flatten.quarantine(common.feed(spark, data_dir, name), name)
        bad = part if bad is None else bad.unionByName(part)
    return common.stored(spark, data_dir, "quarantine", bad)


def load_landed_pages(spark: SparkSession, pages_dir: str) -> DataFrame:
    """Load the pages of all runs below ``pages_dir``.

    Every page is parsed once and its elements are stored; from them come one
    raw table per endpoint, the quarantine of unreadable pages, kept whole,
    and the returned list of objects with their places.
    """
    common.start(spark)
    elements = common.stored(spark, pages_dir, "page_elements", pages.page_elements(read_page_log(spark, pages_dir)))
    common.stored(spark, pages_dir, "unreadable_pages", pages.unreadable_pages(elements))
    objects = pages.page_objects(elements)
    for endpoint, (table, flattened, _) in pages.ENDPOINTS.items():
        common.stored(spark, pages_dir, table, flattened(objects.where(F.col("endpoint") == endpoint)))
    return pages.page_items(objects)


def report_unreadable_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every time in a landed payload that is there but cannot be read,
    and would otherwise only show as NULL, with the reason."""
    common.start(spark)
    bad = [flatten.unreadable_times(common.feed(spark, data_dir, name), name) for name in FEEDS]
    return common.stored(spark, data_dir, "unreadable_times", reduce(DataFrame.unionByName, bad))


def profile_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that landed payloads hold, with its types, how often and
    since when, so that a changed interface comes to light."""
    common.start(spark)
    found = [profile.payload_fields(common.feed(spark, data_dir, name)).select(F.lit(name).alias("feed"), "*") for name in (*FEEDS, REVIEW_FEED)]
    return reduce(DataFrame.unionByName, found)


def pull_request_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The pull-request snapshot as it stood at ``as_of``: only rows landed
    by then take part."""
    common.start(spark)
    return snapshot.raw_pull_requests(common.pull_snapshot(spark, data_dir, as_of))


def commit_lookback(
    spark: SparkSession, data_dir: str, days_back: int = LOOKBACK_DAYS, as_of: str = LOOKBACK_AS_OF
) -> DataFrame:
    """Snapshot commits with a commit date in the look-back window."""
    common.start(spark)
    snap = common.commit_snapshot(spark, data_dir)
    return snapshot.raw_commits(snapshot.commit_lookback(snap, as_of, days_back))


def state_filter(spark: SparkSession, data_dir: str, state: str = "closed") -> DataFrame:
    """Snapshot pull requests in the requested state ('all' keeps all)."""
    common.start(spark)
    return snapshot.raw_pull_requests(snapshot.state_filter(common.pull_snapshot(spark, data_dir), state))


def recent_items_per_repo(spark: SparkSession, data_dir: str, n: int = EXTRACTION_CAP) -> DataFrame:
    """Per repo, the ``n`` most recently updated pull requests, ranked."""
    common.start(spark)
    return snapshot.recent_items_per_repo(common.pull_snapshot(spark, data_dir), n)


def stage_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stg_commits view."""
    common.start(spark)
    return common.staging_views(spark, data_dir)[0]


def stage_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stg_pull_requests view."""
    common.start(spark)
    return common.staging_views(spark, data_dir)[1]


def stage_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stg_issues view."""
    common.start(spark)
    return common.staging_views(spark, data_dir)[2]
