"""Metric jobs: contributor and repository measures and the two marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import metrics
from repopulse.plans import common
from repopulse.schemas import DEVELOPER_METRICS_COLUMNS, REPO_HEALTH_COLUMNS
from repopulse.sources.tables import replace_table

DEFAULT_AS_OF = "2024-01-01T00:00:00Z"


def author_weekly_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per repository, known author and Sunday-based week."""
    common.start(spark)
    return metrics.author_weekly_commits(common.stg_commits(spark, data_dir))


def repo_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and distinct active contributors per repository and week."""
    common.start(spark)
    return metrics.repo_weekly_activity(common.stg_commits(spark, data_dir))


def approx_repo_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly activity with contributors counted by a sketch."""
    common.start(spark)
    return metrics.approx_repo_weekly_activity(common.stg_commits(spark, data_dir))


def author_pr_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull-request measures per repository and known author."""
    common.start(spark)
    return metrics.author_pr_stats(common.stg_pull_requests(spark, data_dir))


def author_issue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue measures per repository and known author."""
    common.start(spark)
    return metrics.author_issue_stats(common.stg_issues(spark, data_dir))


def repo_pr_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull-request measures per repository."""
    common.start(spark)
    return metrics.repo_pr_stats(common.stg_pull_requests(spark, data_dir))


def repo_issue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue measures per repository."""
    common.start(spark)
    return metrics.repo_issue_stats(common.stg_issues(spark, data_dir))


def deploy_frequency(spark: SparkSession, data_dir: str, weeks: int = metrics.DEPLOY_WEEKS) -> DataFrame:
    """Merged pull requests per repository and per week over ``weeks``."""
    common.start(spark)
    return metrics.deploy_frequency(common.stg_pull_requests(spark, data_dir), weeks)


def issue_resolution_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue count and mean resolution time per repository and label."""
    common.start(spark)
    return metrics.issue_resolution_by_label(common.stg_issues(spark, data_dir))


def weekly_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges per repository and calendar week of the merge."""
    common.start(spark)
    return metrics.weekly_merges(common.stg_pull_requests(spark, data_dir))


def developer_metrics_frame(spark: SparkSession, data_dir: str, as_of: common.AsOf = None) -> DataFrame:
    """The developer_metrics mart computed from the staging views (not
    written)."""
    _, p, i = common.staging_views(spark, data_dir, as_of)
    return metrics.developer_metrics(p, i)


def repo_health_frame(spark: SparkSession, data_dir: str, as_of: common.AsOf = None) -> DataFrame:
    """The repo_health_metrics mart computed from the staging views (not
    written)."""
    _, p, i = common.staging_views(spark, data_dir, as_of)
    return metrics.repo_health_metrics(p, i)


def build_developer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging views, then write the developer_metrics table,
    replacing the previous one."""
    common.start(spark)
    return common.stored(spark, data_dir, "developer_metrics", developer_metrics_frame(spark, data_dir))


def build_repo_health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging views, then write the repo_health_metrics table,
    replacing the previous one."""
    common.start(spark)
    return common.stored(spark, data_dir, "repo_health_metrics", repo_health_frame(spark, data_dir))


def partitioned_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both marts partitioned by repository (a rewrite replaces every
    partition) and return the developer mart read back from its partitions.
    A reader filtering on one repository lists only that partition.

    The marts' rows are rebalanced by repository before the write: a small
    repository gets one file, a large one several."""
    common.start(spark)
    _, p, i = common.staging_views(spark, data_dir)
    # both marts read the same staged snapshots: keep what they use for the two writes
    p = p.select("repo", "author_login", "created_at", "merged_at", "is_merged", "cycle_time_hours", "review_comments").persist()
    i = i.select("repo", "author_login", "resolution_hours").persist()
    try:
        developer, health = [
            replace_table(mart.hint("rebalance", "repo"), common.table_path(spark, data_dir, f"by_repo/{name}"), ["repo"])
            for name, mart in (("developer_metrics", metrics.developer_metrics(p, i)), ("repo_health_metrics", metrics.repo_health_metrics(p, i)))]
    finally:
        p.unpersist()
        i.unpersist()
    return developer.select(*DEVELOPER_METRICS_COLUMNS)


def repo_health_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The repository health mart rebuilt from the rows landed by
    ``as_of``, with ``as_of`` as a column."""
    common.start(spark)
    mart = repo_health_frame(spark, data_dir, as_of)
    return mart.select(F.to_timestamp(F.lit(as_of)).alias("as_of"), *REPO_HEALTH_COLUMNS)


STALE_AS_OF = "2024-04-01T00:00:00Z"


def bot_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly pull requests and commits per repository with the share made
    by bot accounts."""
    common.start(spark)
    c, p, _ = common.staging_views(spark, data_dir)
    return metrics.bot_activity_share(p, c)


def stale_open_pull_requests(
    spark: SparkSession, data_dir: str, as_of: str = STALE_AS_OF, idle_days: int = 30
) -> DataFrame:
    """Open pull requests idle for more than ``idle_days`` days at ``as_of``,
    from the snapshot of the rows landed by then."""
    common.start(spark)
    return metrics.stale_open_pull_requests(common.pull_snapshot(spark, data_dir, as_of), as_of, idle_days)


def pr_size_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-size quartiles and the share of large pull requests per
    repository."""
    common.start(spark)
    return metrics.pr_size_by_repo(common.stg_pull_requests(spark, data_dir))
