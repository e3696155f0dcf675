"""Report jobs: repository rankings, contributor tables, dashboard cards and
the insight context, all over the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from repopulse.operators import reports
from repopulse.plans import common
from repopulse.plans.marts import developer_metrics_frame, repo_health_frame


def repos_by_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which repositories merge fastest: health ranked by mean cycle time."""
    common.start(spark)
    return reports.repos_by_cycle_time(repo_health_frame(spark, data_dir))


def repos_by_deploys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository health ranked by weekly deploys, most first."""
    common.start(spark)
    return reports.repos_by_deploys(repo_health_frame(spark, data_dir))


def repos_by_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories ranked by mean issue resolution time, slowest first."""
    common.start(spark)
    return reports.repos_by_resolution_time(repo_health_frame(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str, k: int = 10, min_prs: int = 5) -> DataFrame:
    """Top ``k`` authors by merge rate over all repositories."""
    common.start(spark)
    return reports.top_contributors(developer_metrics_frame(spark, data_dir), k, min_prs)


def contributor_leaderboard(spark: SparkSession, data_dir: str, k: int = 20, min_prs: int = 5) -> DataFrame:
    """The dashboard's contributor table."""
    common.start(spark)
    return reports.contributor_leaderboard(developer_metrics_frame(spark, data_dir), k, min_prs)


def repo_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One headline card per repository."""
    common.start(spark)
    return reports.repo_kpi_cards(repo_health_frame(spark, data_dir))


def merge_rate_vs_deploys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly deploys against merge rate and size per repository."""
    common.start(spark)
    return reports.merge_rate_vs_deploys(repo_health_frame(spark, data_dir))


def insight_context(spark: SparkSession, data_dir: str, k: int = 10, group: Column | None = None) -> DataFrame:
    """The text context for written insights, for all repositories together or
    for each ``group`` of them (an expression over ``repo``)."""
    common.start(spark)
    dev = developer_metrics_frame(spark, data_dir)
    health = repo_health_frame(spark, data_dir)
    return reports.insight_context(health, dev, k, group=group)
