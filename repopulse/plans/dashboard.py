"""The dashboard refresh: both marts are built and stored, and everything
the dashboard shows is read from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import reports
from repopulse.plans import common, marts


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables dashboard_panels (returned) and dashboard_context
    (the lines of text handed to a language model)."""
    health = marts.build_repo_health_metrics(spark, data_dir)
    developers = marts.build_developer_metrics(spark, data_dir)
    common.stored(spark, data_dir, "dashboard_context", reports.dashboard_context(health, developers))
    return common.stored(spark, data_dir, "dashboard_panels", reports.dashboard_panels(health, developers))
