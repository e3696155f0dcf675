"""Quality jobs: declared tests, the expectation suite, its summary and
referential-integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.json import field, has_key
from repopulse.operators import flatten, quality
from repopulse.plans import common
from repopulse.sources.feeds import COMMIT_FEED, ISSUE_FEED, PULL_FEED


def staging_schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine declared tests on the staging views, with severity."""
    common.start(spark)
    return quality.schema_tests(*common.staging_views(spark, data_dir))


def staging_expectation_suite(
    spark: SparkSession, data_dir: str, thresholds: quality.SuiteThresholds = quality.SuiteThresholds()
) -> DataFrame:
    """The 22 expectations on the three staging views."""
    common.start(spark)
    c, p, i = common.staging_views(spark, data_dir)
    return quality.expectation_suite(c, p, i, common.catalog(spark, data_dir), thresholds)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of the expectation suite passed, failed and evaluated."""
    return quality.quality_summary(staging_expectation_suite(spark, data_dir))


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows outside the catalog, and listed pull requests missing from
    the pull-request snapshot."""
    common.start(spark)
    def objects(name: str) -> DataFrame:
        return flatten.parsed_objects(common.feed(spark, data_dir, name))

    number = field(F.col("o"), "number", "bigint").alias("number")
    return quality.referential_integrity(
        objects(COMMIT_FEED).select("repo"),
        objects(PULL_FEED).select("repo", number),
        objects(ISSUE_FEED).select("repo", number, has_key(F.col("o"), "pull_request").alias("listed")),
        common.catalog(spark, data_dir),
    )
