"""Jobs on people and their work: contributors, retention, the monthly flow
of work, and how long reviews take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import activity, reviews
from repopulse.plans import common

FLOW_AS_OF = "2024-04-01T00:00:00Z"


def build_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contributors table, replacing the previous one: what each
    account did in each repository, and since when."""
    common.start(spark)
    c, p, i = common.staging_views(spark, data_dir)
    return common.stored(spark, data_dir, "contributors",
                         activity.contributors(c, p, i, common.review_snapshot(spark, data_dir)))


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors active per repository and month, and how many of them were
    active the month before."""
    common.start(spark)
    return activity.contributor_retention(*common.staging_views(spark, data_dir))


def repo_monthly_flow(spark: SparkSession, data_dir: str, as_of: str = FLOW_AS_OF) -> DataFrame:
    """Items opened, finished and left open per repository and month."""
    common.start(spark)
    return activity.repo_monthly_flow(
        common.stg_pull_requests(spark, data_dir), common.stg_issues(spark, data_dir), as_of
    )


def pull_request_review_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """First review and approval of each pull request, with the waits."""
    common.start(spark)
    return reviews.pull_request_review_times(
        common.stg_pull_requests(spark, data_dir), common.review_snapshot(spark, data_dir)
    )


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review coverage and waits per repository, from stored review times."""
    times = pull_request_review_times(spark, data_dir)
    return reviews.review_turnaround(common.stored(spark, data_dir, "pull_request_review_times", times))


def key_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How few authors made half of each repository's commits."""
    common.start(spark)
    counts = activity.author_commits(common.stg_commits(spark, data_dir))
    return activity.key_contributors(common.stored(spark, data_dir, "author_commits", counts))


def attribute_unlinked_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts behind commits whose e-mail isn't linked to one."""
    common.start(spark)
    commits = common.stg_commits(spark, data_dir).select("repo", "sha", "author_login", "author_name")
    return activity.attribute_commits(common.stored(spark, data_dir, "commit_authors", commits))
