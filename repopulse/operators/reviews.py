"""Pull-request reviews: their snapshot, and how long reviews keep pull
requests waiting.

A review carries no update time: each landing shows the state it had then,
so the landing seen last is the current one (an approval that was dismissed
appears as dismissed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.json import field
from repopulse.functions.time import format_extracted_at, parse_api_time
from repopulse.operators.flatten import parsed_objects
from repopulse.operators.snapshot import commit_order, latest_per_key
from repopulse.schemas import RAW_REVIEW_COLUMNS

REVIEW_KEY = ["repo", "review_id"]
BOT_SUFFIX = "[bot]"


def review_rows(feed: DataFrame) -> DataFrame:
    """Raw review rows with version columns.  The pull request's number is
    the last path segment of its URL."""
    o = F.col("o")
    return parsed_objects(feed).select(
        "repo",
        field(o, "id", "bigint").alias("review_id"),
        F.substring_index(field(o, "pull_request_url"), "/", -1).try_cast("long").alias("pr_number"),
        field(o, "user.login").alias("reviewer_login"),
        field(o, "state").alias("state"),
        field(o, "submitted_at").alias("submitted_at"),
        format_extracted_at(F.col("fetched_at")).alias("extracted_at"),
        F.col("fetched_at").alias("_fetched_at"),
        F.col("payload").alias("_payload"),
    )


def raw_reviews(rows: DataFrame) -> DataFrame:
    """The current row of each review."""
    return latest_per_key(rows, REVIEW_KEY, commit_order()).select(*RAW_REVIEW_COLUMNS)


def _hours(start: Column, end: Column) -> Column:
    return (F.unix_seconds(end) - F.unix_seconds(start)) / F.lit(3600.0)


def pull_request_review_times(stg_pull_requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per pull request: its first review, its first standing approval and
    the hours waited for each stage (NULL where a stage was not reached).

    Reviews by the pull request's own author and by bots do not count; a
    reviewer without an account counts as somebody else.  Join and aggregate
    share the pull request's key, so each side is shuffled once.
    """
    key = ["repo", "pr_number"]
    prs = stg_pull_requests.select(*key, "author_login", "created_at", "merged_at")
    submitted = reviews.select(
        *key, "review_id", "reviewer_login", "state", parse_api_time(F.col("submitted_at")).alias("at")
    ).where(F.col("at").isNotNull() & ~F.coalesce(F.lower("reviewer_login").endswith(BOT_SUFFIX), F.lit(False)))
    by_other = F.col("at").isNotNull() & ~F.coalesce(F.col("reviewer_login") == F.col("author_login"), F.lit(False))
    review = F.struct("at", "review_id", "reviewer_login")
    return (
        prs.join(submitted, key, "left")
        .groupBy(*key, "created_at", "merged_at")
        .agg(
            F.min(F.when(by_other, review)).alias("first"),
            F.min(F.when(by_other & (F.col("state") == "APPROVED"), review)).alias("approval"),
        )
        .select(
            *key,
            "merged_at",
            F.col("first.at").alias("first_review_at"),
            F.col("first.reviewer_login").alias("first_reviewer"),
            F.col("approval.at").alias("approved_at"),
            F.col("approval.reviewer_login").alias("approver"),
            _hours(F.col("created_at"), F.col("first.at")).alias("hours_to_first_review"),
            _hours(F.col("first.at"), F.col("merged_at")).alias("hours_review_to_merge"),
        )
    )


def median_seconds(rows: DataFrame, group: str, seconds: str) -> DataFrame:
    """Exact median of whole ``seconds`` per ``group``, as ``median``.

    Values are counted first, then the hour that holds the middle is found
    from counts per hour, and only that hour's seconds are put in order: no
    task holds all values of a large group.
    """
    counts = (
        rows.where(F.col(seconds).isNotNull())
        .groupBy(group, F.col(seconds).alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("hour", F.floor(F.col("v") / 3600))
    )
    up_to = Window.partitionBy(group).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = (
        counts.groupBy(group, "hour")
        .agg(F.sum("c").alias("in_hour"))
        .withColumn("before", F.sum("in_hour").over(up_to) - F.col("in_hour"))
        .withColumn("n", F.sum("in_hour").over(Window.partitionBy(group)))
        .withColumns({"low": F.expr("(n - 1) div 2"), "high": F.expr("n div 2")})
        .where((F.col("before") <= F.col("high")) & (F.col("low") < F.col("before") + F.col("in_hour")))
    )
    inside = Window.partitionBy(group, "hour").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.col("before") + F.sum("c").over(inside)  # position behind the value's last row
    placed = counts.join(hours, [group, "hour"]).withColumn("last", last)

    def value_at(position: str) -> Column:
        holds = (F.col("last") - F.col("c") <= F.col(position)) & (F.col(position) < F.col("last"))
        return F.max(F.when(holds, F.col("v")))

    return placed.groupBy(group).agg(((value_at("low") + value_at("high")) / 2).alias("median"))


def review_turnaround(review_times: DataFrame) -> DataFrame:
    """Per repository: how many pull requests are reviewed, approved or
    merged without a review before the merge, and the hours they wait.
    ``review_times`` is read twice: pass a stored table."""
    reviewed = F.col("first_review_at")
    unreviewed = F.col("merged_at").isNotNull() & (reviewed.isNull() | (reviewed > F.col("merged_at")))
    wait = F.col("hours_review_to_merge")
    totals = review_times.groupBy("repo").agg(
        F.count(F.lit(1)).alias("total_prs"),
        F.count("first_review_at").alias("reviewed_prs"),
        F.count("approved_at").alias("approved_prs"),
        F.count_if(unreviewed).alias("merged_unreviewed_prs"),
        F.avg("hours_to_first_review").alias("avg_hours_to_first_review"),
        F.avg(F.when(wait >= 0, wait)).alias("avg_hours_review_to_merge"),
    )
    waited = review_times.select("repo", F.round(F.col("hours_to_first_review") * 3600).cast("long").alias("s"))
    return totals.join(median_seconds(waited, "repo", "s"), "repo", "left").select(
        "repo", "total_prs", "reviewed_prs", "approved_prs", "merged_unreviewed_prs",
        "avg_hours_to_first_review",
        (F.col("median") / 3600).alias("median_hours_to_first_review"),
        "avg_hours_review_to_merge",
    )
