"""Pull requests through time: every version with its validity span, and
each author's record as it was known when a pull request was opened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.numeric import hundredths, rounded_mean
from repopulse.operators.snapshot import PULL_KEY


def pull_request_versions(pull_rows: DataFrame) -> DataFrame:
    """Every version of each pull request, numbered by update time (an
    unknown one first), with the span in which it was the current one.

    Landings with the same update time are one version, shown as landed
    last.  Both windows use the pull request's key and the same order, so
    the rows are shuffled and sorted once.
    """
    at = F.col("_updated_ts")
    landings = Window.partitionBy(*PULL_KEY).orderBy(
        at.asc_nulls_first(), F.col("_fetched_at").desc(), F.col("_payload").desc()
    )
    versions = Window.partitionBy(*PULL_KEY).orderBy(at.asc_nulls_first())
    starts = (F.row_number().over(landings) == 1) | ~F.lag(at).over(landings).eqNullSafe(at)
    return (
        pull_rows.where(F.col("pr_number").isNotNull())
        .select(*PULL_KEY, "state", "title", "author_login", F.col("merged_at").isNotNull().alias("is_merged"),
                "_updated_ts", "_fetched_at", "_payload")
        .withColumn("_starts", starts)
        .where("_starts")
        .select(
            *PULL_KEY,
            F.row_number().over(versions).cast("long").alias("version"),
            "state", "title", "author_login", "is_merged",
            at.alias("valid_from"),
            F.lead(at).over(versions).alias("valid_to"),
            F.lead(F.lit(True)).over(versions).isNull().alias("is_current"),
        )
    )


# What an author's record adds up: pull requests, merges, and sums and counts
# of cycle times and review comments in hundredths.
RECORD = ["opened", "merged", "cycle__sum", "cycle__n", "comments__sum", "comments__n"]


def author_events(stg_pull_requests: DataFrame) -> DataFrame:
    """Two events of each pull request with a known author and creation
    time: it opens, and later it ends and its outcome becomes known."""
    end = F.coalesce("merged_at", "closed_at")
    cycle = F.when(F.col("is_merged"), hundredths(F.col("cycle_time_hours")))
    comments = F.col("review_comments") * 100

    def event(at: Column, opens: bool, **adds: Column) -> Column:
        return F.struct(
            F.unix_seconds(at).alias("second"),
            F.lit(opens).alias("opens"),
            *[F.coalesce(adds.get(c, F.lit(0)).cast("long"), F.lit(0)).alias(c) for c in RECORD],
        )

    return stg_pull_requests.where(F.col("author_login").isNotNull() & F.col("created_at").isNotNull()).select(
        "repo", "pr_number", "author_login", "created_at", "is_merged",
        F.inline(F.array(
            event(F.col("created_at"), True, opened=F.lit(1)),
            event(F.when(end.isNotNull(), F.greatest(F.col("created_at"), end)), False, merged=F.col("is_merged"),
                  cycle__sum=cycle, cycle__n=cycle.isNotNull(),
                  comments__sum=comments, comments__n=comments.isNotNull()),
        )),
    ).where(F.col("second").isNotNull()).withColumn("day", F.floor(F.col("second") / 86400))


def pr_author_history(events: DataFrame) -> DataFrame:
    """Each pull request with its author's record in the repository before it
    was opened; nothing that happened at that second or later counts.

    A busy account's events are summed per day first: one window runs over
    its days and one inside each day, so no task holds all of its pull
    requests.  ``events`` is read twice: pass a stored table.
    """
    author = ["repo", "author_login"]
    earlier_days = Window.partitionBy(*author).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        events.groupBy(*author, "day").agg(*[F.sum(c).alias(c) for c in RECORD])
        .select(*author, "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"_{c}") for c in RECORD])
    )
    earlier = Window.partitionBy(*author, "day").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    same_day = events.withColumns({c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in RECORD}).where("opens")
    known = same_day.join(days, [*author, "day"]).withColumns({c: F.col(c) + F.col(f"_{c}") for c in RECORD})
    nothing = F.lit(0.0)
    return known.select(
        "repo", "pr_number", "author_login", "created_at", "is_merged",
        F.coalesce(rounded_mean("cycle"), nothing).alias("author_avg_cycle_time"),
        F.coalesce(F.try_divide(F.col("merged").cast("double"), F.col("opened").cast("double")), nothing)
        .alias("author_merge_rate"),
        F.coalesce(rounded_mean("comments"), nothing).alias("author_avg_review_comments"),
        F.col("opened").alias("author_total_prs"),
    )
