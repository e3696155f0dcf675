"""Contributor and repository metrics, and the two marts.

All measures are additive (counts, sums and counts of hundredths), so each
aggregate runs as Spark's partial-then-final hash aggregate: every map task
folds its rows per group before the shuffle, which keeps a repository or
author that holds a large share of the rows from loading one reducer.

The marts combine pull-request and issue measures per group.  Rather than
aggregating each input and joining the two results, both inputs are unioned
into one stream of measure rows and aggregated once: one shuffle instead of
two plus a join, with the same result as a left join from the pull-request
side (groups without pull requests are dropped afterwards).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions.numeric import hundredths, mean_aggs, ratio_to_hundredths, rounded_mean
from repopulse.functions.text import split_labels
from repopulse.functions.time import calendar_year, parse_api_time, sunday_week, whole_hours
from repopulse.operators.snapshot import instant

# Deploy frequency divides all merges by this many weeks.
DEPLOY_WEEKS = 12
# Thresholds of the "merged within" and "resolved within" counts, in hours.
MERGED_WITHIN_HOURS = 24
RESOLVED_WITHIN_HOURS = 48


def _long(value) -> Column:
    return F.lit(value).cast("long")


def _merge_rate() -> Column:
    return F.col("merged_prs").cast("double") / F.col("total_prs").cast("double")


# ---------------------------------------------------------------- commits


def author_weekly_commits(stg_commits: DataFrame) -> DataFrame:
    """Commits per repository, known author, year and Sunday-based week."""
    return (
        stg_commits.where(F.col("author_login").isNotNull())
        .groupBy("repo", "author_login", "commit_year", "commit_week")
        .agg(F.count(F.lit(1)).alias("weekly_commits"))
    )


def repo_weekly_activity(stg_commits: DataFrame) -> DataFrame:
    """Commits and distinct known authors per repository and week; exact."""
    return stg_commits.groupBy("repo", "commit_year", "commit_week").agg(
        F.count(F.lit(1)).alias("weekly_commit_count"),
        F.count_distinct("author_login").alias("active_contributors"),
    )


def approx_repo_weekly_activity(stg_commits: DataFrame, rsd: float = 0.02) -> DataFrame:
    """As :func:`repo_weekly_activity`, with contributors counted by a
    HyperLogLog++ sketch (relative standard deviation ``rsd``), which merges
    map-side in fixed memory per group instead of shuffling every author."""
    return stg_commits.groupBy("repo", "commit_year", "commit_week").agg(
        F.count(F.lit(1)).alias("weekly_commit_count"),
        F.approx_count_distinct("author_login", rsd).alias("active_contributors"),
    )


# ---------------------------------------------------------- pull requests


def _pr_measures(stg_pull_requests: DataFrame) -> list[Column]:
    return [
        hundredths(F.col("cycle_time_hours")).alias("ct"),
        (F.col("review_comments") * 100).alias("rc"),
    ]


def author_pr_stats(stg_pull_requests: DataFrame) -> DataFrame:
    """Per repository and known author: pull requests, merges, mean cycle
    time, mean review comments and merge rate."""
    rows = stg_pull_requests.where(F.col("author_login").isNotNull()).select(
        "repo", "author_login", "is_merged", *_pr_measures(stg_pull_requests)
    )
    return (
        rows.groupBy("repo", "author_login")
        .agg(
            F.count(F.lit(1)).alias("total_prs"),
            F.count_if("is_merged").alias("merged_prs"),
            *mean_aggs(F.col("ct"), "ct"),
            *mean_aggs(F.col("rc"), "rc"),
        )
        .select(
            "repo",
            "author_login",
            "total_prs",
            "merged_prs",
            rounded_mean("ct").alias("avg_cycle_time_hours"),
            rounded_mean("rc").alias("avg_review_comments"),
            _merge_rate().alias("merge_rate"),
        )
    )


def repo_pr_stats(stg_pull_requests: DataFrame) -> DataFrame:
    """Per repository, authorless pull requests included: count, merges,
    mean cycle time and merges within 24 whole hours."""
    within = F.col("is_merged") & (
        whole_hours(F.col("created_at"), F.col("merged_at")) <= MERGED_WITHIN_HOURS
    )
    return (
        stg_pull_requests.select(
            "repo", "is_merged", hundredths(F.col("cycle_time_hours")).alias("ct"),
            within.alias("within"),
        )
        .groupBy("repo")
        .agg(
            F.count(F.lit(1)).alias("total_prs"),
            F.count_if("is_merged").alias("merged_prs"),
            *mean_aggs(F.col("ct"), "ct"),
            F.count_if("within").alias("prs_merged_within_24h"),
        )
        .select(
            "repo",
            "total_prs",
            "merged_prs",
            rounded_mean("ct").alias("avg_pr_cycle_time_hours"),
            "prs_merged_within_24h",
        )
    )


def deploy_frequency(stg_pull_requests: DataFrame, weeks: int = DEPLOY_WEEKS) -> DataFrame:
    """Merged pull requests per repository and their mean per week over a
    fixed number of weeks (no branch or date condition)."""
    return (
        stg_pull_requests.where(F.col("is_merged"))
        .groupBy("repo")
        .agg(F.count(F.lit(1)).alias("total_merges_to_main"))
        .select(
            "repo",
            "total_merges_to_main",
            ratio_to_hundredths(F.col("total_merges_to_main"), weeks).alias("avg_weekly_deploys"),
        )
    )


def weekly_merges(stg_pull_requests: DataFrame) -> DataFrame:
    """Merges per repository and Sunday-based week of the merge time."""
    return (
        stg_pull_requests.where(F.col("is_merged"))
        .select(
            "repo",
            calendar_year(F.col("merged_at")).alias("merge_year"),
            sunday_week(F.col("merged_at")).alias("merge_week"),
        )
        .groupBy("repo", "merge_year", "merge_week")
        .agg(F.count(F.lit(1)).alias("merges"))
    )


# ----------------------------------------------------------------- issues


def author_issue_stats(stg_issues: DataFrame) -> DataFrame:
    """Per repository and known author: issues opened (any state) and mean
    resolution time (NULL when none resolved)."""
    return (
        stg_issues.where(F.col("author_login").isNotNull())
        .select("repo", "author_login", hundredths(F.col("resolution_hours")).alias("rh"))
        .groupBy("repo", "author_login")
        .agg(F.count(F.lit(1)).alias("total_issues_opened"), *mean_aggs(F.col("rh"), "rh"))
        .select(
            "repo",
            "author_login",
            "total_issues_opened",
            rounded_mean("rh").alias("avg_issue_resolution_hours"),
        )
    )


def repo_issue_stats(stg_issues: DataFrame) -> DataFrame:
    """Per repository: issues, mean resolution time and issues whose stored
    resolution hours are at most 48."""
    return (
        stg_issues.select(
            "repo",
            hundredths(F.col("resolution_hours")).alias("rh"),
            (F.col("resolution_hours") <= RESOLVED_WITHIN_HOURS).alias("within"),
        )
        .groupBy("repo")
        .agg(
            F.count(F.lit(1)).alias("total_issues"),
            *mean_aggs(F.col("rh"), "rh"),
            F.count_if("within").alias("issues_resolved_within_48h"),
        )
        .select(
            "repo",
            "total_issues",
            rounded_mean("rh").alias("avg_resolution_hours"),
            "issues_resolved_within_48h",
        )
    )


def issue_resolution_by_label(stg_issues: DataFrame) -> DataFrame:
    """Per repository and label: issues carrying it and their mean
    resolution time.  Stored label lists are split at every ', ', so an
    issue counts once per distinct part."""
    return (
        stg_issues.select(
            "repo",
            F.explode(F.array_distinct(split_labels(F.col("labels")))).alias("label"),
            hundredths(F.col("resolution_hours")).alias("rh"),
        )
        .groupBy("repo", "label")
        .agg(F.count(F.lit(1)).alias("issues"), *mean_aggs(F.col("rh"), "rh"))
        .select("repo", "label", "issues", rounded_mean("rh").alias("avg_resolution_hours"))
    )


# ------------------------------------------------------------------ marts


def developer_metrics(stg_pull_requests: DataFrame, stg_issues: DataFrame) -> DataFrame:
    """The developer_metrics mart: per repository and known author with at
    least one pull request, pull-request measures and issue measures (0 when
    the author opened no issue)."""
    none = F.lit(None).cast("long")
    prs = stg_pull_requests.where(F.col("author_login").isNotNull()).select(
        "repo",
        "author_login",
        _long(1).alias("pr"),
        F.col("is_merged").cast("long").alias("merged"),
        hundredths(F.col("cycle_time_hours")).alias("ct"),
        (F.col("review_comments") * 100).alias("rc"),
        _long(0).alias("issue"),
        none.alias("rh"),
    )
    issues = stg_issues.where(F.col("author_login").isNotNull()).select(
        "repo",
        "author_login",
        _long(0).alias("pr"),
        _long(0).alias("merged"),
        none.alias("ct"),
        none.alias("rc"),
        _long(1).alias("issue"),
        hundredths(F.col("resolution_hours")).alias("rh"),
    )
    return (
        prs.unionByName(issues)
        .groupBy("repo", "author_login")
        .agg(
            F.sum("pr").alias("total_prs"),
            F.sum("merged").alias("merged_prs"),
            *mean_aggs(F.col("ct"), "ct"),
            *mean_aggs(F.col("rc"), "rc"),
            F.sum("issue").alias("total_issues"),
            *mean_aggs(F.col("rh"), "rh"),
        )
        .transform(developer_rows)
    )


def developer_rows(sums: DataFrame) -> DataFrame:
    """Mart rows from the summed measures of each repository and author."""
    return sums.where(F.col("total_prs") > 0).select(
        "repo",
        "author_login",
        "total_prs",
        "merged_prs",
        rounded_mean("ct").alias("avg_cycle_time_hours"),
        rounded_mean("rc").alias("avg_review_comments"),
        _merge_rate().alias("merge_rate"),
        F.col("total_issues").alias("total_issues_opened"),
        F.coalesce(rounded_mean("rh"), F.lit(0.0)).alias("avg_issue_resolution_hours"),
    )


def repo_health_metrics(
    stg_pull_requests: DataFrame, stg_issues: DataFrame, weeks: int = DEPLOY_WEEKS
) -> DataFrame:
    """The repo_health_metrics mart: per repository with at least one pull
    request, throughput and speed of pull requests, issue resolution (0 when
    there are no issues) and weekly deploys."""
    none = F.lit(None).cast("long")
    within24 = F.col("is_merged") & (
        whole_hours(F.col("created_at"), F.col("merged_at")) <= MERGED_WITHIN_HOURS
    )
    prs = stg_pull_requests.select(
        "repo",
        _long(1).alias("pr"),
        F.col("is_merged").cast("long").alias("merged"),
        hundredths(F.col("cycle_time_hours")).alias("ct"),
        F.coalesce(within24, F.lit(False)).cast("long").alias("m24"),
        _long(0).alias("issue"),
        none.alias("rh"),
        _long(0).alias("r48"),
    )
    issues = stg_issues.select(
        "repo",
        _long(0).alias("pr"),
        _long(0).alias("merged"),
        none.alias("ct"),
        _long(0).alias("m24"),
        _long(1).alias("issue"),
        hundredths(F.col("resolution_hours")).alias("rh"),
        F.coalesce(F.col("resolution_hours") <= RESOLVED_WITHIN_HOURS, F.lit(False))
        .cast("long")
        .alias("r48"),
    )
    return (
        prs.unionByName(issues)
        .groupBy("repo")
        .agg(
            F.sum("pr").alias("total_prs"),
            F.sum("merged").alias("merged_prs"),
            *mean_aggs(F.col("ct"), "ct"),
            F.sum("m24").alias("prs_merged_within_24h"),
            F.sum("issue").alias("total_issues"),
            *mean_aggs(F.col("rh"), "rh"),
            F.sum("r48").alias("issues_resolved_within_48h"),
        )
        .transform(repo_health_rows, weeks)
    )


def repo_health_rows(sums: DataFrame, weeks: int = DEPLOY_WEEKS) -> DataFrame:
    """Mart rows from the summed measures of each repository."""
    return sums.where(F.col("total_prs") > 0).select(
        "repo",
        "total_prs",
        "merged_prs",
        rounded_mean("ct").alias("avg_pr_cycle_time_hours"),
        "prs_merged_within_24h",
        "total_issues",
        F.coalesce(rounded_mean("rh"), F.lit(0.0)).alias("avg_resolution_hours"),
        "issues_resolved_within_48h",
        F.col("merged_prs").alias("total_merges_to_main"),
        ratio_to_hundredths(F.col("merged_prs"), weeks).alias("avg_weekly_deploys"),
    )


# ------------------------------------------------------ activity by bots

# Logins of automation accounts end with this suffix (compared without case).
BOT_SUFFIX = "[bot]"


def is_bot(login: Column) -> Column:
    """True for automation accounts (login ending in '[bot]'), False for
    others, NULL for an unknown author."""
    return F.lower(login).endswith(BOT_SUFFIX)


def bot_activity_share(stg_pull_requests: DataFrame, stg_commits: DataFrame) -> DataFrame:
    """Per repository and Sunday-based week: pull requests opened and
    commits authored, how many of each came from bot accounts, and the bot
    shares.  Pull requests count in the week they were created, commits in
    their commit week; unknown authors count as people.  Both inputs are
    unioned and aggregated once."""
    prs = stg_pull_requests.select(
        "repo",
        calendar_year(F.col("created_at")).alias("year"),
        sunday_week(F.col("created_at")).alias("week"),
        _long(1).alias("pr"),
        F.coalesce(is_bot(F.col("author_login")), F.lit(False)).cast("long").alias("bot_pr"),
        _long(0).alias("commit"),
        _long(0).alias("bot_commit"),
    )
    commits = stg_commits.select(
        "repo",
        F.col("commit_year").alias("year"),
        F.col("commit_week").alias("week"),
        _long(0).alias("pr"),
        _long(0).alias("bot_pr"),
        _long(1).alias("commit"),
        F.coalesce(is_bot(F.col("author_login")), F.lit(False)).cast("long").alias("bot_commit"),
    )
    return (
        prs.unionByName(commits)
        .groupBy("repo", "year", "week")
        .agg(
            F.sum("pr").alias("pull_requests"),
            F.sum("bot_pr").alias("bot_pull_requests"),
            F.sum("commit").alias("commits"),
            F.sum("bot_commit").alias("bot_commits"),
        )
        .select(
            "repo",
            "year",
            "week",
            "pull_requests",
            "bot_pull_requests",
            F.try_divide(F.col("bot_pull_requests").cast("double"), F.col("pull_requests").cast("double"))
            .alias("bot_pull_request_share"),
            "commits",
            "bot_commits",
            F.try_divide(F.col("bot_commits").cast("double"), F.col("commits").cast("double"))
            .alias("bot_commit_share"),
        )
    )


def stale_open_pull_requests(pull_snapshot: DataFrame, as_of, idle_days: int = 30) -> DataFrame:
    """Pull requests whose latest version (landed by ``as_of``) is open and
    was last updated more than ``idle_days`` days before ``as_of``, with
    whole days idle and days since creation.  A pull request with no update
    time is judged by its creation time."""
    at = instant(as_of)
    last = F.coalesce(F.col("_updated_ts"), parse_api_time(F.col("created_at")))
    return (
        pull_snapshot.where(F.col("state") == "open")
        .select(
            "repo",
            "pr_number",
            "author_login",
            "title",
            last.alias("last_activity"),
            parse_api_time(F.col("created_at")).alias("created"),
        )
        .where(F.col("last_activity") < at - F.make_interval(days=F.lit(int(idle_days))))
        .select(
            "repo",
            "pr_number",
            "author_login",
            "title",
            F.col("last_activity").alias("updated_at"),
            F.floor((F.unix_seconds(at) - F.unix_seconds(F.col("last_activity"))) / 86400).cast("long").alias("days_idle"),
            F.floor((F.unix_seconds(at) - F.unix_seconds(F.col("created"))) / 86400).cast("long").alias("days_open"),
        )
    )


# ------------------------------------------------------ pull-request size

# Pull requests changing more lines than this count as large.
LARGE_CHANGE_LINES = 500


def pr_size_by_repo(stg_pull_requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per repository: pull requests, those whose size is known (additions
    and deletions both present), quartiles of their changed lines
    (additions + deletions) from a mergeable quantile sketch with rank
    error ``1 / accuracy``, and the share changing more than 500 lines.

    The sketch has a fixed size per group and merges map-side, so a
    repository holding a large share of the rows needs no more memory."""
    size = F.col("additions") + F.col("deletions")
    return (
        stg_pull_requests.select("repo", size.alias("lines"))
        .groupBy("repo")
        .agg(
            F.count(F.lit(1)).alias("pull_requests"),
            F.count("lines").alias("sized_pull_requests"),
            F.percentile_approx("lines", [0.25, 0.5, 0.75], accuracy).alias("q"),
            F.count_if(F.col("lines") > LARGE_CHANGE_LINES).alias("large"),
        )
        .select(
            "repo",
            "pull_requests",
            "sized_pull_requests",
            F.col("q")[0].alias("p25_lines"),
            F.col("q")[1].alias("median_lines"),
            F.col("q")[2].alias("p75_lines"),
            F.try_divide(F.col("large").cast("double"), F.col("sized_pull_requests").cast("double"))
            .alias("large_share"),
        )
    )
