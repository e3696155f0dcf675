"""What a landing changes in the marts.

Both marts rest on sums per repository and author.  When a landing brings a
newer version of an item, the old version's measures are taken from its
author's sums and the new one's added, so only these groups change.  Versions
are compared in the order that snapshots use: a repeated or older version
changes nothing, in whatever order landings arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions.numeric import hundredths
from repopulse.functions.time import parse_api_time, whole_hours
from repopulse.operators import flatten
from repopulse.operators.metrics import MERGED_WITHIN_HOURS, RESOLVED_WITHIN_HOURS, developer_rows, repo_health_rows

KEY = ["kind", "repo", "number"]
ORDER = ["_updated_ts", "_fetched_at", "_payload"]
#: Additive measures of an item; means come from a sum and a count.
MEASURES = ["total_prs", "merged_prs", "ct__sum", "ct__n", "rc__sum", "rc__n", "prs_merged_within_24h",
            "total_issues", "rh__sum", "rh__n", "issues_resolved_within_48h"]


def _version(rows: DataFrame, kind: str, number: str, measures: dict[str, Column]) -> DataFrame:
    value = lambda m: F.coalesce(measures.get(m, F.lit(0)).cast("long"), F.lit(0).cast("long")).alias(m)
    return rows.where(F.col(number).isNotNull()).select(
        F.lit(kind).alias("kind"), "repo", F.col(number).alias("number"),
        F.struct(*ORDER, "author_login", *map(value, MEASURES)).alias("version"))


def latest_versions(pull_feed: DataFrame, issue_feed: DataFrame) -> DataFrame:
    """``kind``, ``repo``, ``number`` and the latest ``version`` of each landed
    item: its place in the version order, its author and its measures."""
    merged = parse_api_time(F.col("merged_at"))
    hours, comments, took = hundredths(F.col("cycle_time_hours")), F.col("review_comments") * 100, hundredths(F.col("resolution_hours"))
    soon = merged.isNotNull() & (whole_hours(parse_api_time(F.col("created_at")), merged) <= MERGED_WITHIN_HOURS)
    pulls = _version(flatten.pull_request_rows(pull_feed), "pull_request", "pr_number", {
        "total_prs": F.lit(1), "merged_prs": merged.isNotNull(), "ct__sum": hours, "ct__n": hours.isNotNull(),
        "rc__sum": comments, "rc__n": comments.isNotNull(), "prs_merged_within_24h": soon})
    issues = _version(flatten.issue_rows(issue_feed), "issue", "issue_number", {
        "total_issues": F.lit(1), "rh__sum": took, "rh__n": took.isNotNull(),
        "issues_resolved_within_48h": F.col("resolution_hours") <= RESOLVED_WITHIN_HOURS})
    return newest(pulls.unionByName(issues))


def newest(versions: DataFrame) -> DataFrame:
    """The greatest version of each item; NULL update times count as earliest."""
    return versions.groupBy(*KEY).agg(F.max("version").alias("version"))


def replaced(landed: DataFrame, known: DataFrame) -> DataFrame:
    """The landed items whose version is newer than the known one, with that
    as ``old`` (NULL for a new item)."""
    old = newest(known.join(landed.select(*KEY), KEY, "left_semi")).withColumnRenamed("version", "old")
    return landed.join(old, KEY, "left").where(F.col("old").isNull() | (F.col("version") > F.col("old")))


def sum_changes(changed: DataFrame) -> DataFrame:
    """Per repository and author, what the replaced versions add to each sum."""
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("version").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))
    sums = changed.select("repo", F.inline(signed)).where(F.col("v").isNotNull()).groupBy("repo", F.col("v.author_login").alias("author_login"))
    changes = sums.agg(*[F.sum(F.col("sign") * F.col(f"v.{m}")).alias(m) for m in MEASURES])
    return changes.where(" OR ".join(f"{m} != 0" for m in MEASURES))


def marts(sums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """developer_metrics and repo_health_metrics from sums per repository and
    author (NULL: unknown authors, who count for the repository only)."""
    repos = sums.groupBy("repo").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return developer_rows(sums.where(F.col("author_login").isNotNull())), repo_health_rows(repos)


def mart_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per mart row that is new, gone or different in any column."""
    key = [c for c in ("repo", "author_login") if c in after.columns]
    row = lambda df, side: df.select(*key, F.struct(*[c for c in df.columns if c not in key]).alias(side))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("updated")
    author = F.col("author_login") if "author_login" in key else F.lit(None).cast("string").alias("author_login")
    return (
        row(before, "old").join(row(after, "new"), key, "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(F.lit(name).alias("mart"), "repo", author, change.alias("change"), "new.total_prs", "new.merged_prs")
    )
