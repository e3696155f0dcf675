"""Who is active in a repository, since when, and whether it keeps up with
its work.

Each measure turns the staged items into small activity rows and sums them
in one aggregate, which Spark combines before the shuffle: a bot account or
a repository with a large share of all items becomes a few rows per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.position import position_within
from repopulse.functions.time import parse_api_time
from repopulse.operators.metrics import is_bot
from repopulse.operators.snapshot import instant

CONTRIBUTION_COUNTS = ["commits", "pull_requests", "merged_pull_requests", "issues", "reviews"]


def contributors(stg_commits: DataFrame, stg_pull_requests: DataFrame, stg_issues: DataFrame,
                 reviews: DataFrame) -> DataFrame:
    """One row per repository and login: what the account did there, and the
    first and last time it did anything."""

    def acts(rows: DataFrame, login: str, at: Column, **counts: Column) -> DataFrame:
        return rows.where(F.col(login).isNotNull()).select(
            "repo", F.col(login).alias("author_login"), at.alias("at"),
            *[counts.get(c, F.lit(0)).cast("long").alias(c) for c in CONTRIBUTION_COUNTS],
        )

    one = F.lit(1)
    done = (
        acts(stg_commits, "author_login", F.col("committed_at"), commits=one)
        .unionByName(acts(stg_pull_requests, "author_login", F.col("created_at"),
                          pull_requests=one, merged_pull_requests=F.col("is_merged")))
        .unionByName(acts(stg_issues, "author_login", F.col("created_at"), issues=one))
        .unionByName(acts(reviews.where(F.col("submitted_at").isNotNull()), "reviewer_login",
                          parse_api_time(F.col("submitted_at")), reviews=one))
    )
    return done.groupBy("repo", "author_login").agg(
        *[F.sum(c).alias(c) for c in CONTRIBUTION_COUNTS],
        F.min("at").alias("first_active_at"),
        F.max("at").alias("last_active_at"),
    )


def month_of(at: Column) -> Column:
    """First day of an instant's calendar month."""
    return F.trunc(at.cast("date"), "month")


def contributor_retention(stg_commits: DataFrame, stg_pull_requests: DataFrame,
                          stg_issues: DataFrame) -> DataFrame:
    """Per repository and month: the authors active in it, and those among
    them who were also active the month before.  An author's months are
    gathered as a set, which the calendar bounds."""
    def months(rows: DataFrame, at: str) -> DataFrame:
        return rows.select("repo", "author_login", month_of(F.col(at)).alias("month"))

    active = (
        months(stg_commits, "committed_at")
        .unionByName(months(stg_pull_requests, "created_at"))
        .unionByName(months(stg_issues, "created_at"))
        .where(F.col("author_login").isNotNull() & F.col("month").isNotNull())
    )
    return (
        active.groupBy("repo", "author_login")
        .agg(F.collect_set("month").alias("months"))
        .select("repo", "months", F.explode("months").alias("month"))
        .groupBy("repo", "month")
        .agg(
            F.count(F.lit(1)).alias("active_authors"),
            F.count_if(F.array_contains("months", F.add_months("month", -1))).alias("retained_authors"),
        )
    )


def repo_monthly_flow(stg_pull_requests: DataFrame, stg_issues: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per repository and month up to ``as_of``: items opened and finished,
    and the backlog left open at the month's end; quiet months included.

    An item recorded as finished before it was created leaves the backlog in
    the month in which it enters it.
    """
    counts = ["prs_opened", "prs_merged", "prs_closed_unmerged", "prs_left", "issues_opened", "issues_closed",
              "issues_left"]
    until = instant(as_of)

    def entries(rows: DataFrame, end: Column, opened: str, left: str, ended: Column) -> DataFrame:
        """One row for the opening, the end and the leaving of each item."""
        known = rows.where(F.col("created_at") < until).select(
            "repo", "created_at", F.when(end < until, end).alias("end"), ended.alias("ended"))
        return known.select("repo", F.inline(F.array(
            F.struct(month_of(F.col("created_at")).alias("month"), F.lit(opened).alias("what")),
            F.struct(month_of(F.col("end")).alias("month"), F.col("ended").alias("what")),
            F.struct(month_of(F.when(F.col("end").isNotNull(), F.greatest("created_at", "end"))).alias("month"),
                     F.lit(left).alias("what")),
        ))).where(F.col("month").isNotNull())

    merged = F.when(F.col("merged_at").isNotNull(), "prs_merged").otherwise("prs_closed_unmerged")
    happened = (
        entries(stg_pull_requests, F.coalesce("merged_at", "closed_at"), "prs_opened", "prs_left", merged)
        .unionByName(entries(stg_issues, F.col("closed_at"), "issues_opened", "issues_left", F.lit("issues_closed")))
        .groupBy("repo", "month")
        .agg(*[F.count_if(F.col("what") == c).alias(c) for c in counts])
    )
    # one row per repository and month from here on
    opened = (F.col("prs_opened") > 0) | (F.col("issues_opened") > 0)
    last = month_of(until - F.expr("INTERVAL 1 MICROSECOND"))
    calendar = (
        happened.where(opened).groupBy("repo").agg(F.min("month").alias("first"))
        .select("repo", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    so_far = Window.partitionBy("repo").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(happened, ["repo", "month"], "left")
        .na.fill(0, counts)
        .select(
            "repo", "month", "prs_opened", "prs_merged", "prs_closed_unmerged",
            F.sum(F.col("prs_opened") - F.col("prs_left")).over(so_far).alias("prs_open_at_end"),
            "issues_opened", "issues_closed",
            F.sum(F.col("issues_opened") - F.col("issues_left")).over(so_far).alias("issues_open_at_end"),
        )
    )


def author_commits(stg_commits: DataFrame) -> DataFrame:
    """Commits per repository and known author; bots don't count."""
    return (
        stg_commits.where(F.col("author_login").isNotNull() & ~is_bot(F.col("author_login")))
        .groupBy("repo", "author_login")
        .agg(F.count(F.lit(1)).alias("commits"))
    )


def key_contributors(counts: DataFrame) -> DataFrame:
    """The fewest authors who together made half of a repository's commits, in
    order of their commits, with the running share.

    ``counts`` is a stored table of :func:`author_commits`.  Running totals go
    over runs of authors with equal counts and initials, so a repository with
    very many authors doesn't end up in one task.
    """
    run = F.struct((-F.col("commits")).alias("n"), F.substring("author_login", 1, 1).alias("initial"))
    order = [F.col("commits").desc(), F.col("author_login")]
    totals = counts.groupBy("repo").agg(F.sum("commits").alias("all_commits"))
    before = position_within(counts, ["repo"], run, order, "before", F.col("commits"))
    return (
        position_within(before, ["repo"], run, order, "place")
        .join(totals, "repo")
        .where(F.col("before") * 2 < F.col("all_commits"))
        .select("repo", (F.col("place") + 1).alias("position"), "author_login", "commits",
                ((F.col("before") + F.col("commits")) / F.col("all_commits")).alias("cumulative_share"))
    )


def attribute_commits(commits: DataFrame) -> DataFrame:
    """For each commit without an account, the one account that commits under
    the same name in its repository or, if none there does, anywhere.

    Names are compared without case and outer white space.  Whether a name has
    one account or several follows from its least and greatest login, which
    combine before the shuffle.  ``commits`` is read three times: pass a
    stored table.
    """
    name = F.nullif(F.lower(F.regexp_replace("author_name", r"(?U)^\s+|\s+$", "")), F.lit(""))
    named = commits.withColumn("name", name)

    def accounts(*key: str, prefix: str) -> DataFrame:
        known = named.where(F.col("author_login").isNotNull() & F.col("name").isNotNull())
        return known.groupBy(*key).agg(F.min("author_login").alias(f"{prefix}_first"), F.max("author_login").alias(f"{prefix}_last"))

    here, anywhere = F.col("here_first").isNotNull(), F.col("any_first").isNotNull()
    one_here, one_anywhere = (F.col(f"{p}_first") == F.col(f"{p}_last") for p in ("here", "any"))
    basis = (
        F.when(one_here, "repository").when(here, "ambiguous").when(one_anywhere, "everywhere").when(anywhere, "ambiguous").otherwise("unknown")
    )
    return (
        named.where(F.col("author_login").isNull())
        .join(accounts("repo", "name", prefix="here"), ["repo", "name"], "left")
        .join(accounts("name", prefix="any"), "name", "left")
        .select("repo", "sha", "author_name",
                F.when(basis == "repository", F.col("here_first")).when(basis == "everywhere", F.col("any_first")).alias("resolved_login"),
                basis.alias("basis"))
    )
