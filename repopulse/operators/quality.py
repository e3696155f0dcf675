"""Data-quality rules over the staging views.

A rule set over one table is evaluated by a single global aggregate (one
pass, partial aggregation in every task) whose outputs are unpivoted into
one result row per rule.  Commits are counted per sha first: whether a sha
repeats and how many rows break each row-wise rule then follow from the same
counts, so every table is read once.  Violations are counted rather than
and-ed, so a NULL fails a membership rule and an empty table passes the
row-wise rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One rule: its number, description, severity and the aggregate that
    measures it.  ``kind`` says how the measure decides the outcome:
    ``'violations'`` passes at 0, ``'check'`` is already a boolean."""

    rule_no: int
    rule: str
    measure: Column
    kind: str = "violations"
    severity: str = "error"


def not_null(col: str, no: int, severity: str = "error") -> Rule:
    return Rule(no, f"{col} not null", F.count_if(F.col(col).isNull()), severity=severity)


def non_negative(col: str, no: int) -> Rule:
    """NULLs pass; only values below 0 violate."""
    return Rule(no, f"no {col} < 0", F.count_if(F.col(col) < 0))


def accepted_values(col: str, values: Sequence[str], no: int) -> Rule:
    """Every value is one of ``values``; NULL fails."""
    ok = F.coalesce(F.col(col).isin(*values), F.lit(False))
    listed = " or ".join(f"'{v}'" for v in values)
    return Rule(no, f"every {col} is {listed}", F.count_if(~ok))


def completeness(col: str, min_ratio: float, no: int) -> Rule:
    """Share of non-NULL values at least ``min_ratio``; an empty table fails."""
    share = F.try_divide(F.count(col).cast("double"), F.count(F.lit(1)).cast("double"))
    return Rule(no, f"{col} share >= {min_ratio}", F.coalesce(share >= F.lit(min_ratio), F.lit(False)), "check")


def row_count(no: int, low: int | None = None, high: int | None = None) -> Rule:
    """Row count within the inclusive bounds."""
    n = F.count(F.lit(1))
    ok = F.lit(True)
    if low is not None:
        ok = ok & (n >= F.lit(low))
    if high is not None:
        ok = ok & (n <= F.lit(high))
    text = f"rows from {low} to {high}" if high is not None else f"rows >= {low}"
    return Rule(no, text, ok, "check")


def conditional_not_null(cond: Column, col: str, cond_text: str, no: int) -> Rule:
    """No NULL in ``col`` where ``cond`` holds."""
    return Rule(no, f"every {cond_text} row has {col}", F.count_if(cond & F.col(col).isNull()))


def evaluate(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: table_name, rule_no, rule, severity, failures
    (NULL for boolean checks) and passed, from one aggregate over ``df``."""
    measures = df.agg(*[r.measure.alias(f"m{r.rule_no}") for r in rules])
    entries = []
    for r in rules:
        m = F.col(f"m{r.rule_no}")
        if r.kind == "violations":
            failures, passed = m.cast("long"), m == 0
        else:
            failures, passed = F.lit(None).cast("long"), m
        entries.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(r.rule_no).cast("int").alias("rule_no"),
                F.lit(r.rule).alias("rule"),
                F.lit(r.severity).alias("severity"),
                failures.alias("failures"),
                F.coalesce(passed, F.lit(False)).alias("passed"),
            )
        )
    return measures.select(F.inline(F.array(*entries)))


def commit_counts(stg_commits: DataFrame, tracked: DataFrame | None = None) -> DataFrame:
    """Per sha: rows, those without a repository or a commit time, those with
    a known author and, given the ``tracked`` repositories, those outside
    them.  Every rule on commits is an aggregate over these counts."""
    rows = stg_commits.select("sha", "repo", "committed_at", "author_login")
    outside = F.lit(None).cast("boolean")
    if tracked is not None:
        keys = tracked.where(F.col("repo").isNotNull()).select("repo", F.lit(True).alias("known")).distinct()
        rows, outside = rows.join(keys, "repo", "left"), F.col("known").isNull()
    return rows.groupBy("sha").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("repo").isNull()).alias("no_repo"),
        F.count_if(F.col("committed_at").isNull()).alias("no_time"),
        F.count("author_login").alias("authored"),
        F.count_if(outside).alias("outside"),
    )


def _total(column: str | Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _commit_row_rules() -> list[Rule]:
    return [
        Rule(1, "sha not null", _total(F.when(F.col("sha").isNull(), F.col("n")))),
        Rule(3, "repo not null", _total("no_repo")),
        Rule(4, "committed_at not null", _total("no_time")),
    ]


def schema_tests(stg_commits: DataFrame, stg_pull_requests: DataFrame, stg_issues: DataFrame) -> DataFrame:
    """The nine declared tests on the staging views.  ``failures`` counts
    NULL rows, or for the unique test the values occurring more than once."""
    repeated = F.count_if(F.col("sha").isNotNull() & (F.col("n") > 1))
    commits = evaluate(commit_counts(stg_commits), "stg_commits", [*_commit_row_rules(), Rule(2, "sha unique", repeated)])
    pulls = evaluate(
        stg_pull_requests,
        "stg_pull_requests",
        [not_null("pr_number", 1), not_null("repo", 2), not_null("cycle_time_hours", 3, "warn")],
    )
    issues = evaluate(stg_issues, "stg_issues", [not_null("issue_number", 1), not_null("repo", 2)])
    return commits.unionByName(pulls).unionByName(issues)


@dataclass(frozen=True)
class SuiteThresholds:
    """Parameters of the expectation suite."""

    commit_author_share: float = 0.8
    commit_min_rows: int = 2000
    pull_min_rows: int = 2000
    pull_max_rows: int = 3000
    pull_author_share: float = 0.9
    issue_min_rows: int = 500
    pull_states: tuple[str, ...] = ("open", "closed")
    issue_states: tuple[str, ...] = ("closed",)


def expectation_suite(
    stg_commits: DataFrame,
    stg_pull_requests: DataFrame,
    stg_issues: DataFrame,
    catalog: DataFrame,
    t: SuiteThresholds = SuiteThresholds(),
) -> DataFrame:
    """The 22 expectations on the three staging views, all evaluated; one
    row each: table_name, rule_no, rule, passed."""
    rows = _total("n")
    share = F.try_divide(_total("authored").cast("double"), rows.cast("double"))
    commits = evaluate(
        commit_counts(stg_commits, catalog.where("tracked")),
        "stg_commits",
        [
            *_commit_row_rules(),
            Rule(2, "sha unique", F.count("sha") == rows, "check"),
            Rule(5, "every repo is a tracked repo_catalog repo", _total("outside")),
            Rule(6, f"author_login share >= {t.commit_author_share}", share >= t.commit_author_share, "check"),
            Rule(7, f"rows >= {t.commit_min_rows}", rows >= t.commit_min_rows, "check"),
        ],
    )
    pulls = evaluate(
        stg_pull_requests,
        "stg_pull_requests",
        [
            not_null("pr_number", 1),
            not_null("repo", 2),
            accepted_values("state", t.pull_states, 3),
            non_negative("cycle_time_hours", 4),
            non_negative("review_comments", 5),
            non_negative("commits", 6),
            row_count(7, low=t.pull_min_rows, high=t.pull_max_rows),
            completeness("author_login", t.pull_author_share, 8),
            conditional_not_null(F.col("is_merged"), "merged_at", "is_merged", 9),
        ],
    )
    issues = evaluate(
        stg_issues,
        "stg_issues",
        [
            not_null("issue_number", 1),
            not_null("repo", 2),
            non_negative("resolution_hours", 3),
            non_negative("comments", 4),
            row_count(5, low=t.issue_min_rows),
            accepted_values("state", t.issue_states, 6),
        ],
    )
    return (
        commits.unionByName(pulls)
        .unionByName(issues)
        .select("table_name", "rule_no", "rule", "passed")
    )


def quality_summary(results: DataFrame) -> DataFrame:
    """Rules passed, failed and evaluated."""
    return results.agg(
        F.count_if(F.col("passed")).alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.count(F.lit(1)).alias("total"),
    )


def referential_integrity(commits: DataFrame, pulls: DataFrame, issues: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orphan counts: feed rows whose repo is not in the catalog, tracked or
    not, and pull requests listed by the issues endpoint (``listed``) that no
    row of ``pulls`` holds.  Repeated rows count each time.

    ``commits`` has ``repo``, ``pulls`` also ``number`` and ``issues`` also
    ``listed``.  Rows are counted per item, then per repository, so each input
    is read once and only one row per repository meets the catalog.
    """
    no, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def part(df: DataFrame, number: Column, listed: Column, kind: str) -> DataFrame:
        counts = [(one if k == kind else no).alias(k) for k in ("commit", "pull", "issue")]
        return df.select("repo", number.cast("long").alias("number"), *counts, listed.cast("long").alias("listed"))

    number = F.col("number")
    items = (
        part(commits, F.lit(None), no, "commit")
        .unionByName(part(pulls, number, no, "pull"))
        .unionByName(part(issues, number, F.col("listed") & number.isNotNull(), "issue"))
        .groupBy("repo", "number")
        .agg(*[F.sum(c).alias(c) for c in ("commit", "pull", "issue", "listed")])
    )
    repos = items.groupBy("repo").agg(
        *[F.sum(c).alias(c) for c in ("commit", "pull", "issue")],
        F.sum(F.when(F.col("pull") == 0, F.col("listed"))).alias("missing"),
    )
    known = catalog.where(F.col("repo").isNotNull()).select("repo", F.lit(True).alias("known")).distinct()
    outside = F.col("known").isNull()
    totals = repos.join(known, "repo", "left").agg(
        *[_total(F.when(outside, F.col(c))).alias(f"{c}_repo_in_catalog") for c in ("commit", "pull", "issue")],
        _total("missing").alias("issue_pull_request_in_pulls"),
    )
    checks = [F.struct(F.lit(c).alias("check_name"), F.col(c).alias("orphan_rows"), (F.col(c) == 0).alias("passed"))
              for c in totals.columns]
    return totals.select(F.inline(F.array(*checks)))
