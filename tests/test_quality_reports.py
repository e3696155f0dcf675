"""Quality rules (each seen to fail, and on empty input) and report
orderings.  Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from pyspark.sql import functions as F

from repopulse.operators import quality, reports

C_SCHEMA = "sha string, repo string, author_login string, committed_at timestamp"
P_SCHEMA = (
    "pr_number bigint, repo string, state string, author_login string, cycle_time_hours double, "
    "review_comments bigint, commits bigint, is_merged boolean, merged_at timestamp"
)
I_SCHEMA = "issue_number bigint, repo string, state string, resolution_hours double, comments bigint"
CATALOG = T.StructType([T.StructField("repo", T.StringType()), T.StructField("tracked", T.BooleanType())])
TS = dt.datetime(2024, 1, 1)


def _results(df):
    return {(r.table_name, r.rule_no): r.passed for r in df.collect()}


def test_expectation_suite_failing_rules(spark):
    commits = spark.createDataFrame(
        [("s1", "a/x", "u", TS), ("s1", "b/y", None, TS), (None, None, None, None), ("s2", "a/x", None, TS)], C_SCHEMA
    )
    pulls = spark.createDataFrame(
        [(1, "a/x", None, None, -1.0, -1, -2, True, None), (None, None, "open", "u", 1.0, 0, 1, False, None)], P_SCHEMA
    )
    issues = spark.createDataFrame([(None, None, "open", -1.0, -1), (1, "a/x", None, 1.0, 0)], I_SCHEMA)
    catalog = spark.createDataFrame([("a/x", True), ("b/y", False)], CATALOG)
    got = _results(quality.expectation_suite(commits, pulls, issues, catalog))
    assert len(got) == 22
    assert not any(got.values())  # every rule is seen failing


def test_expectation_suite_on_empty_views(spark):
    def empty(schema):
        return spark.createDataFrame([], schema)

    got = _results(quality.expectation_suite(empty(C_SCHEMA), empty(P_SCHEMA), empty(I_SCHEMA), empty(CATALOG)))
    failing = {k for k, v in got.items() if not v}
    assert failing == {("stg_commits", 6), ("stg_commits", 7), ("stg_pull_requests", 7),
                       ("stg_pull_requests", 8), ("stg_issues", 5)}


def test_completeness_threshold(spark):
    commits = spark.createDataFrame([(f"s{i}", "a/x", None if i == 0 else "u", TS) for i in range(5)], C_SCHEMA)
    row = quality.evaluate(commits, "t", [quality.completeness("author_login", 0.8, 1),
                                          quality.completeness("author_login", 0.9, 2)]).collect()
    assert [r.passed for r in row] == [True, False]


def test_schema_tests_counts_duplicated_values(spark):
    commits = spark.createDataFrame(
        [("s1", "a/x", "u", TS), ("s1", "b/y", "u", TS), ("s2", "a/x", "u", None), (None, "a/x", "u", TS)], C_SCHEMA
    )
    pulls = spark.createDataFrame([(1, "a/x", "open", "u", None, 0, 1, False, None)], P_SCHEMA)
    issues = spark.createDataFrame([], I_SCHEMA)
    rows = {(r.table_name, r.rule_no): r for r in quality.schema_tests(commits, pulls, issues).collect()}
    assert len(rows) == 9
    assert rows[("stg_commits", 1)].failures == 1
    assert rows[("stg_commits", 2)].failures == 1
    assert rows[("stg_commits", 4)].failures == 1
    assert rows[("stg_pull_requests", 3)].severity == "warn" and not rows[("stg_pull_requests", 3)].passed
    assert rows[("stg_issues", 1)].passed and rows[("stg_issues", 2)].passed


def test_quality_summary(spark):
    res = spark.createDataFrame([("t", 1, "r", True), ("t", 2, "r", False)], "table_name string, rule_no int, rule string, passed boolean")
    assert tuple(quality.quality_summary(res).first()) == (1, 1, 2)


HEALTH = (
    "repo string, total_prs bigint, merged_prs bigint, avg_pr_cycle_time_hours double, "
    "prs_merged_within_24h bigint, total_issues bigint, avg_resolution_hours double, "
    "issues_resolved_within_48h bigint, total_merges_to_main bigint, avg_weekly_deploys double"
)


def _health(spark):
    return spark.createDataFrame([
        ("b/y", 10, 5, 2.0, 1, 1, 3.0, 0, 5, 0.42),
        ("a/x", 10, 5, 2.0, 1, 1, 3.0, 0, 5, 0.42),
        ("c/z", 3, 0, None, 0, 0, 0.0, 0, 0, 0.0),
        ("d/w", 500, 426, 50.0, 1, 2, 9.0, 0, 426, 35.5),
    ], HEALTH)


def test_repo_rankings_ties_and_nulls(spark):
    for parts in (1, 4):
        h = _health(spark).repartition(parts)
        by_cycle = [r.repo for r in reports.repos_by_cycle_time(h).orderBy("rank").collect()]
        assert by_cycle == ["c/z", "a/x", "b/y", "d/w"]
        by_deploys = [r.repo for r in reports.repos_by_deploys(h).orderBy("rank").collect()]
        assert by_deploys == ["d/w", "a/x", "b/y", "c/z"]


def test_kpi_cards_text(spark):
    cards = {r.repo: r for r in reports.repo_kpi_cards(_health(spark)).collect()}
    assert cards["d/w"].deploys_text == "35.5 deploys/wk" and cards["d/w"].merged_text == "426 PRs merged"
    assert cards["a/x"].deploys_text == "0.4 deploys/wk" and cards["a/x"].repo_short == "x"


def test_top_contributors_tie_break(spark):
    dev = spark.createDataFrame([
        ("r/1", "a", 5, 5, 1.0, 1.0, 0.0), ("r/1", "b", 9, 9, 1.0, 1.0, 0.0), ("r/0", "c", 5, 5, 1.0, 1.0, 0.0),
        ("r/0", "d", 4, 4, 1.0, 1.0, 0.0), ("r/0", "e", 8, 4, None, 0.5, 0.0),
    ], "repo string, author_login string, total_prs bigint, merged_prs bigint, avg_cycle_time_hours double, "
       "merge_rate double, avg_review_comments double")
    top = reports.top_contributors(dev, k=3).orderBy("rank").collect()
    assert [(r.author_login, r.rank) for r in top] == [("b", 1), ("c", 2), ("a", 3)]
    board = reports.contributor_leaderboard(dev, k=20).orderBy("rank").collect()
    assert [r.contributor for r in board] == ["b", "c", "a", "e"]
    assert board[-1].merge_rate_pct == 50.0 and board[-1].avg_cycle_time_hrs is None


def test_insight_context_lists_every_repo(spark):
    dev = spark.createDataFrame([("a/x", "u", 6, 3, 1.0, 0.5, 0.0)],
                                "repo string, author_login string, total_prs bigint, merged_prs bigint, "
                                "avg_cycle_time_hours double, merge_rate double, avg_review_comments double")
    row = reports.insight_context(_health(spark), dev).first()
    assert row.repos == 4 and row.contributors == 1
    lines = row.context.split("\n")
    assert lines[2].startswith("1 | c/z") and "avg_weekly_deploys" in row.context


def test_insight_context_in_parts_and_groups(spark):
    rows = [(f"{'ab'[i % 2]}/r{i:02}", f"u{j}", 6 + j, j, 1.0, j / 9, 0.0) for i in range(11) for j in range(3)]
    dev = spark.createDataFrame(rows, "repo string, author_login string, total_prs bigint, merged_prs bigint, "
                                      "avg_cycle_time_hours double, merge_rate double, avg_review_comments double")
    health = dev.where("author_login = 'u1'").select(
        "repo", "total_prs", "merged_prs", F.col("avg_cycle_time_hours").alias("avg_pr_cycle_time_hours"),
        F.lit(0.0).alias("avg_resolution_hours"), F.lit(0.1).alias("avg_weekly_deploys"), F.lit(0).alias("total_issues"))
    got = reports.insight_context(health, dev, 2, group=F.substring_index("repo", "/", 1), part_lines=4).collect()
    assert {(r.context_group, r.part, r.repos, r.contributors) for r in got} == {("a", 1, 4, 2), ("a", 2, 2, 0), ("b", 1, 4, 2), ("b", 2, 1, 0)}
    text = {(r.context_group, r.part): r.context for r in got}
    assert "5 | a/r08" in text["a", 2] and "1 | u2 | b/r01" in text["b", 1]
    assert sum(t.count("/r") for t in text.values()) == 11 + 4
