"""Physical-plan checks: no Python in the row path, filters and column
pruning at the scan, and one aggregation shuffle per mart input."""

from __future__ import annotations

import pytest

from repopulse.plans import ingest, marts, quality, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    ingest.flatten_pull_requests, ingest.ingest_issues, marts.build_developer_metrics,
    marts.build_repo_health_metrics, marts.repo_weekly_activity, quality.staging_expectation_suite,
    reports.top_contributors, reports.insight_context,
])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_travel_pushes_filter_to_scan(spark, sf0001):
    df = ingest.pull_request_snapshot_as_of(spark, sf0001, "2024-01-01T00:00:00Z")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "LessThanOrEqual(fetched_at," in plan


def test_mart_shuffles(spark, sf0001):
    from repopulse.plans import common
    from repopulse.operators import metrics

    _, p, i = common.staging_views(spark, sf0001)
    plan = _plan(metrics.repo_health_metrics(p, i))
    # one shuffle per snapshot (item key) and one for the per-repo aggregate
    exchanges = [ln for ln in plan.splitlines() if "Exchange hashpartitioning" in ln]
    assert len(exchanges) == 3
    # each snapshot drops older versions inside the map tasks, before its shuffle
    assert plan.count("WindowGroupLimit") >= 4
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_scan_reads_only_feed_columns(spark, sf0001):
    plan = _plan(marts.repo_weekly_activity(spark, sf0001))
    assert "ReadSchema: struct<repo:string,fetched_at:timestamp,payload:string>" in plan


@pytest.mark.parametrize("job, feeds", [
    (ingest.flatten_commits, 1), (ingest.state_filter, 1), (ingest.commit_lookback, 1),
    (quality.staging_schema_tests, 3), (quality.staging_expectation_suite, 3), (quality.check_referential_integrity, 3),
])
def test_payloads_are_parsed_once(spark, sf0001, job, feeds):
    assert _plan(job(spark, sf0001)).split("== Initial Plan ==")[0].count("parseJson") == feeds
