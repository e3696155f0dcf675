"""Every job with a DuckDB statement of its result, compared row for row
(as multisets) on the sf0.01 and odd landing folders."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
import pytest

from repopulse.plans import activity, activity_sql, dashboard, duckdb_sql, ingest, marts, quality, reports, training, upkeep

STATEMENTS = duckdb_sql.BY_QUERY | activity_sql.BY_QUERY

JOBS = {
    "flatten_commits": ingest.flatten_commits,
    "flatten_pull_requests": ingest.flatten_pull_requests,
    "flatten_issues": ingest.flatten_issues,
    "ingest_commits": ingest.ingest_commits,
    "ingest_pull_requests": ingest.ingest_pull_requests,
    "ingest_issues": ingest.ingest_issues,
    "state_filter": ingest.state_filter,
    "commit_lookback": ingest.commit_lookback,
    "recent_items_per_repo": ingest.recent_items_per_repo,
    "stage_commits": ingest.stage_commits,
    "stage_pull_requests": ingest.stage_pull_requests,
    "stage_issues": ingest.stage_issues,
    "author_weekly_commits": marts.author_weekly_commits,
    "repo_weekly_activity": marts.repo_weekly_activity,
    "author_pr_stats": marts.author_pr_stats,
    "author_issue_stats": marts.author_issue_stats,
    "repo_pr_stats": marts.repo_pr_stats,
    "repo_issue_stats": marts.repo_issue_stats,
    "deploy_frequency": marts.deploy_frequency,
    "issue_resolution_by_label": marts.issue_resolution_by_label,
    "weekly_merges": marts.weekly_merges,
    "build_developer_metrics": marts.build_developer_metrics,
    "build_repo_health_metrics": marts.build_repo_health_metrics,
    "partitioned_marts": marts.partitioned_marts,
    "repos_by_cycle_time": reports.repos_by_cycle_time,
    "repos_by_deploys": reports.repos_by_deploys,
    "repos_by_resolution_time": reports.repos_by_resolution_time,
    "top_contributors": reports.top_contributors,
    "contributor_leaderboard": reports.contributor_leaderboard,
    "repo_kpi_cards": reports.repo_kpi_cards,
    "merge_rate_vs_deploys": reports.merge_rate_vs_deploys,
    "pull_request_snapshot_as_of": ingest.pull_request_snapshot_as_of,
    "repo_health_as_of": marts.repo_health_as_of,
    "staging_schema_tests": quality.staging_schema_tests,
    "staging_expectation_suite": quality.staging_expectation_suite,
    "quality_summary": quality.quality_summary,
    "check_referential_integrity": quality.check_referential_integrity,
    "quarantine_bad_payloads": ingest.quarantine_bad_payloads,
    "pr_author_features": training.pr_author_features,
    "class_distribution": training.class_distribution,
    "feature_medians": training.feature_medians,
    "feature_matrix": training.feature_matrix,
    "stratified_split": training.stratified_split,
    "classification_metrics": training.classification_metrics,
    "roc_auc": training.roc_auc,
    "ingest_reviews": ingest.ingest_reviews,
    "pull_request_review_times": activity.pull_request_review_times,
    "review_turnaround": activity.review_turnaround,
    "build_contributors": activity.build_contributors,
    "contributor_retention": activity.contributor_retention,
    "repo_monthly_flow": activity.repo_monthly_flow,
    "pull_request_history": ingest.pull_request_history,
    "pr_author_history": training.pr_author_history,
    "extract_configured_repositories": ingest.extract_configured_repositories,
    "key_contributors": activity.key_contributors,
    "attribute_unlinked_commits": activity.attribute_unlinked_commits,
    "refresh_changed_marts": upkeep.refresh_changed_marts,
    "refresh_dashboard": dashboard.refresh_dashboard,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("commit_feed", "pull_feed", "issue_feed", "review_feed", "repo_catalog"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landing(request):
    from conftest import data_root

    folder = f"{data_root()}/{request.param}"
    return folder, _connect(folder)


def test_every_statement_has_a_job():
    assert set(STATEMENTS) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_duckdb(spark, landing, name):
    folder, con = landing
    df = JOBS[name](spark, folder)
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = collections.Counter(tuple(_norm(x) for x in r) for r in con.execute(STATEMENTS[name]).fetchall())
    assert got == want, (list((got - want).elements())[:2], list((want - got).elements())[:2])
