"""Streaming jobs against their batch counterparts (any batch boundaries,
restarts), and the daily refresh's ordering, skipping and resuming."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from repopulse.plans import common, ingest, marts, refresh
from repopulse.sources.tables import read_table, table_exists
from repopulse.streaming import jobs


def _split_feed(src: str, dst: str, name: str, parts: int, upto: int | None = None) -> None:
    """Write a feed as ``parts`` landing files in landing order, the first
    ``upto`` of them only."""
    table = pq.read_table(f"{src}/{name}.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("fetched_at", "ascending")]))
    size = -(-table.num_rows // parts)
    os.makedirs(dst, exist_ok=True)
    for i in range(parts if upto is None else upto):
        path = f"{dst}/{name}-{i:04d}.parquet"
        if not os.path.exists(path):
            pq.write_table(table.slice(i * size, size), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_landing(sf001, scratch):
    folder = f"{scratch}/stream_landing"
    for name in ("commit_feed", "pull_feed", "issue_feed"):
        _split_feed(sf001, folder, name, parts=5)
    return folder


def test_stream_marts_match_batch_on_odd_rows(spark, odd, scratch):
    folder = f"{scratch}/stream_odd"
    for name in ("commit_feed", "pull_feed", "issue_feed"):
        _split_feed(odd, folder, name, parts=4)
    assert _same(jobs.stream_ingest_issues(spark, folder, max_files=1), ingest.ingest_issues(spark, odd))
    assert _same(jobs.stream_developer_metrics(spark, folder, max_files=2),
                 marts.build_developer_metrics(spark, odd))
    assert _same(jobs.stream_repo_weekly_activity(spark, folder, max_files=2),
                 marts.repo_weekly_activity(spark, odd))


def test_stream_ingest_pull_requests_restart(spark, sf001, scratch):
    folder = f"{scratch}/stream_restart"
    _split_feed(sf001, folder, "pull_feed", parts=6, upto=2)
    first = jobs.stream_ingest_pull_requests(spark, folder, max_files=1).count()
    _split_feed(sf001, folder, "pull_feed", parts=6)
    final = jobs.stream_ingest_pull_requests(spark, folder, max_files=1)
    assert 0 < first < final.count()
    assert _same(final, ingest.ingest_pull_requests(spark, sf001))
    again = jobs.stream_ingest_pull_requests(spark, folder, max_files=1)
    assert _same(again, final)


def test_a_landing_dated_long_before_the_newest_counts(spark, sf0001, scratch):
    folder = f"{scratch}/stream_backfill"
    _split_feed(sf0001, folder, "commit_feed", parts=2, upto=1)
    jobs.stream_ingest_commits(spark, folder)
    _split_feed(sf0001, folder, "commit_feed", parts=2)
    month_earlier = 1_700_000_000 - 30 * 86_400
    os.utime(f"{folder}/commit_feed-0001.parquet", (month_earlier, month_earlier))
    assert _same(jobs.stream_ingest_commits(spark, folder), ingest.ingest_commits(spark, sf0001))


def test_progress_without_its_table_is_an_error(spark, tmp_path):
    table, progress = f"{tmp_path}/table", f"{tmp_path}/progress"
    os.makedirs(f"{progress}/commits")
    assert not jobs.was_written(spark, table, progress)
    open(f"{progress}/commits/0", "w").close()
    with pytest.raises(FileNotFoundError, match="finished batches"):
        jobs.was_written(spark, table, progress)


def test_stream_ingest_matches_batch(spark, sf001, split_landing):
    assert _same(jobs.stream_ingest_commits(spark, split_landing, max_files=2), ingest.ingest_commits(spark, sf001))
    assert _same(jobs.stream_ingest_issues(spark, split_landing, max_files=2), ingest.ingest_issues(spark, sf001))


def test_stream_marts_match_batch(spark, sf001, split_landing):
    assert _same(jobs.stream_repo_weekly_activity(spark, split_landing, max_files=2),
                 marts.repo_weekly_activity(spark, sf001))
    assert _same(jobs.stream_repo_health_metrics(spark, split_landing, max_files=3),
                 marts.build_repo_health_metrics(spark, sf001))
    assert _same(jobs.stream_developer_metrics(spark, split_landing, max_files=3),
                 marts.build_developer_metrics(spark, sf001))


def test_refresh_stops_after_failed_step(spark, scratch):
    calls = []

    def ok(name):
        def step(s, d):
            calls.append(name)
            return True
        return step

    steps = {n: ok(n) for n in refresh.STEPS}
    steps["test"] = lambda s, d: False
    out = refresh.daily_refresh(spark, f"{scratch}/refresh_a", dt.date(2024, 1, 2), retry_delay=0, steps=steps)
    assert [tuple(r) for r in out.collect()] == [
        ("ingest", "succeeded"), ("build", "succeeded"), ("test", "failed"),
        ("validate", "skipped"), ("train", "skipped")]
    assert calls == ["ingest", "build"]


def test_refresh_retries_and_resumes(spark, scratch):
    calls = []
    state = {"fail": True}

    def step(name):
        def run(s, d):
            calls.append(name)
            if name == "build" and state["fail"]:
                raise RuntimeError("made-up failure for the test")
            return True
        return run

    steps = {n: step(n) for n in refresh.STEPS}
    folder, day = f"{scratch}/refresh_b", dt.date(2024, 1, 3)
    first = dict(tuple(r) for r in refresh.daily_refresh(spark, folder, day, retry_delay=0, steps=steps).collect())
    assert first["build"] == "failed" and calls == ["ingest", "build", "build"]
    log = spark.read.parquet(common.table_path(spark, folder, "refresh_runs/run_date=2024-01-03"))
    assert "made-up failure" in log.where("step = 'build'").first().reason
    state["fail"] = False
    calls.clear()
    second = dict(tuple(r) for r in refresh.daily_refresh(spark, folder, day, retry_delay=0, steps=steps).collect())
    assert set(second.values()) == {"succeeded"}
    assert calls == ["build", "test", "validate", "train"]


def test_refresh_starts_after_a_stop_during_the_first_record(spark, scratch):
    folder = f"{scratch}/refresh_c"
    os.makedirs(common.table_path(spark, folder, "refresh_runs/run_date=2024-01-04/_temporary").removeprefix("file:"))
    steps = {n: lambda s, d: True for n in refresh.STEPS}
    out = refresh.daily_refresh(spark, folder, dt.date(2024, 1, 4), retry_delay=0, steps=steps)
    assert {r.status for r in out.collect()} == {"succeeded"}


def test_refresh_end_to_end(spark, sf0001):
    out = [tuple(r) for r in refresh.daily_refresh(spark, sf0001, dt.date(2024, 2, 1), retry_delay=0).collect()]
    assert [s for s, _ in out] == list(refresh.STEPS)
    statuses = dict(out)
    assert statuses["ingest"] == statuses["build"] == "succeeded"
    for table in ("raw_commits", "raw_pull_requests", "raw_issues", "developer_metrics", "repo_health_metrics",
                  "schema_test_results"):
        assert table_exists(spark, common.table_path(spark, sf0001, table))
    tests = read_table(spark, common.table_path(spark, sf0001, "schema_test_results"))
    error_failed = tests.where("severity = 'error' AND NOT passed").count() > 0
    assert statuses["test"] == ("failed" if error_failed else "succeeded")
    if error_failed:
        assert statuses["validate"] == statuses["train"] == "skipped"
    else:
        assert statuses["validate"] == statuses["train"] == "succeeded"
