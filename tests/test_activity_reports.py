"""Bot activity shares and stale open pull requests against plain-Python
versions on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from conftest import feed_frame
from repopulse.operators import metrics
from repopulse.operators.profile import payload_fields


def test_bot_activity_share(spark):
    prs = spark.createDataFrame([
        ("a/x", "dependabot[bot]", dt.datetime(2024, 1, 1, 12)),
        ("a/x", "Renovate[BOT]", dt.datetime(2024, 1, 2, 12)),
        ("a/x", "alice", dt.datetime(2024, 1, 3, 12)),
        ("a/x", None, dt.datetime(2024, 1, 3, 13)),
        ("b/y", "bot-like", dt.datetime(2024, 1, 7, 1)),
    ], "repo string, author_login string, created_at timestamp")
    commits = spark.createDataFrame([
        ("a/x", "dependabot[bot]", 2024, 0), ("a/x", "alice", 2024, 0), ("c/z", None, 2023, 53),
    ], "repo string, author_login string, commit_year bigint, commit_week bigint")
    rows = {(r.repo, r.year, r.week): r for r in metrics.bot_activity_share(prs, commits).collect()}
    assert set(rows) == {("a/x", 2024, 0), ("b/y", 2024, 1), ("c/z", 2023, 53)}
    a = rows[("a/x", 2024, 0)]
    assert (a.pull_requests, a.bot_pull_requests, a.commits, a.bot_commits) == (4, 2, 2, 1)
    assert a.bot_pull_request_share == 0.5 and a.bot_commit_share == 0.5
    assert rows[("b/y", 2024, 1)].bot_pull_requests == 0 and rows[("b/y", 2024, 1)].bot_commit_share is None
    assert rows[("c/z", 2023, 53)].bot_pull_request_share is None


def test_stale_open_pull_requests(spark):
    as_of = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    snap = spark.createDataFrame([
        ("a/x", 1, "u", "t1", "open", "2024-01-01T00:00:00Z", dt.datetime(2024, 2, 1)),
        ("a/x", 2, "u", "t2", "open", "2024-01-01T00:00:00Z", dt.datetime(2024, 3, 20)),
        ("a/x", 3, "u", "t3", "closed", "2024-01-01T00:00:00Z", dt.datetime(2024, 1, 2)),
        ("a/x", 4, None, "t4", "open", "2024-02-15T12:00:00Z", None),
        ("a/x", 5, "u", "t5", "open", "2024-01-01T00:00:00Z", dt.datetime(2024, 3, 2)),
    ], "repo string, pr_number bigint, author_login string, title string, state string, created_at string, "
       "_updated_ts timestamp")
    rows = {r.pr_number: r for r in metrics.stale_open_pull_requests(snap, as_of, 30).collect()}
    assert set(rows) == {1, 4}
    assert (rows[1].days_idle, rows[1].days_open) == (60, 91)
    assert (rows[4].days_idle, rows[4].days_open) == (45, 45)


def test_pr_size_by_repo(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    rows = [("a/x", int(a), int(d)) for a, d in rng.integers(0, 900, size=(301, 2))]
    rows += [("a/x", None, 3), ("b/y", 10, 5)]
    df = spark.createDataFrame(rows, "repo string, additions bigint, deletions bigint")
    got = {r.repo: r for r in metrics.pr_size_by_repo(df).collect()}
    sizes = sorted(a + d for _, a, d in rows if a is not None and _ == "a/x")
    a = got["a/x"]
    assert (a.pull_requests, a.sized_pull_requests) == (302, 301)
    assert a.large_share == sum(s > 500 for s in sizes) / 301
    for q, value in ((0.25, a.p25_lines), (0.5, a.median_lines), (0.75, a.p75_lines)):
        assert value in sizes and abs(sizes.index(value) - q * 301) <= 2 + sizes.count(value)
    assert (got["b/y"].median_lines, got["b/y"].large_share) == (15, 0.0)


def test_payload_fields_come_with_their_types(spark):
    """Payloads are made up for the test, the truncated one included."""
    payloads = ['{"a":"2024-01-01T00:00:00.5Z","l":[{"n":1},{"n":null},{"n":2}],"e":[]}', '{"a":"2024-02-30T00:00:00Z","l":[true]}', '{"a":']
    feed = feed_frame(spark, [("a/x", f"2024-01-0{i + 1}T06:00:00Z", p) for i, p in enumerate(payloads)])
    found = {(r.path, r.type): (r.payloads, r.first_fetched_at.day, r.last_fetched_at.day) for r in payload_fields(feed).collect()}
    assert found == {("a", "time"): (1, 1, 1), ("a", "string"): (1, 2, 2), ("l", "array"): (2, 1, 2), ("l[]", "object"): (1, 1, 1),
                     ("l[]", "boolean"): (1, 2, 2), ("l[].n", "number"): (1, 1, 1), ("l[].n", "null"): (1, 1, 1), ("e", "array"): (1, 1, 1)}
