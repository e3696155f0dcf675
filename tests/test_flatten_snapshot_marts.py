"""Flattening, snapshots and marts on small landings built by the tests.

All payloads here are made up for the tests; they follow the shape of the
code host's commit, pull-request and issue objects.
"""

from __future__ import annotations

import pytest

from conftest import feed_frame, write_landing
from repopulse.sources.tables import read_table
from repopulse.operators import flatten, snapshot
from repopulse.plans import ingest, marts

T0 = "2024-01-01T00:30:00Z"


def pr(number, login, merged=None, rc=0, updated=None, state="closed", **extra):
    p = {
        "number": number,
        "title": f"pr {number}",
        "state": state,
        "user": None if login is None else {"login": login, "id": 1, "type": "User"},
        "created_at": T0,
        "updated_at": updated or merged or T0,
        "closed_at": merged,
        "merged_at": merged,
        "review_comments": rc,
        "commits": 1,
        "additions": 2,
        "deletions": 3,
    }
    p.update(extra)
    return p


def issue(number, login, closed=None, labels=None, created="2024-01-01T00:00:00Z", **extra):
    p = {
        "number": number,
        "title": f"issue {number}",
        "user": None if login is None else {"login": login},
        "labels": labels if labels is not None else [],
        "state": "closed" if closed else "open",
        "comments": 1,
        "created_at": created,
        "updated_at": closed or created,
        "closed_at": closed,
    }
    p.update(extra)
    return p


@pytest.fixture(scope="module")
def mart_case(spark, scratch):
    pulls = [
        ("a/x", "2024-01-03T06:00:00Z", pr(1, "u1", "2024-01-02T01:29:59Z", rc=2)),
        ("a/x", "2024-01-03T06:00:00Z", pr(2, "u1", "2024-01-02T01:30:00Z", rc=1)),
        ("a/x", "2024-01-03T06:00:00Z", pr(3, "u1", None, rc=None, state="open")),
        ("a/x", "2024-01-03T06:00:00Z", pr(4, None, "2024-01-01T01:30:00Z", rc=0)),
        ("a/x", "2024-01-03T06:00:00Z", pr(None, "u1", "2024-01-01T01:30:00Z", rc=0)),
        ("b/y", "2024-01-03T06:00:00Z", pr(1, "u1", None, rc=0, state="open")),
    ]
    issues = [
        ("a/x", "2024-01-03T06:00:00Z", issue(10, "u1", "2024-01-03T00:00:00Z")),
        ("a/x", "2024-01-03T06:00:00Z", issue(11, "u1", "2024-01-03T00:01:12Z")),
        ("a/x", "2024-01-03T06:00:00Z", issue(12, "u2", None)),
        ("c/z", "2024-01-03T06:00:00Z", issue(1, "u3", "2024-01-01T05:00:00Z")),
    ]
    return write_landing(spark, f"{scratch}/mart_case", {"pull_feed": pulls, "issue_feed": issues})


def test_developer_metrics_hand_case(spark, mart_case):
    rows = sorted(tuple(r) for r in marts.build_developer_metrics(spark, mart_case).collect())
    assert rows == [
        ("a/x", "u1", 3, 2, 25.0, 1.5, 2 / 3, 2, 48.01),
        ("b/y", "u1", 1, 0, None, 0.0, 0.0, 0, 0.0),
    ]


def test_repo_health_hand_case(spark, mart_case):
    rows = sorted(tuple(r) for r in marts.build_repo_health_metrics(spark, mart_case).collect())
    assert rows == [
        ("a/x", 4, 3, 17.0, 2, 3, 48.01, 1, 3, 0.25),
        ("b/y", 1, 0, None, 0, 0, 0.0, 0, 0, 0.0),
    ]


def test_mart_properties(spark, mart_case):
    dev = marts.build_developer_metrics(spark, mart_case)
    health = marts.build_repo_health_metrics(spark, mart_case)
    assert health.where("merged_prs <> total_merges_to_main").count() == 0
    by_repo = {r.repo: r.n for r in dev.groupBy("repo").agg({"total_prs": "sum"}).withColumnRenamed("sum(total_prs)", "n").collect()}
    authorless = {"a/x": 1, "b/y": 0}
    for r in health.collect():
        assert by_repo[r.repo] + authorless[r.repo] == r.total_prs


def test_flatten_absent_and_null(spark):
    feed = feed_frame(spark, [
        ("o/r", "2024-01-02T06:00:00Z", {"number": 1, "title": "  t\r\n", "state": "open", "user": None,
                                         "created_at": T0, "updated_at": T0, "closed_at": None,
                                         "merged_at": None, "review_comments": None}),
        ("o/r", "2024-01-02T06:00:00Z", {"number": 2, "title": None, "created_at": T0, "updated_at": T0}),
        ("o/r", "2024-01-02T06:00:00Z", '{"number": 3, "title": "cut'),  # made-up truncated payload
        ("o/r", "2024-01-02T06:00:00Z", "[1, 2]"),  # made-up non-object payload
    ])
    rows = {r.pr_number: r for r in flatten.flatten_pull_requests(feed).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].review_comments is None and rows[1].commits == 0
    assert rows[1].title == "  t\r\n" and rows[1].author_login is None
    assert rows[2].title == "" and rows[2].state is None and rows[2].review_comments == 0
    assert rows[1].extracted_at == "2024-01-02T06:00:00.000000"


def test_flatten_issues_excludes_pull_requests(spark):
    feed = feed_frame(spark, [
        ("o/r", "2024-01-02T06:00:00Z", issue(1, "a", labels=None)),
        ("o/r", "2024-01-02T06:00:00Z", issue(2, "a", pull_request=None)),
        ("o/r", "2024-01-02T06:00:00Z", issue(3, "a", pull_request={"url": "u", "merged_at": None})),
        ("o/r", "2024-01-02T06:00:00Z", {k: v for k, v in issue(4, "a").items() if k != "labels"}),
        ("o/r", "2024-01-02T06:00:00Z", issue(5, "a", labels=[{"name": "bug"}, {"name": "ui"}])),
    ])
    rows = {r.issue_number: r for r in flatten.flatten_issues(feed).collect()}
    assert set(rows) == {1, 4, 5}
    assert rows[1].labels == "" and rows[4].labels == "" and rows[5].labels == "bug, ui"


def test_flatten_commits(spark):
    c = {
        "sha": "a" * 40,
        "commit": {"author": {"name": "N", "date": "2023-12-31T10:00:00Z"},
                   "committer": {"date": "2024-01-05T10:00:00Z"}, "message": "m" * 600},
        "author": None,
    }
    feed = feed_frame(spark, [("o/r", "2024-01-06T06:00:00Z", c), ("o/r", "2024-01-06T06:00:00Z", c)])
    rows = flatten.flatten_commits(feed).collect()
    assert len(rows) == 2
    assert rows[0].author_login is None and rows[0].author_name == "N"
    assert rows[0].message == "m" * 500 and rows[0].committed_at == "2023-12-31T10:00:00Z"


def test_snapshot_keeps_latest_version(spark):
    v_open = pr(7, "u", None, state="open", updated="2024-01-02T00:00:00Z")
    v_merged = pr(7, "u", "2024-01-03T00:00:00Z")
    v_null = pr(7, "u", None, state="open", updated=None)
    v_null["updated_at"] = None
    feed = feed_frame(spark, [
        ("o/r", "2024-01-02T06:00:00Z", v_open),
        ("o/r", "2024-01-03T06:00:00Z", v_merged),
        ("o/r", "2024-01-09T06:00:00Z", v_open),   # older version landed late
        ("o/r", "2024-01-10T06:00:00Z", v_null),   # no update time counts as earliest
        ("o/r", "2024-01-03T06:00:00Z", v_merged),  # repeated row
    ])
    for parts in (1, 3):
        snap = snapshot.pull_request_snapshot(flatten.pull_request_rows(feed.repartition(parts)))
        rows = snap.collect()
        assert len(rows) == 1
        assert rows[0].merged_at == "2024-01-03T00:00:00Z"
        assert rows[0].extracted_at == "2024-01-03T06:00:00.000000"


def test_snapshot_tie_breaks(spark):
    a = pr(8, "u", None, state="open", updated="2024-01-02T00:00:00Z", title="a")
    b = pr(8, "u", None, state="open", updated="2024-01-02T00:00:00Z", title="b")
    feed = feed_frame(spark, [
        ("o/r", "2024-01-02T06:00:00Z", b),
        ("o/r", "2024-01-02T06:00:00Z", a),
        ("o/r", "2024-01-01T06:00:00Z", pr(8, "u", None, state="open", updated="2024-01-02T00:00:00Z", title="c")),
    ])
    rows = snapshot.pull_request_snapshot(flatten.pull_request_rows(feed)).collect()
    assert [r.title for r in rows] == ["b"]  # same time and landing: greatest payload text


def test_same_sha_in_two_repositories(spark):
    c = {"sha": "b" * 40, "commit": {"author": {"name": "N", "date": "2024-01-01T00:00:00Z"}, "message": "x"},
         "author": {"login": "u"}}
    feed = feed_frame(spark, [("o/r", "2024-01-02T06:00:00Z", c), ("O/r", "2024-01-02T06:00:00Z", c),
                              ("o/r", "2024-01-03T06:00:00Z", c)])
    rows = snapshot.commit_snapshot(flatten.commit_rows(feed)).collect()
    assert sorted((r.repo, r.extracted_at) for r in rows) == [
        ("O/r", "2024-01-02T06:00:00.000000"), ("o/r", "2024-01-03T06:00:00.000000")]


def test_empty_ingest_keeps_previous_table(spark, scratch):
    folder = f"{scratch}/empty_ingest"
    write_landing(spark, folder, {"pull_feed": [("a/x", "2024-01-03T06:00:00Z", pr(1, "u1"))]})
    assert ingest.ingest_pull_requests(spark, folder).count() == 1
    write_landing(spark, folder, {"pull_feed": [("a/x", "2024-01-04T06:00:00Z", "{not json")]})  # made up
    assert ingest.ingest_pull_requests(spark, folder).count() == 1


def test_time_travel_matches_filtered_feed(spark, sf001):
    as_of = "2023-12-01T00:00:00Z"
    got = ingest.pull_request_snapshot_as_of(spark, sf001, as_of)
    feed = spark.read.parquet(f"{sf001}/pull_feed.parquet").where(f"fetched_at <= timestamp'{as_of}'")
    want = snapshot.raw_pull_requests(snapshot.pull_request_snapshot(flatten.pull_request_rows(feed)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    late = ingest.pull_request_snapshot_as_of(spark, sf001, "2030-01-01T00:00:00Z")
    full = ingest.ingest_pull_requests(spark, sf001)
    assert late.exceptAll(full).count() == 0 and full.exceptAll(late).count() == 0


def test_partitioned_marts_rewrite(spark, scratch):
    from repopulse.plans import common

    folder = f"{scratch}/partitioned"
    pulls = [("a/x", "2024-01-03T06:00:00Z", pr(1, "u1")), ("b/y", "2024-01-03T06:00:00Z", pr(1, "u2"))]
    write_landing(spark, folder, {"pull_feed": pulls})
    assert sorted(r.repo for r in marts.partitioned_marts(spark, folder).collect()) == ["a/x", "b/y"]
    path = common.table_path(spark, folder, "by_repo/developer_metrics")
    one = read_table(spark, path).where("repo = 'a/x'")
    assert [r.author_login for r in one.collect()] == ["u1"]
    write_landing(spark, folder, {"pull_feed": pulls[:1]})
    assert [r.repo for r in marts.partitioned_marts(spark, folder).collect()] == ["a/x"]
    assert read_table(spark, path).where("repo = 'b/y'").count() == 0


def test_truncated_landing_never_hides_a_valid_version(spark):
    valid = pr(9, "u", "2024-01-03T00:00:00Z")
    # made-up truncated landing of the same item, later and with a later update time
    truncated = '{"number": 9, "updated_at": "2024-02-01T00:00:00Z", "state": "open", "title": "cut'
    feed = feed_frame(spark, [("o/r", "2024-01-03T06:00:00Z", valid), ("o/r", "2024-02-01T06:00:00Z", truncated)])
    for parts in (1, 2):
        rows = snapshot.pull_request_snapshot(flatten.pull_request_rows(feed.repartition(parts))).collect()
        assert [(r.pr_number, r.state) for r in rows] == [(9, "closed")]
    only_bad = feed_frame(spark, [("o/r", "2024-02-01T06:00:00Z", truncated)])
    assert snapshot.pull_request_snapshot(flatten.pull_request_rows(only_bad)).count() == 0
