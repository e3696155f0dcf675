"""Marts kept current by deltas: only touched folders are written, repeated
landings change nothing, and a stopped run is made good."""

from __future__ import annotations

import glob
import os

from conftest import feed_frame
from repopulse.operators import metrics, snapshot, staging
from repopulse.operators import flatten
from repopulse.plans import upkeep


def _item(repo, number, day, author, merged=None, **more):
    at = lambda d: f"2024-01-{d:02}T00:00:00Z"
    return (repo, f"2024-01-{day:02}T06:00:00Z", {"number": number, "user": {"login": author}, "created_at": at(1), "updated_at": at(day),
                                                    "merged_at": merged and at(merged), "closed_at": merged and at(merged), **more})


def _files(root):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/*_metrics/*/*.parquet")}


def _full(pulls, issues):
    p = staging.stage_pull_requests(snapshot.pull_request_snapshot(flatten.pull_request_rows(pulls)))
    i = staging.stage_issues(snapshot.issue_snapshot(flatten.issue_rows(issues)))
    return [sorted(map(str, build(p, i).collect())) for build in (metrics.developer_metrics, metrics.repo_health_metrics)]


def test_landings_change_only_what_they_touch(spark, scratch, monkeypatch):
    root = f"{scratch}/kept"
    first = [_item(f"a/{i}", n, 2, f"u{n % 3}") for i in range(9) for n in range(4)]
    issues = feed_frame(spark, [_item("a/1", 90, 2, "u1"), _item("a/2", 91, 2, None)])
    none = issues.limit(0)
    assert upkeep.apply_landing(spark, root, feed_frame(spark, first), issues).where("change = 'added'").count() == 9 * 4
    before = _files(root)

    # a merge, a change of author, a late older version and a repeated row
    second = [_item("a/1", 0, 5, "u0", merged=4), _item("a/1", 2, 5, "new"), _item("a/3", 1, 1, "u9"), first[0]]
    stopped = RuntimeError("stopped before the changes were written")
    with monkeypatch.context() as patch:
        patch.setattr(upkeep.deltas, "mart_changes", lambda *_: (_ for _ in ()).throw(stopped))
        try:
            upkeep.apply_landing(spark, root, feed_frame(spark, second), none)
        except RuntimeError as error:
            assert error is stopped
    changes = upkeep.apply_landing(spark, root, feed_frame(spark, second), none).collect()
    assert {(r.mart, r.repo, r.author_login, r.change, r.total_prs, r.merged_prs) for r in changes} == {
        ("developer_metrics", "a/1", "u0", "updated", 2, 1), ("developer_metrics", "a/1", "new", "added", 1, 0),
        ("developer_metrics", "a/1", "u2", "removed", None, None), ("repo_health_metrics", "a/1", None, "updated", 4, 1)}
    after = _files(root)
    kept = {f for f in before if after.get(f) == before[f]}
    assert len({os.path.dirname(f) for f in set(before) - kept}) == 2  # one folder in each mart
    assert upkeep.apply_landing(spark, root, feed_frame(spark, second), none).count() == 0

    stored = [sorted(map(str, upkeep.read_mart(spark, root, name).collect())) for name in upkeep.MARTS]
    assert stored == _full(feed_frame(spark, first + second), issues)
