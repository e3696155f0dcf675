"""The sketch-based queries against their exact counterparts on sf0.01."""

from __future__ import annotations

import bisect

from repopulse.plans import marts, training


def test_approx_weekly_contributors(spark, sf001):
    exact = {(r.repo, r.commit_year, r.commit_week): r for r in marts.repo_weekly_activity(spark, sf001).collect()}
    approx = {(r.repo, r.commit_year, r.commit_week): r for r in marts.approx_repo_weekly_activity(spark, sf001).collect()}
    assert set(exact) == set(approx)
    close = 0
    for k, e in exact.items():
        a = approx[k]
        assert a.weekly_commit_count == e.weekly_commit_count and a.active_contributors >= 0
        if abs(a.active_contributors - e.active_contributors) <= max(1, 0.05 * e.active_contributors):
            close += 1
    assert close >= 0.95 * len(exact)


def test_approx_auc_close_to_exact(spark, sf001):
    exact = training.roc_auc(spark, sf001).first()
    approx = training.approx_roc_auc(spark, sf001).first()
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert abs(approx.auc - exact.auc) <= 0.01


def test_approx_medians_within_one_percent_rank(spark, sf001):
    rows = training.pr_author_features(spark, sf001).toPandas()
    approx = {r.feature: r for r in training.approx_feature_medians(spark, sf001).collect()}
    exact = {r.feature: r for r in training.feature_medians(spark, sf001).collect()}
    for feature, r in approx.items():
        values = sorted(float(v) for v in rows[feature].dropna())
        assert r.nulls == exact[feature].nulls and r.position == exact[feature].position
        n = len(values)
        lo, hi = bisect.bisect_left(values, r.median), bisect.bisect_right(values, r.median)
        middle = (n - 1) / 2
        # some rank the value occupies is within 1% of n of the middle rank
        assert r.median in values and (lo - 0.01 * n <= middle <= hi - 1 + 0.01 * n)
