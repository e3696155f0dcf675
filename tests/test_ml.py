"""The merge classifier's steps against brute-force and NumPy versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.operators import metrics, ml
from repopulse.plans import ingest, training
from repopulse.schemas import FEATURES


def test_median_of_even_count(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "review_comments bigint")
    row = ml.feature_medians(df, ["review_comments"]).first()
    assert (row.median, row.nulls, row.position) == (2.5, 1, 1)
    approx = ml.approx_feature_medians(df, ["review_comments"]).first()
    assert approx.median in (2.0, 3.0)


def test_all_null_feature_has_null_median(spark):
    df = spark.createDataFrame([(None,), (None,)], "commits bigint")
    assert ml.feature_medians(df, ["commits"]).first().median is None


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, score double")
    auc, pos, neg = ml.roc_auc(df, "score", "label")
    assert (auc, pos, neg) == (0.875, 2, 2)
    assert ml.roc_auc(df.where("label = 1"), "score", "label")[0] is None


def test_confusion_metrics_without_positive_predictions(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (1, 0)], "label int, predicted int")
    r = ml.confusion_metrics(df).first()
    assert (r.tp, r.fp, r.tn, r.fn) == (0, 0, 1, 2)
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)
    assert r.accuracy == pytest.approx(1 / 3)


def test_class_quotas_largest_remainder():
    assert ml.class_quotas({0: 5, 1: 5}, 0.2) == {0: 1, 1: 1}
    assert ml.class_quotas({0: 3, 1: 4}, 0.2) == {0: 1, 1: 1}
    q = ml.class_quotas({0: 1, 1: 8}, 0.2)
    assert sum(q.values()) == 2 and q == {0: 0, 1: 2}
    assert ml.class_quotas({0: 0, 1: 0}, 0.2) == {0: 0, 1: 0}


def _brute_force_split(rows, test_fraction=0.2, seed=42):
    counts = {}
    for _, _, label in rows:
        counts[int(label)] = counts.get(int(label), 0) + 1
    quotas = ml.class_quotas(counts, test_fraction)
    test = set()
    for label, q in quotas.items():
        cls = sorted(
            (hashlib.md5(f"{seed}|{repo}|{n}".encode()).hexdigest(), repo, n)
            for repo, n, lab in rows if int(lab) == label
        )
        test |= {(repo, n) for _, repo, n in cls[:q]}
    return test


@pytest.mark.parametrize("n", [7, 100, 9000])
def test_split_matches_brute_force(spark, n):
    rng = np.random.default_rng(n)
    rows = [(f"o{i % 13}/r", int(i), float(rng.random() < 0.7)) for i in range(n)]
    df = spark.createDataFrame(rows, "repo string, pr_number bigint, label double")
    got = ml.stratified_split(df).collect()
    assert len(got) == n
    assert {(r.repo, r.pr_number) for r in got if r.split == "test"} == _brute_force_split(rows)


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return training.prepare(spark, sf001)


def _newton(x, y, c):
    a = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(a.shape[1])
    for _ in range(100):
        s = 1 / (1 + np.exp(y * (a @ w)))
        g = np.r_[w[:-1], 0] - c * (a.T @ (y * s))
        h = c * (a.T * (s * (1 - s))) @ a
        h[:-1, :-1] += np.eye(x.shape[1])
        step = np.linalg.solve(h, g)
        w -= step
        if np.max(np.abs(step)) < 1e-14:
            break
    return w


def test_fit_matches_numpy_solution(prepared):
    train = prepared.train.select(*FEATURES, "label").toPandas()
    x = (train[FEATURES].values - np.array(prepared.scaling.mean)) / np.array(prepared.scaling.scale)
    y = np.where(train["label"].values == 1.0, 1.0, -1.0)
    for _, c, max_iter in training.SWEEP:
        lr = training.fit(prepared, c, max_iter).stages[-1]
        got = np.r_[lr.coefficients.toArray(), lr.intercept]
        want = _newton(x, y, c)
        assert np.all(np.abs(got - want) <= np.maximum(1e-4 * np.abs(want), 1e-6))


def test_scaling_uses_training_rows(prepared):
    train = prepared.train.select(*FEATURES).toPandas()
    assert np.allclose(prepared.scaling.mean, train.mean().values)
    std = train.std(ddof=0).values
    assert np.allclose(prepared.scaling.scale, np.where(std == 0, 1.0, std))


def test_split_sizes_are_exact(prepared):
    n = prepared.train_size + prepared.test_size
    assert prepared.test_size == -(-n // 5)


def test_saved_model_scores_the_same(spark, prepared, scratch):
    model = training.fit(prepared, 1.0, 200)
    path = f"{scratch}/models/merge"
    model.write().overwrite().save(path)
    again = training.load_model(path)
    a = ml.score(model, prepared.test).select("repo", "pr_number", "probability")
    b = ml.score(again, prepared.test).select("repo", "pr_number", F.col("probability").alias("p2"))
    joined = a.join(b, ["repo", "pr_number"])
    assert joined.count() == prepared.test_size
    assert joined.where(F.abs(F.col("probability") - F.col("p2")) > 1e-12).count() == 0


def test_sweep_shares_one_split(spark, sf0001):
    runs = training.regularization_sweep(spark, sf0001).collect()
    assert sorted(r.run_name for r in runs) == ["baseline", "high_regularization", "low_regularization"]
    assert len({(r.train_size, r.test_size) for r in runs}) == 1
    for r in runs:
        for m in (r.accuracy, r.precision, r.recall, r.f1_score, r.roc_auc):
            assert 0.0 <= m <= 1.0


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 1001])
@pytest.mark.parametrize("ranges", [2, 8, ml.MEDIAN_RANGES])
def test_medians_are_exact(spark, n, ranges):
    rng = np.random.default_rng(n)
    values = np.round(rng.gamma(2.0, 50.0, size=n), 2)
    values[: n // 3] = values[0]  # many ties
    values[-1] = 1e12  # far from the others
    df = spark.createDataFrame([(float(v), None, i % 2) for i, v in enumerate(values)],
                               "v double, empty double, flag int")
    got = {r.feature: (r.median, r.nulls) for r in ml.feature_medians(df, ["v", "empty", "flag"], ranges).collect()}
    flags = [i % 2 for i in range(n)]
    assert got == {"v": (float(np.median(values)), 0), "empty": (None, n), "flag": (float(np.median(flags)), 0)}


def test_medians_of_no_rows(spark):
    df = spark.createDataFrame([], "v double")
    assert [tuple(r) for r in ml.feature_medians(df, ["v"]).collect()] == [("v", 1, None, 0)]


@pytest.mark.parametrize("bucket_rows", [1, 50, 4096])
def test_split_does_not_depend_on_bucket_size(spark, monkeypatch, bucket_rows):
    df = spark.range(3000).selectExpr("'r' AS repo", "id AS pr_number", "CAST(id % 3 = 0 AS DOUBLE) AS label")
    hashes = {r.pr_number: (r.h, r.label) for r in df.withColumn("h", ml.split_hash(ml.SPLIT_SEED)).collect()}
    want = set()
    for label, quota in ((0.0, 400), (1.0, 200)):
        want |= set(sorted((k for k, (_, at) in hashes.items() if at == label), key=lambda k: hashes[k][0])[:quota])
    monkeypatch.setattr(ml, "SPLIT_BUCKET_ROWS", bucket_rows)
    rows = ml.stratified_split(df).collect()
    assert len(rows) == 3000 and {r.pr_number for r in rows if r.split == "test"} == want


def test_forecast_covers_every_open_pull_request(spark, sf0001):
    got = {(r.repo, r.pr_number): r.merge_probability for r in training.forecast_open_pull_requests(spark, sf0001).collect()}
    still_open = (
        training.pr_author_history(spark, sf0001)
        .join(ingest.stage_pull_requests(spark, sf0001).where("merged_at IS NULL AND closed_at IS NULL"),
              ["repo", "pr_number"], "left_semi")
    )
    assert set(got) == {(r.repo, r.pr_number) for r in still_open.collect()}
    assert got and all(0.0 < p < 1.0 for p in got.values())


def test_a_busy_author_is_dealt_into_parts(spark):
    prs = spark.range(400).selectExpr(
        "'a/x' AS repo", "id AS pr_number", "if(id < 300, 'busy', concat('u', id % 7)) AS author_login", "1.0D AS cycle_time_hours",
        "id % 3 AS review_comments", "1L AS commits", "1L AS additions", "1L AS deletions", "id % 2 = 0 AS is_merged")
    stats = metrics.author_pr_stats(prs)
    whole, dealt = ml.pr_author_features(prs, stats), ml.pr_author_features(prs, stats, author_rows=50)
    assert dealt.count() == 400 and dealt.exceptAll(whole).count() == 0
    assert dealt.where("author_login = 'busy' AND author_total_prs = 300").count() == 300
