"""The pull-request merge classifier: training rows, features, an exact
stratified split, scaling, an MLlib logistic regression, scoring and
evaluation.

Only summary numbers reach the driver (two class counts, eight medians and
the split boundaries with the fixed number of range counts of each search
step, sixteen scaling statistics and the model's coefficients); every row-level step runs on
the executors.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.schemas import FEATURES

TEST_FRACTION = 0.2
SPLIT_SEED = 42
# The search for a class's split boundary stops at a hash bucket of at most so
# many rows; it is the only one ranked row by row.
SPLIT_BUCKET_ROWS = 4096
HASH_DIGITS = 32


# ----------------------------------------------------------- training rows


# An author of more pull requests in a repository than this meets the join in
# several tasks.
AUTHOR_ROWS = 1_000_000


def pr_author_features(stg_pull_requests: DataFrame, author_stats: DataFrame, author_rows: int = AUTHOR_ROWS) -> DataFrame:
    """Each pull request with a known author, its counters and merge label,
    joined to its author's statistics (0 where missing).  The statistics
    include the row's own pull request.

    The statistics tell how many pull requests each author has, and so into how
    many parts they are dealt.  The list of such authors is broadcast: it has
    at most one entry for every ``author_rows`` pull requests.
    """
    who = ["repo", "author_login"]
    parts = F.ceil(F.col("total_prs") / author_rows).cast("int")
    busy = author_stats.select(*who, parts.alias("_parts")).where("_parts > 1")
    prs = (
        stg_pull_requests.where(F.col("author_login").isNotNull())
        .select(*who, "pr_number", "cycle_time_hours", "review_comments", "commits", "additions", "deletions", "is_merged")
        .join(F.broadcast(busy), who, "left")
        .withColumn("_part", F.pmod(F.xxhash64("pr_number"), F.coalesce("_parts", F.lit(1))).cast("int"))
    )
    stats = author_stats.select(
        *who, F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)).alias("_part"), "avg_cycle_time_hours",
        F.col("merge_rate").alias("_mr"), F.col("avg_review_comments").alias("_arc"), F.col("total_prs").alias("_tp"))
    return prs.join(stats, [*who, "_part"], "left").select(
        "repo",
        "pr_number",
        "author_login",
        "cycle_time_hours",
        "review_comments",
        "commits",
        "additions",
        "deletions",
        "is_merged",
        F.coalesce("avg_cycle_time_hours", F.lit(0.0)).alias("author_avg_cycle_time"),
        F.coalesce("_mr", F.lit(0.0)).alias("author_merge_rate"),
        F.coalesce("_arc", F.lit(0.0)).alias("author_avg_review_comments"),
        F.coalesce("_tp", F.lit(0).cast("long")).alias("author_total_prs"),
    )


def class_distribution(features: DataFrame) -> DataFrame:
    """Training rows per merge label (1 merged, 0 not)."""
    return (
        features.select(F.col("is_merged").cast("int").alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("prs"))
    )


# ------------------------------------------------------------------ medians


def _feature_stats(features: DataFrame, agg, names: Sequence[str]) -> DataFrame:
    """One row per feature: feature, position, median (by ``agg``), nulls."""
    row = features.agg(
        *[agg(F.col(f)).cast("double").alias(f"m{i}") for i, f in enumerate(names)],
        *[F.count_if(F.col(f).isNull()).alias(f"n{i}") for i, f in enumerate(names)],
    )
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(i + 1).cast("int").alias("position"),
            F.col(f"m{i}").alias("median"),
            F.col(f"n{i}").alias("nulls"),
        )
        for i, f in enumerate(names)
    ]
    return row.select(F.inline(F.array(*entries)))


# Equal ranges into which each step of the median search cuts a feature's values.
MEDIAN_RANGES = 1024


def feature_medians(
    features: DataFrame, names: Sequence[str] = FEATURES, ranges: int = MEDIAN_RANGES
) -> DataFrame:
    """Exact median of each feature over all rows (the mean of the two
    middle values for an even count; NULL when all values are NULL) and its
    NULL count.

    Each step cuts the values that may hold a feature's middle into
    ``ranges`` equal ranges, counts them and goes on with the range that holds
    it, until that range is a single value.  All features advance in the same
    pass, and a step returns at most ``ranges + 1`` rows per feature, whatever
    the number of rows.
    """
    values = features.select(F.posexplode(F.array(*[F.col(f).cast("double") for f in names])).alias("i", "v"))
    extent = [F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")]
    start = {r["i"]: r for r in values.groupBy("i").agg(*extent, F.count_if(F.col("v").isNull()).alias("nulls")).collect()}
    medians: dict[int, float] = {}
    # per feature: the range searched and the number of values below it
    search = {i: (r["low"], r["high"], 0) for i, r in start.items() if r["n"]}
    while search:
        for i in [i for i, (low, high, _) in search.items() if low == high]:
            medians[i] = search.pop(i)[0]
        if not search:
            break
        low, high = (
            F.get(F.array(*[F.lit(search[i][side] if i in search else None).cast("double") for i in range(len(names))]),
                  F.col("i"))
            for side in (0, 1)
        )
        counted = (
            values.where(F.col("v").between(low, high))
            .groupBy("i", F.width_bucket("v", low, high, F.lit(int(ranges))).alias("range"))
            .agg(*extent)
            .collect()
        )
        for i, (_, _, below) in list(search.items()):
            n = start[i]["n"]
            middle = []  # the ranges of the lower and the upper middle value
            for r in sorted((r for r in counted if r["i"] == i), key=lambda r: r["range"]):
                middle += [(r, below) for k in ((n - 1) // 2, n // 2) if below <= k < below + r["n"]]
                below += r["n"]
            (lower, before), (upper, _) = middle
            if lower["range"] == upper["range"]:
                search[i] = (lower["low"], lower["high"], before)
            else:  # neighbours: the last value of one range and the first of the next
                medians[i] = lower["high"] + (upper["low"] - lower["high"]) * 0.5
                del search[i]
    rows = [(f, i + 1, medians.get(i), start[i]["nulls"] if i in start else 0) for i, f in enumerate(names)]
    return features.sparkSession.createDataFrame(rows, "feature STRING, position INT, median DOUBLE, nulls BIGINT")


def approx_feature_medians(
    features: DataFrame, names: Sequence[str] = FEATURES, accuracy: int = 10000
) -> DataFrame:
    """Approximate medians from a fixed-size quantile sketch; the value
    returned is a value of the feature whose rank is within
    ``1 / accuracy`` of the middle."""
    return _feature_stats(features, lambda c: F.percentile_approx(c, 0.5, accuracy), names)


def feature_matrix(features: DataFrame, medians: DataFrame, names: Sequence[str] = FEATURES,
                   keep: Sequence[str] = ()) -> DataFrame:
    """The model input: each feature as DOUBLE with NULLs replaced by its
    median, the label as 1.0 / 0.0 and the ``keep`` columns.  The eight
    medians are read once and applied as constants."""
    fill = {r["feature"]: r["median"] for r in medians.collect()}
    cols = [
        F.coalesce(F.col(f).cast("double"), F.lit(fill.get(f)).cast("double")).alias(f) for f in names
    ]
    return features.select(
        "repo",
        "pr_number",
        *cols,
        F.when(F.col("is_merged"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        *keep,
    )


# -------------------------------------------------------------------- split


def class_quotas(counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Test rows per class: ``ceil(test_fraction * n)`` shared by largest
    remainder (ties to the larger class, then label 1)."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    t = math.ceil(Fraction(str(test_fraction)) * n)
    base = {c: (t * k) // n for c, k in counts.items()}
    frac = {c: t * k - base[c] * n for c, k in counts.items()}
    left = t - sum(base.values())
    order = sorted(counts, key=lambda c: (-frac[c], -counts[c], -c))
    for c in order[:left]:
        base[c] += 1
    return base


def split_hash(seed: int) -> F.Column:
    """Lowercase hex MD5 of 'seed|repo|pr_number'."""
    return F.md5(
        F.concat_ws("|", F.lit(str(seed)), F.col("repo"), F.col("pr_number").cast("string"))
    )


def split_boundary(class_rows: DataFrame, size: int, quota: int) -> tuple[str, int]:
    """The hash prefix that holds the ``quota``-th smallest of ``size`` hashes
    ``_h``, and how many of its rows are within the quota.

    Each step counts the rows by three more hex digits (at most 4,096
    counts) and goes on with one bucket, until that has few rows.
    """
    prefix, need = "", quota
    while size > SPLIT_BUCKET_ROWS and len(prefix) < HASH_DIGITS:
        longer = F.substring("_h", 1, len(prefix) + 3)
        buckets = class_rows.where(F.col("_h").startswith(prefix)).groupBy(longer.alias("p")).count().collect()
        for prefix, size in sorted((r["p"], r["count"]) for r in buckets):
            if need <= size:
                break
            need -= size
    return prefix, need


def stratified_split(
    matrix: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Exact stratified train/test assignment.

    Within each class the rows with the smallest hashes (ties by repo, then
    number) are 'test' up to the class quota.  :func:`split_boundary` finds
    the hash prefix where the quota is reached; only the rows with that
    prefix are ranked individually, and every other row is assigned by
    comparing its hash with the prefix.  No task ever holds a whole class.

    Returns repo, pr_number, label, split and the ``keep`` columns.
    """
    out = ["repo", "pr_number", "label", *keep]
    rows = matrix.select(*out, split_hash(seed).alias("_h"))
    counts = {int(r["label"]): int(r["n"]) for r in
              rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(counts, test_fraction)
    bounds = {
        float(label): split_boundary(rows.where(F.col("label") == float(label)), counts[label], quota)
        for label, quota in quotas.items()
    }

    is_boundary = F.lit(False)
    below = F.lit(False)
    for label, (prefix, _) in bounds.items():
        in_class = F.col("label") == label
        head = F.substring("_h", 1, len(prefix))
        is_boundary = is_boundary | (in_class & (head == prefix))
        below = below | (in_class & (head < prefix))
    plain = rows.where(~is_boundary).select(
        "repo", "pr_number", "label", *keep,
        F.when(below, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )
    need_of = F.lit(0)
    for label, (_, need) in bounds.items():
        need_of = F.when(F.col("label") == label, F.lit(need)).otherwise(need_of)
    rank = F.row_number().over(Window.partitionBy("label").orderBy("_h", "repo", "pr_number"))
    edge = (
        rows.where(is_boundary)
        .withColumn("_r", rank)
        .select(
            "repo", "pr_number", "label", *keep,
            F.when(F.col("_r") <= need_of, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        )
    )
    return plain.unionByName(edge)


# ------------------------------------------------------------------ scaling


@dataclass(frozen=True)
class Scaling:
    """Centre and scale of each feature, learned from training rows."""

    features: tuple[str, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per feature: feature, position, mean, scale."""
        schema = T.StructType([
            T.StructField("feature", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("mean", T.DoubleType()),
            T.StructField("scale", T.DoubleType()),
        ])
        rows = [(f, i + 1, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.mean, self.scale))]
        return spark.createDataFrame(rows, schema)

    def statement(self, prefix: str = "z_") -> str:
        """SQL that adds the scaled feature columns, for a pipeline stage."""
        terms = [
            f"(`{f}` - ({m!r})) / ({s!r}) AS `{prefix}{f}`"
            for f, m, s in zip(self.features, self.mean, self.scale)
        ]
        return "SELECT *, " + ", ".join(terms) + " FROM __THIS__"


def fit_scaling(train: DataFrame, names: Sequence[str] = FEATURES) -> Scaling:
    """Mean and population standard deviation of each feature over the
    training rows.  A feature with a single value scales by 1; its extremes
    tell, as merged partial deviations may leave a rounding error."""
    row = train.agg(
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(names)],
        *[F.when(F.min(f) < F.max(f), F.stddev_pop(f)).alias(f"s{i}") for i, f in enumerate(names)],
    ).first()
    mean = tuple(float(row[f"m{i}"] or 0.0) for i in range(len(names)))
    scale = tuple(
        float(row[f"s{i}"]) if row[f"s{i}"] not in (None, 0.0) and not math.isnan(row[f"s{i}"]) else 1.0
        for i in range(len(names))
    )
    return Scaling(tuple(names), mean, scale)


# -------------------------------------------------------------------- model


def merge_model(scaling: Scaling, c: float, max_iter: int, n_train: int) -> Pipeline:
    """Scaling, assembly and an L2-regularised logistic regression.

    ``0.5 * |w|^2 + C * sum(log loss)`` over ``n`` rows is, divided by
    ``C * n``, MLlib's mean log loss plus ``regParam / 2 * |w|^2`` with
    ``regParam = 1 / (C * n)``; the intercept is not penalised and the
    features are already scaled, so MLlib's own standardisation is off.
    """
    scaled = [f"z_{f}" for f in scaling.features]
    return Pipeline(stages=[
        SQLTransformer(statement=scaling.statement()),
        VectorAssembler(inputCols=scaled, outputCol="features"),
        LogisticRegression(
            featuresCol="features",
            labelCol="label",
            regParam=1.0 / (c * max(n_train, 1)),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=int(max_iter),
            tol=1e-12,
        ),
    ])


def coefficients(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """One row per term: feature name or 'intercept', position (0 for the
    intercept) and coefficient."""
    lr = model.stages[-1]
    names = [c[2:] for c in model.stages[1].getInputCols()]
    rows = [("intercept", 0, float(lr.intercept))] + [
        (f, i + 1, float(w)) for i, (f, w) in enumerate(zip(names, lr.coefficients.toArray()))
    ]
    schema = "term STRING, position INT, coefficient DOUBLE"
    return spark.createDataFrame(rows, schema)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Merge probability and predicted label (1 above 0.5) per row."""
    out = model.transform(rows)
    return out.select(
        "repo",
        "pr_number",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("predicted"),
    )


# --------------------------------------------------------------- evaluation


def confusion_metrics(scored: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Confusion counts for class 1 and accuracy, precision, recall and F1
    (0 when a denominator is 0)."""
    y, p = F.col(label) == 1, F.col(predicted) == 1
    counts = scored.agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(y & ~p).alias("fn"),
    )

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return counts.select(
        "tp", "fp", "tn", "fn",
        ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def roc_auc(scored: DataFrame, score_col: str, label_col: str, num_bins: int = 0) -> tuple[float | None, int, int]:
    """Area under the ROC curve of ``score_col`` against a 0/1 label, with
    the class sizes.  ``num_bins=0`` is exact (tied scores form one curve
    point, so ties count one half); a positive value groups scores into at
    most that many bins.  MLlib sorts the scores across the cluster and
    combines per-partition running counts.  None when a class is empty."""
    data = scored.select(
        F.col(score_col).cast("double").alias("rawPrediction"),
        F.col(label_col).cast("double").alias("label"),
    )
    # equal scores weigh as one row, and both passes read the kept counts
    counted = data.groupBy("rawPrediction", "label").agg(F.count(F.lit(1)).cast("double").alias("rows")).persist()
    try:
        sizes = {r["label"]: int(r["n"]) for r in counted.groupBy("label").agg(F.sum("rows").alias("n")).collect()}
        pos, neg = sizes.get(1.0, 0), sizes.get(0.0, 0)
        if pos == 0 or neg == 0:
            return None, pos, neg
        ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", weightCol="rows",
                                           metricName="areaUnderROC", numBins=int(num_bins))
        return float(ev.evaluate(counted)), pos, neg
    finally:
        counted.unpersist()


def auc_frame(spark: SparkSession, auc: float | None, pos: int, neg: int) -> DataFrame:
    """The AUC result as a one-row DataFrame."""
    return spark.createDataFrame([(auc, pos, neg)], "auc DOUBLE, positives BIGINT, negatives BIGINT")
