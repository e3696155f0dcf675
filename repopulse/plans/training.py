"""Training jobs for the pull-request merge classifier.

The training job builds the feature matrix (medians over all rows), assigns
the exact stratified split, materialises the split matrix once with a
reliable checkpoint (so every later pass, and every fit of a sweep, reads
it instead of re-running the chain from the feeds), learns the scaling from
training rows, fits, scores the test rows, evaluates, saves the fitted
pipeline (scaling included) and appends a run record to the runs table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import history, metrics, ml
from repopulse.plans import common
from repopulse.schemas import FEATURES
from repopulse.session import ensure_checkpoint_dir

EXPERIMENT = "pr_merge_prediction"
FORECAST_EXPERIMENT = "open_pr_forecast"
# (run name, C, max_iter) of the regularisation sweep.
SWEEP = (
    ("baseline", 1.0, 200),
    ("high_regularization", 0.1, 200),
    ("low_regularization", 10.0, 500),
)
RUN_COLUMNS = [
    "run_name", "c", "max_iter", "train_size", "test_size",
    "accuracy", "precision", "recall", "f1_score", "roc_auc",
]


def training_rows(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Training rows from the pull requests landed in ``data_dir``, or from
    ``staged`` ones when a caller already has them stored, e.g. in the snapshot
    tables of a daily refresh.  They are read twice, once for the authors'
    statistics, so they are stored first and the feed is parsed once."""
    common.start(spark)
    prs = _stored_pull_requests(spark, data_dir) if staged is None else staged
    return ml.pr_author_features(prs, metrics.author_pr_stats(prs))


def pr_author_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows: pull requests with known authors and author stats."""
    return training_rows(spark, data_dir)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per merge label."""
    return ml.class_distribution(training_rows(spark, data_dir))


def checkpointed_rows(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Training rows materialised once in the checkpoint folder, for jobs
    that pass over them several times (counts, medians, split bounds)."""
    ensure_checkpoint_dir(spark)
    return training_rows(spark, data_dir, staged).checkpoint(eager=True)


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and NULL count of each feature."""
    return ml.feature_medians(checkpointed_rows(spark, data_dir))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and NULL count of each feature."""
    return ml.approx_feature_medians(training_rows(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features with NULLs filled by medians, and the label."""
    rows = checkpointed_rows(spark, data_dir)
    return ml.feature_matrix(rows, ml.feature_medians(rows))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, repeatable 80/20 stratified assignment."""
    return ml.stratified_split(feature_matrix(spark, data_dir))


@dataclass
class PreparedSplit:
    """The split feature matrix, materialised, with its learned scaling."""

    data: DataFrame
    scaling: ml.Scaling
    train_size: int
    test_size: int

    @property
    def train(self) -> DataFrame:
        return self.data.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.data.where(F.col("split") == "test")


def prepare(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> PreparedSplit:
    """Feature matrix with its split, and the scaling learned from its
    training rows.

    The training rows are checkpointed once (they feed the medians, the
    class counts and the split boundaries), and so is the split matrix
    (it feeds the scaling, every fit and every evaluation), so the chain
    from the feeds runs once per job.
    """
    rows = checkpointed_rows(spark, data_dir, staged)
    return split_matrix(ml.feature_matrix(rows, ml.feature_medians(rows)))


def split_matrix(matrix: DataFrame) -> PreparedSplit:
    """Split a feature matrix, store it and learn the scaling of its training
    rows."""
    split = ml.stratified_split(matrix, keep=FEATURES)
    data = split.checkpoint(eager=True)
    sizes = {r["split"]: int(r["n"]) for r in data.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    train = data.where(F.col("split") == "train")
    return PreparedSplit(data, ml.fit_scaling(train), sizes.get("train", 0), sizes.get("test", 0))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and scale of each feature over training rows."""
    return prepare(spark, data_dir).scaling.frame(spark)


def fit(prepared: PreparedSplit, c: float, max_iter: int) -> PipelineModel:
    return ml.merge_model(prepared.scaling, c, max_iter, prepared.train_size).fit(prepared.train)


def merge_model_fit(spark: SparkSession, data_dir: str, c: float = 1.0, max_iter: int = 200) -> DataFrame:
    """Coefficients of the fitted merge classifier."""
    prepared = prepare(spark, data_dir)
    return ml.coefficients(fit(prepared, c, max_iter), spark)


def merge_model_score(spark: SparkSession, data_dir: str, c: float = 1.0, max_iter: int = 200) -> DataFrame:
    """Merge probability and predicted label of each test row."""
    prepared = prepare(spark, data_dir)
    return ml.score(fit(prepared, c, max_iter), prepared.test)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and class-1 metrics of the stand-in prediction
    'author merge rate above one half' against the merge label."""
    rows = training_rows(spark, data_dir).select(
        F.col("is_merged").cast("int").alias("label"),
        (F.col("author_merge_rate") > 0.5).cast("int").alias("predicted"),
    )
    return ml.confusion_metrics(rows)


def _stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir).select(
        F.col("author_merge_rate").alias("score"), F.col("is_merged").cast("int").alias("label")
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the author merge rate against the merge label."""
    auc, pos, neg = ml.roc_auc(_stand_in_scores(spark, data_dir), "score", "label", num_bins=0)
    return ml.auc_frame(spark, auc, pos, neg)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the same score from at most 1,000 score bins."""
    auc, pos, neg = ml.roc_auc(_stand_in_scores(spark, data_dir), "score", "label", num_bins=1000)
    return ml.auc_frame(spark, auc, pos, neg)


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    prepared: PreparedSplit,
    runs: Sequence[tuple[str, float, int]],
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Fit, evaluate, save and record each ``(run_name, C, max_iter)``."""
    root = common.table_path(spark, data_dir, "")
    records = []
    for run_name, c, max_iter in runs:
        model = fit(prepared, c, max_iter)
        scored = ml.score(model, prepared.test)
        m = ml.confusion_metrics(scored).first()
        auc, _, _ = ml.roc_auc(scored, "probability", "label", num_bins=0)
        run_id = uuid.uuid4().hex
        model_path = f"{root}models/{experiment}/{run_name}/{run_id}"
        model.write().overwrite().save(model_path)
        records.append((
            experiment, run_id, run_name, float(c), int(max_iter), list(FEATURES),
            prepared.train_size, prepared.test_size,
            float(m["accuracy"]), float(m["precision"]), float(m["recall"]), float(m["f1"]),
            auc, model_path, dt.datetime.now(dt.timezone.utc),
        ))
    schema = (
        "experiment STRING, run_id STRING, run_name STRING, c DOUBLE, max_iter INT, features ARRAY<STRING>, "
        "train_size BIGINT, test_size BIGINT, accuracy DOUBLE, precision DOUBLE, recall DOUBLE, "
        "f1_score DOUBLE, roc_auc DOUBLE, model_path STRING, recorded_at TIMESTAMP"
    )
    record_df = spark.createDataFrame(records, schema)
    record_df.write.mode("append").parquet(f"{root}runs")
    ids = [r[1] for r in records]
    return spark.read.parquet(f"{root}runs").where(F.col("run_id").isin(ids)).select(*RUN_COLUMNS)


def train_merge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job: one 'baseline' run (C 1.0, 200 iterations)."""
    prepared = prepare(spark, data_dir)
    return run_experiment(spark, data_dir, prepared, SWEEP[:1])


def regularization_sweep(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Three runs at different regularisation on one shared split."""
    prepared = prepare(spark, data_dir, staged)
    return run_experiment(spark, data_dir, prepared, SWEEP)


def _stored_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged pull requests with the columns that author records and features
    need, stored because both pass over them more than once."""
    common.start(spark)
    return common.stored(spark, data_dir, "training/pull_requests", common.stg_pull_requests(spark, data_dir).select(
        "repo", "pr_number", "author_login", "created_at", "merged_at", "closed_at", "is_merged",
        "cycle_time_hours", "review_comments", "commits", "additions", "deletions"))


def pr_author_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pull request with its author's record before it was opened."""
    return history.pr_author_history(history.author_events(_stored_pull_requests(spark, data_dir)))


def forecast_open_pull_requests(
    spark: SparkSession, data_dir: str, c: float = 1.0, max_iter: int = 500
) -> DataFrame:
    """Merge probability of every open pull request.

    The model learns from finished pull requests and from what was known of
    their authors when they were opened.  A split of them is fitted and
    evaluated first and recorded among the runs; the final model then learns
    from all of them and is saved together with its scaling.
    """
    prs = _stored_pull_requests(spark, data_dir)
    records = history.pr_author_history(history.author_events(prs))
    counters = prs.select("repo", "pr_number", "review_comments", "commits", "additions", "deletions",
                          F.coalesce("merged_at", "closed_at").isNotNull().alias("finished"))
    rows = common.stored(spark, data_dir, "training/forecast_rows", records.join(counters, ["repo", "pr_number"]))
    finished = rows.where("finished")
    medians = ml.feature_medians(finished)
    known = ml.feature_matrix(finished, medians)
    run_experiment(spark, data_dir, split_matrix(known), [("held_out", c, max_iter)], FORECAST_EXPERIMENT)
    model = ml.merge_model(ml.fit_scaling(known), c, max_iter, known.count()).fit(known)
    root = common.table_path(spark, data_dir, "models")
    model.write().overwrite().save(f"{root}/{FORECAST_EXPERIMENT}/final/{uuid.uuid4().hex}")
    still_open = ml.feature_matrix(rows.where("NOT finished"), medians, keep=["author_login"])
    return model.transform(still_open).select(
        "repo", "pr_number", "author_login", vector_to_array("probability")[1].alias("merge_probability"))


def load_model(path: str) -> PipelineModel:
    """A saved merge model (scaling, assembly and regression)."""
    return PipelineModel.load(path)
