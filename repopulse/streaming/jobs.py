"""Structured Streaming jobs over the landed feeds.

Each job reads a feed as a file stream (every new Parquet file under the
feed's location is a landing) and keeps the current version of every item
in Spark's state store with a streaming aggregation: per key, the maximum
of ``struct(version order..., columns...)``, which is the same version the
batch snapshot picks, whatever the batch boundaries or the order within a
batch.  Repeated rows and late older versions therefore change nothing.

The aggregation runs in complete output mode and a ``foreachBatch`` sink
rewrites the published table from the full state (the snapshot itself, or
a mart computed from it).  Progress and state are checkpointed together, so
a restart resumes at the first unfinished batch and a replayed batch
rewrites the same table: nothing is lost or counted twice.

The cost of each batch is proportional to the state (the snapshot), not to
the batch, which suits a feed that lands once a day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.operators import flatten, metrics, staging
from repopulse.plans import common
from repopulse.schemas import (
    DEVELOPER_METRICS_COLUMNS,
    RAW_COMMIT_COLUMNS,
    RAW_ISSUE_COLUMNS,
    RAW_PULL_COLUMNS,
    REPO_HEALTH_COLUMNS,
)
from repopulse.session import stream_root
from repopulse.sources.feeds import COMMIT_FEED, ISSUE_FEED, PULL_FEED, stream_feed
from repopulse.sources.tables import has_files, table_exists

COMMIT_ORDER_COLS = ["_fetched_at", "_payload"]
ITEM_ORDER_COLS = ["_updated_ts", "_fetched_at", "_payload"]


def latest_state(rows: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the columns of the greatest version under ``order``.

    Structs compare field by field with NULL lowest, so a NULL update time
    counts as earliest, as in the batch snapshot."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_v")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col("_v")[c].alias(c) for c in values])


def run_available(writer, checkpoint: str) -> None:
    """Process every landing available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _stream_table(spark: SparkSession, data_dir: str, name: str) -> str:
    return common.table_path(spark, data_dir, f"streaming/{name}")


def was_written(spark: SparkSession, table: str, checkpoint: str) -> bool:
    """Whether a job has written its table.  Raises when finished batches are
    on record but the table is gone: the landings they read would not be read
    again, so an empty result would pass for the truth."""
    if table_exists(spark, table):
        return True
    if has_files(spark, f"{checkpoint}/commits"):
        raise FileNotFoundError(f"{table} is missing although {checkpoint} records finished batches; "
                                "restore the table, or remove the checkpoint to read all landings again")
    return False


def _read_or_empty(spark: SparkSession, path: str, checkpoint: str, columns: Sequence[str],
                   schema: T.StructType) -> DataFrame:
    if was_written(spark, path, checkpoint):
        return spark.read.parquet(path).select(*columns)
    return spark.createDataFrame([], schema).select(*columns)


def _overwrite(path: str, columns: Sequence[str]) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch.select(*columns).write.mode("overwrite").parquet(path)

    return sink


def _without(columns: Sequence[str], drop: Sequence[str]) -> list[str]:
    return [c for c in columns if c not in drop]


def _schema_of(df: DataFrame, columns: Sequence[str]) -> T.StructType:
    return T.StructType([df.schema[c] for c in columns])


# ------------------------------------------------------------------ ingest


def stream_ingest_commits(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep raw_commits current from the commit feed stream, and quarantine
    rows whose payload is not a JSON object or lacks its sha."""
    common.start(spark)
    root = stream_root(spark, data_dir, "ingest_commits")
    table = _stream_table(spark, data_dir, "raw_commits")
    source = stream_feed(spark, data_dir, COMMIT_FEED, max_files)
    rows = flatten.commit_rows(source).where(F.col("sha").isNotNull())
    state = latest_state(rows, ["repo", "sha"], COMMIT_ORDER_COLS, _without(RAW_COMMIT_COLUMNS, ["repo", "sha"]))
    run_available(state.writeStream.outputMode("complete").foreachBatch(_overwrite(table, RAW_COMMIT_COLUMNS)),
                  f"{root}/snapshot")
    bad = flatten.quarantine(stream_feed(spark, data_dir, COMMIT_FEED, max_files), COMMIT_FEED)
    run_available(
        bad.writeStream.outputMode("append").format("parquet")
        .option("path", _stream_table(spark, data_dir, "quarantine_commits")),
        f"{root}/quarantine",
    )
    return _read_or_empty(spark, table, f"{root}/snapshot", RAW_COMMIT_COLUMNS, _schema_of(state, RAW_COMMIT_COLUMNS))


def stream_ingest_pull_requests(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep raw_pull_requests current from the pull-request feed stream."""
    common.start(spark)
    root = stream_root(spark, data_dir, "ingest_pull_requests")
    table = _stream_table(spark, data_dir, "raw_pull_requests")
    rows = flatten.pull_request_rows(stream_feed(spark, data_dir, PULL_FEED, max_files)).where(
        F.col("pr_number").isNotNull()
    )
    state = latest_state(rows, ["repo", "pr_number"], ITEM_ORDER_COLS,
                         _without(RAW_PULL_COLUMNS, ["repo", "pr_number"]))
    run_available(state.writeStream.outputMode("complete").foreachBatch(_overwrite(table, RAW_PULL_COLUMNS)),
                  f"{root}/snapshot")
    return _read_or_empty(spark, table, f"{root}/snapshot", RAW_PULL_COLUMNS, _schema_of(state, RAW_PULL_COLUMNS))


def stream_ingest_issues(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep raw_issues current from the issue feed stream; objects with a
    pull_request key never enter."""
    common.start(spark)
    root = stream_root(spark, data_dir, "ingest_issues")
    table = _stream_table(spark, data_dir, "raw_issues")
    rows = flatten.issue_rows(stream_feed(spark, data_dir, ISSUE_FEED, max_files)).where(
        F.col("issue_number").isNotNull()
    )
    state = latest_state(rows, ["repo", "issue_number"], ITEM_ORDER_COLS,
                         _without(RAW_ISSUE_COLUMNS, ["repo", "issue_number"]))
    run_available(state.writeStream.outputMode("complete").foreachBatch(_overwrite(table, RAW_ISSUE_COLUMNS)),
                  f"{root}/snapshot")
    return _read_or_empty(spark, table, f"{root}/snapshot", RAW_ISSUE_COLUMNS, _schema_of(state, RAW_ISSUE_COLUMNS))


# ------------------------------------------------------------------- marts


def stream_repo_weekly_activity(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Maintain weekly commits and active contributors per repository.  A
    commit counts once per repository, in its week, however late or often
    it lands."""
    common.start(spark)
    root = stream_root(spark, data_dir, "repo_weekly_activity")
    table = _stream_table(spark, data_dir, "repo_weekly_activity")
    rows = flatten.commit_rows(stream_feed(spark, data_dir, COMMIT_FEED, max_files)).where(
        F.col("sha").isNotNull()
    )
    # the state keeps only what the weekly counts read
    state = latest_state(rows, ["repo", "sha"], COMMIT_ORDER_COLS, ["author_login", "committed_at"])
    columns = ["repo", "commit_year", "commit_week", "weekly_commit_count", "active_contributors"]

    def sink(batch: DataFrame, epoch_id: int) -> None:
        raw = _with_nulls(batch, RAW_COMMIT_COLUMNS)
        weekly = metrics.repo_weekly_activity(staging.stage_commits(raw))
        weekly.write.mode("overwrite").parquet(table)

    run_available(state.writeStream.outputMode("complete").foreachBatch(sink), f"{root}/state")
    schema = T.StructType([
        T.StructField("repo", T.StringType()), T.StructField("commit_year", T.LongType()),
        T.StructField("commit_week", T.LongType()), T.StructField("weekly_commit_count", T.LongType()),
        T.StructField("active_contributors", T.LongType()),
    ])
    return _read_or_empty(spark, table, f"{root}/state", columns, schema)


# Columns the marts read, carried for pull requests and issues in the
# combined item state; the other snapshot columns are not kept.
_ITEM_VALUES = [
    "author_login", "created_at", "merged_at", "cycle_time_hours", "review_comments", "resolution_hours",
]
_ITEM_TYPES = {"cycle_time_hours": "double", "resolution_hours": "double", "review_comments": "long"}


def _item_rows(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    """Pull-request and issue landings as one stream keyed by (kind, repo,
    number), so one query and one checkpoint maintain both snapshots."""
    def project(rows: DataFrame, kind: str, number: str) -> DataFrame:
        cols: list[Column] = [F.lit(kind).alias("kind"), F.col("repo"), F.col(number).alias("number")]
        cols += [F.col(c) for c in ITEM_ORDER_COLS]
        for c in _ITEM_VALUES:
            cols.append(F.col(c) if c in rows.columns else F.lit(None).cast(_ITEM_TYPES.get(c, "string")).alias(c))
        return rows.where(F.col(number).isNotNull()).select(*cols)

    prs = flatten.pull_request_rows(stream_feed(spark, data_dir, PULL_FEED, max_files))
    issues = flatten.issue_rows(stream_feed(spark, data_dir, ISSUE_FEED, max_files))
    return project(prs, "pr", "pr_number").unionByName(project(issues, "issue", "issue_number"))


_RAW_TYPES = {
    "pr_number": "long", "issue_number": "long", "cycle_time_hours": "double", "resolution_hours": "double",
    "review_comments": "long", "commits": "long", "additions": "long", "deletions": "long", "comments": "long",
}


def _with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` projected to ``columns``; those it lacks are typed NULLs."""
    return df.select(*[
        F.col(c) if c in df.columns else F.lit(None).cast(_RAW_TYPES.get(c, "string")).alias(c) for c in columns
    ])


def _staged_items(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    prs = batch.where(F.col("kind") == "pr").withColumnRenamed("number", "pr_number")
    issues = batch.where(F.col("kind") == "issue").withColumnRenamed("number", "issue_number")
    return (staging.stage_pull_requests(_with_nulls(prs, RAW_PULL_COLUMNS)),
            staging.stage_issues(_with_nulls(issues, RAW_ISSUE_COLUMNS)))


def _stream_mart(spark: SparkSession, data_dir: str, job: str, build, columns: Sequence[str],
                 max_files: int | None) -> DataFrame:
    common.start(spark)
    root = stream_root(spark, data_dir, job)
    table = _stream_table(spark, data_dir, job)
    state = latest_state(_item_rows(spark, data_dir, max_files), ["kind", "repo", "number"], ITEM_ORDER_COLS,
                         _ITEM_VALUES)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        snapshot = batch.persist()
        try:
            build(*_staged_items(snapshot)).select(*columns).write.mode("overwrite").parquet(table)
        finally:
            snapshot.unpersist()

    run_available(state.writeStream.outputMode("complete").foreachBatch(sink), f"{root}/state")
    if was_written(spark, table, f"{root}/state"):
        return spark.read.parquet(table).select(*columns)
    empty = spark.createDataFrame([], _schema_of(state, ["kind", "repo", "number", *_ITEM_VALUES]))
    return build(*_staged_items(empty)).select(*columns)


def stream_repo_health_metrics(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Maintain the repository health mart while pull requests and issues
    stream in; each item counts once, in its latest version."""
    return _stream_mart(spark, data_dir, "repo_health_metrics", metrics.repo_health_metrics,
                        REPO_HEALTH_COLUMNS, max_files)


def stream_developer_metrics(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Maintain the developer mart while pull requests and issues stream in."""
    return _stream_mart(spark, data_dir, "developer_metrics", metrics.developer_metrics,
                        DEVELOPER_METRICS_COLUMNS, max_files)
