"""The daily refresh: ingest, build, test, validate and train, in order.

A step runs only when every earlier step succeeded; otherwise it is
'skipped'.  A failing step is retried once after a delay (five minutes by
default).  Each step writes its own tables, and every finished step adds one
record to the log of its run date, with the reason if it failed, so a restart
after a stop resumes at the first step not yet completed.  Scheduling (once a day at 06:00 UTC) belongs to
whatever scheduler calls :func:`daily_refresh`.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import metrics, quality, staging
from repopulse.plans import common, ingest, training
from repopulse.sources.tables import read_table, table_exists

STEPS = ("ingest", "build", "test", "validate", "train")
RETRY_DELAY_SECONDS = 300
LOG_SCHEMA = "step STRING, status STRING, reason STRING, finished_at TIMESTAMP"


def _staging_from_raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staging views over the raw tables the ingest step wrote."""
    def raw(table: str) -> DataFrame:
        return read_table(spark, common.table_path(spark, data_dir, table))

    c = staging.stage_commits(raw("raw_commits"))
    p = staging.stage_pull_requests(raw("raw_pull_requests"))
    i = staging.stage_issues(raw("raw_issues"))
    c.createOrReplaceTempView("stg_commits")
    p.createOrReplaceTempView("stg_pull_requests")
    i.createOrReplaceTempView("stg_issues")
    return c, p, i


def step_ingest(spark: SparkSession, data_dir: str) -> bool:
    ingest.ingest_commits(spark, data_dir)
    ingest.ingest_pull_requests(spark, data_dir)
    ingest.ingest_issues(spark, data_dir)
    return True


def step_build(spark: SparkSession, data_dir: str) -> bool:
    _, p, i = _staging_from_raw(spark, data_dir)
    common.stored(spark, data_dir, "developer_metrics", metrics.developer_metrics(p, i))
    common.stored(spark, data_dir, "repo_health_metrics", metrics.repo_health_metrics(p, i))
    return True


def step_test(spark: SparkSession, data_dir: str) -> bool:
    """Declared tests; fails when an error-severity test fails."""
    results = quality.schema_tests(*_staging_from_raw(spark, data_dir))
    failed = common.stored(spark, data_dir, "schema_test_results", results).where((F.col("severity") == "error") & ~F.col("passed")).count()
    return failed == 0


def step_validate(spark: SparkSession, data_dir: str) -> bool:
    """Expectation suite; its outcome never stops the run."""
    c, p, i = _staging_from_raw(spark, data_dir)
    results = quality.expectation_suite(c, p, i, common.catalog(spark, data_dir))
    common.stored(spark, data_dir, "expectation_results", results)
    return True


def step_train(spark: SparkSession, data_dir: str) -> bool:
    """The regularisation sweep over the snapshot tables ingest wrote."""
    _, p, _ = _staging_from_raw(spark, data_dir)
    training.regularization_sweep(spark, data_dir, staged=p).collect()
    return True


STEP_FUNCTIONS: dict[str, Callable[[SparkSession, str], bool]] = {
    "ingest": step_ingest,
    "build": step_build,
    "test": step_test,
    "validate": step_validate,
    "train": step_train,
}


def _attempt(fn: Callable[[SparkSession, str], bool], spark: SparkSession, data_dir: str,
             retries: int, delay: float) -> tuple[str, str | None]:
    """Status of a step and, if it failed, why.  A step that raises is tried again."""
    for left in range(retries, -1, -1):
        try:
            return ("succeeded", None) if fn(spark, data_dir) else ("failed", "a rule of severity error failed")
        except Exception as error:
            reason = f"{type(error).__name__}: {error}"
        if left:
            time.sleep(delay)
    return "failed", reason


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date | None = None,
    retries: int = 1,
    retry_delay: float = RETRY_DELAY_SECONDS,
    steps: dict[str, Callable[[SparkSession, str], bool]] | None = None,
) -> DataFrame:
    """Run the refresh for ``run_date`` (today, UTC, by default) and return
    one row per step: step, status ('succeeded', 'failed' or 'skipped')."""
    common.start(spark)
    steps = steps or STEP_FUNCTIONS
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    log_path = common.table_path(spark, data_dir, f"refresh_runs/run_date={run_date.isoformat()}")
    done: set[str] = set()
    if table_exists(spark, log_path):  # a few records a run; none if it stopped while writing the first
        log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
        done = {r["step"] for r in log.where("status = 'succeeded'").collect()}
    statuses: list[tuple[str, str]] = []
    blocked = False
    for name in STEPS:
        if blocked:
            statuses.append((name, "skipped"))
            continue
        status = "succeeded"
        if name not in done:
            status, reason = _attempt(steps[name], spark, data_dir, retries, retry_delay)
            record = (name, status, reason, dt.datetime.now(dt.timezone.utc))
            spark.createDataFrame([record], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
        statuses.append((name, status))
        blocked = status != "succeeded"
    return spark.createDataFrame(statuses, "step STRING, status STRING")
