"""Marts kept current: each landing updates the rows it touches.

Below ``root`` every applied landing leaves a batch in two logs: the item
versions that it brought, and what they add to the sums behind the marts.  The stored marts lie in folders by a
hash of the repository, and only those with a changed sum are written again.

The list of changed mart rows is a batch's last table: a batch without it was
stopped, does not count, and is done again by the next run.  Since a version
that is already known changes nothing, landings may be applied repeatedly.
Start afresh (a full build) when many batches have piled up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.operators import deltas
from repopulse.operators.snapshot import instant
from repopulse.plans import common
from repopulse.schemas import DEVELOPER_METRICS_COLUMNS, REPO_HEALTH_COLUMNS
from repopulse.sources import ISSUE_FEED, PULL_FEED
from repopulse.sources.tables import table_exists

FOLDERS = 32
SINCE = "2024-03-25T00:00:00Z"
MARTS = {"developer_metrics": DEVELOPER_METRICS_COLUMNS, "repo_health_metrics": REPO_HEALTH_COLUMNS}


def _folder():
    return F.pmod(F.xxhash64("repo"), F.lit(FOLDERS)).cast("int").alias("folder")


def applied_batches(spark: SparkSession, root: str) -> int:
    """How many landings were applied to the marts below ``root``."""
    n = 0
    while table_exists(spark, f"{root}/changes/batch={n}/_SUCCESS"):
        n += 1
    return n


def apply_landing(spark: SparkSession, root: str, pull_feed: DataFrame, issue_feed: DataFrame) -> DataFrame:
    """Bring the marts below ``root`` up to date with landed rows and return
    the mart rows that changed; the first landing builds the marts."""
    n = applied_batches(spark, root)

    def write(df: DataFrame, name: str, *folders: str) -> DataFrame:
        path = f"{root}/{name}/batch={n}"
        df.write.mode("overwrite").partitionBy(*folders).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def earlier(name: str, like: DataFrame) -> DataFrame:
        if not n:
            return like.limit(0)
        schema = T.StructType([*like.schema, T.StructField("batch", T.IntegerType())])
        return spark.read.schema(schema).parquet(f"{root}/{name}").where(F.col("batch") < n).drop("batch")

    landed = deltas.latest_versions(pull_feed, issue_feed)
    changed = write(deltas.replaced(landed, earlier("items", landed)), "items")
    sums = write(deltas.sum_changes(changed).select("*", _folder()), "sums", "folder")
    touched = [r.folder for r in sums.select("folder").distinct().collect()]  # at most FOLDERS
    known = earlier("sums", sums).where(F.col("folder").isin(touched))
    total = lambda df: df.groupBy("folder", "repo", "author_login").agg(*[F.sum(m).alias(m) for m in deltas.MEASURES])
    old, new = total(known), write(total(known.unionByName(sums)), "groups")
    changes = []
    for name, before, after in zip(MARTS, deltas.marts(old), deltas.marts(new)):
        # a folder that lost all its rows gets an empty one, or the old ones would stay
        rows = new.select("folder").distinct().join(after.select(_folder(), "*"), "folder", "left")
        rows.repartition("folder").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").parquet(f"{root}/{name}")
        changes.append(deltas.mart_changes(name, before, after))
    return write(changes[0].unionByName(changes[1]), "changes")


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A mart kept below ``root``, by name."""
    return spark.read.parquet(f"{root}/{name}").where(F.col("repo").isNotNull()).select(*MARTS[name])


def refresh_changed_marts(spark: SparkSession, data_dir: str, since: str = SINCE) -> DataFrame:
    """Build both marts from what had landed by ``since``, apply all later
    landings to them, and return the mart rows that these changed."""
    common.start(spark)
    root = common.table_path(spark, data_dir, f"kept_marts/{uuid.uuid4().hex}")
    feeds = [common.feed(spark, data_dir, name) for name in (PULL_FEED, ISSUE_FEED)]
    late = F.col("fetched_at") > instant(since)
    apply_landing(spark, root, *[f.where(~late) for f in feeds])
    return apply_landing(spark, root, *[f.where(late) for f in feeds])
