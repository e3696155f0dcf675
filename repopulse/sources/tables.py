"""Writing and reading the tables the jobs build.

A table that is replaced as a whole is a folder of versions (``v00000001``,
...), each a Parquet folder.  A write adds a version beside the earlier ones, and
readers take the newest that is complete, so a write that stops half way
changes nothing for them, and one whose input has no rows leaves the previous
table in place.  Earlier versions are kept for readers that are still using
them; remove them by age with the storage's own rules.  The emptiness test runs on a cheap,
shuffle-free probe (the validated feed rows), which stops at the first row
it finds, so the full result is computed once, by the write itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def has_files(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` exists and holds anything."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath)) and len(fs.listStatus(jpath)) > 0


def _versions(spark: SparkSession, path: str, marker: str = "") -> list[str]:
    """The version folders of a table, with ``marker`` only those that hold it."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/v*{marker}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted((f.getPath().getParent() if marker else f.getPath()).getName() for f in found or [])


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the table's new version and return it as stored.  Its
    number is above all earlier ones, incomplete ones included."""
    versions = _versions(df.sparkSession, path)
    folder = f"{path}/v{int(versions[-1][1:]) + 1 if versions else 1:08d}"
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_snapshot(df: DataFrame, path: str, probe: DataFrame | None = None) -> bool:
    """Replace the table at ``path`` with ``df``.

    ``probe`` is a DataFrame that is empty exactly when ``df`` is (by default
    ``df`` itself).  When it is empty nothing is written and the previous
    table stays.  Returns True when the table was written.
    """
    if (df if probe is None else probe).isEmpty():
        return False
    replace_table(df, path)
    return True


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The newest complete version of a table, optionally projected to
    ``columns`` in that order."""
    complete = _versions(spark, path, "/_SUCCESS")
    if not complete:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    df = spark.read.parquet(f"{path}/{complete[-1]}")
    return df.select(*columns) if columns else df


def publish(spark: SparkSession, df: DataFrame, path: str, probe: DataFrame | None = None,
            columns: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as the table at ``path`` and return the table as stored.

    When there is nothing to write and no earlier table exists, the (empty)
    result itself is returned.
    """
    if write_snapshot(df, path, probe=probe) or _versions(spark, path, "/_SUCCESS"):
        return read_table(spark, path, columns)
    return df.select(*columns) if columns else df
