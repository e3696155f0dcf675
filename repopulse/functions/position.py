"""Row positions and running totals that no single task has to hold.

A window over a whole table, or over one group that holds a third of it,
sorts all those rows in one task.  Here each group is dealt into buckets
that keep the wanted order; a window runs inside each bucket only, and the
total of the buckets in front is added from a table with one row per group
and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import ensure_checkpoint_dir

BUCKETS = 256


def hash_bucket(key: Column, buckets: int = BUCKETS) -> Column:
    """Bucket of a 64-bit hash that keeps the hash's order (unsigned)."""
    return F.floor(F.shiftrightunsigned(key, 33) * F.lit(buckets / 2.0**31)).cast("int")


def position_within(
    df: DataFrame,
    groups: list[str],
    bucket: Column,
    order: list[Column],
    name: str,
    size: Column | None = None,
) -> DataFrame:
    """Add ``name``: the total ``size`` (default: the count) of the rows in
    front of each row of its group, from 0 and without gaps.

    ``bucket`` must not decrease along ``order``.  ``df`` is read twice, so
    its rows must come out the same each time: pass a stored table or plain
    columns of one.  NULL group values form groups of their own.  Rows that
    tie in ``order`` take positions in any order.
    """
    amount = (F.lit(1) if size is None else size).cast("long")
    dealt = df.withColumns({"__bucket": bucket, "__size": amount})
    keys = [F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)]
    totals = dealt.groupBy(*keys, F.col("__bucket").alias("__b")).agg(F.sum("__size").alias("__total"))
    in_front = Window.partitionBy(*[f"__g{i}" for i in range(len(groups))]).orderBy("__b")
    offsets = totals.withColumn(
        "__before", F.sum("__total").over(in_front.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__total")
    ).drop("__total")
    inside = Window.partitionBy(*groups, "__bucket").orderBy(*order)
    numbered = dealt.withColumn(
        "__inside", F.sum("__size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__size")
    )
    same = F.col("__bucket").eqNullSafe(F.col("__b"))
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"__g{i}"))
    return (
        numbered.join(offsets, same)
        .withColumn(name, F.col("__before") + F.col("__inside"))
        .drop("__bucket", "__size", "__inside", "__before", "__b", *[f"__g{i}" for i in range(len(groups))])
    )


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the position 0, 1, ... of each row in the total ``order``.

    Rows are range-partitioned by the order and stored with their partition,
    since the sampled bounds may differ between two runs of one plan; only
    the table of partition sizes is summed up in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = ranged.groupBy(F.col("__part").alias("__p")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__p", (F.sum("__n").over(before) - F.col("__n")).alias("__before"))
    inside = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    return (
        ranged.withColumn("__inside", inside)
        .join(F.broadcast(offsets), F.col("__part") == F.col("__p"))  # one row per partition
        .withColumn(name, F.col("__before") + F.col("__inside") - 1)
        .drop("__part", "__p", "__inside", "__before")
    )
