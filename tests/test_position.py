"""Positions and running totals against plain Python loops."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from repopulse.functions.position import hash_bucket, numbered, position_within


def test_positions_are_gapless_in_every_group(spark):
    rows = [(None if i % 7 == 0 else "hot" if i % 3 else f"g{i % 5}", i, i % 4) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, k long, size long").repartition(5)
    key = F.xxhash64("k")
    out = position_within(df, ["g"], hash_bucket(key, 8), [F.shiftrightunsigned(key, 1)], "at").collect()
    by = defaultdict(list)
    for r in out:
        by[r.g].append(r["at"])
    assert len(out) == 400
    assert all(sorted(v) == list(range(len(v))) for v in by.values())


def test_running_totals_join_up(spark):
    rows = [("a" if i % 3 else "b", i, i % 4) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k long, size long")
    out = position_within(df, ["g"], F.expr("k div 50"), [F.col("k")], "start", F.col("size")).collect()
    for g in "ab":
        at = 0
        for r in sorted((r for r in out if r.g == g), key=lambda r: r.k):
            assert r.start == at
            at += r["size"]


def test_total_order_is_numbered_across_partitions(spark):
    df = spark.createDataFrame([((i * 37) % 211, str(i)) for i in range(211)], "k long, s string").repartition(6)
    out = numbered(df, [F.col("k").desc()], "at").collect()
    assert {r.k: r["at"] for r in out} == {k: 210 - k for k in range(211)}


def test_empty_tables_give_no_rows(spark):
    df = spark.createDataFrame([], "g string, k long")
    assert numbered(df, [F.col("k")], "at").count() == 0
    assert position_within(df, ["g"], F.lit(0), [F.col("k")], "at").count() == 0
