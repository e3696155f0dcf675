"""Column helpers against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from repopulse.functions import (
    display_round1,
    head_code_points,
    hundredths,
    join_label_names,
    mean_aggs,
    ratio_to_hundredths,
    repo_short_name,
    round_hours,
    rounded_mean,
    split_labels,
    sunday_week,
    whole_hours,
)


def test_round_hours_matches_python_round(spark):
    # every second of the first 100 hours, plus random long durations
    rng = random.Random(7)
    extra = [rng.randrange(-10**9, 10**9) for _ in range(20000)]
    extra += [36 * rng.randrange(0, 10**8) + 18 for _ in range(5000)]  # exact-half cases
    values = spark.range(0, 360000).select(F.col("id").alias("s")).unionByName(
        spark.createDataFrame([(v,) for v in extra], "s long")
    )
    got = values.select("s", round_hours(F.col("s")).alias("h")).collect()
    bad = [(r.s, r.h) for r in got if r.h != round(r.s / 3600, 2)]
    assert bad == []


def test_round_hours_examples(spark):
    rows = spark.createDataFrame([(54,), (90,), (450,), (3618,), (-54,), (0,)], "s long")
    got = [r.h for r in rows.select(round_hours(F.col("s")).alias("h")).collect()]
    assert got == [0.01, 0.03, 0.12, 1.0, -0.01, 0.0]


def test_sunday_week_matches_percent_u(spark):
    start = dt.date(1995, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(14610)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.w for r in df.select("d", sunday_week(F.col("d").cast("timestamp")).alias("w")).collect()}
    assert all(got[d] == int(d.strftime("%U")) for d in days)
    assert got[dt.date(2023, 12, 31)] == 53
    assert got[dt.date(2024, 1, 1)] == 0
    assert got[dt.date(2024, 1, 7)] == 1


def test_whole_hours_truncates(spark):
    df = spark.createDataFrame(
        [("2024-01-01 00:30:00", "2024-01-02 01:29:59"), ("2024-01-01 00:30:00", "2024-01-02 01:30:00")],
        "a string, b string",
    )
    got = [r.h for r in df.select(whole_hours(F.col("a").cast("timestamp"), F.col("b").cast("timestamp")).alias("h")).collect()]
    assert got == [24, 25]


def _half_away(q: Fraction) -> Fraction:
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = q.numerator // q.denominator
    if q - whole >= Fraction(1, 2):
        whole += 1
    return sign * whole


def test_rounded_mean_is_exact(spark):
    rng = random.Random(3)
    groups = []
    for g in range(300):
        n = rng.randint(1, 40)
        vals = [rng.choice([None, round(rng.uniform(-50, 5000), 2)]) for _ in range(n)]
        groups += [(g, v) for v in vals]
    df = spark.createDataFrame(groups, "g int, x double")
    got = {
        r.g: r.m
        for r in df.groupBy("g").agg(*mean_aggs(hundredths(F.col("x")), "x")).select("g", rounded_mean("x").alias("m")).collect()
    }
    for g in range(300):
        vals = [Fraction(round(v * 100)) for k, v in groups if k == g and v is not None]
        want = None if not vals else float(_half_away(sum(vals) / len(vals))) / 100
        assert got[g] == want, g


def test_rounded_mean_examples(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 1.01), (2, 25.0), (2, 25.0), (2, None), (3, None)], "g int, x double")
    got = {
        r.g: r.m
        for r in df.groupBy("g").agg(*mean_aggs(hundredths(F.col("x")), "x")).select("g", rounded_mean("x").alias("m")).collect()
    }
    assert got == {1: 1.01, 2: 25.0, 3: None}


def test_weekly_deploys_ratio(spark):
    df = spark.createDataFrame([(426,), (7,), (0,), (6,)], "n long")
    got = [r.d for r in df.select(ratio_to_hundredths(F.col("n"), 12).alias("d")).collect()]
    assert got == [35.5, 0.58, 0.0, 0.5]


def test_display_round_half_even(spark):
    df = spark.createDataFrame([(26.25,), (26.35,), (0.583,), (None,)], "x double")
    got = [r.d for r in df.select(display_round1(F.col("x")).alias("d")).collect()]
    assert got == [26.2, 26.4, 0.6, None]


def test_text_helpers(spark):
    emoji = "\U0001F600" * 301
    df = spark.createDataFrame([(emoji, "owner/name/x")], "t string, r string")
    row = df.select(
        head_code_points(F.col("t"), 300).alias("t"),
        head_code_points(F.lit(None).cast("string"), 300).alias("n"),
        repo_short_name(F.col("r")).alias("s"),
    ).first()
    assert row.t == "\U0001F600" * 300
    assert row.n == ""
    assert row.s == "name/x"


def test_label_join_and_split(spark):
    schema = "labels array<struct<name: string>>"
    df = spark.createDataFrame([(None,), ([],), ([("bug",), ("ui",)],), ([("help, wanted",), ("Bug ",)],)], schema)
    joined = [r.j for r in df.select(join_label_names(F.col("labels")).alias("j")).collect()]
    assert joined == ["", "", "bug, ui", "help, wanted, Bug "]
    parts = [r.p for r in df.select(split_labels(join_label_names(F.col("labels"))).alias("p")).collect()]
    assert parts == [[], [], ["bug", "ui"], ["help", "wanted", "Bug "]]
