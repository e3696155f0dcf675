"""Cases in which a lenient reading would give wrong tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import feed_frame
from repopulse.functions.json import counter, field, has_key, with_json
from repopulse.operators import flatten
from repopulse.operators.ml import fit_scaling


def test_only_a_single_json_object_counts(spark):
    """The bad payloads are made up for the test."""
    texts = ['{"a":1}', ' {"a":{"b":[1,2]}} ', '{"a":1,"a":2}', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]',
             '{"a":1}] junk', '{"a":1},7]', "{'a':1}", '{"a":', "[1]", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, p string")
    found = {r.i: r.a for r in with_json(df, "p", "o").where("o IS NOT NULL").select("i", field(F.col("o"), "a").alias("a")).collect()}
    assert found == {0: "1", 1: '{"b":[1,2]}', 2: "2"}


def test_absent_and_null_differ(spark):
    df = with_json(spark.createDataFrame([('{"n":3}',), ('{"n":null}',), ("{}",)], "p string"), "p", "o")
    got = df.select(has_key(F.col("o"), "n"), counter(F.col("o"), "n")).collect()
    assert [tuple(r) for r in got] == [(True, 3), (True, None), (False, 0)]


def test_fractions_of_a_second_and_unreadable_times(spark):
    """The malformed times are made up for the test."""
    times = ["2024-01-01T00:00:00.5Z", "2024-02-30T00:00:00Z", "yesterday", "", None]
    feed = feed_frame(spark, [("a/x", "2024-01-02T06:00:00Z", {
        "number": i, "created_at": t, "merged_at": "2024-01-01T01:00:00.123456Z"}) for i, t in enumerate(times)])
    hours = {r.pr_number: r.cycle_time_hours for r in flatten.flatten_pull_requests(feed).collect()}
    assert hours == {0: 1.0, 1: None, 2: None, 3: None, 4: None}
    bad = flatten.unreadable_times(feed, "pull_feed").collect()
    assert {(r.item_key, r.field, r.value, r.reason) for r in bad} == {
        ("1", "created_at", times[1], "no_such_instant"), ("2", "created_at", "yesterday", "not_a_time")}


def test_a_constant_feature_scales_by_one_over_many_partitions(spark):
    df = spark.range(196).select(F.lit(1.1).alias("x"), F.col("id").cast("double").alias("y")).repartition(7)
    assert fit_scaling(df, ["x", "y"]).scale[0] == 1.0
