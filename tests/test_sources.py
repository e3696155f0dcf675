"""Landed page files and multi-folder feeds as feed rows.  Page contents
are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from conftest import feed_frame, write_landing
from repopulse.operators import flatten, snapshot
from repopulse.operators.pages import page_elements, page_items, page_objects, unreadable_pages
from repopulse.plans import common, ingest
from repopulse.schemas import RAW_COMMIT_COLUMNS
from repopulse.sources import read_catalog, read_feed, read_landed_json_lines, read_page_files, read_table
from repopulse.sources.tables import replace_table
from repopulse.streaming.jobs import stream_ingest_commits


def _pr(number, updated, state="open"):
    return {"number": number, "title": f"t{number}", "state": state, "user": {"login": "u"},
            "created_at": "2024-01-01T00:00:00Z", "updated_at": updated, "closed_at": None,
            "merged_at": None, "unknown_key": {"nested": [1, 2]}}


def test_pages_are_taken_apart_or_set_aside_whole(spark, scratch):
    root = f"{scratch}/pages"
    good = [_pr(1, "2024-01-02T00:00:00Z"), 5, _pr(2, "2024-01-02T00:00:00Z")]
    pages = {
        ("2024-01-02", "o%2Fa", 1): json.dumps(good),
        ("2024-01-02", "o%2Fa", 2): json.dumps(good)[:-9],
        ("2024-01-03", "o%2Fa", 1): json.dumps([_pr(1, "2024-01-03T00:00:00Z", "closed")], indent=1),
        ("2024-01-03", "p%2Fb", 1): "[]",
        ("2024-01-03", "p%2Fb", 2): json.dumps({"message": "Not Found"}),
    }
    for (date, repo, page), text in pages.items():
        folder = f"{root}/run_date={date}/endpoint=pulls/repo={repo}/page={page}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/part.json", "w") as fh:
            fh.write(text)
    elements = page_elements(read_page_files(spark, root)).cache()
    bad = {(r.repo, r.page, r.reason): r.body for r in unreadable_pages(elements).collect()}
    assert bad == {("o/a", 2, "invalid_json"): pages["2024-01-02", "o%2Fa", 2],
                   ("p/b", 2, "not_an_array"): pages["2024-01-03", "p%2Fb", 2]}
    objects = page_objects(elements)
    items = sorted((str(r.run_date), r.page, r.position, r.item_key) for r in page_items(objects).collect())
    assert items == [("2024-01-02", 1, 1, "1"), ("2024-01-02", 1, 3, "2"), ("2024-01-03", 1, 1, "1")]
    snap = snapshot.pull_request_snapshot(flatten.pull_request_fields(objects))
    assert sorted((r.pr_number, r.state) for r in snap.collect()) == [(1, "closed"), (2, "open")]


def test_a_page_log_loads_into_raw_tables(spark, scratch):
    from pyspark.sql import functions as F

    root = f"{scratch}/page_log"
    body = json.dumps([{"sha": "s1", "commit": {"message": "m"}}, {"sha": None}])
    rows = [("commits", "o/a", 1, body), ("issues", "o/a", 1, "[{"), ("pulls", "o/a", 1, json.dumps([_pr(7, None)]))]
    pages = spark.createDataFrame(rows, "endpoint string, repo string, page long, body string")
    pages.withColumns({"fetched_at": F.lit("2024-01-02T06:00:00Z").cast("timestamp"), "run_date": F.lit("2024-01-02")}) \
        .write.partitionBy("run_date").parquet(root)
    items = ingest.load_landed_pages(spark, root).collect()
    assert sorted((r.endpoint, r.position, r.item_key) for r in items) == [("commits", 1, "s1"), ("commits", 2, None), ("pulls", 1, "7")]
    table = lambda name: read_table(spark, common.table_path(spark, root, name))
    assert [table(t).count() for t in ("raw_commits", "raw_pull_requests", "raw_issues", "unreadable_pages")] == [2, 1, 0, 1]
    assert table("raw_commits").columns == RAW_COMMIT_COLUMNS


def test_json_lines(spark, scratch):
    folder = f"{scratch}/lines/repo=o%2Fa"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/part.jsonl", "w") as fh:
        fh.write(json.dumps(_pr(5, "2024-01-02T00:00:00Z")) + "\n\n" + json.dumps(_pr(6, "2024-01-02T00:00:00Z")) + "\n")
    rows = read_landed_json_lines(spark, f"{scratch}/lines").collect()
    assert sorted(json.loads(r.payload)["number"] for r in rows) == [5, 6] and rows[0].repo == "o/a"


def test_batch_jobs_and_streams_read_every_landing(spark, scratch):
    """A feed in several files, and in several folders under one pattern."""
    landed = lambda n: [("a/x", f"2024-01-0{n}T06:00:00Z", {"sha": f"s{n}"}), ("a/x", "2024-01-05T06:00:00Z", {"sha": "s0"})]
    for n in (1, 2):
        write_landing(spark, f"{scratch}/landing/day{n}", {"commit_feed": landed(n)}, [(1, "a/x", "a", "x", True, "main", None)])
        feed_frame(spark, landed(n + 2)).write.parquet(f"{scratch}/landing/day{n}/commit_feed_late.parquet")
    for folder, shas in ((f"{scratch}/landing/day1", {"s0", "s1", "s3"}), (f"{scratch}/landing/day*", {"s0", "s1", "s2", "s3", "s4"})):
        assert flatten.flatten_commits(read_feed(spark, folder, "commit_feed")).count() == 2 * (len(shas) - 1)
        for job in (ingest.ingest_commits, stream_ingest_commits):
            assert {r.sha for r in job(spark, folder).collect()} == shas
        assert read_catalog(spark, folder).count() == 1


def test_a_stopped_write_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/replaced"
    replace_table(spark.range(3), path)
    fails = spark.range(5).selectExpr("if(id = 4, raise_error('stopped'), id) AS id")
    with pytest.raises(Exception, match="stopped"):
        replace_table(fails, path)
    assert read_table(spark, path).count() == 3
    replace_table(spark.range(7), path)
    assert read_table(spark, path).count() == 7
