"""Flattening landed payloads into raw rows, and setting bad rows aside.

Every payload is parsed once; fields, key presence and validity come from
that value.  Flattening is a narrow, shuffle-free projection: it runs inside
the scan's tasks and keeps repeated landings.

Each ``*_fields`` function turns parsed objects, from landed feeds or landed
pages, into raw columns plus version columns (``_fetched_at``, ``_payload``
and, for pull requests and issues, ``_updated_ts``), by which snapshots pick
the current version of an item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions.json import counter, field, has_key, with_json
from repopulse.functions.text import (
    MESSAGE_MAX_CHARS,
    TITLE_MAX_CHARS,
    head_code_points,
    join_label_names,
)
from repopulse.functions.time import format_extracted_at, parse_api_time, round_hours, seconds_between
from repopulse.schemas import RAW_COMMIT_COLUMNS, RAW_ISSUE_COLUMNS, RAW_PULL_COLUMNS

LABELS = "array<struct<name: string>>"


def parsed_objects(feed: DataFrame) -> DataFrame:
    """Feed rows whose payload is a JSON object, with it as ``o``."""
    return with_json(feed.select("repo", "fetched_at", "payload"), "payload", "o").where(F.col("o").isNotNull())


def _landing() -> list[Column]:
    return [
        format_extracted_at(F.col("fetched_at")).alias("extracted_at"),
        F.col("fetched_at").alias("_fetched_at"),
        F.col("payload").alias("_payload"),
    ]


def commit_fields(objects: DataFrame) -> DataFrame:
    """Raw commit rows with version columns and ``_commit_date_text`` (the
    committer date when present, else the author date)."""
    o = F.col("o")
    authored = field(o, "commit.author.date")
    return objects.select(
        "repo",
        field(o, "sha").alias("sha"),
        field(o, "author.login").alias("author_login"),
        field(o, "commit.author.name").alias("author_name"),
        head_code_points(field(o, "commit.message"), MESSAGE_MAX_CHARS).alias("message"),
        authored.alias("committed_at"),
        *_landing(),
        F.coalesce(field(o, "commit.committer.date"), authored).alias("_commit_date_text"),
    )


def _with_hours(rows: DataFrame, end: str, name: str) -> DataFrame:
    """Add ``name``, the hours from creation to ``end``, and ``_updated_ts``."""
    return (
        rows.withColumns({
            "_seconds": seconds_between(F.col("created_at"), F.col(end)),
            "_updated_ts": parse_api_time(F.col("updated_at")),
        })
        .withColumn(name, round_hours("_seconds"))
        .drop("_seconds")
    )


def pull_request_fields(objects: DataFrame) -> DataFrame:
    """Raw pull-request rows (with ``updated_at``) plus version columns."""
    o = F.col("o")
    rows = objects.select(
        "repo",
        field(o, "number", "bigint").alias("pr_number"),
        head_code_points(field(o, "title"), TITLE_MAX_CHARS).alias("title"),
        field(o, "state").alias("state"),
        field(o, "user.login").alias("author_login"),
        *[field(o, c).alias(c) for c in ("created_at", "merged_at", "closed_at", "updated_at")],
        *[counter(o, c).alias(c) for c in ("review_comments", "commits", "additions", "deletions")],
        *_landing(),
    )
    return _with_hours(rows, "merged_at", "cycle_time_hours")


def issue_fields(objects: DataFrame) -> DataFrame:
    """Raw issue rows (with ``updated_at``) plus version columns.  Objects
    carrying a ``pull_request`` key, whatever its value, are pull requests
    listed by the issues endpoint and are left out."""
    o = F.col("o")
    rows = objects.where(~has_key(o, "pull_request")).select(
        "repo",
        field(o, "number", "bigint").alias("issue_number"),
        head_code_points(field(o, "title"), TITLE_MAX_CHARS).alias("title"),
        field(o, "state").alias("state"),
        field(o, "user.login").alias("author_login"),
        join_label_names(field(o, "labels", LABELS)).alias("labels"),
        *[field(o, c).alias(c) for c in ("created_at", "closed_at", "updated_at")],
        counter(o, "comments").alias("comments"),
        *_landing(),
    )
    return _with_hours(rows, "closed_at", "resolution_hours")


def commit_rows(feed: DataFrame) -> DataFrame:
    """:func:`commit_fields` of every landed commit object."""
    return commit_fields(parsed_objects(feed))


def pull_request_rows(feed: DataFrame) -> DataFrame:
    """:func:`pull_request_fields` of every landed pull-request object."""
    return pull_request_fields(parsed_objects(feed))


def issue_rows(feed: DataFrame) -> DataFrame:
    """:func:`issue_fields` of every landed issue object."""
    return issue_fields(parsed_objects(feed))


def raw_commit_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*RAW_COMMIT_COLUMNS)


def raw_pull_request_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*_with_updated_at(RAW_PULL_COLUMNS))


def raw_issue_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*_with_updated_at(RAW_ISSUE_COLUMNS))


def flatten_commits(feed: DataFrame) -> DataFrame:
    """One raw commit row per landed commit object, repeats kept."""
    return raw_commit_columns(commit_rows(feed))


def flatten_pull_requests(feed: DataFrame) -> DataFrame:
    """One raw pull-request row per landed object, with cycle time."""
    return raw_pull_request_columns(pull_request_rows(feed))


def flatten_issues(feed: DataFrame) -> DataFrame:
    """One raw issue row per landed issue object, pull requests excluded."""
    return raw_issue_columns(issue_rows(feed))


def _with_updated_at(columns: list[str]) -> list[str]:
    """Snapshot columns with the flattened ``updated_at`` text after
    ``closed_at``."""
    cols = list(columns)
    cols.insert(cols.index("closed_at") + 1, "updated_at")
    return cols


# Key field checked for each feed: the commit sha, else the item number.
KEY_FIELDS = {"commit_feed": ("sha", "string"), "pull_feed": ("number", "bigint"), "issue_feed": ("number", "bigint")}


def quarantine(feed: DataFrame, feed_name: str) -> DataFrame:
    """Landed rows that cannot be flattened or keyed, with a reason:
    ``invalid_json`` when the payload is not a JSON object, else
    ``missing_key`` when the key field is absent or null."""
    o = F.col("o")
    reason = F.when(o.isNull(), "invalid_json").when(field(o, *KEY_FIELDS[feed_name]).isNull(), "missing_key")
    return (
        with_json(feed.select("repo", "fetched_at", "payload"), "payload", "o")
        .select(F.lit(feed_name).alias("feed"), "repo", "fetched_at", "payload", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# Times that each feed's jobs read.
TIME_FIELDS = {
    "commit_feed": ("commit.author.date", "commit.committer.date"),
    "pull_feed": ("created_at", "updated_at", "merged_at", "closed_at"),
    "issue_feed": ("created_at", "updated_at", "closed_at"),
}


def unreadable_times(feed: DataFrame, feed_name: str) -> DataFrame:
    """One row per time in a payload that is there but cannot be read, with a
    reason; everything derived from it is NULL in the tables.

    ``not_a_time``: text of another form.  ``no_such_instant``: the right form
    but a date or hour that does not exist, such as 30 February.  JSON null
    and empty text mean "no time" and are not reported.
    """
    o = F.col("o")
    text = F.col("t")["value"]
    shaped = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)$")
    times = F.array(*[F.struct(F.lit(p).alias("field"), field(o, p).alias("value")) for p in TIME_FIELDS[feed_name]])
    return (
        parsed_objects(feed)
        .select("repo", "fetched_at", field(o, KEY_FIELDS[feed_name][0]).alias("item_key"), F.explode(times).alias("t"))
        .where((text != "") & parse_api_time(text).isNull())
        .select(
            F.lit(feed_name).alias("feed"), "repo", "item_key", "fetched_at", F.col("t")["field"].alias("field"),
            text.alias("value"), F.when(shaped, "no_such_instant").otherwise("not_a_time").alias("reason"),
        )
    )
