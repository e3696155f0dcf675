"""Taking landed API pages apart, and setting unreadable ones aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.json import field, with_json
from repopulse.operators import flatten

#: Per endpoint: the table its objects go to, how they are flattened, and the
#: field that identifies an object.
ENDPOINTS = {
    "commits": ("raw_commits", lambda o: flatten.raw_commit_columns(flatten.commit_fields(o)), "sha"),
    "pulls": ("raw_pull_requests", lambda o: flatten.raw_pull_request_columns(flatten.pull_request_fields(o)), "number"),
    "issues": ("raw_issues", lambda o: flatten.raw_issue_columns(flatten.issue_fields(o)), "number"),
}

PLACE = ["endpoint", "repo", "run_date", "page"]


def page_elements(pages: DataFrame) -> DataFrame:
    """The elements of every readable page and, whole, every unreadable one.

    An element has its ``position`` (from 1) and itself as ``o``.  A page is
    judged as a whole: if its text is not exactly one JSON array, it gives a
    single row with the text as ``body`` and a ``reason``, 'invalid_json' or
    'not_an_array'.  An empty page gives no rows.
    """
    read = with_json(pages.select(*PLACE, "fetched_at", "body"), "body", "__page", opening="")
    items = F.try_variant_get("__page", "$", "array<variant>")
    reason = F.when(F.col("__page").isNull(), "invalid_json").when(F.col("__items").isNull(), "not_an_array")
    return (
        read.withColumn("__items", items)
        .select(*PLACE, "fetched_at", reason.alias("reason"), F.when(F.col("__items").isNull(), F.col("body")).alias("body"),
                F.posexplode_outer("__items").alias("position", "o"))
        .where(F.col("position").isNotNull() | F.col("reason").isNotNull())
        .withColumn("position", F.col("position").cast("long") + 1)
    )


def unreadable_pages(elements: DataFrame) -> DataFrame:
    """The pages set aside, whole, with the reason."""
    return elements.where(F.col("reason").isNotNull()).select(*PLACE, "fetched_at", "body", "reason")


def page_objects(elements: DataFrame) -> DataFrame:
    """The JSON objects among the elements, as flattening takes them."""
    is_object = F.try_variant_get("o", "$", "map<string,variant>").isNotNull()
    return elements.where(is_object).select(*PLACE, "position", "fetched_at", F.lit(None).cast("string").alias("payload"), "o")


def page_items(objects: DataFrame) -> DataFrame:
    """Where each object came from, with its key as text."""
    key = F.lit(None).cast("string")
    for endpoint, (_, _, name) in ENDPOINTS.items():
        value = field(F.col("o"), name, "string" if name == "sha" else "bigint").cast("string")
        key = F.when(F.col("endpoint") == endpoint, value).otherwise(key)
    return objects.select(*PLACE, "position", key.alias("item_key"))
