"""What landed payloads hold: their fields, with types and first appearance."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.operators.flatten import parsed_objects

TIME = re.compile(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.\d+)?Z", re.ASCII)
NAMES = {dict: "object", list: "array", bool: "boolean", int: "number", float: "number", type(None): "null"}
FOUND = "path string, type string, payloads long, first_fetched_at timestamp, last_fetched_at timestamp"


def kind(value: object) -> str:
    """The JSON type of a value; 'time' for text that names an instant."""
    if not isinstance(value, str):
        return NAMES[type(value)]
    match = TIME.fullmatch(value)
    try:
        return "time" if match and dt.datetime.fromisoformat(match[1]) else "string"
    except ValueError:
        return "string"


def fields(payload: dict) -> set[tuple[str, str]]:
    """Every path in a payload with its type: 'labels[].name', 'string'."""
    found, todo = set(), [("", payload)]
    while todo:
        path, value = todo.pop()
        inner = ([(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict)
                 else [(f"{path}[]", v) for v in value] if isinstance(value, list) else [])
        found.update((p, kind(v)) for p, v in inner)
        todo += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return found


def payload_fields(feed: DataFrame) -> DataFrame:
    """One row per path and type that occur in the payloads of a feed, with the
    number of rows that have it and when the first and last of them landed.

    The fields are not known beforehand, so payloads are walked in Python; a
    task passes on one row per path and type of each batch.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list] = {}
            for at, payload in zip(*(c.to_pylist() for c in batch.columns)):
                for key in fields(json.loads(payload)):
                    n, first, last = seen.get(key, (0, at, at))
                    seen[key] = [n + 1, min(first, at), max(last, at)]
            rows = [(*key, *value) for key, value in seen.items()]
            schema = pa.schema([("path", pa.string()), ("type", pa.string()), ("payloads", pa.int64()),
                                *((c, pa.timestamp("us", "UTC")) for c in ("first_fetched_at", "last_fetched_at"))])
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    return (
        parsed_objects(feed).select("fetched_at", "payload").mapInArrow(walk, FOUND)
        .groupBy("path", "type")
        .agg(F.sum("payloads").alias("payloads"), F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at"))
    )
