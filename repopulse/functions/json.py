"""Reading JSON text with one exact parse.

A text is parsed once into Spark's VARIANT type.  Validity, key presence and
fields all come from that value, which also tells an absent key from a JSON
null: the flattened tables treat the two differently (an absent counter means
0, a null one stays NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def with_json(df: DataFrame, text: str, name: str, opening: str = "{") -> DataFrame:
    """Add ``name``: the JSON object in column ``text`` (or the array, with
    ``opening`` '[') as a VARIANT; NULL when the text is not exactly one.

    Of a key repeated within an object the last value counts.  The parser
    stops after the first value, so the text is parsed as the first element of
    an array whose second one is the text's hash: only a text with nothing
    behind its value leaves the hash in second place.  The task number, which
    the optimizer may not compute twice, keeps later filters from moving below
    the parse and repeating it.
    """
    if df.sparkSession.conf.get(REPEATED_KEYS_CONF) != "true":
        df.sparkSession.conf.set(REPEATED_KEYS_CONF, "true")
    seal = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), seal.cast("string"), F.lit("]")))
    whole = (F.try_variant_get("__json", "$[1]", "bigint") == F.col("__seal")) & (F.col("__task") >= 0)
    opens = F.ltrim(F.col(text), F.lit(" \t\r\n")).startswith(opening)
    return (
        df.withColumns({"__json": wrapped, "__seal": seal, "__task": F.spark_partition_id()})
        .withColumn(name, F.when(whole & opens, F.try_variant_get("__json", "$[0]", "variant")))
        .drop("__json", "__seal", "__task")
    )


def field(value: Column, path: str, kind: str = "string") -> Column:
    """The field at ``path`` (keys joined by '.') as ``kind``; NULL when it is
    absent, null or of another kind."""
    return F.try_variant_get(value, f"$.{path}", kind)


def has_key(value: Column, key: str) -> Column:
    """True when the object has ``key``, whatever its value (null included)."""
    return field(value, key, "variant").isNotNull()


def counter(value: Column, key: str) -> Column:
    """A counter field: its value when the key holds one, NULL when it holds
    null, 0 when the key is absent."""
    return F.when(has_key(value, key), field(value, key, "bigint")).otherwise(F.lit(0).cast("long"))
