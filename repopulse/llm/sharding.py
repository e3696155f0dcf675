"""Rendezvous hashing of record keys over weighted shards.

Each record draws one number per shard from its key alone and goes to the
shard with the best draw.  Taking a shard away or adding one changes nothing
about the other draws, so only the records of that shard move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.position import hash_bucket, position_within


def shard_of(key: Column, weights: list[float]) -> Column:
    """Shard 0 to ``len(weights) - 1`` of ``key``; shard ``i`` gets a share in
    proportion to ``weights[i]`` (0: none).

    The best of ``ln(u) / weight`` wins, ``u`` being uniform in (0, 1] by key
    and shard; this makes the chance of winning exactly the weight's share.
    NULL keys all go to one shard.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")
    draws = [
        F.struct((F.ln((F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11) + 1) / F.lit(2.0**53)) / w).alias("draw"), F.lit(i).alias("shard"))
        for i, w in enumerate(weights)
        if w > 0
    ]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(records: DataFrame, key: str, shard: str = "shard", name: str = "slot") -> DataFrame:
    """Number the records of each shard 0, 1, ... by their key's hash.  Each
    shard is numbered in buckets, so it never has to fit one task."""
    order = F.xxhash64(F.col(key))
    return position_within(records, [shard], hash_bucket(order), [F.shiftrightunsigned(order, 1), F.col(key)], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt over 16 equal shards by ``doc_id``, with their slot
    there and the shard each would have if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * 16).alias("shard"),
    )
    placed = with_slots(docs, "doc_id").withColumn("grown_shard", shard_of(F.col("doc_id"), [1.0] * 17))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
