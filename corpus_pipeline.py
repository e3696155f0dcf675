"""From raw documents to training sequences, stage by stage.

Documents that break the quality rules go, one of each group of near copies
stays, passages that earlier documents hold are taken out, sources are mixed
to their target weights, and what is left is packed into sequences.  Every
stage is written as Parquet and read again by the next one, so no plan grows
from stage to stage.  A run with a folder of its own can be started again
there: it goes on after the last complete stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import host_rules, mixing, near_copies, packing, passages
from repopulse.session import checkpoint_root
from repopulse.sources.tables import read_table, replace_table

WEIGHTS, VOLUME = [5, 2, 1], 1.5


def measured_again(docs: DataFrame) -> DataFrame:
    """``n_chars`` as it is after a change of texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what breaks the quality rules, judged with its source's record."""
    return host_rules.keep_good(docs)


def near_copies_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document holds."""
    return measured_again(passages.trim(docs))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut the sources to their target weights."""
    return measured_again(mixing.mix(docs, WEIGHTS, VOLUME))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_copies_join),
    ("substring dedup", repeated_passages),
    ("source mix", source_mix),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``.

    What lies between them is kept in ``folder``, by default a new one next to
    the session's checkpoints.  Stages that are complete there are read, not
    run again, so use a folder for one input only.
    """
    folder = folder or f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        table = f"{folder}/{number}"
        try:
            docs = read_table(spark, table)
        except FileNotFoundError:
            docs = replace_table(stage(spark, docs, sf_dir), table)
    return docs
