"""Mix sources to target weights with a low-discrepancy schedule.

A source's shuffled documents, laid end to end, are cut into blocks of at most
``BLOCK`` words, and shorter ones if the source would have few of them.  The mix
is a row of slots for one block each.  Slot ``i`` takes the point ``frac(i *
golden ratio)``, which looks up its source in the cumulative numbers of blocks
that the targets ask for; such points fill every interval almost evenly, so any
stretch of the schedule holds the sources in about their target shares.  A
source's slots take its blocks in turn, starting over when they run out.

The schedule grows with the data, so a source meets its target however large
the others are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.position import hash_bucket, numbered, position_within
from repopulse.session import ensure_checkpoint_dir

#: Most words in a block, and the blocks that a smaller source is cut into.
BLOCK, LEAST_BLOCKS = 1024, 256

#: Cells of the unit interval in which a slot looks for its source, besides one
#: for each source.
CELLS = 4096

#: Parts of a slot in which the sources' shares of the schedule are counted.
UNITS = 1 << 20

GOLDEN = (math.sqrt(5) - 1) / 2


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\u000b\f\r"))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sized: DataFrame, weights: list[float], volume: float, repeats: int) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``turn`` (its place
    in the order below), ``weight``, ``target``, ``block_size``.

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    ``volume`` times the total size by weight.  No target exceeds ``repeats``
    times its source; what is cut off goes to the others by weight.
    """
    if not 0 < volume <= repeats:
        raise ValueError("volume must be above 0 and at most repeats")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("turn") % len(weights) + 1).cast("int"))
    sources = numbered(sources, [F.col("source").asc_nulls_last()], "turn").withColumn("weight", by_turn).checkpoint()
    limit = F.col("source_size") * repeats
    total = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1.0
    while level > before:  # sources reach their limit one after another; the level only rises
        full = limit <= F.col("weight") * level
        taken, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (total - (taken or 0)) / free if free else level
    sources = sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))
    return sources.withColumn("block_size", F.greatest(F.lit(1), F.least(F.lit(BLOCK), F.floor(F.least("source_size", "target") / LEAST_BLOCKS))))


def block_uses(targets: DataFrame, repeats: int) -> DataFrame:
    """How often the schedule uses each block: ``source``, ``block``, ``uses``."""
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / F.col("block_size"))
    asked = targets.filter("target > 0").withColumns({"blocks": blocks, "share": F.round(F.col("target") / F.col("source_size") * blocks * UNITS).cast("long")})
    total, sources = asked.agg(F.sum("share"), F.count(F.lit(1))).first()
    total = total or 0
    count = math.ceil(total / UNITS)
    shares = position_within(asked, [], F.floor(F.col("turn") / 1024), [F.col("turn")], "low", F.col("share")).select(
        "source", "blocks", "low", (F.col("low") + F.col("share")).alias("high")
    )
    unit = (CELLS + sources) / max(total, 1)
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * unit), F.floor(F.col("high") * unit))))
    turn = F.col("id") + 1
    far = F.floor(turn / 65536) * F.lit(GOLDEN * 65536 % 1)  # keeps the fraction exact in long schedules
    points = spark.range(count).select("id", ((far + turn % 65536 * F.lit(GOLDEN)) % 1 * total).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * unit))
    found = points.join(cells, "cell").filter("point >= low AND point < high").select("id", "source", "blocks")
    step = max(count // 256, 1)
    turns = position_within(found, ["source"], F.floor(F.col("id") / step), [F.col("id")], "turn")
    return (
        turns.filter(F.col("turn") < F.col("blocks") * repeats)
        .groupBy("source", (F.col("turn") % F.col("blocks")).alias("block"))
        .agg(F.count(F.lit(1)).alias("uses"))
    )


def mixed(sized: DataFrame, weights: list[float], volume: float, repeats: int = 2) -> DataFrame:
    """What a mix takes of each document.

    ``sized`` has ``key``, ``source`` and ``size`` (words, 0 allowed) and is
    read several times, so pass a stored table.  Returns these with
    ``source_size``, ``target`` (its source's) and ``copies``: for each use
    of the document, the words taken from its start.  Only the document at a
    source's last block boundary is ever cut.  Equal keys are told apart by
    chance order but take their own places.
    """
    targets = source_targets(sized, weights, volume, repeats).checkpoint()
    uses = block_uses(targets, repeats)
    about = targets.select(F.col("source").alias("of"), "source_size", "target", "block_size")
    shuffled = F.xxhash64("key", F.lit("shuffle"))
    laid = position_within(
        sized, ["source"], hash_bucket(shuffled), [F.shiftrightunsigned(shuffled, 1), F.col("key")], "start", F.col("size")
    ).join(about, F.col("source").eqNullSafe(F.col("of"))).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    length = F.col("block_size")
    end = F.col("start") + F.col("size")
    parts = laid.filter("size > 0").select(
        "row", "source", "start", end.alias("end"), "block_size", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length))).alias("block")
    )
    same = parts["source"].eqNullSafe(uses["source"]) & (parts["block"] == uses["block"])
    overlap = F.least("end", (parts["block"] + 1) * length) - F.greatest("start", parts["block"] * length)
    taken = (
        parts.join(uses, same)
        .groupBy("row")
        .agg(*[F.sum(F.when(F.col("uses") > n, overlap).otherwise(0)).cast("long").alias(f"copy{n}") for n in range(repeats)])
    )
    copies = F.filter(F.array(*[F.coalesce(f"copy{n}", F.lit(0).cast("long")) for n in range(repeats)]), lambda n: n > 0)
    return (
        laid.join(taken, "row", "left")
        .withColumn("copies", copies)
        .select("key", "source", "size", "source_size", "target", "copies")
    )


def mix(docs: DataFrame, weights: list[float], volume: float, repeats: int = 2) -> DataFrame:
    """The mixed documents: a row of ``docs`` for each use of a document, with
    the ``text`` that the mix takes.  ``docs`` is a stored table with
    ``doc_id``, ``source`` and ``text``; rows with one ``doc_id`` are used
    alike, and documents without a word are left out."""
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_count(F.col("text"))
    sized = docs.select(F.col("doc_id").alias("key"), "source", words.alias("size")).checkpoint()
    uses = mixed(sized, weights, volume, repeats).groupBy("key").agg(F.max("copies").alias("copies"))
    parts = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    start = F.array_join(F.slice(parts, F.lit(1), F.col("taken").cast("int")), "")
    used = docs.select(F.struct("*").alias("doc"), F.col("text"), words.alias("words")).join(uses, F.col("doc.doc_id").eqNullSafe(F.col("key")))
    used = used.withColumn("taken", F.explode("copies")).withColumn("cut", F.when(F.col("taken") < F.col("words"), start).otherwise(F.col("text")))
    return used.select(*[F.col("cut").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every
    document, its sources weighing 5, 2, 1 in turn, each used twice at most."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select(F.col("doc_id").alias("key"), "source", word_count(F.col("text")).alias("size")).checkpoint()
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda a, n: a + n)
    return mixed(sized, [5, 2, 1], 1.5).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", taken.alias("taken")
    )
