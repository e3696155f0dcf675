"""Ranked lexical search, with the terms dealt to successive owners.

Documents are dealt into buckets, and the searched items travel in bundles.
For each bucket a bundle visits the owners of the terms one after another, the
rare terms' owner first.  It carries a sparse table of scores: an owner adds
its terms' contributions, whole numbers, and drops the documents that can no
longer be among the bucket's k best, given the most that later owners may add.
The best of all buckets are ranked at the end.

Terms are told apart by 64-bit hashes; that one of 100,000 searched terms
shares its hash with one of a billion others has a chance of 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.time import idiv
from repopulse.llm.words import stretches
from repopulse.session import ensure_checkpoint_dir

#: Bytes that part terms: all ASCII signs but letters and digits.
GAP = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

#: Owners by how many of N documents hold their terms: up to N / 64, up to N / 8, more.
OWNERS = (64, 8)
BUCKET, BUNDLE = 1 << 14, 256
#: Searched terms are marked in a table of this many bits, whatever their number.
MARKS = 1 << 24
#: No term adds more than this times its weight.
MOST = 10**6

SCORES = "bundle int, bucket int, item long, row long, id long, score long"


def counted_terms(texts: DataFrame, marks: np.ndarray | None = None) -> DataFrame:
    """``id``, ``n`` (terms with repeats), ``terms`` (hashes) and ``times`` of
    every text with a term; given ``marks``, only the terms marked there."""
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = None if shared.value is None else np.unpackbits(shared.value).view(bool)
        for batch in batches:
            for part in stretches(batch.column(1), gap=GAP):
                sizes = np.diff(part.bounds)
                text, term = part.text_of_word(), part.hashes(lower=True)
                if marked is not None:
                    known = marked[term >> np.uint64(40)]
                    text, term = text[known], term[known]
                order = np.lexsort((term, text))
                text, term = text[order], term[order]
                first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (term[1:] != term[:-1])][: len(text)])
                times = np.diff(np.r_[first, len(text)]).astype(np.int32)
                ends = np.searchsorted(text[first], np.arange(len(sizes) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(a)) for a in (term[first].view(np.int64), times)]
                ids = batch.column(0).slice(part.first, len(sizes))
                out = pa.RecordBatch.from_arrays([ids, pa.array(sizes), *lists], ["id", "n", "terms", "times"])
                yield out.filter(pa.array(sizes > 0))

    return texts.select("id", "text").mapInArrow(count, "id long, n long, terms array<long>, times array<int>")


def postings(counted: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per text and term, with ``term`` and ``times``."""
    return counted.select(*columns, F.inline(F.arrays_zip("terms", "times"))).withColumnRenamed("terms", "term")


def visit(k: int):
    """What happens when a bundle, with its scores so far, meets one owner's
    postings of a bucket."""

    def add(key: tuple, bundle: pa.Table, owned: pa.Table) -> pa.Table:
        column = lambda table, name: table[name].to_numpy().astype(np.int64)
        so_far, asks, rests = (bundle.filter(pc.is_valid(bundle[name])) for name in ("row", "term", "rest"))
        rests = rests.sort_by("item")
        items, rest = column(rests, "item"), column(rests, "rest")
        rows, place = np.unique(np.r_[column(so_far, "row"), column(owned, "posted")], return_inverse=True)
        ids = np.empty(len(rows), np.int64)
        ids[place] = np.r_[column(so_far, "id"), column(owned, "posted_id")]
        scores = np.zeros((len(items), len(rows)), np.int64)
        scores[np.searchsorted(items, column(so_far, "item")), place[: len(so_far)]] = column(so_far, "score")
        order = np.argsort(column(owned, "owned_term"), kind="stable")
        terms, gain, at = column(owned, "owned_term")[order], column(owned, "gain")[order], place[len(so_far) :][order]
        asked = column(asks, "term")
        runs = zip(np.searchsorted(terms, asked), np.searchsorted(terms, asked, "right"))
        for item, times, (a, b) in zip(np.searchsorted(items, column(asks, "item")), column(asks, "times"), runs):
            scores[item, at[a:b]] += times * gain[a:b]  # a document has a term once
        least = np.ones(len(items), np.int64)
        if len(rows) > k:
            least = np.maximum(np.partition(scores, len(rows) - k, axis=1)[:, len(rows) - k] - rest, 1)
        item, row = np.nonzero(scores >= least[:, None])
        if not rest.any():  # all owners visited: of equal scores only the first count
            order = np.lexsort((row, ids[row], -scores[item, row], item))
            order = order[np.arange(len(item)) - np.searchsorted(item, item) < k]
            item, row = item[order], row[order]
        fixed = [np.full(len(item), part.as_py(), np.int32) for part in key]
        return pa.table([*fixed, items[item], rows[row], ids[row], scores[item, row]], ["bundle", "bucket", "item", "row", "id", "score"])

    return add


def ranked(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents for each item, with a score above 0.

    Both tables have ``id`` and ``text``.  Returns ``item_id``, ``rank`` (from
    1), ``id`` and ``score``; equal scores go to smaller ids.  Terms are runs
    of letters and digits, ASCII letters in lower case; a NULL text has none.
    Repeated rows count as documents, or items, of their own.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    asked = counted_terms(items).withColumn("item", F.monotonically_increasing_id()).checkpoint()
    slots = postings(asked).select(F.shiftrightunsigned("term", 40).alias("slot")).distinct()
    marks = np.zeros(MARKS, bool)
    marks[[r.slot for r in slots.toLocalIterator()]] = True  # at most one per bit
    counted = counted_terms(documents, np.packbits(marks)).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    n_items = asked.count()

    held = postings(counted).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2).cast("double") / (2 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") * share > n_docs).cast("int") for share in OWNERS)
    weights = postings(asked).select("term").distinct().join(held, "term").select("term", weight.alias("w"), owner.alias("owner")).checkpoint()

    buckets, bundles = max(-(-n_docs // BUCKET), 1), max(-(-n_items // BUNDLE), 1)
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    travel = lambda df: df.withColumns({"bundle": dealt("item", bundles), "bucket": each(buckets)})
    asks = postings(asked, "item").join(weights, "term").select("item", "term", "times", "w", "owner").checkpoint()
    m = 75 + idiv(25 * F.col("n") * n_docs, F.lit(n_terms))
    times = F.col("times").cast("long")
    gain = F.col("w") * idiv(times * 1_000_000_000, 1000 * times + 12 * F.col("m"))
    cell = ["bundle", "bucket"]
    scores = documents.sparkSession.createDataFrame([], SCORES)
    for number in range(len(OWNERS) + 1):
        mine = F.col("owner") == number
        owned = (
            postings(counted, dealt("row", buckets).alias("bucket"), F.col("row").alias("posted"), F.col("id").alias("posted_id"), m.alias("m"))
            .join(weights.where(mine), "term")
            .select(each(bundles).alias("bundle"), "bucket", "posted", "posted_id", F.col("term").alias("owned_term"), gain.alias("gain"))
        )
        most = F.sum(F.when(F.col("owner") > number, F.col("times") * F.col("w") * MOST).otherwise(0))
        rests = asks.groupBy("item").agg(most.alias("rest"))
        bundle = (
            scores.unionByName(travel(asks.where(mine).select("item", "term", "times")), allowMissingColumns=True)
            .unionByName(travel(rests), allowMissingColumns=True)
        )
        scores = bundle.groupBy(*cell).cogroup(owned.groupBy(*cell)).applyInArrow(visit(k), SCORES)
    best = Window.partitionBy("item").orderBy(F.col("score").desc(), "id", "row")
    return (
        scores.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .join(asked.select("item", F.col("id").alias("item_id")), "item")
        .select("item_id", "rank", "id", "score")
    )


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that suit each benchmark item best."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")
    return ranked(documents, items, 20).withColumnRenamed("id", "doc_id")
