"""Exact top-k search over vectors, block by block.

Vectors are dealt into ranges by their ids, and ranges into blocks.  A block
keeps its vectors (the forward index) and the greatest and least value of each
component.  These give, for every query, a bound on the scores in each block.
A query takes the blocks in order of their bounds and stops at the first one
that cannot reach its k-th best score so far, so the result is exact.

Queries and ranges meet in cells of bounded size, each a task's work; only the
k best of each query leave a cell.  How much the bounds save depends on how
alike a block's vectors are: on vectors without any structure nearly all
blocks are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.position import numbered
from repopulse.session import ensure_checkpoint_dir

SCALE = 256
BLOCK = 256
#: Vectors in a range: at most this many, and fewer if that makes too few
#: ranges to keep a cluster busy.  Queries in a batch: about this many.
RANGE, LEAST_RANGE, RANGES = 1 << 15, 1 << 10, 64
#: Floats hold whole numbers up to here exactly.
EXACT = 2.0**53


def whole_components(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector``, floor(scale * x) of each component as
    little-endian 64-bit numbers.  Vectors that are NULL or have a NULL, NaN
    or infinite component are left out."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # NULL: NaN
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            ends = np.cumsum(sizes)
            bad = np.r_[0, np.cumsum(~np.isfinite(values))]
            good = (bad[ends] == bad[ends - sizes]) & lists.is_valid().to_numpy(zero_copy_only=False)
            whole = np.floor(scale * np.where(np.isfinite(values), values, 0)).astype("<i8").tobytes()
            packed = [whole[8 * (b - n) : 8 * b] for b, n in zip(ends[good].tolist(), sizes[good].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), pa.array(packed, pa.binary())], ["id", "vector"])

    return vectors.mapInArrow(pack, "id long, vector binary")


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; a shorter one counts as ending in zeros."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(r.ljust(8 * width, b"\0") for r in rows), "<i8").reshape(len(rows), width)


def best_first(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, places: np.ndarray, k: int):
    """The ``k`` best of ``vectors`` for each query, as (query, vector,
    score), ties to smaller ids.  ``own`` is each query's own place, which
    does not count."""
    exact = queries.shape[1] * float(abs(queries).max(initial=0)) * float(abs(vectors).max(initial=0)) < EXACT
    if exact:
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    starts = np.arange(0, len(vectors), BLOCK)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    lowest = -np.inf if exact else np.iinfo(np.int64).min
    kth = np.full(len(queries), lowest, queries.dtype)
    who = np.empty(0, np.int64)
    what, score = who, np.empty(0, queries.dtype)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        block = order[active, turn]
        reach = bounds[active, block] >= kth[active]
        active, block = active[reach], block[reach]  # later bounds are no higher
        if not len(active):
            break
        found = [(who, what, score)]
        for b in np.unique(block):
            q, a = active[block == b], starts[b]
            scores = queries[q] @ vectors[a : a + BLOCK].T
            row, column = np.nonzero((scores >= kth[q, None]) & (own[q, None] != places[a : a + BLOCK]))
            found.append((q[row], column + a, scores[row, column]))
        who, what, score = map(np.concatenate, zip(*found))
        order_now = np.lexsort((ids[what], -score, who))
        who, what, score = who[order_now], what[order_now], score[order_now]
        first = np.searchsorted(who, who)
        keep = np.arange(len(who)) - first < k
        who, what, score = who[keep], what[keep], score[keep]
        full = np.flatnonzero(np.bincount(who, minlength=len(queries)) == k)
        kth[full] = score[np.searchsorted(who, full, "right") - 1]
    return who, what, score


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = SCALE) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` has ``id`` and ``vector`` (an array of numbers); ``is_query``
    is a condition on ``id``.  Returns ``query_id``, ``rank`` (from 1), ``id``
    and ``score``.  Products are taken between whole numbers (see
    :func:`whole_components`) and must fit into 64 bits.  Equal scores go to
    smaller ids; repeated rows count as rows of their own, also as queries;
    an empty table gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    placed = numbered(whole_components(vectors.select("id", "vector"), scale), [F.col("id"), F.col("vector")], "place").checkpoint()
    total, asked = placed.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    length = min(max(-(-total // RANGES), LEAST_RANGE), RANGE)
    ranges, batches = max(-(-total // length), 1), max(-(-asked // RANGE), 1)

    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    mine = (F.col("place") / length).cast("int")
    documents = placed.select(mine.alias("range"), each(batches).alias("batch"), "place", "id", "vector")
    queries = placed.where(is_query).select(
        each(ranges).alias("range"), F.pmod(F.xxhash64("place"), F.lit(batches)).cast("int").alias("batch"),
        F.col("place").alias("own"), F.col("id").alias("query_id"), F.col("vector").alias("query"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            right = right.sort_by("place")
            width = max(len(v) for c in (left["query"], right["vector"]) for v in c.to_pylist()) // 8
            own, places, ids = left["own"].to_numpy(), right["place"].to_numpy(), right["id"].to_numpy()
            who, what, score = best_first(matrix(left["query"], width), own, matrix(right["vector"], width), ids, places, k)
            columns = [own[who], left["query_id"].to_numpy()[who], ids[what], score.astype(np.int64)]
        else:
            columns = [np.empty(0, np.int64)] * 4
        return pa.table(columns, ["place", "query_id", "id", "score"])

    cell = ["range", "batch"]
    found = queries.groupBy(*cell).cogroup(documents.groupBy(*cell)).applyInArrow(search, "place long, query_id long, id long, score long")
    best = Window.partitionBy("place").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding the five with the highest inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_k(vectors, F.col("id") % 50 == 0, 5).withColumnRenamed("id", "vec_id")
