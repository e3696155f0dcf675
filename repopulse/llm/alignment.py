"""Align the tokens of two tokenizers over whole texts.

Tokenizer A cuts bytes, tokenizer B pieces of text; both cover the same bytes.
Where a token of A and one of B end together, a text can be cut; all tokens of
A and B between two cuts are linked.  One state vector walks through a whole
batch of documents: each lane holds a document's place in A and in B, and every
step moves all lanes on by the token that ends first, emits the groups that
close, and drops the lanes that are done.

How many documents link a pair of ids tells which token of B a token of A
usually corresponds to.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.packing import TokenIds, read_vocabulary
from repopulse.session import checkpoint_root

PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Characters tokenized at once; a longer text goes alone.
STRETCH = 1 << 20
#: A long document is walked in several lanes, which start about this many
#: tokens apart at a place where tokens end together.
LANE = 2048
#: Groups with more links than this are counted by distinct ids.
LARGE = 1 << 10
#: A table of up to this many pairs (40 bytes each) is broadcast.
BROADCAST_PAIRS = 1 << 21

ALIGNED = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


class Tokenizers:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, folder: str):
        self.folder = folder

    def __getstate__(self):
        return {"folder": self.folder}  # every task opens the files itself

    @cached_property
    def a(self):
        return TokenIds(read_vocabulary(self.folder), special=False)

    @cached_property
    def b(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=os.path.join(self.folder, PIECE_VOCABULARY))

    @cached_property
    def tokens_a(self) -> list[bytes]:
        return [self.a.encoding.decode_single_token_bytes(i) for i in range(self.a.encoding.n_vocab)]

    @cached_property
    def tokens_b(self) -> list[bytes]:
        size = self.b.get_piece_size()
        return [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(map(self.b.id_to_piece, range(size)))]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text with a space before it; none where a tokenizer
        does not give back the text."""
        raw = [f" {t}".encode() for t in texts]
        a = list(self.a.texts(pa.array(raw).cast(pa.string())))
        b = [np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)]
        for i, text in enumerate(texts):
            if not text or any(b"".join(map(table.__getitem__, ids.tolist())) != raw[i] for table, ids in ((self.tokens_a, a[i]), (self.tokens_b, b[i]))):
                a[i] = b[i] = np.empty(0, np.int64)
        return a, b


def lanes(ends_a: np.ndarray, ends_b: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where lanes start in A: at each document and, in long ones, at a common
    end near every ``LANE``-th token."""
    near = np.concatenate([np.arange(a + LANE, b - 32, LANE) for a, b in zip(bounds, bounds[1:])] or [bounds[:0]])
    tried = near[:, None] + np.arange(32)
    shared = ends_b[np.minimum(np.searchsorted(ends_b, ends_a[tried - 1]), len(ends_b) - 1)] == ends_a[tried - 1]
    found = shared.any(axis=1)
    return np.unique(np.r_[bounds[:-1], tried[found, shared.argmax(axis=1)[found]]])


def groups(ends_a: np.ndarray, ends_b: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The groups of linked tokens as rows (first in A, end in A, first in B,
    end in B), in order.  Tokens are given by where they end, counted through
    all documents; ``bounds`` are the documents' first tokens in A."""
    a = lanes(ends_a, ends_b, bounds)
    stop = np.r_[a[1:], len(ends_a)]
    b = np.searchsorted(ends_b, np.r_[0, ends_a][a], "right")
    first_a, first_b, out = a, b, []
    while len(a):
        left = ends_a[a] - ends_b[b]
        a, b = a + (left <= 0), b + (left >= 0)
        cut = left == 0
        out.append(np.stack([first_a[cut], a[cut], first_b[cut], b[cut]], axis=1))
        first_a, first_b = np.where(cut, a, first_a), np.where(cut, b, first_b)
        going = a < stop
        if not going.all():
            a, b, stop, first_a, first_b = (x[going] for x in (a, b, stop, first_a, first_b))
    found = np.concatenate(out or [np.empty((0, 4), np.int64)])
    return found[np.argsort(found[:, 0])]


def linked_pairs(ids_a: np.ndarray, ids_b: np.ndarray, found: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, pair (a * 2**32 + b) and number of links, once for each pair
    that a document links."""
    base = int(ids_b.max(initial=0)) + 1
    docs_base = base * (int(ids_a.max(initial=0)) + 1)
    n_a, n_b = found[:, 1] - found[:, 0], found[:, 3] - found[:, 2]
    links = n_a * n_b
    one, few = links == 1, (links > 1) & (links <= LARGE)
    size, wide = links[few], np.repeat(n_b[few], links[few])
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    a = np.r_[found[one, 0], np.repeat(found[few, 0], size) + at // wide]
    b = np.r_[found[one, 2], np.repeat(found[few, 2], size) + at % wide]
    keys = np.sort(np.r_[doc[one], np.repeat(doc[few], size)] * docs_base + ids_a[a] * base + ids_b[b])
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    keys, times = keys[new], np.diff(np.r_[new, len(keys)])
    many = links > LARGE
    if many.any():
        parts = [(keys, times)]
        for (a, a_end, b, b_end), d in zip(found[many], doc[many]):
            (x, n_x), (y, n_y) = (np.unique(i, return_counts=True) for i in (ids_a[a:a_end], ids_b[b:b_end]))
            parts.append(((d * docs_base + x[:, None] * base + y).ravel(), np.outer(n_x, n_y).ravel()))
        keys, times = map(np.concatenate, zip(*parts))
        keys, which = np.unique(keys, return_inverse=True)
        times = np.bincount(which, times).astype(np.int64)
    docs, pair = np.divmod(keys, docs_base)
    return docs, pair // base << 32 | pair % base, times


def written(ids_a: np.ndarray, ids_b: np.ndarray, found: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text (ids of A, '|', ids of B, ';'), and where each token
    starts in it."""
    count = len(ids_a) + len(ids_b)
    number, sign = np.empty(count, np.int64), np.full(count, ord(","), np.uint8)
    n_a, n_b = found[:, 1] - found[:, 0], found[:, 3] - found[:, 2]
    number[np.arange(len(ids_a)) + np.repeat(found[:, 2], n_a)] = ids_a
    number[np.arange(len(ids_b)) + np.repeat(found[:, 1], n_b)] = ids_b
    sign[found[:, 1] + found[:, 2] - 1] = ord("|")
    sign[found[:, 1] + found[:, 3] - 1] = ord(";")
    digits = np.array([f"{i}," for i in range(int(number.max(initial=0)) + 1)], "S")
    width = digits.dtype.itemsize
    sizes = np.char.str_len(digits)[number]
    starts = np.r_[0, np.cumsum(sizes)]
    text = digits.view(np.uint8).reshape(-1, width)[number].ravel()
    text = text[text != 0]
    text[starts[1:] - 1] = sign
    return text.tobytes(), starts


def aligned(texts: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Per text its ``id``, counts, the groups' digest and the linked pairs
    with their ``times``; see :func:`align` for texts without tokens."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).fill_null("").to_pylist()
            ends = np.cumsum([len(t) for t in texts])
            first = 0
            while first < len(texts):
                last = max(int(np.searchsorted(ends, (ends[first - 1] if first else 0) + STRETCH, "right")), first + 1)
                yield stretch(ids.slice(first, last - first), texts[first:last])
                first = last

    def stretch(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        a, b = tokenizers.encode(texts)
        (flat_a, size_a), (flat_b, size_b) = ((np.concatenate([np.empty(0, np.int64), *x], dtype=np.int64), np.array(list(map(len, x)))) for x in (a, b))
        ends_a, ends_b = (np.cumsum(np.array(list(map(len, t)))[flat]) for t, flat in ((tokenizers.tokens_a, flat_a), (tokenizers.tokens_b, flat_b)))
        bounds = np.r_[0, np.cumsum(size_a)]
        found = groups(ends_a, ends_b, np.unique(bounds)) if len(flat_a) else np.empty((0, 4), np.int64)
        doc = np.searchsorted(bounds, found[:, 0], "right") - 1
        docs, pair, times = linked_pairs(flat_a, flat_b, found, doc)
        text, starts = written(flat_a, flat_b, found)
        edges = starts[np.r_[0, np.cumsum(size_a + size_b)]]
        digests = [hashlib.sha256(text[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(edges, edges[1:])]
        count = lambda weights: np.bincount(doc, weights, len(texts)).astype(np.int64)
        n_links = (found[:, 1] - found[:, 0]) * (found[:, 3] - found[:, 2])
        lists = [pa.ListArray.from_arrays(pa.array(np.searchsorted(docs, np.arange(len(texts) + 1)).astype(np.int32)), pa.array(x)) for x in (pair, times)]
        columns = [ids, *map(pa.array, (size_a, size_b, count(None), count(n_links), digests)), *lists]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in ALIGNED.split(", ")])

    return texts.select("id", "text").mapInArrow(walk, ALIGNED)


def align(texts: DataFrame, folder: str | None = None) -> DataFrame:
    """Align both tokenizers over every text of ``texts`` (``id``, ``text``).

    ``folder`` holds the vocabularies (default: TOKENIZER_DIR).  Returns ``id``,
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links to the token
    of B that most documents link with the token of A), ``count_sum`` (the sum
    of these documents over all links) and ``groups_sha256``.  A text that is
    NULL or empty, or that a tokenizer changes, has zeros and an empty digest.
    Repeated rows are documents of their own.
    """
    spark = texts.sparkSession
    stored = f"{checkpoint_root(spark)}/alignments/{uuid.uuid4().hex}"
    aligned(texts, Tokenizers(folder or os.environ["TOKENIZER_DIR"])).withColumn("row", F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times")))
    counts = links.groupBy("pairs").agg(F.count(F.lit(1)).alias("held")).withColumn("a", F.shiftright("pairs", 32))
    counts.write.parquet(f"{stored}-pairs")
    counts = spark.read.parquet(f"{stored}-pairs")
    most = counts.groupBy("a").agg(F.max("held").alias("most"))  # one row per token of A
    table = counts.join(F.broadcast(most), "a").select("pairs", "held", (F.col("held") == F.col("most")).alias("best"))
    if counts.count() <= BROADCAST_PAIRS:
        table = F.broadcast(table)
    sums = links.join(table, "pairs").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("held")).alias("count_sum"))
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return rows.drop("pairs", "times").join(sums, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tokenizers aligned over all documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return align(documents).withColumnRenamed("id", "doc_id")
