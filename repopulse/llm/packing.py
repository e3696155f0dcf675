"""Pack tokenised documents into sequences of fixed length, best fit first.

Planning needs only how many pieces of each length there are: a histogram
with one entry per length up to the sequence length, however large the
corpus.  Best fit runs over these counts and yields runs of slots ("pieces
ranked 40 to 99 among those of length 300 start at offset 900 of sequences
7000 to 7059").  Every piece then finds its slot by its rank within its length.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.position import hash_bucket, position_within
from repopulse.llm.words import BYTE_BASE, STRETCH, run_hashes, stretches
from repopulse.session import ensure_checkpoint_dir

CAPACITY = 2048
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"

#: How this vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct cuttings that a task keeps with their ids before starting anew.
KNOWN = 1_000_000


class TokenIds:
    """Token ids of whole texts by a byte-level BPE vocabulary (its tokens in
    base64 and their ids, line by line).

    Such a tokenizer never joins a visible character with a space after it,
    so a text may be cut there and each distinct cutting encoded once.  Cuts
    are made only after ASCII and Latin letters and signs; other scripts
    stay in longer cuttings, with the same ids.
    """

    def __init__(self, vocabulary: str, special: bool = True):
        """``special``: whether "<|endoftext|>" in a text is that one token."""
        import tiktoken

        self.special = special
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}
        special = {END_OF_TEXT: len(ranks)}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.sizes = np.zeros(len(ranks) + 1, np.int64)  # bytes of each token
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self.sizes[len(ranks)] = len(END_OF_TEXT)
        self.clear()

    def clear(self) -> None:
        """Forget all cuttings."""
        self.hashes, self.places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all") if self.special and END_OF_TEXT in text else self.encoding.encode_ordinary(text)

    def learn(self, hashes: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray, safe: np.ndarray) -> None:
        """Encode new cuttings.  ``safe`` ones may stand behind one another in
        one text; the tokens' lengths tell where each begins."""
        order = np.argsort(~safe, kind="stable")
        cuttings = [raw[a:b] for a, b in zip(starts[order].tolist(), ends[order].tolist())]
        joined = int(safe.sum())
        first = np.array(self.encode(b"".join(cuttings[:joined]).decode()), np.uint32)
        edges = np.r_[0, np.cumsum([len(c) for c in cuttings[:joined]], dtype=np.int64)]
        counts = np.diff(np.searchsorted(np.r_[0, np.cumsum(self.sizes[first])], edges))
        rest = [self.encode(c.decode()) for c in cuttings[joined:]]
        counts = np.r_[counts, np.array([len(x) for x in rest], np.int64)]
        new = np.arange(len(counts)) + len(self.offsets) - 1
        self.offsets = np.r_[self.offsets, self.offsets[-1] + np.cumsum(counts)]
        self.ids = np.r_[self.ids, first, np.fromiter(chain.from_iterable(rest), np.uint32)]
        at = np.searchsorted(self.hashes, hashes)
        places = np.empty(len(order), np.int64)
        places[order] = new
        self.hashes, self.places = np.insert(self.hashes, at, hashes), np.insert(self.places, at, places)

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; none for NULL."""
        for part in stretches(column, 2 * STRETCH):
            data = part.data
            last = np.r_[np.uint8(0), data[:-1]][: len(data)]
            ends_word = ((last > 0x20) & (last < 0x7F)) | ((last >= 0x80) & (np.r_[np.uint8(0), last[:-1]][: len(data)] == 0xC3))
            cut = (data == 0x20) & ends_word
            cut[part.texts[:-1][np.diff(part.texts) > 0]] = True
            starts = np.flatnonzero(cut)
            ends = np.r_[starts[1:], len(data)][: len(starts)]
            hashes, first, which = np.unique(run_hashes(data, starts, ends, BYTE_BASE), return_index=True, return_inverse=True)
            if len(self.hashes) > KNOWN:
                self.clear()
            at = np.searchsorted(self.hashes, hashes)
            known = np.r_[self.hashes, np.uint64(0)][at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
            if not known.all():
                new = first[~known]
                safe = (data[starts[new]] == 0x20) & np.r_[ends_word, False][ends[new]]
                self.learn(hashes[~known], data.tobytes(), starts[new], ends[new], safe)
                at = np.searchsorted(self.hashes, hashes)
            place = self.places[at][which] if len(at) else at
            count = self.offsets[place + 1] - self.offsets[place]
            to = np.r_[0, np.cumsum(count)]
            ids = self.ids[np.repeat(self.offsets[place] - to[:-1], count) + np.arange(to[-1])]
            bounds = to[np.searchsorted(starts, part.texts)]
            for a, b in zip(bounds, bounds[1:]):
                yield ids[a:b]


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids and a closing 0 into pieces that fit.

    ``docs`` has ``doc_id`` and ``text`` (NULL: empty).  A document longer
    than ``capacity`` gets whole pieces of that length behind a first one that
    holds the rest.  Returns ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers).
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(shared.value)
        for batch in batches:
            rows = []
            for row, ids in enumerate(encoder.texts(batch.column(1))):
                ids = np.append(ids, np.uint32(0)).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(row, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over ``counts`` of pieces by length.

    Returns runs ``(length, rank, count, sequence, offset)``: the ``count``
    pieces from ``rank`` on among those of ``length`` go to as many sequences
    from ``sequence`` on, all at ``offset``.  Sequences filled alike are kept
    as one run, so the work depends on the lengths, not on the pieces.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences
    free: list[int] = []
    runs, opened = [], 0

    def put_back(left: int, first: int, count: int) -> None:
        if left and count:
            if left not in room:
                bisect.insort(free, left)
            room.setdefault(left, []).append((first, count))

    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            at = bisect.bisect_left(free, length)
            if at < len(free):
                left = free[at]
                first, count = room[left].pop()
                if not room[left]:
                    del room[left], free[at]
            else:
                left, first = capacity, opened
                count = -(-todo // (capacity // length))
                opened += count
            each = left // length
            full = min(todo // each, count)
            some = todo - full * each if full < count else 0  # they share one more sequence
            for k in range(each):
                take = full + (k < some)
                if take:
                    runs.append((length, rank, take, first, capacity - left + k * length))
                    rank += take
            todo -= full * each + some
            put_back(left - each * length, first, full)
            put_back(left - some * length, first + full, int(some > 0))
            put_back(left, first + full + (some > 0), count - full - (some > 0))
    return runs


def packed(cuttings: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces."""
    counts = {r["length"]: r["count"] for r in cuttings.groupBy("length").count().collect()}  # one per length
    runs = cuttings.sparkSession.createDataFrame(
        plan(counts, capacity), "of long, rank long, count long, sequence long, offset long"
    )
    order = F.xxhash64("doc_id", "piece")
    ranked = position_within(
        cuttings, ["length"], hash_bucket(order), [F.shiftrightunsigned(order, 1), F.col("doc_id"), F.col("piece")], "__rank"
    )
    here = (F.col("length") == F.col("of")) & (F.col("__rank") >= F.col("rank")) & (F.col("__rank") < F.col("rank") + F.col("count"))
    return (
        ranked.join(F.broadcast(runs), here)  # its size depends on the capacity alone
        .withColumn("sequence_id", F.col("sequence") + F.col("__rank") - F.col("rank"))
        .select(*cuttings.columns, "sequence_id", "offset")
    )


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text, from ``folder`` or else TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def pack(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document goes."""
    ensure_checkpoint_dir(docs.sparkSession)
    return packed(pieces(docs, vocabulary or read_vocabulary()).checkpoint())


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
