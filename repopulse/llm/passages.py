"""Remove passages that an earlier document already holds.

A word goes when it lies in a window of 50 words that also starts in a
document with a smaller id.  Comparing all windows would move eight bytes per
word of the corpus, so the work has two steps.  First every window is reduced
to an anchor, the smallest hash among the runs of 20 words inside it; equal
windows have equal anchors, and neighbours mostly share theirs.  Then only the
windows whose anchor occurs in several documents are compared, each with the
first document it starts in.

A document with the same words as an earlier one goes whole and takes no part
in the second step, so large groups of copies cost one comparison each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.words import WORD_BASE, Stretch, run_hashes, stretches, windows
from repopulse.session import stored

WINDOW, RUN = 50, 20


def anchored(part: Stretch, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of each window of a stretch."""
    at, window = windows(words, part.bounds, WINDOW)
    if not len(at):
        return at, window, window
    starts = np.arange(len(words) - RUN + 1)
    least, width, span = run_hashes(words, starts, starts + RUN, WORD_BASE), 1, WINDOW - RUN + 1
    while width < span:  # least of ``width`` runs from each place on
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return at, window, least[at]


def anchors(docs: DataFrame) -> DataFrame:
    """``anchor``, ``doc_id`` and ``whole``: the distinct anchors of each
    document, and one for its words as a whole (from 50 words on)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in stretches(batch.column(1)):
                words = part.hashes()
                at, _, anchor = anchored(part, words)
                text = np.searchsorted(part.bounds, at, "right") - 1
                new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])][: len(at)]
                long = np.flatnonzero(np.diff(part.bounds) >= WINDOW)
                whole = run_hashes(words, part.bounds[long], part.bounds[long + 1], WORD_BASE ^ 2)
                rows = np.r_[text[new], long] + part.first
                keys = np.r_[anchor[new], whole].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), batch.column(0).take(pa.array(rows)), pa.array(np.arange(len(rows)) >= new.sum())],
                    ["anchor", "doc_id", "whole"],
                )

    return docs.mapInArrow(run, f"anchor long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, whole boolean")


def repeated(keyed: DataFrame, key: str) -> DataFrame:
    """Each ``key`` found in several documents, and the ``first`` of them.
    Stored, so that a frequent key can be split in the join that follows."""
    found = keyed.groupBy(F.col(key).alias("of")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return stored(found.filter("first < last").select("of", "first"))


def candidate_windows(marked: DataFrame) -> DataFrame:
    """``window``, ``doc_id`` and ``at`` of the windows with a shared anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = np.unique(batch.column(2).flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
            for part in stretches(batch.column(1)):
                at, window, anchor = anchored(part, part.hashes())
                keep = np.isin(anchor, shared)
                at, window = at[keep], window[keep]
                text = np.searchsorted(part.bounds, at, "right") - 1
                columns = [pa.array(window.view(np.int64)), batch.column(0).take(pa.array(text + part.first)), pa.array((at - part.bounds[text]).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id", "at"])

    kind = marked.schema["doc_id"].dataType.simpleString()
    return marked.select("doc_id", "text", "shared").mapInArrow(run, f"window long, doc_id {kind}, at int")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` has ``doc_id`` (unique) and ``text``, besides other columns.
    Returns them as one column ``doc`` with ``kept``, the remaining words joined
    by single spaces, ``n_words`` and ``n_removed``.  A text that loses nothing keeps its words
    too; NULL has none.  Documents without ``doc_id`` lose nothing."""
    slim = docs.select("doc_id", "text")
    keyed = anchors(slim.filter("doc_id IS NOT NULL"))
    shared = repeated(keyed, "anchor")
    copy = F.max(F.col("whole") & (F.col("first") < F.col("doc_id")))
    per_doc = stored(
        keyed.join(shared, F.col("anchor") == F.col("of"))
        .groupBy(F.col("doc_id").alias("id"))
        .agg(copy.alias("copy"), F.collect_set(F.when(~F.col("whole"), F.col("anchor"))).alias("shared"))
    )
    first_copies = per_doc.filter("NOT copy AND size(shared) > 0").select("id", "shared")
    found = stored(candidate_windows(slim.join(first_copies, F.col("doc_id") == F.col("id"))))
    hits = (
        found.join(repeated(found, "window"), F.col("window") == F.col("of"))
        .filter("first < doc_id")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_list("at").alias("at"))
    )
    copies = per_doc.filter("copy").select("id", "copy", F.array().cast("array<int>").alias("at"))
    gone = stored(hits.select("id", F.lit(False).alias("copy"), "at").unionByName(copies))  # before the texts move again

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, places = batch.column(1).to_pylist(), batch.column(2)
            kept, counts = [], []
            for part in stretches(batch.column(0)):
                data = part.data.tobytes()
                for i, (a, b) in enumerate(zip(part.bounds, part.bounds[1:])):
                    row = part.first + i
                    stay = np.full(b - a, not copies[row])
                    at = places[row].values
                    if at is not None and len(at):
                        edge = np.zeros(b - a + 1, np.int64)
                        at = at.to_numpy()
                        np.add.at(edge, at, 1)
                        np.add.at(edge, at + WINDOW, -1)
                        stay &= np.cumsum(edge[:-1]) == 0
                    left = np.flatnonzero(stay) + a
                    kept.append(b" ".join([data[s:e] for s, e in zip(part.starts[left].tolist(), part.ends[left].tolist())]).decode())
                    counts.append((b - a, b - a - len(left)))
            n_words, n_removed = np.array(counts, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column(3), pa.array(kept, pa.string()), pa.array(n_words), pa.array(n_removed)], ["doc", "kept", "n_words", "n_removed"])

    whole = docs.select(F.struct("*").alias("doc"))
    joined = whole.join(gone, F.col("doc.doc_id") == F.col("id"), "left").select("doc.text", "copy", "at", "doc")
    return joined.mapInArrow(
        remove, f"doc {whole.schema['doc'].dataType.simpleString()}, kept string, n_words long, n_removed long"
    )


def trim(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages taken out of ``text``.  A text that
    loses nothing stays as it is; a document that loses all words goes."""
    found = without_repeats(docs).filter("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("doc.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def remove_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
