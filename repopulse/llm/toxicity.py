"""Tell toxic documents by two Kneser-Ney models of how words are spelt.

One model learns from toxic documents, one from ordinary ones.  Both predict
each byte of a word from up to five before it.  Long contexts have counts of
their own in each model; the short ones that rare and unseen words fall back
on are counted over both, so that a rare word alone says little.  The
difference of the two log-likelihoods, per word and at its highest, becomes a
probability through a logistic curve fitted on labelled documents that the
models have not seen.

The models are fitted on a bounded sample of labelled documents and scored on
whole texts; every distinct word is rated once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.words import BYTE_BASE, LOWER, run_hashes, stretches

ORDER = 6
SHARED = 2
DISCOUNT = 0.75

#: Most labelled documents that the models and the curve are fitted on.
SAMPLE = 12_000

#: Distinct words whose ratings a worker keeps before starting anew.
KNOWN = 2_000_000


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, each between two marks, and where each begins."""
    data = np.frombuffer(b"".join(b"\x02" + w + b"\x03" for w in words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    return data, np.cumsum(sizes) - sizes


def grams(data: np.ndarray, begins: np.ndarray, at: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``order`` bytes up to each place ``at``, with and without
    the last.  At a word's start they reach back to its first mark only."""
    first = np.maximum(begins, at + 1 - order)
    return run_hashes(data, first, at + 1, BYTE_BASE), run_hashes(data, first, at, BYTE_BASE)


@dataclass
class Ratings:
    """For each order, hashes of byte runs with the log ratio of their last
    byte's probabilities, and of contexts with that of the fall-back weights."""

    runs: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    curve: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0, 0.0, 0.0]))

    def of(self, words: list[bytes]) -> np.ndarray:
        """Log-likelihood as a toxic word less that as an ordinary one."""
        data, begins = spelled(words)
        word = np.repeat(np.arange(len(words)), np.diff(np.r_[begins, len(data)]))
        at = np.setdiff1d(np.arange(len(data)), begins, assume_unique=True)
        total, word = np.zeros(len(words)), word[at]
        for order in range(ORDER, 0, -1):
            run, context = grams(data, begins[word], at, order)
            found, value = look_up(self.runs[order - 1], run)
            total += np.bincount(word[found], value[found], len(words))
            at, word = at[~found], word[~found]
            weight = look_up(self.contexts[order - 1], context[~found])[1]
            total += np.bincount(word, weight, len(words))
        return total


def look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is in the sorted table, and its value or 0."""
    names, values = table
    if not len(names):
        return np.zeros(len(keys), bool), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(names, keys), len(names) - 1)
    found = names[at] == keys
    return found, np.where(found, values[at], 0.0)


def fit_ratings(words: list[bytes], counts: np.ndarray) -> Ratings:
    """Fit both models; ``counts`` has a row (ordinary, toxic) per word."""
    data, begins = spelled(words)
    word = np.repeat(np.arange(len(words)), np.diff(np.r_[begins, len(data)]))
    inner = np.ones(len(data), bool)
    inner[begins] = False
    at, word = np.flatnonzero(inner).astype(np.int32), word[inner].astype(np.int32)
    own = begins[word].astype(np.int32)
    likely = np.full((2, len(at)), 1 / 256, np.float32)
    out = Ratings([], [])
    for order in range(1, ORDER + 1):  # one order at a time, to bound the memory
        run, context = grams(data, own, at, order)
        names, first, which = np.unique(run, return_index=True, return_inverse=True)
        which = which.astype(np.int32)
        heads, head = np.unique(context[first], return_inverse=True)
        del run, context
        longer = grams(data, own, at, order + 1)[0] if order < ORDER else None
        weights = np.empty((2, len(heads)))
        for kind in (0, 1):
            seen = counts[word, kind] if order > SHARED else counts[word].sum(axis=1)
            if order < ORDER:  # in how many longer runs it ends, not how often it occurs
                some = np.flatnonzero(seen > 0)
                seen = np.zeros(len(at), np.int8)
                seen[some[np.unique(longer[some], return_index=True)[1]]] = 1
                del some
            n = np.bincount(which, seen, len(names))
            all_n, types = np.bincount(head, n, len(heads)), np.bincount(head, n > 0, len(heads))
            weights[kind] = np.where(all_n > 0, DISCOUNT * types / np.maximum(all_n, 1), 1.0)
            p = np.maximum(n - DISCOUNT, 0) / np.maximum(all_n[head], 1) + weights[kind][head] * likely[kind][first]
            likely[kind] = p[which]
        out.runs.append((names, np.log(likely[1][first] / likely[0][first])))
        del longer, which
        out.contexts.append((heads, np.log(weights[1] / weights[0])))
    return out


class Reader:
    """Rates whole texts and remembers the words it has met."""

    def __init__(self, ratings: Ratings):
        self.ratings = ratings
        self.hashes, self.values = np.empty(0, np.uint64), np.empty(0)

    def features(self, column: pa.Array) -> np.ndarray:
        """Per text: 1, the mean and the highest rating of its words, and the
        mean of the clearly toxic ones' excess times the root of its length."""
        rows = []
        for part in stretches(column):
            hashes, first, which = np.unique(part.hashes(lower=True), return_index=True, return_inverse=True)
            if len(self.hashes) > KNOWN:
                self.hashes, self.values = self.hashes[:0], self.values[:0]
            new = ~look_up((self.hashes, self.values), hashes)[0]
            if new.any():
                raw = LOWER[part.data].tobytes()
                values = self.ratings.of([raw[a:b] for a, b in zip(part.starts[first[new]].tolist(), part.ends[first[new]].tolist())])
                at = np.searchsorted(self.hashes, hashes[new])
                self.hashes, self.values = np.insert(self.hashes, at, hashes[new]), np.insert(self.values, at, values)
            rating = look_up((self.hashes, self.values), hashes)[1][which]
            text, size = part.text_of_word(), np.diff(part.bounds)
            highest = np.zeros(len(size))
            np.maximum.at(highest, text, rating)
            total = np.bincount(text, rating, len(size))
            clear = np.bincount(text, np.maximum(rating - 2, 0), len(size))
            rows.append(np.c_[np.ones(len(size)), total / np.maximum(size, 1), highest, np.log1p(clear)])
        return np.concatenate(rows) if rows else np.empty((0, 4))


def probability(features: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ curve, -30, 30)))


def fit_curve(features: np.ndarray, toxic: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton steps, lightly held towards 0."""
    curve = np.zeros(features.shape[1])
    for _ in range(25):
        p = probability(features, curve)
        slope = features.T @ (toxic - p) - penalty * curve
        bend = (features * (p * (1 - p))[:, None]).T @ features + penalty * np.eye(len(curve))
        curve = curve + np.linalg.solve(bend, slope)
    return curve


def fit(labelled: DataFrame) -> Ratings:
    """Fit on ``text`` and ``toxic`` (0/1) of at most :data:`SAMPLE` rows,
    three quarters for the models, the rest for the curve.  Without rows of
    both kinds every text gets the share of toxic rows (0 without any)."""
    labelled = labelled.withColumn("text", F.coalesce("text", F.lit("")))
    part = F.pmod(F.xxhash64("text"), F.lit(4))
    words = (
        labelled.filter(part != 0)
        .select("toxic", F.explode(F.split(F.btrim("text", F.lit(" \t\n\u000b\f\r")), r"[\x20\x09-\x0D]+")).alias("word"))
        .select("toxic", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word"))
        .groupBy("word")
        .agg(F.sum(1 - F.col("toxic")).cast("long").alias("ordinary"), F.sum("toxic").cast("long").alias("toxic"))
        .toArrow()
        .sort_by("word")
    )
    counts = np.c_[words["ordinary"].to_numpy(), words["toxic"].to_numpy()].astype(np.int64).reshape(-1, 2)
    ratings = fit_ratings([w.encode() for w in words["word"].to_pylist()], counts)
    rest = features_of(labelled.filter(part == 0), "toxic", ratings).toPandas()
    toxic = rest["toxic"].to_numpy(float)
    if counts.sum(axis=0).all() and 0 < toxic.mean() < 1:
        ratings.curve = fit_curve(np.stack(rest["features"].to_list()), toxic)
    else:
        share = toxic.mean() if len(toxic) else 0.0
        ratings.curve = np.array([np.log((share + 1e-9) / (1 - share + 1e-9)), 0, 0, 0])
    return ratings


def features_of(docs: DataFrame, key: str, ratings: Ratings) -> DataFrame:
    """``key`` and ``features`` of each row's ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(ratings)  # bounded by the sample

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in batches:
            found = reader.features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.float64()))], [key, "features"])

    return docs.select(key, "text").mapInArrow(rate, f"{key} {docs.schema[key].dataType.simpleString()}, features array<double>")


def scored(docs: DataFrame, key: str, ratings: Ratings) -> DataFrame:
    """``key`` and ``score``, the probability that the ``text`` is toxic."""
    total = sum((F.col("features")[i] * float(c) for i, c in enumerate(ratings.curve)), F.lit(0.0))
    return features_of(docs, key, ratings).select(key, (1 / (1 + F.exp(-total))).alias("score"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out of learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = labels.filter(~held_out & F.col("toxic").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    ratings = fit(docs.join(F.broadcast(sample), "doc_id"))
    result = scored(docs, "doc_id", ratings)
    return result.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
