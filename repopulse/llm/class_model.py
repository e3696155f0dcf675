"""Score texts with a class-based bigram model.

The probability of a word is that of its class after the class before it,
times that of the word within its class.  Classes come from exchange
clustering: a word moves to another class where that raises the likelihood of
all word pairs of the corpus under the class bigrams.

Common words move one by one, rarer ones together with all rare words of the
same ending, so what a task holds is bounded.  Every pair of neighbouring words
counts.  The pairs are added up once and kept by word, so that a round of moves
reads a table much smaller than the corpus and shuffles nothing.  Word counts
cover every word of the corpus and stay in a table; rare words of the scored
texts meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.words import BYTE_BASE, LOWER, Stretch, run_hashes, stretches
from repopulse.session import ensure_checkpoint_dir

#: Words whose counts every task knows; the rest are looked up in a join.
COMMON = 1 << 18
#: Endings that group the other words.
ENDINGS = 1 << 12
#: What moves between classes: a text's end, a common word or an ending.
END, UNITS = 0, 1 + COMMON + ENDINGS
CLASSES = 64

#: Parts that the word pairs are kept in, by unit.
BLOCKS = 1024
PAIR = np.dtype([("unit", "<i4"), ("near", "<i4"), ("n", "<i8")])
#: Rounds of moves at most, and the growth of the likelihood that ends them.
ROUNDS, GROWTH = 24, 0.01
#: Words dealt out over the classes at the start; the others begin in the last class.
DEALT = 8 * CLASSES
#: Gain that a move must bring: what it costs to name a word's class.  Without
#: it, words seen once or twice follow their few neighbours by chance.
LEAST_GAIN = np.log(CLASSES)

ADD = 0.5


def endings(part: Stretch) -> np.ndarray:
    """Group of each word's last three bytes."""
    data = LOWER[part.data]
    return (run_hashes(data, np.maximum(part.starts, part.ends - 3), part.ends, BYTE_BASE) % np.uint64(ENDINGS)).astype(np.int64)


@dataclass
class Lexicon:
    """Common words, sorted by hash, with their rank by frequency and count."""

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray

    def units(self, part: Stretch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Unit of every token of a stretch, ends included; the words' hashes,
        their places among the tokens, and their counts (-1: not common)."""
        words = part.hashes(lower=True)
        at = np.minimum(np.searchsorted(self.hashes, words), max(len(self.hashes) - 1, 0))
        common = self.hashes[at] == words if len(self.hashes) else np.zeros(len(words), bool)
        place = np.arange(len(words)) + part.text_of_word()
        units = np.full(len(words) + len(part.bounds) - 1, END)
        units[place] = np.where(common, self.ranks[at] + 1 if len(self.hashes) else 0, 1 + COMMON + endings(part))
        return units, words, place, np.where(common, self.counts[at] if len(self.hashes) else 0, -1)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``count`` of every word of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(p.hashes(lower=True), endings(p)) for p in stretches(batch.column(0))] or [(np.empty(0, np.uint64), np.empty(0, np.int64))]
            words, ending = (np.concatenate(x) for x in zip(*found))
            word, first, count = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending[first]), pa.array(count)], ["word", "ending", "count"])

    rows = texts.mapInArrow(run, "word long, ending long, count long")
    return rows.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("count").alias("count"))


def added_up(pairs: np.ndarray) -> np.ndarray:
    """Rows of ``PAIR`` with one row for each unit and neighbour, sorted."""
    key = pairs["unit"].astype(np.int64) << 32 | pairs["near"]
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    out = pairs[order[first]]
    if len(out):
        out["n"] = np.add.reduceat(pairs["n"][order], first)
    return out


def neighbours(texts: DataFrame, lexicon) -> DataFrame:
    """``block`` and ``pairs``: who stands beside whom in ``text``, and how
    often.  Each unit lies in one block with all its neighbours; ``near`` is
    twice the neighbour's unit, plus one if it follows.  A block's rows lie
    together in one partition."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, PAIR)]
            for part in stretches(batch.column(0)):
                units = lexicon.value.units(part)[0]
                before = np.r_[END, units[:-1]]
                both = np.empty(2 * len(units), PAIR)
                both["unit"], both["near"], both["n"] = np.r_[units, before], np.r_[2 * before, 2 * units + 1], 1
                found.append(added_up(both))
            pairs = added_up(np.concatenate(found))
            block = pairs["unit"] % BLOCKS
            pairs, sizes = pairs[np.argsort(block, kind="stable")], np.bincount(block, minlength=BLOCKS)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.flatnonzero(sizes), pa.int32()), pa.array([pairs[e - n : e].tobytes() for e, n in zip(ends, sizes) if n], pa.binary())],
                ["block", "pairs"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, parts in by_block(batches):
            merged, waiting, size = np.empty(0, PAIR), [], 0
            for part in parts:
                waiting, size = [*waiting, part], size + len(part)
                if size > max(len(merged), 1 << 20):
                    merged, waiting, size = added_up(np.concatenate([merged, *waiting])), [], 0
            merged = added_up(np.concatenate([merged, *waiting]))
            for i in range(0, len(merged), 1 << 20):
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([merged[i : i + (1 << 20)].tobytes()], pa.binary())], ["block", "pairs"])

    schema = "block int, pairs binary"
    return texts.mapInArrow(count, schema).repartition("block").sortWithinPartitions("block").mapInArrow(merge, schema)


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """The pairs of each block, piece by piece."""
    rows = ((b, p) for batch in batches for b, p in zip(batch.column(0).to_pylist(), batch.column(1)))
    for block, parts in groupby(rows, itemgetter(0)):
        yield block, (np.frombuffer(p.as_buffer(), PAIR) for _, p in parts)


def x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(follows: np.ndarray) -> float:
    """The part of the corpus's log-likelihood that depends on the classes."""
    return x_log_x(follows).sum() - x_log_x(follows.sum(axis=0)).sum() - x_log_x(follows.sum(axis=1)).sum()


def better_classes(near: np.ndarray, own: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Class in which each unit makes the corpus likeliest, if a move pays.

    ``near`` counts, per unit, the classes before it and then those after it,
    ``own`` is its class now and ``follows`` counts class after class.  Each
    unit is taken out of its class and tried in all, the others staying put.
    """
    unit, beside = near.nonzero()
    if not len(unit):
        return own
    n = near[unit, beside][:, None]
    without = np.vstack([follows, follows.T])[beside]
    without[np.arange(len(unit)), own[unit]] -= n[:, 0]
    met, first = np.unique(unit, return_index=True)
    gain = np.add.reduceat(x_log_x(without + n) - x_log_x(without), first)
    size = near[met, :CLASSES].sum(axis=1)[:, None]
    rest = np.repeat(follows.sum(axis=0)[None], len(met), axis=0)
    stay = np.arange(len(met)), own[met]
    rest[stay] -= size[:, 0]
    gain -= 2 * (x_log_x(rest + size) - x_log_x(rest))
    gain[:, 0] = -np.inf  # the class of the text ends
    best = own.copy()
    best[met] = np.where(gain.max(axis=1) > gain[stay] + LEAST_GAIN, gain.argmax(axis=1), own[met])
    return best


def exchange(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Class of every unit, and how often class follows class.

    The most frequent units start dealt out over the classes.  In each round half of them may move,
    all judged by the same counts; then the counts are taken anew.  Rounds end
    when the likelihood hardly grows, and the likeliest classes are kept.
    """
    context = pairs.sparkSession.sparkContext
    own = (1 + (np.arange(UNITS) - 1) % (CLASSES - 1)).astype(np.uint8)
    own[DEALT:], own[END] = CLASSES - 1, 0
    best, history = None, []
    for turn in range(ROUNDS + 1):
        classes = context.broadcast(own)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(CLASSES * CLASSES, np.int64)
            for _, parts in by_block(batches):
                for p in parts:
                    p = p[p["near"] % 2 == 1]
                    np.add.at(total, classes.value[p["unit"]].astype(np.int64) * CLASSES + classes.value[p["near"] // 2], p["n"])
            cell = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

        follows = np.zeros(CLASSES * CLASSES)
        for r in pairs.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
            follows[r.cell] = r.n
        follows = follows.reshape(CLASSES, CLASSES)
        now = likelihood(follows)
        if now > max(history, default=-np.inf):
            best = own, follows
        history.append(now)
        if turn == ROUNDS or (turn > 1 and now - history[-3] <= GROWTH * (now - history[0])):
            break

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, parts in by_block(batches):
                units = np.arange(block, UNITS, BLOCKS)
                near = np.zeros(len(units) * 2 * CLASSES)
                for p in parts:
                    beside = p["near"] % 2 * CLASSES + classes.value[p["near"] // 2]
                    near += np.bincount(p["unit"] // BLOCKS * (2 * CLASSES) + beside, p["n"], len(near))
                near = near.reshape(len(units), -1)
                near[(units == END) | ((units // BLOCKS + block + turn) % 2 == 1)] = 0
                old = classes.value[units].astype(np.int64)
                new = better_classes(near, old, follows)
                moved = new != old
                yield pa.RecordBatch.from_arrays([pa.array(units[moved], pa.int32()), pa.array(new[moved], pa.int32())], ["unit", "class"])

        moves = pairs.mapInArrow(move, "unit int, class int").toArrow()  # at most one row per unit
        own = own.copy()
        own[moves["unit"].to_numpy()] = moves["class"].to_numpy()
    return best


@dataclass
class Model:
    """What a task needs to score texts: the lexicon, each unit's class and
    logarithms to base 10.  ``tokens`` and ``types`` describe the corpus."""

    lexicon: Lexicon
    tokens: int
    types: int
    ends: int
    unit_class: np.ndarray
    follows: np.ndarray  # class after class
    emits: np.ndarray  # unit within its class
    within: np.ndarray  # total weight of an ending's words


def fit(texts: DataFrame) -> tuple[Model, DataFrame]:
    """Fit on all rows of ``text`` (NULL: empty).  Returns the model and the
    stored table of all word counts."""
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    counts = word_counts(texts).checkpoint()
    ends = texts.count()
    common = counts.orderBy(F.desc("count"), "word").limit(COMMON).toArrow()
    words, sizes = common["word"].to_numpy().view(np.uint64), common["count"].to_numpy()
    ranks = np.lexsort((words, -sizes)).argsort()
    order = np.argsort(words)
    lexicon = Lexicon(words[order], ranks[order], sizes[order])

    unit_sizes, unit_types = np.zeros(UNITS), np.ones(UNITS)
    unit_sizes[END], unit_sizes[1 + ranks] = ends, sizes
    tokens, types = ends, int(ends > 0)
    for r in counts.groupBy("ending").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("types")).collect():
        unit_sizes[1 + COMMON + r.ending], unit_types[1 + COMMON + r.ending] = r.n, r.types
        tokens, types = tokens + r.n, types + r.types
    known = 1 + COMMON + common["ending"].to_numpy()  # counted on their own, not with their ending
    np.subtract.at(unit_sizes, known, sizes)
    np.subtract.at(unit_types, known, 1)

    unit_class, follows = exchange(neighbours(texts, spark.sparkContext.broadcast(lexicon)).checkpoint())
    weight = unit_sizes + ADD
    weight[len(sizes) + 1 : 1 + COMMON] = 1e-9  # a small corpus leaves these units without a word
    class_sizes = np.bincount(unit_class, weight, CLASSES)
    share = (class_sizes + 1e-9) / (class_sizes + 1e-9).sum()
    follows = (follows + 10 * share) / (follows.sum(axis=1, keepdims=True) + 10)
    emits = weight / class_sizes[unit_class]
    within = unit_sizes + ADD * (unit_types + 1)
    return Model(lexicon, tokens, types, ends, unit_class, np.log10(follows), np.log10(emits), np.log10(within)), counts


def scored(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """``doc`` with ``n_tokens``, ``n_known``, ``base_score`` (single words,
    each count raised by a half) and ``score`` (the class model).

    ``docs`` has ``doc`` and ``text``.  Every task scores what it knows and
    passes on the rare words, one row per text and word, to meet their counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by COMMON and the units
    base = np.log10(model.tokens + ADD * (model.types + 1))

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            row_id, doc = batch.column(0).to_numpy(), batch.column(1)
            for part in stretches(batch.column(2)):
                units, words, place, count = m.lexicon.units(part)
                text, texts = part.text_of_word(), len(part.bounds) - 1
                own = m.unit_class[units]
                token = m.follows[np.r_[0, own[:-1]], own] + m.emits[units]
                seen = np.log10(np.maximum(count, 0) + ADD)
                rare = count < 0
                token[place] -= np.where(rare, m.within[units[place]], 0)
                sizes = np.diff(part.bounds) + 1
                total = np.bincount(np.repeat(np.arange(texts), sizes), token, texts)
                first = np.bincount(text, np.where(rare, 0, seen), texts) + np.log10(m.ends + ADD) - sizes * base
                known = np.bincount(text, ~rare, texts) + (m.ends > 0)
                keys, times = np.unique(np.rec.fromarrays([text[rare], words[rare]]), return_counts=True)
                rows = part.first + np.r_[np.arange(texts), keys.f0]
                none = np.zeros(len(keys))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row_id[rows]),
                        doc.take(pa.array(rows)),
                        pa.array(np.r_[row_id[rows[:texts]], keys.f1.view(np.int64)]),
                        pa.array(np.r_[np.zeros(texts, np.int64), times]),
                        *[pa.array(np.r_[x, none].astype(t)) for x, t in ((sizes, np.int64), (known, np.int64), (first, float), (total, float))],
                    ],
                    ["row", "doc", "word", "times", "n_tokens", "n_known", "base_score", "score"],
                )

    kind = docs.schema["doc"].dataType.simpleString()
    parts = docs.select(F.monotonically_increasing_id().alias("row"), "doc", "text").mapInArrow(
        partly, f"row long, doc {kind}, word long, times long, n_tokens long, n_known long, base_score double, score double"
    )
    met = parts.join(counts.select(F.col("word").alias("of"), "count"), (F.col("word") == F.col("of")) & (F.col("times") > 0), "left")
    seen = F.log10(F.coalesce("count", F.lit(0)) + ADD) * F.col("times")
    return (
        met.groupBy("row")
        .agg(
            F.first("doc").alias("doc"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("base_score") + seen).alias("base_score"),
            F.sum(F.col("score") + seen).alias("score"),
        )
        .drop("row")
    )


def is_held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of the ids is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("doc"), "text")
    model, counts = fit(docs.filter(~F.coalesce(is_held_out(F.col("doc")), F.lit(False))).select("text"))
    result = scored(docs, model, counts).withColumnRenamed("doc", "doc_id")
    return result.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
