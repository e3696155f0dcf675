"""Find near copies: a Jaccard join of documents on runs of five words.

Each distinct text gets 128 MinHash values.  Texts that agree on all four
values of one of 32 bands are compared value by value, 32 at a time, and
dropped as soon as the posterior probability that their similarity reaches the
threshold falls below a tolerance.  A pair is compared in the first band it
shares only.  All pairs that are left are verified on the texts themselves, in
the task that finds them; it passes on how many links each text has and one
text that they lead to, so n near copies yield n rows and not n squared.

A pair at the threshold shares no band with a probability of 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.words import WORD_BASE, Stretch, run_hashes, scrambled, stretches, windows
from repopulse.session import ensure_checkpoint_dir

SHINGLE, SIMILARITY = 5, 0.8
VALUES, BAND = 128, 4
STEP = 32
TOLERANCE = 1e-4

#: A band's group of texts above this size is cut into parts, and every two
#: parts meet in a cell of their own, so no task compares a whole large group.
PART = 1024
#: Pairs compared at once, and runs of words that they are verified on at once.
PAIRS, RUNS = 1 << 16, 1 << 12


def shingles(part: Stretch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, text by text, with each text's first
    and the words' hashes.  A shorter text counts as one run."""
    words = part.hashes()
    at, found = windows(words, part.bounds, SHINGLE)
    size = np.diff(part.bounds)
    count = np.where(size >= SHINGLE, size - SHINGLE + 1, np.minimum(size, 1))
    first = np.r_[0, np.cumsum(count)]
    out = np.empty(first[-1], np.uint64)
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    inside = np.ones(first[-1], bool)
    inside[first[short]] = False
    out[inside] = found
    out[first[short]] = run_hashes(words, part.bounds[short], part.bounds[short + 1], WORD_BASE)
    return out, first, words


@lru_cache(1)
def multipliers() -> np.ndarray:
    return np.random.Generator(np.random.PCG64(5)).integers(0, 2**63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(1)
def least_agreement() -> list[int]:
    """After each step, how many values must agree for the similarity to reach
    the threshold with a probability above the tolerance (flat prior)."""
    s = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            weight = np.exp(log - log.max())
            if weight[s >= SIMILARITY].sum() > TOLERANCE * weight.sum():
                out.append(m)
                break
    return out


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``same`` (equal for equal words) and ``values`` of every
    document with a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in stretches(batch.column(1)):
                found, first, words = shingles(part)
                full = np.flatnonzero(np.diff(first))
                values = np.empty((len(full), VALUES), np.uint32)
                if len(full):
                    for k, a in enumerate(multipliers()):
                        values[:, k] = np.minimum.reduceat(found * a >> np.uint64(32), first[full])
                same = run_hashes(words, part.bounds[full], part.bounds[full + 1], WORD_BASE ^ 2)
                columns = [batch.column(0).take(pa.array(full + part.first)), pa.array(same.view(np.int64)), pa.array([v.tobytes() for v in values], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "same", "values"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, same long, values binary")


def unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, VALUES)


def banded(texts: DataFrame) -> DataFrame:
    """``band`` and ``id``: one row per text and band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = unpacked(batch.column(1)).astype(np.uint64)
                for b in range(VALUES // BAND):
                    key = np.full(len(values), b + 1, np.uint64)
                    for k in range(b * BAND, (b + 1) * BAND):
                        key = scrambled(key ^ values[:, k])
                    yield pa.RecordBatch.from_arrays([pa.array((key & ~np.uint64(31) | np.uint64(b)).view(np.int64)), batch.column(0)], ["band", "id"])

    return texts.select("id", "values").mapInArrow(run, f"band long, id {texts.schema['id'].dataType.simpleString()}")


def cells(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cells' first places (and the end), and for each place the range of
    places to compare it with.  A cell of one part has ``half`` 0 only; one of
    two parts has 1 and 2, and pairs inside a part belong to other cells."""
    band, part, half = (rows[c].to_numpy() for c in ("band", "part", "half"))
    starts = np.r_[np.flatnonzero(np.r_[True, (band[1:] != band[:-1]) | (part[1:] != part[:-1])]), len(band)]
    size = np.diff(starts)
    end = np.repeat(starts[1:], size)
    second = np.repeat(starts[:-1] + np.add.reduceat((half == 1).astype(np.int64), starts[:-1]), size)
    return starts, np.select([half == 0, half == 1], [np.arange(len(end)) + 1, second], end), end


def pairs_within(begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each place with those from ``begin`` to ``end``, about ``PAIRS`` at once."""
    partners = end - begin
    edges = np.searchsorted(np.cumsum(partners), np.arange(PAIRS, partners.sum() + PAIRS, PAIRS)) + 1
    low = 0
    for high in edges.tolist():
        count = partners[low:high]
        a = np.repeat(np.arange(low, low + len(count)), count)
        yield a, begin[a] + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
        low = high


def likely_pairs(values: np.ndarray, begin: np.ndarray, end: np.ndarray, band: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the pairs that pruning leaves, when each place is compared
    with those from ``begin`` to ``end`` in its ``band``."""
    for a, b in pairs_within(begin, end):
        agree = np.zeros(len(a), np.int64)
        shared = np.full(len(a), VALUES)
        for step, least in enumerate(least_agreement()):
            span = slice(step * STEP, (step + 1) * STEP)
            equal = values[a, span] == values[b, span]
            whole = equal.reshape(len(a), STEP // BAND, BAND).all(axis=2)
            shared = np.minimum(shared, np.where(whole.any(axis=1), whole.argmax(axis=1) + step * STEP // BAND, VALUES))
            agree += equal.sum(axis=1)
            stay = (agree >= least) & (shared >= band[a])  # an earlier band has compared the others
            a, b, agree, shared = a[stay], b[stay], agree[stay], shared[stay]
        yield a, b


def alike(a: np.ndarray, b: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Whether the similarity of ``sets[a]`` and ``sets[b]`` reaches the
    threshold, pair by pair.  Sets are held as bits, ``RUNS`` members at once."""
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    _, code, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often > 1
    owner, code = np.repeat(np.arange(len(sets)), size)[shared[code]], (np.cumsum(shared) - 1)[code[shared[code]]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros(len(a), np.int64)
    for low in range(0, int(shared.sum()), RUNS):
        here = slice(*np.searchsorted(code, [low, low + RUNS]))
        held = np.zeros((len(sets), RUNS), bool)
        held[owner[here], code[here] - low] = True
        bits = np.packbits(held, axis=1).view(np.uint64)
        for at in range(0, len(a), PAIRS):
            some = slice(at, at + PAIRS)
            common[some] += np.bitwise_count(bits[a[some]] & bits[b[some]]).sum(axis=1, dtype=np.int64)
    return common >= SIMILARITY * (size[a] + size[b] - common)


def first_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places the first one that the links ``a``-``b`` lead to."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows in tables that end where a cell ends."""
    held: pa.Table | None = None
    for batch in batches:
        if not len(batch):
            continue
        new = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, new]) if held else new
        last = np.flatnonzero((rows["band"].to_numpy() != rows["band"][-1].as_py()) | (rows["part"].to_numpy() != rows["part"][-1].as_py()))
        cut = int(last[-1]) + 1 if len(last) else 0
        held = rows.slice(cut)
        if cut:
            yield rows.slice(0, cut).combine_chunks()
    if held:
        yield held.combine_chunks()


def dealt(bands: DataFrame) -> DataFrame:
    """``band``, ``part``, ``half`` and ``id``: the cells in which each ``id``
    meets all others of its ``band``."""
    full = bands.groupBy(F.col("band").alias("of")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / PART)
    members = bands.join(full, F.col("band") == F.col("of")).select(
        "band", "id", parts.alias("parts"), F.pmod(F.xxhash64("band", "id"), parts).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other")
    )
    cell = F.least("own", "other") * F.col("parts") + F.greatest("own", "other")
    half = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return members.select("band", cell.alias("part"), half.alias("half"), "id")


def in_cells(rows: DataFrame) -> DataFrame:
    return rows.repartition("band", "part").sortWithinPartitions("band", "part", "half", "id")


def candidates(members: DataFrame) -> DataFrame:
    """The rows of ``band``, ``part``, ``half``, ``id`` and ``values`` whose
    text has a likely partner in their cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches):
            _, begin, end = cells(rows)
            paired = np.zeros(len(rows), bool)
            for a, b in likely_pairs(unpacked(rows["values"]), begin, end, rows["band"].to_numpy() & 31):
                paired[a] = paired[b] = True
            yield from rows.filter(pa.array(paired)).to_batches()

    rows = members.select("band", "part", "half", "id", "values")
    return in_cells(rows).mapInArrow(run, rows.schema)


def verified(paired: DataFrame, docs: DataFrame) -> DataFrame:
    """``id``, ``near`` and ``links`` from :func:`candidates`: for each cell, how
    many texts' similarity to this one reaches the threshold, and one text that
    such links lead to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches):
            starts, begin, end = cells(rows)
            found = list(likely_pairs(unpacked(rows["values"]), begin, end, rows["band"].to_numpy() & 31))
            a, b = (np.concatenate([pair[i] for pair in found] or [np.empty(0, int)]) for i in (0, 1))
            sets = []
            for part in stretches(rows["text"]):
                runs, first, _ = shingles(part)
                sets += [np.unique(runs[x:y]) for x, y in zip(first, first[1:])]
            edges = np.searchsorted(a, starts)
            true = [alike(a[x:y] - p, b[x:y] - p, sets[p:q]) for p, q, x, y in zip(starts, starts[1:], edges, edges[1:]) if x < y]
            true = np.concatenate(true or [np.empty(0, bool)])
            a, b = a[true], b[true]
            links = np.bincount(np.r_[a, b], minlength=len(rows))
            linked = np.flatnonzero(links)
            ids = rows["id"].combine_chunks()
            near = ids.take(pa.array(first_linked(a, b, len(rows))[linked]))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), near, pa.array(links[linked])], ["id", "near", "links"])

    kind = paired.schema["id"].dataType.simpleString()
    texts = paired.join(docs.select("doc_id", "text"), F.col("id") == F.col("doc_id")).select("band", "part", "half", "id", "values", "text")
    return in_cells(texts).mapInArrow(run, f"id {kind}, near {kind}, links long")


def groups(links: DataFrame) -> DataFrame:
    """``id`` and ``smallest``: the smallest id that links lead to.

    Every id first points all larger neighbours to its smallest one, then
    itself and its smaller neighbours; chains shorten by half each time.
    """

    def pointed(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m")).select("of", F.least("of", "m").alias("m")).checkpoint()
        moved = both.join(least, F.col("a") == F.col("of"))
        if larger:
            return moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        own = least.filter("of != m").select(F.col("of").alias("a"), F.col("m").alias("b"))
        return moved.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(own).distinct()

    edges, before = links.select("a", "b").checkpoint(), None
    while True:
        edges = pointed(pointed(edges, True), False).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("smallest"))
        before = now


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document with a ``doc_id``: ``doc_id``, ``group_id`` (the
    smallest id among all that near copies lead to), ``n_links`` (other
    texts whose similarity to its text reaches the threshold) and ``n_copies`` (documents
    with the same words).  A document without words stands alone."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    found = signatures(docs).checkpoint()
    texts = found.groupBy("same").agg(F.min("doc_id").alias("id"), F.first("values").alias("values"), F.count(F.lit(1)).alias("n_copies")).checkpoint()

    links = verified(candidates(dealt(banded(texts)).join(texts.select("id", "values"), "id")), docs).checkpoint()

    degree = links.groupBy(F.col("id").alias("linked")).agg(F.sum("links").alias("n_links"))
    about = (
        texts.select("same", F.col("id").alias("text_id"), "n_copies")
        .join(groups(links.filter("id != near").select(F.col("id").alias("a"), F.col("near").alias("b"))), F.col("text_id") == F.col("id"), "left")
        .join(degree, F.col("text_id") == F.col("linked"), "left")
        .select(F.col("same").alias("of"), F.coalesce("smallest", "text_id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    ).checkpoint()
    known = found.select("doc_id", "same").join(about, F.col("same") == F.col("of")).select("doc_id", "group_id", "n_links", "n_copies")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    wordless = docs.filter(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return known.union(wordless.select("doc_id", "doc_id", none, one))


def join_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies,
    and all documents without an id."""
    rest = near_copies(docs).filter("doc_id != group_id").select(F.col("doc_id").alias("__gone"))
    return docs.join(rest, F.col("doc_id") == F.col("__gone"), "left_anti")
