"""Document fingerprints that tell how much of two texts is alike.

A text is embedded by a random walk over its characters: at step ``j`` the
walk stands on a character, writes it down, and moves on or stays as a random
bit shared by all texts decides for (``j``, character).  After an insertion or
deletion two walks soon meet again at the same character in the same step and
stay together, so a small edit distance becomes a small Hamming distance
between what was written.  Walks start afresh every ``BLOCK`` characters, which
lets whole batches walk side by side and bounds what one edit can disturb.

A fingerprint keeps one bit for each of 256 sampled steps.  Texts of different
length share their samples as far as both reach.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.near_copies import cells, dealt, in_cells, pairs_within, whole_cells
from repopulse.session import ensure_checkpoint_dir

BITS = 256
BLOCK = 4096
KINDS = 256

#: Characters that are walked over together, unless one text has more.
GROUP = 1 << 22

#: Bytes of text whose documents are compared with their neighbours in one run.
RUN_BYTES = 1 << 20
MOST_RUNS = 100_000

#: Share of the near pairs at the least likeness that may go unseen.
MISSED = 0.01


@lru_cache(1)
def walk_rules() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each character kind and step, the step at which the walk reaches
    the next character; for each sample, the steps it takes for growing
    lengths; and the bit that each sample gives to each kind."""
    random = np.random.Generator(np.random.PCG64(20_240_229))
    last = 3 * BLOCK
    moves = random.integers(0, 2, (KINDS, last), np.uint8)
    moves[:, -1] = 1
    steps = np.where(moves == 1, np.arange(1, last + 1, dtype=np.int32), last + 1)
    reach = np.minimum.accumulate(steps[:, ::-1], axis=1)[:, ::-1]
    reach = np.minimum(np.c_[reach, np.full(KINDS, last)], last).astype(np.int32)
    # The smallest of n random draws changes at steps whose ratio is uniform.
    records = np.zeros((BITS, 64))
    for k in range(1, 64):
        records[:, k] = np.minimum(np.floor((records[:, k - 1] + 1) / random.uniform(1e-9, 1, BITS)), 2.0**52)
    return reach, records.astype(np.int64), random.integers(0, 2, (BITS, KINDS), np.uint8)


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``BITS`` bits per text.  An empty text has only zeros.
    The work goes through groups of texts, to bound its memory."""
    total = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    edges = np.flatnonzero(np.diff(total // GROUP, prepend=0)).tolist()
    return np.concatenate([walked(texts[a:b]) for a, b in zip([0, *edges], [*edges, len(texts)])])


def walked(texts: list[str]) -> np.ndarray:
    """:func:`fingerprints` of one group."""
    out = np.zeros((len(texts), BITS), np.uint8)
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(points):
        return out
    kinds = ((points * np.uint32(2654435761)) >> np.uint32(24)).astype(np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    blocks = -(-sizes // BLOCK)
    first = np.cumsum(blocks) - blocks
    inside = np.arange(blocks.sum()) - np.repeat(first, blocks)
    starts = np.repeat(begins, blocks) + inside * BLOCK
    lengths = np.minimum(np.repeat(sizes, blocks) - inside * BLOCK, BLOCK)

    reach, records, bits = walk_rules()
    arrived = np.zeros(len(points), np.int64)
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(1, BLOCK + 1), "right")
    at, step = starts[order], np.zeros(len(order), np.int32)
    flat, width = reach.ravel(), reach.shape[1]
    for i in range(int(lengths.max())):
        n = active[i]
        here = at[:n] + i
        arrived[here] = step[:n]
        step[:n] = flat[kinds[here].astype(np.int32) * width + step[:n]]

    arrived += np.repeat(np.arange(len(starts)) * (4 * BLOCK), lengths)
    full = np.flatnonzero(sizes)
    for b in range(BITS):
        sampled = records[b][np.searchsorted(records[b], 2 * sizes[full]) - 1]
        block, step_in = np.divmod(sampled, 2 * BLOCK)
        spot = np.searchsorted(arrived, (first[full] + block) * (4 * BLOCK) + step_in, "right") - 1
        out[full, b] = bits[b][kinds[spot]]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """0 to 1: the share of samples alike, less what chance makes alike."""
    return np.maximum(0.0, 2.0 * (a == b).mean(axis=-1) - 1.0)


def as_hex(prints: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in np.packbits(prints, axis=1)]


def from_hex(texts: list[str]) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bytes.fromhex("".join(texts)), np.uint8).reshape(len(texts), -1), axis=1)


def in_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``run``: stretches of neighbours in descending
    order of ``doc_id``.  The first document of each run is also the ``guest``
    at the end of the run before (of the last, for the first run), so every
    document meets the next one.  Bounds are ids of the table itself."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = int(min(max(size // RUN_BYTES, 1), MOST_RUNS))
    shares = [i / count for i in range(1, count)] or [0.5]
    highest, inner = docs.agg(F.max("doc_id"), F.percentile_approx("doc_id", shares, 10 * count + 100)).first()
    heads = sorted({highest, *(inner or [])} - {None}, reverse=True) if count > 1 else [highest]
    shared = docs.sparkSession.sparkContext.broadcast(np.array([-h for h in heads if h is not None], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        down = shared.value
        for batch in batches:
            ids = batch.column(0).cast(pa.int64())
            lowest = np.iinfo(np.int64).min + 1
            keys = -np.asarray(ids.fill_null(lowest))
            run = np.maximum(np.searchsorted(down, keys, "right") - 1, 0)
            head = np.flatnonzero(np.isin(keys, down) | (len(down) == 0))
            rows = np.r_[np.arange(len(keys)), head]
            runs = np.r_[run, (run[head] - 1) % max(len(down), 1)]
            prints = as_hex(fingerprints([t or "" for t in batch.column(1).to_pylist()])) if len(keys) else []
            columns = [batch.column(0), batch.column(1), pa.array(prints, pa.string())]
            guest = np.arange(len(rows)) >= len(keys)
            yield pa.RecordBatch.from_arrays([*[c.take(pa.array(rows)) for c in columns], pa.array(runs), pa.array(guest)], ["doc_id", "text", "fingerprint", "run", "guest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(deal, f"doc_id {kind}, text string, fingerprint string, run long, guest boolean")


def compare_edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of :func:`in_runs`, sorted: make each document's edited text from
    its successor and compare the fingerprints."""
    waiting: tuple | None = None
    for batch in batches:
        rows = list(zip(*[c.to_pylist() for c in batch.columns]))
        pairs = []
        for row in rows:
            if waiting and not waiting[4]:
                pairs.append((waiting, row))
            waiting = row
        edited = []
        for (_, text, *_), (_, following, *_) in pairs:
            text, cut = text or "", len(text or "") // 3
            edited.append(text[: len(text) - cut] + (following or "")[:cut])
        if not pairs:
            continue
        own, after = (from_hex([p[i][2] for p in pairs]) for i in (0, 1))
        changed = fingerprints(edited)
        columns = {
            "doc_id": pa.array([a[0] for a, _ in pairs], batch.column(0).type),
            "n_chars": [len(a[1] or "") for a, _ in pairs],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [a[2] for a, _ in pairs],
            "edited_fingerprint": as_hex(changed),
            "near_edited": likeness(own, changed),
            "near_next": likeness(own, after),
        }
        yield pa.RecordBatch.from_pydict(columns)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, whose last
    third comes from the next document, and compare both and the next one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    runs = in_runs(docs).repartition("run").sortWithinPartitions("run", "guest", F.col("doc_id").desc_nulls_last())
    kind = docs.schema["doc_id"].dataType.simpleString()
    return runs.mapInArrow(
        compare_edited,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements from ``a`` to ``b``.  The steps
    up and down a column of the distance table are the bits of two numbers."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(a)) - 1, len(a) - 1
    up, down, distance = full, 0, len(a)
    for c in b:
        equal = places.get(c, 0)
        level = (((equal & up) + up) ^ up | equal | down) & full
        right, left = down | full & ~(level | up), up & level
        distance += (right >> last) - (left >> last)
        right, left = (right << 1 | 1) & full, left << 1 & full
        up, down = left | full & ~(equal | down | right), right & (equal | down)
    return distance


def band_count(least: float, sampled: int) -> int:
    """Bands of ``sampled`` bits for which fingerprints that are alike by
    ``least`` share none with a probability of at most ``MISSED``."""
    share = math.comb(math.ceil(BITS * (1 + least) / 2), sampled) / math.comb(BITS, sampled)
    return math.ceil(math.log(MISSED) / math.log1p(-share)) if share < 1 else 1


def near_pairs(docs: DataFrame, least: float = 0.6, sampled: int = 16) -> DataFrame:
    """Documents whose fingerprints are alike by at least ``least`` and whose
    edit distance is at most ``1 - least`` of the longer text.

    ``docs`` is a stored table of ``doc_id``, ``text`` and ``fingerprint``.
    Each band groups the fingerprints by ``sampled`` random bits of them, and
    all members of a group are compared.  Equal texts are compared as one, under
    their smallest ``doc_id``, and each other copy is paired with that one only.
    Returns ``doc_id``, ``near`` (smaller), ``likeness`` and ``edits``, each pair once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    random = np.random.Generator(np.random.PCG64(7))
    chosen = [np.sort(random.choice(BITS, sampled, replace=False)) for _ in range(band_count(least, sampled))]
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    known = docs.select("doc_id", "fingerprint", F.sha2(text, 256).alias("same"))
    texts = known.groupBy("same").agg(F.min("doc_id").alias("id"), F.first("fingerprint").alias("fingerprint")).checkpoint()

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                bits = from_hex(batch.column(1).to_pylist()).astype(np.int64)
                for i, c in enumerate(chosen):
                    yield pa.RecordBatch.from_arrays([pa.array(bits[:, c] @ (1 << np.arange(sampled)) + (i << sampled)), batch.column(0)], ["band", "id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches):
            prints = np.packbits(from_hex(rows["fingerprint"].to_pylist()), axis=1).view(np.uint64)
            ids = rows["id"].combine_chunks()
            for a, b in pairs_within(*cells(rows)[1:]):
                alike = np.maximum(0.0, 1 - 2 * np.bitwise_count(prints[a] ^ prints[b]).sum(axis=1, dtype=np.int64) / BITS)
                near = alike >= least
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(a[near])), ids.take(pa.array(b[near])), pa.array(alike[near])], ["a", "b", "likeness"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()))
            edits = pa.array([edit_distance(a, b) for a, b in texts], pa.int64())
            near = pa.array([n <= (1 - least) * max(len(a), len(b)) for n, (a, b) in zip(edits.to_pylist(), texts)], pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], edits], ["doc_id", "near", "likeness", "edits"]).filter(near)

    bands = texts.select("id", "fingerprint").mapInArrow(band, f"band long, id {kind}")
    members = dealt(bands).join(texts.select("id", "fingerprint"), "id").select("band", "part", "half", "id", "fingerprint")
    pairs = in_cells(members).mapInArrow(compare, f"a {kind}, b {kind}, likeness double")
    pairs = pairs.select(F.greatest("a", "b").alias("doc_id"), F.least("a", "b").alias("near"), "likeness").distinct()
    own, other = docs.select("doc_id", text.alias("text")), docs.select(F.col("doc_id").alias("near"), text.alias("near_text"))
    both = pairs.join(own, "doc_id").join(other, "near").select("doc_id", "near", "likeness", "text", "near_text")
    found = both.mapInArrow(measure, f"doc_id {kind}, near {kind}, likeness double, edits long")
    copies = known.join(texts.select("same", F.col("id").alias("near")), "same").filter("doc_id != near")
    return found.union(copies.select("doc_id", "near", F.lit(1.0), F.lit(0).cast("long")))
