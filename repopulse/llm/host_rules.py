"""Quality rules judged with the record of the host a document comes from.

Every document is measured by plain rules.  Failures are summed per host and
each host's failure rate is shrunk towards the rate of all hosts with a beta
prior whose strength is estimated from the hosts themselves, so a host with
few documents isn't condemned by one of them.  The verdict goes back to the
documents: those of a host in doubt are held to tighter limits.  A document
that keeps within the tight limits stays whatever its host.

All of it is DataFrame work; a text's repeated word triples are found inside
its own row, so no words are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.session import ensure_checkpoint_dir

SPACES = " \t\n\u000b\f\r"

#: Copies of each host's verdict; a host's documents are spread over them.
SALTS = 32


@dataclass(frozen=True)
class Limits:
    """Shares of a document's words (symbols) or lines (repeated lines)."""

    symbols: float
    repeated_lines: float


FIRM = Limits(symbols=0.25, repeated_lines=0.6)
TIGHT = Limits(symbols=0.1, repeated_lines=0.4)

#: A host is in doubt when its shrunken failure rate is above this.
DOUBT = 0.5

#: Word positions inside a triple of words that occurs at least twice.  Each
#: triple's hash carries its position in the low bits, so that one sort of
#: plain numbers brings equal triples together; the overlaps of the marked
#: triples are then counted once.
_REPEATED = """
CASE WHEN n_words < 3 THEN 0L ELSE
  transform(array(transform(words, w -> xxhash64(w))), h ->
    transform(array(int(ceil(log2(n_words)))), b ->
      transform(array(sort_array(transform(sequence(0, n_words - 3),
                      i -> shiftleft(xxhash64(h[i], h[i + 1], h[i + 2]), b) | i))), t ->
        aggregate(
          sort_array(transform(
            filter(t, (x, k) -> (k > 0 AND shiftright(x, b) = shiftright(t[greatest(k - 1, 0)], b))
                             OR (k < n_words - 3 AND shiftright(x, b) = shiftright(t[least(k + 1, n_words - 3)], b))),
            x -> x & (shiftleft(1L, b) - 1L))),
          named_struct('n', 0L, 'end', 0L),
          (a, p) -> named_struct('n', a.n + p + 3L - greatest(p, a.end), 'end', p + 3L),
          a -> a.n))[0])[0])[0]
END
"""


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as one column ``doc`` (a struct, so that no name can clash)
    with the measures of its whole text beside it.

    Words are runs without ASCII white space.  A NULL or blank text has no
    words and fails.  ``base_failed``: under 50 words, or more than half of
    the words lie in repeated triples.  ``n_lines`` counts lines with a word.
    """
    text_col = F.coalesce(F.col(f"doc.`{text}`"), F.lit(""))
    trimmed = F.btrim(F.col("__text"), F.lit(SPACES))
    lines = F.filter(F.split("__text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = docs.select(F.struct("*").alias("doc")).select("doc", text_col.alias("__text"))
    words = words.withColumn(
        "words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    ).withColumns({"n_words": F.size("words"), "lines": lines})
    return words.select(
        "doc",
        F.col("n_words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("__text") - F.length(F.regexp_replace("__text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.expr(_REPEATED).alias("n_repeat_words"),
    ).withColumn("base_failed", (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50))


def beyond(limits: Limits) -> Column:
    """Whether a measured document breaks one of ``limits``."""
    return (F.col("n_symbols") > F.col("n_words") * limits.symbols) | (
        F.col("n_dup_lines") > F.col("n_lines") * limits.repeated_lines
    )


def host_verdicts(documents: DataFrame, host: Column) -> DataFrame:
    """One row per host: ``host``, ``host_docs``, ``host_rate`` (shrunken
    share of failing documents) and ``in_doubt``.

    The prior's strength follows from how much more the hosts' rates differ
    than chance alone would make them; hosts that differ by no more share the
    common rate.  NULL is a host of its own.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    failed = F.col("base_failed") | beyond(FIRM)
    hosts = documents.groupBy(host.alias("host")).agg(
        F.count(F.lit(1)).alias("host_docs"), F.sum(failed.cast("long")).alias("failures")
    ).checkpoint()  # read twice, and documents are costly to measure
    rate = F.col("failures") / F.col("host_docs")
    seen = hosts.agg(
        F.sum("failures").alias("failures"),
        F.sum("host_docs").alias("docs"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
        F.avg(rate * (1 - rate) / F.col("host_docs")).alias("chance"),
    ).first()
    mean = (seen.failures or 0) / max(seen.docs or 0, 1)
    apart = max(seen.spread - (seen.chance or 0.0), 1e-6)
    strength = max(mean * (1 - mean) / apart - 1, 1.0)
    shrunk = (F.col("failures") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.select("host", "host_docs", shrunk.alias("host_rate"), (shrunk > DOUBT).alias("in_doubt"))


def judged(documents: DataFrame, verdicts: DataFrame, host: Column) -> DataFrame:
    """Join the hosts' verdicts back and add ``kept``.  A host's documents
    are spread over copies of its verdict, so none gathers in one task."""
    copies = verdicts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    spread = documents.withColumns({"__host": host, "__salt": F.monotonically_increasing_id() % SALTS})
    found = spread.join(copies, F.col("__host").eqNullSafe(F.col("host")) & (F.col("__salt") == F.col("salt")))
    # one condition on both sides: a part on the documents alone would be
    # pushed below the join and measure every text a second time
    kept = F.when(F.col("in_doubt"), ~(F.col("base_failed") | beyond(TIGHT))).otherwise(~(F.col("base_failed") | beyond(FIRM)))
    return found.withColumn("kept", kept).drop("__host", "__salt", "host", "salt")


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdict of every document, judged with its source's
    record.  Texts are read once; only the measures are stored and joined."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    slim = F.struct(F.col("doc.doc_id").alias("doc_id"), F.col("doc.source").alias("source")).alias("doc")
    found = measured(docs.select("doc_id", "source", "text"))
    stored = found.select(slim, *[c for c in found.columns if c != "doc"]).checkpoint()
    source = F.col("doc.source")
    result = judged(stored, host_verdicts(stored, source), source)
    return result.select("doc.doc_id", *MEASURES, "kept", "host_rate", F.col("in_doubt").alias("host_in_doubt"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules and their source's record let through,
    with the columns of ``docs``.  Measures are worked out once for the
    sources' records and once for the documents, which spares storing texts."""
    found, source = measured(docs), F.col("doc.source")
    return judged(found, host_verdicts(found, source), source).filter("kept").select("doc.*")
