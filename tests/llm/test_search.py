"""Search operators on small made-up rows, against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from repopulse.llm import lexical_search, vector_search


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_top_k_matches_all_scores(spark, monkeypatch, size):
    """Odd rows: NULL, NaN, infinite, short and repeated vectors, and ties."""
    monkeypatch.setattr(vector_search, "BLOCK", 4)
    monkeypatch.setattr(vector_search, "LEAST_RANGE", 16)
    monkeypatch.setattr(vector_search, "RANGE", 16)
    rng = random.Random(4)
    centres = [[rng.gauss(0, size) for _ in range(5)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, size / 9) for x in centres[i // 20 % 4]]) for i in range(90)]
    rows += [(90, None), (91, [1.0, None, 2.0]), (92, [math.nan] * 5), (93, [math.inf, 0.0]), (94, [size]), (95, []), (20, rows[20][1])]
    rows += [(100 + i, rows[3][1]) for i in range(8)]
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for at, (q, query) in enumerate(good):
        if q % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(query, v)), i) for j, (i, v) in enumerate(good) if j != at)
            want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:5])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>").repartition(3)
    got = vector_search.top_k(vectors, F.col("id") % 10 == 0, 5).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert vector_search.top_k(vectors.limit(0), F.col("id") % 10 == 0, 5).count() == 0
    assert vector_search.top_k(vectors.where("id = 10"), F.col("id") % 10 == 0, 5).count() == 0


def test_ranking_matches_all_documents(spark, monkeypatch):
    """Odd rows: NULL, empty, repeated and very long texts, other scripts."""
    monkeypatch.setattr(lexical_search, "BUCKET", 40)
    monkeypatch.setattr(lexical_search, "BUNDLE", 5)
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcÉé7") for _ in range(rng.randint(1, 5))) for _ in range(500)]
    text = lambda n: rng.choice((" ", "-", ", ")).join(vocabulary[min(int(rng.expovariate(0.012)), 499)].title() for _ in range(n))
    texts = [text(rng.randint(1, 60)) for _ in range(300)] + [None, "", " - ", text(9000), "日本 été"]
    texts += [texts[5]] * 45 + ["zebra"]
    asked = [text(rng.randint(1, 25)) for _ in range(14)] + [texts[5], None, "zebra Zebra", "nowhere", "", "日本"]
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [Counter(terms(t)) for t in texts]
    n_docs, total, df = sum(map(bool, held)), sum(c.total() for c in held), Counter(t for c in held for t in c)
    want = []
    for item, words in enumerate(map(terms, asked)):
        scores = []
        for doc, c in enumerate(held):
            m = 75 + 25 * c.total() * n_docs // total
            gains = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in words if c[t]]
            scores.append((-sum(gains), doc))
        want += [(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:10]) if s]
    table = lambda rows: spark.createDataFrame(list(enumerate(rows)), "id long, text string").repartition(3)
    got = lexical_search.ranked(table(texts), table(asked), 10).collect()
    assert sorted(map(tuple, got)) == want
    assert lexical_search.ranked(table(texts).limit(0), table(asked), 10).count() == 0
    assert lexical_search.ranked(table(texts), table(asked).limit(0), 10).count() == 0
