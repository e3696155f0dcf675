"""Corpus operators on small made-up texts, against plain Python."""

from __future__ import annotations

import glob
import itertools
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.llm import class_model, fingerprints, host_rules, html, mixing, near_copies, packing, passages, sharding, toxicity

COLUMNS = "doc_id long, text string, source string, kept string, n_words string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Ordinary, empty, NULL, very long, repeated and edited texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [text(rng.randint(1, 150)) for _ in range(60)] + ["", None, " \n\t", "one", text(9000), "a a a " * 40, "x# " * 80]
    passage = text(70)
    texts += [texts[3], texts[3], text(20) + "\n" + passage, passage + " " + text(30), text(10) + " " + passage]
    near = text(120).split()
    texts += [" ".join(near), " ".join([*near[:60], "new", *near[60:]]), " ".join(near[:-2])]
    return [(i, t, None if i % 11 == 0 else f"s{i % 3}", "k", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows, scratch):
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{scratch}/corpus")
    return spark.read.parquet(f"{scratch}/corpus")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_rule_measures(docs, empty, rows):
    found = {r.doc.doc_id: r for r in host_rules.measured(docs).collect()}
    for i, text, *_ in rows:
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        triples = list(zip(w, w[1:], w[2:]))
        often = Counter(triples)
        inside = {p + k for p, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(inside))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
    assert host_rules.keep_good(docs).columns == docs.columns
    assert host_rules.keep_good(empty).count() == 0


def test_a_small_host_is_not_condemned_by_one_document(spark):
    rows = [("good", 100, False)] * 60 + [("bad", 100, True)] * 60 + [("small", 100, True)]
    found = spark.createDataFrame(rows, "host string, n_words long, base_failed boolean")
    found = found.withColumns({"n_symbols": F.lit(0), "n_dup_lines": F.lit(0), "n_lines": F.lit(1)})
    rates = {r.host: r for r in host_rules.host_verdicts(found, F.col("host")).collect()}
    assert rates["good"].host_rate < 0.1 and rates["bad"].in_doubt and rates["small"].host_rate < rates["bad"].host_rate


def test_shards_only_give_to_a_new_one_and_follow_weights(spark):
    keys = spark.range(6000).withColumns({"old": sharding.shard_of(F.col("id"), [1, 2, 1]), "new": sharding.shard_of(F.col("id"), [1, 2, 1, 1])})
    got = sharding.with_slots(keys, "id", "old").collect()
    assert all(r.new in (r.old, 3) for r in got)
    assert 0.46 < sum(r.old == 1 for r in got) / 6000 < 0.54
    for shard in range(3):
        mine = sorted(r.slot for r in got if r.old == shard)
        assert mine == list(range(len(mine)))


def test_near_copies_match_all_pairs(docs, empty, rows):
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[p : p + 5]) for p in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0:
                group[a] = group[b] = min(group[a], group[b])
    found = near_copies.near_copies(docs).collect()
    assert {r.doc_id: r.group_id for r in found} == group and len(found) == len(rows)
    kept = near_copies.one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert near_copies.near_copies(empty).count() == 0


def test_near_copies_in_a_large_group_all_meet(spark, monkeypatch):
    """Pairs of near copies on one template, which makes all texts share bands."""
    monkeypatch.setattr(near_copies, "PART", 3)
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    template = text(400)
    texts = [" ".join([*template, *own, *text(10)]) for own in (text(80) for _ in range(40)) for _ in range(2)]
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in found} == {i: i // 2 * 2 for i in range(80)}


def test_near_copies_count_all_links(spark):
    """Edited copies of one text, about as alike as the threshold asks."""
    rng = random.Random(9)
    text = [f"w{i}" for i in range(400)]
    texts = [[f"{w}x{i}" if rng.random() < 0.022 else w for w in text] for i in range(60)]
    sets = [{tuple(w[p : p + 5]) for p in range(396)} for w in texts]
    links = {i: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    found = near_copies.near_copies(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")).collect()
    assert 60 < sum(links.values()) < 60 * 59
    assert {r.doc_id: r.n_links for r in found} == links


def test_passages_match_all_windows(docs, empty, rows):
    first: dict = {}
    for i, text, *_ in rows:
        w = words(text)
        for p in range(len(w) - 49):
            first.setdefault(tuple(w[p : p + 50]), i)
    found = {r.doc.doc_id: r for r in passages.without_repeats(docs).collect()}
    for i, text, *_ in rows:
        w, gone = words(text), set()
        for p in range(len(w) - 49):
            if first[tuple(w[p : p + 50])] < i:
                gone |= set(range(p, p + 50))
        assert found[i].kept == " ".join(x for p, x in enumerate(w) if p not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
    assert passages.trim(docs).columns == docs.columns
    assert passages.without_repeats(empty).count() == 0


def test_mix_meets_targets(docs, empty, rows):
    by = defaultdict(int)
    size = {i: len(words(t)) for i, t, *_ in rows}
    sized = docs.select(F.col("doc_id").alias("key"), "source", mixing.word_count(F.col("text")).alias("size"))
    found = mixing.mixed(sized, [5, 2, 1], 1.5).collect()
    assert {r.key: r["size"] for r in found} == size
    for r in found:
        assert sum(r.copies) <= 2 * r["size"]
        by[r.source, r.source_size, r.target] += sum(r.copies)
    assert sum(t for _, _, t in by) == pytest.approx(1.5 * sum(size.values()))
    assert all(taken == pytest.approx(target, rel=0.02) and target <= 2 * s for (_, s, target), taken in by.items())
    mix = mixing.mix(docs, [5, 2, 1], 1.5)
    assert mix.columns == docs.columns
    assert sum(len(words(r.text)) for r in mix.collect()) == pytest.approx(1.5 * sum(size.values()), rel=0.02)
    assert mixing.mix(empty, [5, 2, 1], 1.5).count() == 0


def test_mix_meets_small_targets_in_a_large_corpus(spark, scratch):
    sizes = [("large", 3_000_000)] * 100 + [("middle", 400)] * 50 + [("small", 25)] * 20
    spark.createDataFrame([(i, *row) for i, row in enumerate(sizes)], "key long, source string, size long").write.parquet(f"{scratch}/sizes")
    taken, targets = Counter(), {}
    for r in mixing.mixed(spark.read.parquet(f"{scratch}/sizes"), [5, 2, 1], 1.5).collect():
        taken[r.source] += sum(r.copies)
        targets[r.source] = r.target
    assert targets["small"] == 1000 and taken == pytest.approx(targets, rel=0.02)


def test_packing_keeps_every_token_once(docs, empty, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.pack(docs).collect()
    sequences, sizes = defaultdict(list), Counter()
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        sizes[r.doc_id] += r.length
    assert sizes == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t, *_ in rows}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert len(sequences) <= sum(sizes.values()) / packing.CAPACITY + 2
    assert packing.pack(empty).count() == 0


def test_fingerprints_follow_edits():
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(3000)) for _ in range(40)]
    edited = [t[:1000] + "xyz" + t[1000:] for t in texts]
    a, b = fingerprints.fingerprints(texts), fingerprints.fingerprints(edited)
    assert fingerprints.likeness(a, b).mean() > 0.8 > 0.3 > fingerprints.likeness(a, np.roll(a, 1, axis=0)).mean()
    assert (fingerprints.from_hex(fingerprints.as_hex(a)) == a).all()
    assert not fingerprints.fingerprints([""]).any() and fingerprints.fingerprints([]).shape == (0, 256)


def test_near_fingerprints_are_found(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(2000)) for _ in range(20)]
    texts += [t + "!" for t in texts]
    prints = fingerprints.as_hex(fingerprints.fingerprints(texts))
    found = fingerprints.near_pairs(spark.createDataFrame(list(zip(range(40), texts, prints)), "doc_id long, text string, fingerprint string"))
    assert {(r.near, r.doc_id, r.edits) for r in found.collect()} == {(i, i + 20, 1) for i in range(20)}


def test_all_members_of_a_group_of_fingerprints_are_compared(spark):
    """Versions of few texts, each with some letters replaced, and one copy."""
    rng = random.Random(10)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    texts = []
    for _ in range(4):
        text = letters(1500)
        for _ in range(15):
            at = rng.randrange(1100)
            texts.append(text[:at] + letters(200) + text[at + 200 :])
    prints = fingerprints.fingerprints(texts)
    near = {(a, b) for a, b in itertools.combinations(range(60), 2) if fingerprints.likeness(prints[a], prints[b]) >= 0.6}
    rows = list(zip(range(61), [*texts, texts[5]], fingerprints.as_hex(np.r_[prints, prints[5:6]])))
    found = {(r.near, r.doc_id) for r in fingerprints.near_pairs(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()}
    assert (5, 60) in found and found - {(5, 60)} <= near and len(near) > 100
    assert len(found) > 0.98 * len(near)


def test_edit_distance():
    rng = random.Random(11)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(9))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        assert fingerprints.edit_distance(a, b) == row[-1]


def test_class_model_is_a_distribution_and_beats_single_words(spark, empty):
    """Two made-up languages that never mix inside a text."""
    rng = random.Random(6)
    language = [[f"{c}{i}" for i in range(80)] for c in "pq"]
    texts = [" ".join(rng.choice(language[i % 2]) for _ in range(60)) for i in range(200)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc long, text string")
    model, counts = class_model.fit(frame.filter("doc < 150").select("text"))
    held = class_model.scored(frame.filter("doc >= 150"), model, counts).agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1] + 50 * 60 * 0.5 * np.log10(2)  # knowing the language halves the choice
    one = spark.createDataFrame([(i, w) for i, w in enumerate([*sum(language, []), "unseen", None])], "doc long, text string")
    scores = class_model.scored(one, model, counts).collect()
    assert len(scores) == 162 and sum(10**r.score for r in scores) <= 1.0
    assert class_model.scored(empty.select(F.col("doc_id").alias("doc"), "text"), *class_model.fit(empty.select("text"))).count() == 0


def test_class_model_counts_all_words_and_pairs(spark, docs, rows):
    """Base columns and neighbour counts against plain Python."""
    lower = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)]
    frame = docs.select(F.col("doc_id").alias("doc"), "text")
    model, counts = class_model.fit(frame.filter("doc % 3 > 0").select("text"))
    seen = Counter(w for i, t, *_ in rows if i % 3 for w in [*lower(t), None])
    total, share = sum(seen.values()), 0.5 * (len(seen) + 1)
    assert (model.tokens, model.types) == (total, len(seen))
    for r in class_model.scored(frame, model, counts).collect():
        tokens = [*lower(rows[r.doc][1]), None]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(t in seen for t in tokens))
        assert r.base_score == pytest.approx(sum(np.log10((seen[t] + 0.5) / (total + share)) for t in tokens))

    pairs = class_model.neighbours(docs.select("text"), spark.sparkContext.broadcast(model.lexicon)).collect()
    found = np.concatenate([np.frombuffer(r.pairs, class_model.PAIR) for r in pairs])
    assert len(np.unique(found[["unit", "near"]])) == len(found)
    follows = Counter(p for _, t, *_ in rows for p in zip([None, *lower(t)], [*lower(t), None]))
    assert found["n"][found["near"] % 2 == 1].sum() == found["n"][found["near"] % 2 == 0].sum() == sum(follows.values())
    known = {p: n for p, n in follows.items() if all(w is None or w in seen for w in p)}
    common = found[(found["near"] % 2 == 1) & (np.maximum(found["unit"], found["near"] // 2) <= class_model.COMMON)]
    assert sorted(common["n"]) == sorted(known.values())


def test_moves_between_classes_make_the_corpus_likelier():
    """Every move that the exchange proposes, made alone and counted anew."""
    rng = np.random.default_rng(8)
    n, classes = 300, class_model.CLASSES
    kind = rng.integers(0, 3, 20_000) * 100  # words of a kind stand together
    text = np.sort(kind.reshape(-1, 20), axis=1).ravel() + rng.integers(0, 100, 20_000)
    own = rng.integers(1, 6, n)

    def follows(own):
        return np.bincount(own[text[:-1]] * classes + own[text[1:]], minlength=classes**2).reshape(classes, classes).astype(float)

    near = np.zeros((n, 2 * classes))
    np.add.at(near, (text[1:], own[text[:-1]]), 1)
    np.add.at(near, (text[:-1], classes + own[text[1:]]), 1)
    before, new = class_model.likelihood(follows(own)), class_model.better_classes(near, own, follows(own))
    moved = np.flatnonzero(new != own)
    assert len(moved) > 50
    for u in moved:
        alone = own.copy()
        alone[u] = new[u]
        assert class_model.likelihood(follows(alone)) > before


def test_toxicity_on_held_out_documents(spark):
    """The insults are made up for the test, with endings not seen in fitting."""
    rng = random.Random(7)
    plain = ["".join(rng.choice("mnrstaei") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    def row(i):
        text = [rng.choice(plain) for _ in range(rng.randint(20, 120))]
        if i % 4 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), "zzug" + "".join(rng.choice("abcdef") for _ in range(3)))
        return i, None if i == 1 else " ".join(text), int(i % 4 == 0)
    frame = spark.createDataFrame([row(i) for i in range(500)], "doc_id long, text string, toxic int")
    ratings = toxicity.fit(frame.filter("doc_id < 400"))
    found = toxicity.scored(frame.filter("doc_id >= 400 OR doc_id = 1"), "doc_id", ratings).collect()
    assert len(found) == 101 and all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in found) >= 99


PAGE = """<!DOCTYPE html><html><head><title>t</title></head><body><header>Site</header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div>{0}<h1>A &amp; {1}</h1><p>one <b>two</b>three<br>four
<script>if (a < b) c = '</p>"';</script><ul><li>x<li>y</ul><aside>side</aside><form>f</form>
<div id="comments"><p>me too</div>{2}<footer>end</footer>"""


def test_main_text_of_marked_and_unmarked_pages(spark, empty):
    expected = "A & {}\n\none twothree four\n\nx\n\ny"
    assert html.extract(PAGE.format("<article>", 1, "</article>"), []) == expected.format(1)
    pages = [(i, f"http://h.example/{i}", PAGE.format('<div class="body">', i, "</div>")) for i in range(30)] + [(30, None, None), (31, "x", "")]
    found = {r.page_id: r.text for r in html.extracted(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: expected.format(i) for i in range(30)} | {30: "", 31: ""}
