"""Token alignment against plain Python, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from repopulse.llm import alignment


def plain(tokenizers, text):
    """The groups of one text, from the sets of all token ends."""
    a, b = (x[0] for x in tokenizers.encode([text or ""]))
    ends = []
    for ids, table in ((a, tokenizers.tokens_a), (b, tokenizers.tokens_b)):
        at, found = 0, []
        for i in ids:
            at += len(table[i])
            found.append(at)
        ends.append(found)
    cuts = sorted(set(ends[0]) & set(ends[1]))
    inside = lambda ids, found, low, high: [i for i, e in zip(ids, found) if low < e <= high]
    return [(inside(a, ends[0], *span), inside(b, ends[1], *span)) for span in zip([0, *cuts], cuts)]


def test_alignment_matches_plain_python(spark, monkeypatch):
    monkeypatch.setattr(alignment, "LANE", 40)
    monkeypatch.setattr(alignment, "LARGE", 6)
    rng = random.Random(2)
    signs = ["the ", "alignment ", "über", "日本語", "\U0001f600", "  ", "\n", "x", "12345", "don't ", "<0x41>", "\u0e01\u0e33"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    texts += [None, "", " ", "a\u2581b", "<|endoftext|> </s>", "word " * 3000, "z" * 5000, texts[0], texts[0]]
    tokenizers = alignment.Tokenizers(os.environ["TOKENIZER_DIR"])
    found = [plain(tokenizers, t) for t in texts]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in found]
    held = Counter(pair for c in links for pair in c)
    most = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    want = []
    for i, (groups, c) in enumerate(zip(found, links)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), c.total(),
                     sum(n for p, n in c.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in c.items()),
                     hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    assert sum(w[1] > 0 for w in want) > 60 and want[63][1] == 0  # U+2581 comes back as a space
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    assert sorted(map(tuple, alignment.align(docs).collect())) == want
    assert alignment.align(docs.limit(0)).count() == 0


def test_token_bytes_join_to_the_text():
    tokenizers = alignment.Tokenizers(os.environ["TOKENIZER_DIR"])
    text = "".join(map(chr, range(1, 0x250))) + " \U0001f600"
    for ids, table in zip(tokenizers.encode([text]), (tokenizers.tokens_a, tokenizers.tokens_b)):
        assert b"".join(table[i] for i in ids[0]) == f" {text}".encode()


def test_byte_ids_equal_those_of_the_vocabulary_in_its_other_format():
    """Strings of special tokens are plain text."""
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    rng = random.Random(5)
    sign = lambda: chr(rng.choice([32, 10, rng.randrange(33, 127), rng.randrange(160, 0x3000), rng.randrange(0x4E00, 0x9000)]))
    texts = ["".join(sign() for _ in range(rng.randint(1, 60))) for _ in range(3000)] + ["<|endoftext|>", "a <|endoftext|> b"]
    got = alignment.Tokenizers(os.environ["TOKENIZER_DIR"]).encode(texts)[0]
    want = [e.ids for e in other.encode_batch([f" {t}" for t in texts], add_special_tokens=False)]
    assert all(list(a) == b for a, b in zip(got, want) if len(a))
