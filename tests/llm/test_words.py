"""Word cutting and hashing against regular expressions."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from repopulse.llm import words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=" \t\n\x0b\r abABé中.", max_size=30)), max_size=12)


def found(texts, length=1):
    out = []
    for s in words.stretches(pa.array(texts, pa.string())):
        h = s.hashes()
        at, w = words.windows(h, s.bounds, length)
        for i in range(len(s.bounds) - 1):
            mine = (at >= s.bounds[i]) & (at < s.bounds[i + 1])
            out.append(
                ([bytes(s.data[a:b]).decode() for a, b in zip(s.starts, s.ends)][s.bounds[i] : s.bounds[i + 1]], w[mine])
            )
    return out


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_words_are_runs_without_ascii_white_space(texts):
    assert [w for w, _ in found(texts)] == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_equal_windows_have_equal_hashes_and_others_do_not(texts):
    by = {}
    for w, h in found(texts, 2):
        assert len(h) == max(len(w) - 1, 0)
        for i, x in enumerate(h):
            assert by.setdefault(int(x), w[i : i + 2]) == w[i : i + 2]
    assert len(by) == len({tuple(v) for v in by.values()})


def test_long_texts_and_many_stretches(monkeypatch):
    monkeypatch.setattr(words, "STRETCH", 64)
    texts = ["ab " * 100, "", "x", None, "y" * 300, "p q r"]
    assert [len(w) for w, _ in found(texts)] == [100, 0, 1, 0, 1, 3]
    assert len(np.unique(found(texts, 3)[0][1])) == 1
