"""Words of whole text batches as arrays of 64-bit hashes.

Texts arrive as Arrow strings.  Their bytes are cut into words and hashed in
bulk, so that shingles, windows and n-grams are array operations.  A word is a
run of bytes other than ASCII white space.  The work goes through stretches of
about a megabyte, whatever the batch's size; only a single longer text makes a
longer stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

STRETCH = 1 << 20

U = np.uint64
#: Odd multipliers; an odd number has an inverse modulo 2**64.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            row = np.full(max(n, 2 * STRETCH), b, U)
            row[0] = 1
            both.append(np.multiply.accumulate(row))
        _powers[base] = (both[0], both[1])
    up, down = _powers[base]
    return up[:n], down[:n]


def scrambled(x: np.ndarray) -> np.ndarray:
    """Mix the bits of each number so that every output bit depends on all."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, from one running sum."""
    up, down = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, U)
    np.cumsum((values.astype(U) + U(1)) * up[:-1], out=total[1:])
    return scrambled((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(U))


@dataclass
class Stretch:
    """Words of consecutive texts, ``first`` to ``first + len(bounds) - 2``.

    Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``; ``starts`` and
    ``ends`` are byte positions in ``data``, ``texts`` those of the texts.
    """

    first: int
    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        return run_hashes(LOWER[self.data] if lower else self.data, self.starts, self.ends, BYTE_BASE)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def stretches(column: pa.Array, size: int | None = None, gap: np.ndarray = SPACE) -> Iterator[Stretch]:
    """The words of a string column, in stretches of about ``size`` bytes;
    NULL counts as an empty text.  ``gap`` tells which bytes part words."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(offsets, offsets[first] + (size or STRETCH), "right")) - 1, first + 1)
        texts = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~gap[part]
        begins = inside[1:] & ~inside[:-1]
        stops = inside[:-1] & ~inside[1:]
        edges = texts[1:-1]
        edges = edges[inside[edges + 1] & inside[edges]]  # texts that meet without white space
        begins[edges] = stops[edges] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        yield Stretch(first, part, texts, starts, ends, np.searchsorted(starts, texts))
        first = last


def windows(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all runs of ``length`` words inside one text."""
    if len(words) < length:
        return np.empty(0, np.int64), np.empty(0, U)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[0], bounds[-1])
    at = np.flatnonzero(left >= length)
    up, down = powers(WORD_BASE, len(words) + 1)
    total = np.zeros(len(words) + 1, U)
    np.cumsum(words * up[:-1], out=total[1:])
    return at, scrambled((total[at + length] - total[at]) * down[at])
