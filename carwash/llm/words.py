"""Word hashes of whole text columns, computed by numpy over the bytes of an
Arrow batch.

A separator table says which bytes split words and how the others are folded.
Texts are handled in runs of about a megabyte, so a task's memory depends on
its longest text (about 50 bytes for each of its bytes), not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GRAM_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(separators: set[int], fold_case: bool) -> np.ndarray:
    """A random value for each byte, 0 for a separator."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


SPACES = {0x20, *range(0x09, 0x0E)}
#: Words are runs of anything but ASCII white space.
SPACED = _byte_values(SPACES, fold_case=False)
#: The same words, A-Z equal a-z.
SPACED_FOLDED = _byte_values(SPACES, fold_case=True)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z equal a-z.
ALPHANUMERIC = _byte_values({b for b in range(128) if not chr(b).isalnum()}, fold_case=True)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES * 2)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers(0x2545F4914F6CDD1D)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data if data is not None else b"", np.uint8), offsets


@dataclass
class Words:
    """Words of consecutive texts: their hashes, and for each text the position
    of its first word and its number of words."""

    hashes: np.ndarray
    first: np.ndarray
    counts: np.ndarray

    def ends(self) -> np.ndarray:
        """For each word, the position after the last word of its text."""
        return np.repeat(self.first + self.counts, self.counts)

    def texts(self) -> np.ndarray:
        """For each word, the index of its text in the slice."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def grams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each position; positions where fewer
        than ``size`` words of the text are left hold no meaning."""
        out, done, part, length = None, 0, self.hashes, 1
        while True:
            if size & length:
                moved = _ahead(part, done) * np.uint64(pow(_GRAM_BASE, done, 1 << 64))
                out, done = (moved if out is None else out + moved), done + length
            if done == size:
                return mix(out)
            part = part + _ahead(part, length) * np.uint64(pow(_GRAM_BASE, length, 1 << 64))
            length *= 2


def _ahead(x: np.ndarray, by: int) -> np.ndarray:
    if not by:
        return x
    out = np.zeros_like(x)
    out[:-by] = x[by:]
    return out


def _hash_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    n = len(data)
    values = table[data]
    inside = values != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _POWERS.upto(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    edges = np.searchsorted(starts, offsets)
    return Words(hashes, edges[:-1], np.diff(edges))


def slices(column: pa.Array, table: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """Runs of texts as (first index, index after the last, their words)."""
    data, offsets = text_bytes(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
        to = min(max(to, at + 1), n)
        yield at, to, _hash_words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], table)
        at = to


def windows(words: Words, size: int) -> np.ndarray:
    """Positions from which ``size`` words of the same text are left."""
    return np.flatnonzero(np.arange(len(words.hashes)) + size <= words.ends())


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words from ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, n), -1)
    return np.cumsum(steps[:-1]) > 0
