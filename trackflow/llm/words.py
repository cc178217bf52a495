"""Word hashing over whole Arrow columns of text.

Splits the UTF-8 bytes of many texts into words and hashes every word in a few
numpy passes, without a Python object per word. Hashes only propose matches;
callers compare the words themselves where a result depends on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that belong to words, for two notions of a word. Bytes from 0x80 up are parts of longer characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
UNSPACED = np.ones(256, dtype=bool)
UNSPACED[[0x20, *range(0x09, 0x0E)]] = False

_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts, in order.

    data: the texts' bytes, lower-cased; starts, ends: byte positions of each
    word; first: for text i, its words are first[i] to first[i + 1];
    offsets: for text i, its bytes are offsets[i] to offsets[i + 1].
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def hashes(self, ends: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash per word, or of each word's bytes up to ``ends``."""
        ends = self.ends if ends is None else ends
        inverse = _power("inverse", pow(_BASE, -1, 2**64), len(self.data) + 1)
        return mix((self.sums[ends] - self.sums[self.starts]) * inverse[self.starts])

    def text(self, a: int, b: int) -> bytes:
        """Words a to b - 1, joined by single spaces."""
        data = self.data
        return b" ".join(data[s:e].tobytes() for s, e in zip(self.starts[a:b], self.ends[a:b]))


def split_words(texts: pa.Array, letters: np.ndarray) -> Words:
    """Split each text into maximal runs of ``letters`` bytes, after lower-casing A-Z. Null has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    values = texts.buffers()[2] if len(texts) else None
    raw = np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]] if values else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    data = LOWER[raw]
    inside = letters[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))[:-1] if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _power("base", _BASE, len(data)), out=sums[1:])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), sums)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, ignoring the borders of texts."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    n = len(hashes) - size + 1
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD1342543DE82EF95) + hashes[k : k + n]
    return mix(total)


def small_batches(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most_bytes`` of text, or a single longer one."""
    for batch in batches:
        column = batch.column(text)
        sizes = np.nan_to_num(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(float))
        part = (np.cumsum(sizes) // most_bytes).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
