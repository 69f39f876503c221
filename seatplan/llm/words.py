"""Words and word shingles of whole batches of texts, as flat numpy arrays.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. All of these are single bytes in UTF-8, so the
texts of an Arrow batch are split in their own byte buffer, without a Python
string per word. A null text has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SLICE_BYTES = 4 << 20
SLICE_ROWS = 2048
LONG_WORD = 1024
LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes and ``SLICE_ROWS`` rows at most, so that work arrays stay small.

    A text longer than the limit is a range of its own.
    """
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start, base = 0, 0
    while start < len(lengths):
        end = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        end = min(end, start + SLICE_ROWS)
        yield start, end
        base, start = int(ends[end - 1]), end


@dataclass
class Words:
    """Words of several texts.

    ``data`` holds the bytes of all texts and eight zero bytes, ``offsets``
    where each text begins in it, ``starts`` and ``ends`` the words' byte
    positions, and ``first`` the number of each text's first word (one more
    entry than texts, as ``offsets``).
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word that depends on its bytes alone."""
        lengths = self.ends - self.starts
        h = mix(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        eight = np.ndarray((max(len(self.data) - 7, 0),), "<u8", self.data, strides=(1,))
        at, k = np.flatnonzero(lengths <= LONG_WORD), 0
        while len(at):
            left = lengths[at] - k
            block = eight[self.starts[at] + k] & LOW_BYTES[np.minimum(left, 8)]
            h[at] = mix(h[at] ^ block)
            k += 8
            at = at[left > 8]
        for i in np.flatnonzero(lengths > LONG_WORD):
            word = self.data[self.starts[i]:self.ends[i]].tobytes()
            h[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return h


def buffer_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (and the last ends)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """Split all texts at once; ``lower`` turns A-Z into a-z first.

    ``between`` tells which of the 256 byte values separate words.
    """
    raw, offsets = buffer_of(texts)
    inside = ~between[raw]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    data = np.zeros(len(raw) + 8, np.uint8)
    data[:-8] = LOWER[raw] if lower else raw
    return Words(data, offsets, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def sequence_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """A hash of each window of ``length`` entries, in their order."""
    n = len(h) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[k:k + n]
    return mix(out)


def shingle_sets(words: Words, length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its windows of ``length`` words.

    A text with fewer words gives its whole sequence as its only shingle, and
    a text without words the empty set.
    """
    h = words.hashes()
    windows = sequence_hashes(h, length)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= length:
            s = np.sort(windows[a:b - length + 1])
            yield s[np.concatenate(([True], s[1:] != s[:-1]))]
        else:
            yield sequence_hashes(h[a:b], b - a) if b > a else h[:0]
