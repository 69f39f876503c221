"""Quality rules for single documents, with repeated passages found by suffix array.

The plain rules look at a text's number of words and at short repeats. The
repetition rule orders a text's suffixes, word by word: the longest prefix
that a suffix shares with a neighbour in that order is the longest repeat
that starts there, so these prefixes are the maximal repeated passages. Their
spans are united, and a document is dropped if they cover too much of it or
if one of them is too long.

Texts are read whole. A null text has no words; like every text of fewer than
``min_words`` words it fails the plain rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from seatplan.llm.words import SPACE, Words, mix, sequence_hashes, slices, split_words

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
BLANKS = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Rules:
    """Limits of a document that is kept.

    ``min_words`` words at least; of these at most ``max_repeat_percent`` in
    three-word windows that occur twice or more. Passages of ``passage_words``
    words or more that occur again may cover at most ``max_covered`` of the
    words, and none may be longer than ``max_passage`` words. Words in such
    passages also count as repeated in three-word windows, so ``max_covered``
    has an effect only below ``max_repeat_percent``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    passage_words: int = 8
    max_covered: float = 0.3
    max_passage: int = 50


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a span that begins at one of ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    return np.cumsum(edge[:-1]) > 0


def _shared_prefix(prefix: np.ndarray, power: np.ndarray, a: np.ndarray, b: np.ndarray,
                   least: int, room: np.ndarray) -> np.ndarray:
    """Words that the suffixes at ``a`` and ``b`` share: at least ``least``, at most ``room``."""
    a, b = np.minimum(a, b), np.maximum(a, b)
    low, high = np.full(len(a), least), room.copy()
    while (low < high).any():
        mid = (low + high + 1) // 2
        same = (prefix[a + mid] - prefix[a]) * power[b - a] == prefix[b + mid] - prefix[b]
        low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
    return low


def longest_repeats(h: np.ndarray, text: np.ndarray, end: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a passage starts that occurs again in its text, and its length in words.

    ``h`` are the word hashes, ``text`` and ``end`` each word's text and that
    text's end. Only suffixes that share ``least`` words with another one are
    ordered, with those that follow such a passage: first by their leading
    words, then by doubling the compared length until no two are equal.
    """
    n = len(h)
    own = mix(text.astype(np.uint64) + np.uint64(1))
    keys = sequence_hashes(h, least)
    keys = keys ^ own[:len(keys)]
    inside = np.arange(len(keys)) + least <= end[:len(keys)]
    at = np.flatnonzero(pd.Series(keys).duplicated(keep=False).to_numpy() & inside)
    if not len(at):
        return at, at
    follow = at + least
    at = np.union1d(at, follow[follow < end[at]])
    leading = [np.where(at + k < end[at], h[np.minimum(at + k, n - 1)], np.uint64(0)) for k in range(least)]
    columns = [*reversed(leading), text[at]]
    order = np.lexsort(columns)
    at = at[order]
    first = np.concatenate(([True], np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)))
    rank, length = np.zeros(n, np.int64), least
    while True:
        rank[at] = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
        if first.all():
            break
        group, follow = rank[at], at + length
        follow = np.where(follow < end[at], rank[np.minimum(follow, n - 1)], -1)
        order = np.lexsort((follow, group))
        at, group, follow = at[order], group[order], follow[order]
        first = np.concatenate(([True], (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])))
        length *= 2
    power = np.full(n + 1, 0x9E3779B97F4A7C15, np.uint64)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(h * power[:n], dtype=np.uint64)))
    a, b = at[:-1], at[1:]
    last = len(keys) - 1
    alike = (keys[np.minimum(a, last)] == keys[np.minimum(b, last)]) & (np.maximum(a, b) + least <= end[a])
    shared = np.zeros(len(a), np.int64)
    a, b = a[alike], b[alike]
    shared[alike] = _shared_prefix(prefix, power, a, b, least, end[a] - np.maximum(a, b))
    return at, np.maximum(np.append(shared, 0), np.concatenate(([0], shared)))


def measure(words: Words, rules: Rules = Rules()) -> pd.DataFrame:
    """One row of counts and verdicts per text."""
    counts, first, h = words.counts, words.first, words.hashes()
    raw, n = words.data[:-8], len(h)
    text = np.repeat(np.arange(len(counts)), counts)
    end = first[1:][text]

    triples = sequence_hashes(h, 3)
    at = np.flatnonzero(np.arange(len(triples)) + 3 <= end[:len(triples)])
    own = pd.Series(triples[at] ^ mix(text[at].astype(np.uint64) + np.uint64(1)))
    at = at[own.duplicated(keep=False).to_numpy()]
    repeat_words = _per_text(_covered(at, np.full(len(at), 3), n), first)

    at, lengths = longest_repeats(h, text, end, rules.passage_words)
    covered = _per_text(_covered(at, lengths, n), first)
    longest = np.zeros(len(counts), np.int64)
    np.maximum.at(longest, text[at], lengths)

    dup_lines = []
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        lines = [x for x in raw[a:b].tobytes().split(b"\n") if x.strip(BLANKS)]
        dup_lines.append(len(lines) - len(set(lines)))

    failed = (counts < rules.min_words) | (100 * repeat_words > rules.max_repeat_percent * counts)
    share = covered / np.maximum(counts, 1)
    return pd.DataFrame({
        "n_words": counts,
        "word_chars": _per_text(~SPACE[raw] & ((raw & 0xC0) != 0x80), words.offsets),
        "n_symbols": _per_text(SYMBOLS[raw], words.offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words,
        "base_failed": failed,
        "covered_fraction": share,
        "longest_passage": longest,
        "kept": ~failed & (share <= rules.max_covered) & (longest <= rules.max_passage),
    })


def apply_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Counts, passage figures and verdict (``kept``) of each document, by ``doc_id``.

    An empty table gives an empty one; other columns than ``doc_id`` and
    ``text`` are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, base_failed boolean, covered_fraction double, "
              "longest_passage long, kept boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                rows = measure(split_words(batch.column(1).slice(a, b - a)), rules)
                out = pa.RecordBatch.from_pandas(rows, preserve_index=False)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *out.columns], ["doc_id", *out.schema.names])

    return docs.select("doc_id", "text").mapInArrow(judge, schema)
