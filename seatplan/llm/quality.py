"""Document quality by a generalised additive model with pairwise interactions.

Boosting goes round the features in a fixed cycle. Each step fits a shallow
tree to one feature, or later to one pair of features, and adds it to that
feature's or pair's lookup table. The model is nothing but these tables: a
text's score is the sum of the entries its features fall into, so it can be
read, plotted and computed for many texts at once.

A null or empty text has the features of a text without words and is scored
like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from seatplan.llm.words import Words, mix, sequence_hashes, slices, split_words

FEATURES = ("words", "word_length", "symbols", "exclamations", "capitals", "digits", "bars",
            "stops", "lines", "distinct_words", "word_repeats", "distinct_triples")
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.1
LEAST_ROWS = 5
SAMPLE_TEXTS = 20_000


def _bytes(*values) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.concatenate([np.atleast_1d(list(v) if isinstance(v, bytes) else v) for v in values])] = True
    return table


TABLES = {"symbols": _bytes(b"#*$%&<>@^~"), "exclamations": _bytes(b"!"), "digits": _bytes(np.arange(48, 58)),
          "bars": _bytes(b"|"), "stops": _bytes(b".?"), "lines": _bytes(b"\n")}
UPPER, LETTER = _bytes(np.arange(65, 91)), _bytes(np.arange(65, 91), np.arange(97, 123))


def features(words: Words) -> pd.DataFrame:
    """The features of each text, mostly as shares of its words."""
    raw, bounds, counts = words.data[:-8], words.offsets, words.counts
    n = np.maximum(counts, 1)

    def total(flags: np.ndarray, limits: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[limits[1:]] - sums[limits[:-1]]

    h = words.hashes()
    text = np.repeat(np.arange(len(counts)), counts)
    own = mix(text.astype(np.uint64) + np.uint64(1))
    triples = sequence_hashes(h, 3)
    inside = text[:len(triples)] == text[len(text) - len(triples):]
    new_word = ~pd.Series(h ^ own).duplicated().to_numpy()
    new_triple = ~pd.Series(triples ^ own[:len(triples)]).duplicated().to_numpy() & inside
    pad = np.zeros(len(h) - len(triples), bool)
    again = np.concatenate((np.zeros(min(len(h), 1), bool), (h[1:] == h[:-1]) & (text[1:] == text[:-1])))
    out = {name: total(table[raw], bounds) / n for name, table in TABLES.items()}
    out |= {
        "words": np.log1p(counts),
        "word_length": total((raw & 0xC0) != 0x80, bounds) / n,
        "capitals": total(UPPER[raw], bounds) / np.maximum(total(LETTER[raw], bounds), 1),
        "distinct_words": total(new_word, words.first) / n,
        "word_repeats": total(again, words.first) / n,
        "distinct_triples": total(np.concatenate((new_triple, pad)), words.first)
        / np.maximum(total(np.concatenate((inside, pad)), words.first), 1),
    }
    return pd.DataFrame(out)[list(FEATURES)]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features of every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                rows = features(split_words(batch.column(1).slice(a, b - a)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *(pa.array(rows[f], pa.float64()) for f in FEATURES)],
                    ["doc_id", *FEATURES])

    return docs.select("doc_id", "text").mapInArrow(
        measure, ", ".join([f"doc_id {kind}", *(f"{f} double" for f in FEATURES)]))


def _best_cut(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """Gain and place of the cut of a row of bins that fits best; place 0 if none is allowed."""
    g, w, n = (np.cumsum(x) for x in (gradient, weight, rows))
    fits = (n[:-1] >= LEAST_ROWS) & (n[-1] - n[:-1] >= LEAST_ROWS)
    if not fits.any():
        return 0.0, 0
    gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1)
    at = int(np.where(fits, gain, -1).argmax())
    return float(gain[at]), at + 1


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree of up to ``depth`` levels over ordered bins, as a value per bin."""
    gain, at = _best_cut(gradient, weight, rows) if depth else (0.0, 0)
    if gain <= 0:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + 1))
    return np.concatenate([shallow_tree(gradient[s], weight[s], rows[s], depth - 1)
                           for s in (slice(None, at), slice(at, None))])


def pair_tree(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, np.ndarray]:
    """Cut one feature, then the other on each side, in the better order. Returns gain and a table."""
    options = []
    for turned in (False, True):
        g, w, n = (x.T if turned else x for x in (gradient, weight, rows))
        _, at = _best_cut(g.sum(axis=1), w.sum(axis=1), n.sum(axis=1))
        table, gain = np.zeros_like(g), 0.0
        for side in (slice(None, at), slice(at, None)) if at else (slice(None),):
            parts = [x[side].sum(axis=0) for x in (g, w, n)]
            values = shallow_tree(*parts, depth=1)
            table[side] = values
            gain += float((values * parts[0]).sum())
        options.append((gain, table.T if turned else table))
    return max(options, key=lambda o: o[0])


@dataclass
class QualityModel:
    """Bin limits, and the lookup tables of features and of pairs of features."""

    start: float
    limits: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality per row of feature values."""
        total = np.full(len(values), self.start)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.limits[i], values[:, i], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], values[:, i], side="right"),
                           np.searchsorted(self.coarse[j], values[:, j], side="right")]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, good: np.ndarray, weights: np.ndarray | None = None) -> QualityModel:
    """Fit the model to rows of feature values and their labels, 0 or 1.

    ``weights`` say how many rows each one stands for, if not all the same.
    """
    weights = np.ones(len(good)) if weights is None or not len(good) else weights * len(good) / weights.sum()
    cuts = lambda column, bins: np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else column
    limits = [cuts(column, BINS) for column in values.T]
    coarse = [cuts(column, PAIR_BINS) for column in values.T]
    share = ((weights * good).sum() + 1) / (len(good) + 2)
    model = QualityModel(float(np.log(share / (1 - share))), limits, coarse, [np.zeros(len(c) + 1) for c in limits])
    if len(np.unique(good)) < 2:
        return model
    total = np.full(len(good), model.start)

    def sums(at: np.ndarray, size: int) -> list[np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return [np.bincount(at, x, size) for x in (weights * (good - p), weights * p * (1 - p), np.ones(len(p)))]

    bins = [np.searchsorted(c, column, side="right") for c, column in zip(limits, values.T)]
    for _ in range(ROUNDS):
        for at, table in zip(bins, model.tables):
            step = RATE * shallow_tree(*sums(at, len(table)))
            table += step
            total += step[at]

    wide = [np.searchsorted(c, column, side="right") for c, column in zip(coarse, values.T)]
    shape = lambda i, j: (len(coarse[i]) + 1, len(coarse[j]) + 1)
    cell = lambda i, j: wide[i] * shape(i, j)[1] + wide[j]
    tree = lambda i, j: pair_tree(*(x.reshape(shape(i, j)) for x in sums(cell(i, j), np.prod(shape(i, j)))))
    gains = {pair: tree(*pair)[0] for pair in combinations(range(len(coarse)), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pairs = {pair: np.zeros(shape(*pair)) for pair in chosen}
    for _ in range(ROUNDS // 3):
        for pair, table in model.pairs.items():
            step = RATE * tree(*pair)[1]
            table += step
            total += step.ravel()[cell(*pair)]
    return model


def score(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of measured documents."""
    kind = rows.schema["doc_id"].dataType.simpleString()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], ["doc_id", "score"])

    return rows.select("doc_id", *FEATURES).mapInArrow(add_up, f"doc_id {kind}, score double")
