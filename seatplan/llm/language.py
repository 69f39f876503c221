"""Language identification by the nearest of several centroids per language.

Texts become vectors of hashed three-byte n-grams of their letters, weighted
by TF-IDF and scaled to length one. Each language has a few centroids, found
by spherical k-means, as its texts may fall into different kinds. A text gets
the language of the centroid with the largest cosine. If it is farther from
that centroid than nearly all texts the centroid was made from, it is marked
as rejected; its nearest language is still reported.

A null text, or one without a letter, has the language ``und`` and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seatplan.llm.samples import balanced_sample
from seatplan.llm.words import buffer_of, slices

UNKNOWN = "und"
DIMENSIONS = 4096
CENTROIDS = 8
SAMPLE_TEXTS = 4000
REJECTED_SHARE = 0.005
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed n-grams, one row per text. All that is not a letter counts as a blank."""
    raw, offsets = buffer_of(pc.utf8_lower(texts))
    codes = LETTERS[raw].astype(np.uint32)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    grams = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    inside = (text[:-2] == text[2:]) & ((codes[:-2] != 32) | (codes[1:-1] != 32)) & (codes[1:-1] + codes[2:] != 64)
    bins = grams * np.uint32(2654435761) >> np.uint32(20)
    at = text[:-2][inside] * DIMENSIONS + bins[inside]
    return np.bincount(at, minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS)


def scaled(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def cluster(vectors: np.ndarray, k: int, seed: int = 17) -> np.ndarray:
    """Spherical k-means: up to ``k`` centroids of unit vectors."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(20):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        groups = [vectors[nearest == i].sum(axis=0) for i in range(len(centroids)) if (nearest == i).any()]
        centroids = scaled(np.array(groups))
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return scaled((np.log1p(counts) * self.idf).astype(np.float32))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, cosine and whether the text is near enough, per text."""
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
        cosines = self.vectors(ngram_counts(texts)) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(best)), best].astype(float), 0, 1)
        names = np.array(self.languages, object)[self.owner[best]]
        return np.where(known, names, UNKNOWN), np.where(known, score, 0.0), known & (score >= self.least[best])


def fit(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most about ``sample_texts`` documents, equally many per language.

    The driver receives their n-gram counts, of fixed size per document.
    """
    languages = max(1, docs.select("lang").where("lang is not null").distinct().count())
    sample = balanced_sample(docs.where("text is not null"), "lang", max(1, sample_texts // languages))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                counts = np.minimum(ngram_counts(batch.column(1).slice(a, b - a)), 65535).astype("<u2")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([row.tobytes() for row in counts], pa.binary())],
                    ["lang", "counts"])

    rows = sample.select("lang", "text").mapInArrow(count, "lang string, counts binary").toArrow()
    names = np.array(rows["lang"].to_pylist(), object)
    if not len(names):
        none = np.zeros(0)
        return LanguageModel([], none, none, none, none)
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<u2").reshape(-1, DIMENSIONS)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = LanguageModel(sorted(set(names)), idf, *[np.zeros(0)] * 3)
    vectors = model.vectors(counts)
    made = [cluster(vectors[names == name], centroids) for name in model.languages]
    owner = np.repeat(np.arange(len(made)), [len(c) for c in made])
    every = np.concatenate(made)
    cosines = vectors @ every.T
    nearest = cosines.argmax(axis=1)
    least = np.array([np.quantile(cosines[nearest == i, i], REJECTED_SHARE) if (nearest == i).any() else 0.0
                      for i in range(len(every))])
    return LanguageModel(model.languages, idf, every, owner, least)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                names, score, near = model.predict(batch.column(1).slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(names, pa.string()), pa.array(score), pa.array(~near)],
                    ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
