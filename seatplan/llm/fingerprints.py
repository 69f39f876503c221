"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the ``k`` smallest hashes of a text's distinct five-word
shingles. Fingerprints of parts merge into that of the whole, and two of them
estimate how alike their texts are (resemblance), how much of one is found in
the other (containment) and how many distinct shingles a text has. With up to
``k`` shingles the figures are exact; beyond, the standard error of a
resemblance r is about sqrt(r * (1 - r) / k).

A null text counts as empty. A text without words has the empty fingerprint
``''``; two of these are alike (1.0), and one is unlike any other (0.0).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.functions import pandas_udf

from seatplan.llm.words import shingle_sets, slices, split_words

SKETCH_SIZE = 128
WORK_BYTES = 1 << 20  # text that a task splits into words at once; its work arrays take many times that


def encode(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").tobytes()).decode()


def decode(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), ">u8").astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of the union of two shingle sets."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated |A and B| / |A or B|."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate((a, b)))
    twice = np.append(both[:-1] == both[1:], False)
    distinct = np.flatnonzero(np.concatenate(([True], ~twice[:-1])))[:k]
    return float(twice[distinct].mean())


def distinct_count(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0 ** 64 / (float(a[k - 1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of A's shingles that are also in B."""
    if not len(a):
        return 1.0
    either = distinct_count(merge(a, b, k), k)
    return float(min(1.0, resemblance(a, b, k) * either / distinct_count(a, k)))


def fingerprint(docs: DataFrame, columns: Sequence[str] = ("text",), k: int = SKETCH_SIZE,
                keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``<column>_fingerprint`` for each text column."""
    columns, keep = list(columns), list(keep)
    schema = T.StructType(
        [docs.schema[c] for c in keep]
        + [T.StructField(f"{c}_fingerprint", T.StringType()) for c in columns])

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [batch.column(c) for c in keep]
            for c in columns:
                texts = batch.column(c)
                out.append(pa.array(
                    [encode(s[:k]) for a, b in slices(texts, WORK_BYTES)
                     for s in shingle_sets(split_words(texts.slice(a, b - a)))], pa.string()))
            yield pa.RecordBatch.from_arrays(out, [*keep, *(f"{c}_fingerprint" for c in columns)])

    return docs.select(*keep, *columns).mapInArrow(sketches, schema)


def _hashes(fingerprint: Column) -> Column:
    """A fingerprint's hashes as texts of sixteen hexadecimal digits, in ascending order."""
    return F.regexp_extract_all(F.hex(F.unbase64(F.coalesce(fingerprint, F.lit("")))), F.lit("[0-9A-F]{16}"), F.lit(0))


def resemblance_of(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated resemblance of two fingerprint columns, 0 to 1.

    Works in Spark's own expressions, so no second set of Python workers runs
    beside the one that makes the fingerprints."""
    x, y = _hashes(a), _hashes(b)
    smallest = F.slice(F.array_sort(F.array_union(x, y)), 1, k)
    shared = F.size(F.array_intersect(smallest, F.array_intersect(x, y)))
    one_empty = (F.size(x) == 0) | (F.size(y) == 0)
    return F.when(one_empty, (F.size(x) == F.size(y)).cast("double")).otherwise(shared / F.size(smallest))


def containment_of(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first column's shingles found in the second."""
    @pandas_udf("double")
    def estimate(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([containment(decode(x), decode(y), k) for x, y in zip(a, b)], dtype=float)

    return estimate(a, b)


def merge_fingerprints(parts: DataFrame, key: str, column: str = "text_fingerprint",
                       k: int = SKETCH_SIZE) -> DataFrame:
    """One fingerprint per ``key``: that of all its parts' shingles together.

    Parts merge within each partition first, so a key with very many parts
    sends one sketch per partition, not one per part, to the final merge.
    """
    schema = T.StructType([parts.schema[key], T.StructField(column, T.StringType())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged: dict = {}
            for key_value, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                merged[key_value] = merge(merged.get(key_value, np.zeros(0, np.uint64)), decode(value), k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(merged), batch.schema.field(0).type),
                 pa.array([encode(s) for s in merged.values()], pa.string())], [key, column])

    @pandas_udf("string")
    def merged(values: pd.Series) -> str:
        out = np.zeros(0, np.uint64)
        for v in values:
            out = merge(out, decode(v), k)
        return encode(out)

    return (parts.select(key, column).mapInArrow(fold, schema)
            .groupBy(key).agg(merged(F.col(column)).alias(column)))
