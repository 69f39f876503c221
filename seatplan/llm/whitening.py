"""Whitening of vectors: principal components scaled to variance one, without a covariance matrix.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred
rows X. Products X v and Xᵀ u alternate, each a pass over the rows that returns
no more than a small matrix, and new directions are made orthogonal to all
earlier ones, on both sides and twice. Every pass carries several directions,
so that ``STEPS`` of them span the whole space at any vector length; the small
matrix UᵀXV is bidiagonal in blocks, and its singular value decomposition gives
components and deviations. The long left directions u are never stored: each
is X p for a short p.

Vectors hold integers (``on_grid`` makes them), so sums and each vector's
distance from the mean are exact. Vectors that are null or hold null or
non-finite entries, or whose length differs from that of the smallest id, are
left out. Directions without variance are no components, so equal vectors, or
a single one, have none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from seatplan.llm.tables import stored
from seatplan.llm.vectors import even_vectors, finite, matrix

STEPS, BLOCK = 8, 4096
LIMIT = 1 << 30
ZERO = 1e-11  # of the largest variance: what rounding leaves of none


def on_grid(vector: Column, scale: int, shift: int = 0) -> Column:
    """Each entry ``c`` as the integer ``floor(scale * c) + shift``, within ``LIMIT``; entries that are no numbers stay."""
    def step(c: Column) -> Column:
        x = F.floor(F.least(F.greatest(c.cast("double") * scale, F.lit(-1.0 * LIMIT)), F.lit(1.0 * LIMIT))) + shift
        return F.least(F.greatest(x, F.lit(-LIMIT)), F.lit(LIMIT)).cast("double")

    return F.transform(vector, lambda c: F.when(F.abs(c) < F.lit(float("inf")), step(c)))


@dataclass
class Whitening:
    """``origin`` and ``sums`` give the mean exactly: ``origin + sums / count``."""

    count: int
    origin: np.ndarray
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, offsets: np.ndarray) -> np.ndarray:
        return offsets - np.array([s / self.count for s in self.sums])

    def project(self, offsets: np.ndarray) -> np.ndarray:
        return self.centred(offsets) @ (self.components / np.sqrt(self.variances))

    def deviations(self, offsets: np.ndarray) -> list[int]:
        """Sum over dimensions of ``(count * x - sum of all x) ** 2``."""
        far = int(np.abs(offsets).max(initial=0)) * self.count + max(map(abs, self.sums), default=0)
        exact = np.int64 if far * far * max(1, len(self.sums)) < 1 << 63 else object
        gap = offsets.astype(exact) * self.count - np.array(self.sums, exact)
        return (gap * gap).sum(axis=1).tolist()


def _total(blocks: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray], shape: tuple, kind=np.float64) -> np.ndarray:
    """The sum of ``work`` over all blocks of vectors, added up by tasks first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            for block in batch.column(0):
                total += work(np.frombuffer(block.as_buffer(), np.int32).reshape(-1, width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = (blocks.mapInArrow(add, f"place long, value {'double' if kind is np.float64 else 'long'}")
            .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
    out = np.zeros(int(np.prod(shape)), kind)
    out[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return out.reshape(shape)


def _orthonormal(gram: np.ndarray, least: float) -> np.ndarray:
    """Combinations of directions that are orthonormal, given all inner products; those no longer than ``least`` go."""
    squares, mixed = np.linalg.eigh((gram + gram.T) / 2)
    keep = squares > least * least
    return mixed[:, keep] / np.sqrt(squares[keep])


def bidiagonalise(forth: Callable, back: Callable, width: int, block: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """All right singular vectors of X, as columns, and singular values, falling.

    ``forth(p, v)`` returns the inner products of the columns of X p and X v with those of X v,
    ``back(p)`` returns XᵀX p.
    """
    rng = np.random.default_rng(seed)
    right, short, turned = (np.zeros((width, 0)) for _ in range(3))
    rest, longest = np.zeros((width, 0)), 0.0
    while right.shape[1] < width:
        if not rest.shape[1]:  # at the start, or where the directions so far lead to no others
            rest = rng.standard_normal((width, min(block, width - right.shape[1])))
        for _ in range(2):
            rest = np.linalg.qr(rest - right @ (right.T @ rest))[0]
        inner = forth(short, rest)
        overlap, gram = inner[:short.shape[1]], inner[short.shape[1]:]
        longest = max(longest, np.sqrt(np.linalg.eigvalsh(gram)[-1].clip(0)))
        p = (rest - short @ overlap) @ _orthonormal(gram - overlap.T @ overlap, longest * ZERO ** 0.5)
        right = np.hstack([right, rest])
        if p.shape[1]:
            t = back(p)
            overlap = short.T @ t
            p, t = p - short @ overlap, t - turned @ overlap
            even = _orthonormal(p.T @ t, 0.5)
            p, t = p @ even, t @ even
            short, turned = np.hstack([short, p]), np.hstack([turned, t])
            rest = t - right @ (right.T @ t)
            left, sizes, _ = np.linalg.svd(rest, full_matrices=False)
            rest = left[:, sizes > longest * 1e-12][:, :width - right.shape[1]]
        else:
            rest = rest[:, :0]
    _, values, mixed = np.linalg.svd(turned.T @ right)
    return right @ mixed.T, np.pad(values, (0, width - len(values)))


def fit(rows: DataFrame, column: str = "vector", key: str = "vec_id") -> Whitening | None:
    """The mean, components and variances of all vectors; None without vectors."""
    vectors, width = even_vectors(rows, column, key)
    if not width:
        return None
    origin = np.array(vectors.orderBy(key, column).select(column).first()[0])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = (matrix(batch.column(0), width) - origin).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([offsets[i:i + BLOCK].tobytes() for i in range(0, len(offsets), BLOCK)], pa.binary())], ["block"])

    blocks = stored(vectors.select(column).mapInArrow(pack, "block binary"), "vector-blocks")
    sums = _total(blocks, width, lambda x: np.append(x.sum(axis=0, dtype=np.int64), len(x)), (width + 1,), np.int64).tolist()
    model = Whitening(sums.pop(), origin, sums, np.zeros((width, 0)), np.zeros(0), 0.0)

    def forth(p: np.ndarray, v: np.ndarray) -> np.ndarray:
        both = np.hstack([p, v])

        def products(x: np.ndarray) -> np.ndarray:
            y = model.centred(x) @ both
            return y.T @ y[:, p.shape[1]:]
        return _total(blocks, width, products, (both.shape[1], v.shape[1]))

    def back(p: np.ndarray) -> np.ndarray:
        def products(x: np.ndarray) -> np.ndarray:
            x = model.centred(x)
            return x.T @ (x @ p)
        return _total(blocks, width, products, p.shape)

    components, values = bidiagonalise(forth, back, width, -(-width // STEPS))
    variances = values ** 2 / model.count
    some = variances > ZERO * variances[0] if variances[0] > 0 else variances > 0
    return Whitening(model.count, origin, sums, components[:, some], variances[some], float(variances.sum()))


def leading(model: Whitening, most: int) -> Whitening:
    """The model with its ``most`` largest components."""
    return Whitening(model.count, model.origin, model.sums, model.components[:, :most], model.variances[:most], model.total)


def whiten(rows: DataFrame, model: Whitening | None, column: str = "vector", key: str = "vec_id") -> DataFrame:
    """The key with ``whitened``, one number per component, and ``deviation``.

    A deviation is the squared distance from the mean, times the squared number
    of vectors: an integer.
    """
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, whitened array<double>, deviation decimal(38,0)"
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    width = len(model.origin)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = (matrix(batch.column(1), width) - model.origin).astype(np.int64)
            values = model.project(offsets)
            ends = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, pa.array(values.ravel())),
                 pa.array([d if d < 10 ** 38 else None for d in model.deviations(offsets)], pa.decimal128(38, 0))],
                [key, "whitened", "deviation"])

    vectors = rows.select(key, F.col(column).alias("_vector"))
    return vectors.where(finite(F.col("_vector")) & (F.size("_vector") == width)).mapInArrow(project, schema)


def identity_error(whitened: DataFrame, model: Whitening | None) -> float:
    """How far the covariance of ``whitened`` vectors is from the identity, at its worst entry."""
    size = 0 if model is None else len(model.variances)
    if not size:
        return 0.0

    def products(centre: np.ndarray) -> Callable:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + 1, size))
            for batch in batches:
                values = matrix(batch.column(0), size)
                total[0] += values.sum(axis=0)
                total[1:] += (values - centre).T @ (values - centre)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])
        return add

    def total(centre: np.ndarray) -> np.ndarray:
        sums = (whitened.select("whitened").mapInArrow(products(centre), "place long, value double")
                .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toArrow())
        return sums["value"].to_numpy().reshape(size + 1, size) / model.count

    return float(np.abs(total(total(np.zeros(size))[0])[1:] - np.eye(size)).max())
