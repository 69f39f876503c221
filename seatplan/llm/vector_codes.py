"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Vectors are put on an integer grid and cut into equal parts, and Lloyd's
algorithm refines a codebook for each part position. It walks two trees at
once. The parts are kept in trees of a few thousand parts each, whose nodes
know their bounding box and the sum of their parts; the codebook's entries form
another tree. Bounds on the distance between two nodes rule out most
combinations. A node left with one entry is assigned whole, by its cached sum.
Only the parts of leaves that stay uncertain are compared one by one, in
integers, so results are exact and do not depend on how rows are spread.

The trees are built once and stored; a round reads them and sends no more than
sums per entry. Vectors that are null or hold null or non-finite components, or
whose length differs from that of the smallest id, get no code. Components
beyond ``LIMIT`` grid steps count as ``LIMIT``, so that distances fit into 64
bits. With fewer vectors than entries, each vector is an entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from seatplan.llm.tables import stored
from seatplan.llm.vectors import even_vectors, finite, matrix

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE, LIMIT = 4096, 1 << 25
BLOCK, LEAF = 4096, 32
TREE = "part int, points binary, low binary, high binary, sums binary"


def on_grid(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LIMIT, LIMIT).astype(np.int64)


def cuts(size: int, level: int) -> np.ndarray:
    """Where the nodes of a tree's level begin and end among ``size`` rows."""
    return (np.arange((1 << level) + 1) * size) >> level


@dataclass
class Tree:
    """Rows in tree order. Node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    order: np.ndarray | None = None

    @cached_property
    def depth(self) -> int:
        return len(self.low).bit_length() - 1

    @cached_property
    def leaf_of(self) -> np.ndarray:
        """The leaf, counted from 0, of each row."""
        return np.repeat(np.arange(1 << self.depth), np.diff(cuts(len(self.points), self.depth)))

    def rows(self, node: int) -> slice:
        level = (node + 1).bit_length() - 1
        a, b = cuts(len(self.points), level)[node + 1 - (1 << level):][:2]
        return slice(a, b)


def grow(points: np.ndarray, leaf: int) -> Tree:
    """Halve the rows at the middle of their widest dimension until ``leaf`` to twice as many are left."""
    size = len(points)
    depth = max(0, (size // leaf).bit_length() - 1)
    order = np.arange(size)
    for level in range(depth):
        starts = cuts(size, level)
        now = points[order]
        spread = np.maximum.reduceat(now, starts[:-1]) - np.minimum.reduceat(now, starts[:-1])
        node = np.repeat(np.arange(1 << level), np.diff(starts))
        order = order[np.lexsort((now[np.arange(size), spread.argmax(axis=1)[node]], node))]
    points = points[order]
    levels = [cuts(size, level)[:-1] for level in range(depth + 1)]
    per_node = lambda f: np.concatenate([f.reduceat(points, starts) for starts in levels])
    return Tree(points, per_node(np.minimum), per_node(np.maximum), per_node(np.add), order)


def _pruned(tree: Tree, nodes: np.ndarray, low: np.ndarray, high: np.ndarray, single: bool) -> np.ndarray:
    """Which pairs may still hold a nearest entry; ``nodes`` is sorted."""
    a, b = tree.low[nodes], tree.high[nodes]
    near = (np.maximum(np.maximum(a - high, low - b), 0) ** 2).sum(axis=1)
    far = (np.maximum(b - low, high - a) ** 2).sum(axis=1)
    starts = np.flatnonzero(np.diff(nodes, prepend=-1))
    lengths = np.diff(starts, append=len(nodes))
    keep = near <= np.repeat(np.minimum.reduceat(far, starts), lengths)
    if single:  # An entry also goes if another one is nearer everywhere in the node's box.
        group = np.repeat(np.arange(len(starts)), lengths)
        best = np.lexsort((far, group))[starts][group]
        step = low - low[best]
        lead = (low[best] ** 2 - low ** 2).sum(axis=1) + 2 * np.maximum(a * step, b * step).sum(axis=1)
        keep &= lead >= 0
    return keep


def nearest(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of all rows, ties to the lower index.

    Returns nodes that are assigned whole with their entries, then the other
    rows (by place in the tree) with theirs.
    """
    books = grow(entries, 1)
    nodes, others = np.zeros(1, np.int64), np.zeros(1, np.int64)
    whole, level, single = [], 0, False
    while True:
        low, high = (entries[others],) * 2 if single else (books.low[others], books.high[others])
        keep = _pruned(tree, nodes, low, high, single)
        nodes, others = nodes[keep], others[keep]
        if single:
            alone = np.bincount(nodes, minlength=len(tree.low))[nodes] == 1
            whole.append((nodes[alone], others[alone]))
            nodes, others = nodes[~alone], others[~alone]
            if level >= tree.depth or not len(nodes):
                break
        if level < books.depth:
            nodes, others = np.repeat(nodes, 2), np.stack([2 * others + 1, 2 * others + 2], axis=1).ravel()
        elif not single:
            starts = cuts(len(entries), books.depth)
            leaf = others + 1 - (1 << books.depth)
            held = starts[leaf + 1] - starts[leaf]
            nodes, at = np.repeat(nodes, held), np.repeat(starts[leaf] - np.cumsum(held) + held, held)
            others, single = books.order[at + np.arange(held.sum())], True
        if level < tree.depth:
            nodes, others = np.concatenate([2 * nodes + 1, 2 * nodes + 2]), np.tile(others, 2)
        order = np.lexsort((others, nodes))
        nodes, others, level = nodes[order], others[order], level + 1

    open_ = np.zeros((1 << tree.depth, len(entries)), bool)
    open_[nodes + 1 - (1 << tree.depth), others] = True
    rows = np.flatnonzero(open_.any(axis=1)[tree.leaf_of])
    leaf, points = tree.leaf_of[rows], tree.points[rows]
    least, chosen = np.full(len(rows), np.iinfo(np.int64).max), np.zeros(len(rows), np.int64)
    for entry in np.unique(others):
        there = np.flatnonzero(open_[leaf, entry])
        distance = ((points[there] - entries[entry]) ** 2).sum(axis=1)
        closer = distance < least[there]
        least[there[closer]], chosen[there[closer]] = distance[closer], entry
    return (*(np.concatenate(x) for x in zip(*whole)), rows, chosen)


def _slices(parts: int, width: int) -> list[slice]:
    """Consecutive parts of a vector, equal or, if its length is no multiple, longer by one at the end."""
    ends = [i * width // parts for i in range(parts + 1)]
    return [slice(a, b) for a, b in zip(ends, ends[1:]) if a < b]


def _plant(vectors: DataFrame, column: str, width: int) -> DataFrame:
    """The trees over all parts, one row per part position and ``BLOCK`` vectors."""
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                grid = on_grid(matrix(batch.column(0).slice(start, BLOCK), width))
                trees = [grow(grid[:, s], LEAF) for s in _slices(PARTS, width)]
                small = lambda name: pa.array([getattr(t, name).astype(np.int32).tobytes() for t in trees], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(trees)), pa.int32()), small("points"), small("low"), small("high"),
                     pa.array([t.sums.tobytes() for t in trees], pa.binary())],
                    ["part", "points", "low", "high", "sums"])

    return stored(vectors.select(column).mapInArrow(plant, TREE), "part-trees")


def _sums(trees: DataFrame, books: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per codebook the sum and the number of the parts nearest to each entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            for row in batch.to_pylist():
                entries, total = books[row["part"]], totals[row["part"]]
                read = lambda name, kind: np.frombuffer(row[name], kind).reshape(-1, entries.shape[1]).astype(np.int64)
                tree = Tree(*(read(name, np.int32) for name in ("points", "low", "high")), read("sums", np.int64))
                nodes, node_entries, rows, row_entries = nearest(tree, entries)
                level = np.frexp(nodes + 1.0)[1] - 1
                at, size = nodes + 1 - (1 << level), len(tree.points)
                np.add.at(total[:, :-1], node_entries, tree.sums[nodes])
                np.add.at(total[:, -1], node_entries, ((at + 1) * size >> level) - (at * size >> level))
                np.add.at(total[:, :-1], row_entries, tree.points[rows])
                np.add.at(total[:, -1], row_entries, 1)
        flat = np.concatenate([t.ravel() for t in totals])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat)), pa.int64()), pa.array(flat)], ["place", "value"])

    # As many rows as the codebooks have numbers.
    summed = trees.mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).collect()
    flat = np.zeros(sum(b.size + len(b) for b in books), np.int64)
    for row in summed:
        flat[row.place] = row.value
    out, start = [], 0
    for b in books:
        total = flat[start:start + b.size + len(b)].reshape(len(b), -1)
        out.append((total[:, :-1], total[:, -1]))
        start += total.size
    return out


def fit_codebooks(rows: DataFrame, column: str = "embedding", key: str = "vec_id") -> list[np.ndarray]:
    """A codebook of ``ENTRIES`` integer entries per part position; none without vectors.

    The first entries are the vectors with the smallest keys.
    """
    vectors, width = even_vectors(rows, column, key)
    if not width:
        return []
    first = on_grid(np.array([r[0] for r in vectors.orderBy(key, column).select(column).limit(ENTRIES).collect()]))
    books = [first[:, s] for s in _slices(PARTS, width)]
    trees = _plant(vectors, column, width)
    for _ in range(ROUNDS):
        books = [np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], book)
                 for book, (total, count) in zip(books, _sums(trees, books))]
    return books


def encode(rows: DataFrame, books: list[np.ndarray], column: str = "embedding",
           keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The columns in ``keep``, with the ``code`` of each vector and its squared distance, ``error``.

    A code has two hexadecimal digits per part: the index of its nearest entry.
    """
    width = sum(b.shape[1] for b in books)
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep), "code string", "error long"])
    if not books:
        return rows.sparkSession.createDataFrame([], schema)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                grid = on_grid(matrix(block.column(block.num_columns - 1), width))
                codes, errors = np.zeros((len(grid), len(books)), np.uint8), np.zeros(len(grid), np.int64)
                for part, (s, entries) in enumerate(zip(_slices(PARTS, width), books)):
                    tree = grow(grid[:, s], LEAF)
                    nodes, node_entries, others, other_entries = nearest(tree, entries)
                    for node, entry in zip(nodes.tolist(), node_entries.tolist()):
                        codes[tree.order[tree.rows(node)], part] = entry
                    codes[tree.order[others], part] = other_entries
                    errors += ((grid[:, s] - entries[codes[:, part]]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*block.columns[:-1], pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)],
                    [*keep, "code", "error"])

    vectors = rows.select(*keep, F.col(column).alias("_vector"))
    return vectors.where(finite(F.col("_vector")) & (F.size("_vector") == width)).mapInArrow(code, schema)


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components, in the order of parts, entries and places."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
