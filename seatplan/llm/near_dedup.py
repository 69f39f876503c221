"""Near-duplicate documents by MinHash, with every link confirmed on full shingle sets.

One hash permutation of a text's distinct five-word shingles is cut into bins
that keep their smallest hash. An empty bin borrows that of a bin which it
picks by its own fixed random walk (optimal densification). Bins are joined to
bands, and texts that agree in a band share a bucket.

1. Texts with the same shingle set are one class from here on.
2. In each bucket every class is compared with one centre only, so candidates
   form stars and their number stays below that of the bucket entries.
3. Classes whose buckets still hold several components afterwards may have
   links that no star showed. Such a link needs a common shingle among the
   rarest of either set (prefix filter), so these are compared across
   components. Shingles that many texts share come last there and bring no
   pairs.

There are as many bands as it takes to overlook a pair right at the threshold
once in 100,000 times; closer pairs are overlooked far less often. The third
step is exact.

A text of fewer than five words is one shingle. A text without words is linked
with nothing. ``doc_id`` must be unique; other columns than it and ``text``
are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from seatplan.llm.components import connected_components
from seatplan.llm.tables import stored
from seatplan.llm.words import mix, shingle_sets, slices, split_words

BAND_ROWS = 6
OVERLOOKED = 1e-5
WALK = 32
SLOTS = 1 << 24
SAMPLE_SETS = 10_000
FREQUENT = 3
COUNT_BITS = 22
CROWD = 16


def band_count(similarity: float, rows: int) -> int:
    return math.ceil(math.log(OVERLOOKED) / math.log(1 - similarity ** rows))


def bin_minima(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash per bin of a non-empty sorted set; empty bins borrow one."""
    n = np.uint64(bins)
    of = ((shingles >> np.uint64(32)) * n >> np.uint64(32)).astype(np.int64)
    first = np.concatenate(([True], of[1:] != of[:-1]))
    full = of[first]
    out, filled = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    out[full], filled[full] = shingles[first], True
    empty = np.flatnonzero(~filled)
    for step in range(WALK):
        if not len(empty):
            return out
        to = (mix(empty.astype(np.uint64) + np.uint64((step + 1) << 32)) % n).astype(np.int64)
        found = filled[to]
        out[empty[found]] = out[to[found]]
        empty = empty[~found]
    # The few that still have none take the bin that comes first in their own random order.
    order = mix((empty[:, None] * bins + full[None, :]).astype(np.uint64))
    out[empty] = out[full[order.argmin(axis=1)]] if len(empty) else 0
    return out


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    minima = bin_minima(shingles, bands * rows).reshape(bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, k])
    return keys.view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        texts = batch.column(1)
        for a, b in slices(texts):
            yield batch.column(0).slice(a, b - a), list(shingle_sets(split_words(texts.slice(a, b - a), lower=True)))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _signed(docs: DataFrame, percent: int) -> DataFrame:
    """Per document the size of its set, two sums that identify the set, and its bands."""
    bands = band_count(percent / 100, BAND_ROWS)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64)
        for ids, sets in _sets(batches):
            # A smaller set is either equal to another one or too different from it.
            keys = [band_keys(s, bands, BAND_ROWS) if 100 * len(s) >= percent * (len(s) + 1) else none for s in sets]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                 pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                 _lists(keys)], ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>")


def _shingles(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Full shingle sets of the documents in ``ids``, and of a few others.

    The ids go to the tasks as a bitmap of ``SLOTS`` hash values, 2 MB at any
    size of the corpus, so texts need no join. With very many ids it lets more
    of the others through, which costs time but changes no result.
    """
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(SLOTS)) + 1
    bits = np.zeros(SLOTS // 8, np.uint8)
    for part in (ids.groupBy(F.bitmap_bucket_number(slot("id")).alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot("id"))).alias("bits")).collect()):
        bits[(part["part"] - 1) * 4096:part["part"] * 4096] = np.frombuffer(part["bits"], np.uint8)

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def wanted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column(2).to_numpy() - 1
                yield batch.filter(pa.array((bits[at >> 3] >> (at & 7)) & 1 == 1))

        for found, sets in _sets(wanted()):
            yield pa.RecordBatch.from_arrays([found, _lists(sets)], ["id", "shingles"])

    return (docs.select("doc_id", "text", slot("doc_id").alias("slot"))
            .mapInArrow(full, "id long, shingles array<long>"))


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set of which a set that is alike enough must share one.

    Alike sets share ``percent`` % of the larger one at least. So in any fixed
    order of all shingles, their first ones, as many as may differ and one
    more, have one in common. Here frequent ones come last; which these are is
    estimated on about ``SAMPLE_SETS`` sets, in a table of fixed size, and does
    not affect the result.
    """
    share = min(1.0, SAMPLE_SETS / max(1, sets.count()))
    known = (sets.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
             .select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
             .where(F.col("count") >= FREQUENT).toArrow())
    counts = np.zeros(1 << COUNT_BITS, np.uint8)
    place = lambda s: (s >> np.uint64(64 - COUNT_BITS)).astype(np.int64)
    np.maximum.at(counts, place(known["shingle"].to_numpy().view(np.uint64)),
                  np.minimum(known["count"].to_numpy(), 255).astype(np.uint8))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column(2).offsets.to_numpy()
            flat = batch.column(2).values.to_numpy().view(np.uint64)
            chosen = []
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                s = flat[a:b]
                differ = (b - a) - -(-percent * (b - a) // 100)
                s = s[np.argsort(counts[place(s)], kind="stable")]
                chosen.append(s[:differ + 1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), _lists(chosen)],
                ["id", "component", "size", "rarest"])

    return (sets.select("id", "component", "shingles")
            .mapInArrow(choose, "id long, component long, size long, rarest array<long>")
            .select("id", "component", "size", F.posexplode("rarest").alias("place", "key")))


def _across_components(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that share one of their rarest shingles early enough.

    What stands before the first common shingle in either order is not shared.
    So the shorter rest must be as long as the overlap that alike sets need.

    Texts that share one crowded shingle often share several. All sets have
    them in the same order, so a pair is made at the first one only: each set
    carries the crowded shingles right before this one, and a common one among
    these means that the pair was made there.
    """
    enough = lambda rest, sizes: (100 + percent) * rest >= percent * sizes
    keys = stored(rare.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.min("size").alias("smallest"), F.count("*").alias("members"))
                  .where("low != high").select("key", "low", "smallest", "members"), "mixed-shingles")
    there = (rare.join(keys, "key").withColumn("rest", F.col("size") - F.col("place"))
             .where(enough(F.col("rest"), F.col("size") + F.col("smallest"))))
    before = Window.partitionBy("id").orderBy("place").rowsBetween(-CROWD, -1)
    there = stored(there.where(F.col("members") >= CROWD).withColumn("earlier", F.collect_list("key").over(before))
                   .unionByName(there.where(F.col("members") < CROWD).withColumn("earlier", F.array().cast("array<long>"))),
                   "shared-shingles")
    a = there.where("component != low").select(
        "key", *(F.col(c).alias(f"{c}_a") for c in ("id", "component", "size", "rest", "earlier")))
    return (a.join(there, (a["key"] == there["key"]) & (F.col("component_a") != F.col("component"))
                   & enough(F.least("rest_a", "rest"), F.col("size_a") + F.col("size"))
                   & ~F.arrays_overlap("earlier_a", "earlier"))
            .select(F.greatest("id_a", "id").alias("a"), F.least("id_a", "id").alias("b")))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are alike enough."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"in_{name}"))
    both = F.size(F.array_intersect("in_a", "in_b"))
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .where(100 * both >= percent * (F.size("in_a") + F.size("in_b") - both)).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their sets share ``percent`` % of their union or
    more. ``component_id`` is the smallest id that links lead to, and that
    document alone is ``kept``.
    """
    signed = stored(_signed(docs, percent), "signatures")
    same = ["n_shingles", "sum_a", "sum_b"]
    copies = stored(signed.where("n_shingles > 0").groupBy(same)
                    .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
                    .where("copies > 1").select(*same, "first"), "exact-copies")
    classed = signed.join(copies, same, "left").withColumn("first", F.coalesce("first", "doc_id"))
    entries = (classed.where("doc_id = first")
               .select(F.col("doc_id").alias("id"), "n_shingles", F.explode("bands").alias("key")))
    centres = stored(entries.groupBy("key").agg(F.min(F.struct("id", "n_shingles")).alias("centre"),
                                                F.count("*").alias("members")).where("members > 1"), "centres")
    shared = stored(entries.join(centres.select("key", "centre"), "key"), "buckets")

    size, other = F.col("n_shingles"), F.col("centre.n_shingles")
    stars = (shared.where((F.col("id") != F.col("centre.id"))
                          & (100 * F.least(size, other) >= percent * F.greatest(size, other)))
             .select(F.col("centre.id").alias("a"), F.col("id").alias("b")).distinct())
    sets = stored(_shingles(docs, shared.select("id")), "shingle-sets")
    links = stored(_confirmed(stars, sets, percent), "star-links")
    components = connected_components(links)

    labelled = lambda df: df.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    members = labelled(shared.select("key", "id"))
    mixed = (members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("key"))
    open_ = shared.join(mixed, "key", "left_semi").select("id").distinct()
    more = _confirmed(_across_components(stored(_rarest(
        stored(labelled(sets.join(open_, "id", "left_semi")), "open-sets"), percent), "rarest-shingles"), percent).distinct(),
        sets, percent)
    components = connected_components(
        components.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    return (classed.join(components.withColumnRenamed("id", "first"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
