"""Mixing documents to target amounts of words per source.

A document may belong to several sources. Documents are added up by membership
pattern, the set of sources they belong to, and a minimum-cost flow routes
each pattern's words to the quotas of its sources. Using a pattern's words a
second or third time costs more each time, so text is repeated only where a
quota cannot be met without it. Within a pattern a seeded order of the
documents decides which of them give the words of a last, partial round. The
document at the very end of that round gives only the words still missing, so
that quotas are met to the word.

The driver holds one row per membership pattern and refuses more than
``MAX_PATTERNS`` of them; everything per document stays in Spark.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

from seatplan.llm.tables import stored

MAX_PATTERNS = 5_000
MAX_REPEATS = 3
ORDER_BITS = 10
WORD = r"[^\x20\x09-\x0D]+"

Source = str | None


def measure(docs: DataFrame, sources: Column, *keys: str) -> DataFrame:
    """``doc_id``, ``size`` in words (0 for a null text) and membership ``pattern`` per document.

    ``sources`` is an array; a null entry is a source of its own. Columns named
    in ``keys`` stay beside the sizes. The result is stored, as a mix reads it
    several times.
    """
    return stored(docs.select(
        "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.to_json(F.array_sort(F.array_distinct(sources))).alias("pattern"), *keys), "document-sizes")


def pattern_sizes(sizes: DataFrame) -> dict[str, int]:
    """Words of each membership pattern."""
    rows = sizes.groupBy("pattern").agg(F.sum("size").alias("size")).take(MAX_PATTERNS + 1)
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} different sets of sources; use coarser sources")
    return {r["pattern"]: r["size"] for r in rows}


def source_sizes(patterns: Mapping[str, int]) -> dict[Source, int]:
    """Words of each source, by code point and with null last."""
    sizes: dict[Source, int] = defaultdict(int)
    for pattern, size in patterns.items():
        for source in json.loads(pattern):
            sizes[source] += size
    return {s: sizes[s] for s in sorted(sizes, key=lambda s: (s is None, s or ""))}


def targets(sizes: Mapping[Source, int], weights: Mapping[Source, float], total: float,
            max_repeats: int = MAX_REPEATS) -> dict[Source, float]:
    """Shares of ``total`` by weight, none above ``max_repeats`` times its source's size.

    What a source cannot take is shared among the others by weight, again and
    again until no share is too large.
    """
    out, open_ = {}, list(sizes)
    while open_:
        whole = sum(weights[s] for s in open_)
        share = {s: total * weights[s] / whole if whole else 0.0 for s in open_}
        full = [s for s in open_ if share[s] > max_repeats * sizes[s]]
        if not full:
            return {s: (out | share)[s] for s in sizes}
        for s in full:
            out[s] = float(max_repeats * sizes[s])
            total -= out[s]
        open_ = [s for s in open_ if s not in out]
    return {s: out[s] for s in sizes}


def route(patterns: Mapping[str, int], quotas: Mapping[Source, int],
          max_repeats: int = MAX_REPEATS) -> dict[str, int]:
    """Words to take of each pattern, repeats counted: a minimum-cost maximum flow.

    Costs rise with each use of the same words and are alike for all patterns.
    So the cheapest flow first sends all it can with every pattern used once,
    then adds what a second use allows, and so on.
    """
    members = {p: json.loads(p) for p in patterns}
    users = defaultdict(list)
    for p, sources in members.items():
        for s in sources:
            users[s].append(p)
    sent = {p: dict.fromkeys(sources, 0) for p, sources in members.items()}
    missing = dict(quotas)
    taken = dict.fromkeys(patterns, 0)
    for use in range(1, max_repeats + 1):
        room = {p: use * size - taken[p] for p, size in patterns.items()}
        while True:
            came: dict = {("pattern", p): None for p in patterns if room[p] > 0}
            queue, end = deque(came), None
            while queue and end is None:
                kind, name = here = queue.popleft()
                if kind == "source" and missing[name] > 0:
                    end = here
                    break
                ahead = [("source", s) for s in members[name]] if kind == "pattern" else \
                    [("pattern", p) for p in users[name] if sent[p][name] > 0]
                for node in ahead:
                    if node not in came:
                        came[node] = here
                        queue.append(node)
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            back = [(b[1], a[1]) for a, b in zip(path, path[1:]) if a[0] == "source"]
            amount = min([room[path[0][1]], missing[end[1]], *(sent[p][s] for p, s in back)])
            for a, b in zip(path, path[1:]):
                if a[0] == "pattern":
                    sent[a[1]][b[1]] += amount
                else:
                    sent[b[1]][a[1]] -= amount
            room[path[0][1]] -= amount
            taken[path[0][1]] += amount
            missing[end[1]] -= amount
    return taken


def select_documents(sizes: DataFrame, taken: Mapping[str, int], patterns: Mapping[str, int],
                     seed: int = 17) -> DataFrame:
    """``sizes`` with ``taken``: the words each document gives to the mix, repeats counted.

    Documents of a pattern stand in a seeded random order that is cut into
    2**ORDER_BITS stretches. Each stretch adds up its own documents, and only
    the stretches' totals are added up in one place, so a pattern that holds
    most documents is still spread over many tasks.
    """
    spark = sizes.sparkSession
    rounds = spark.createDataFrame(
        [(p, taken[p] // size if size else 0, taken[p] % size if size else 0) for p, size in patterns.items()],
        "pattern string, whole_rounds long, last_round long")
    placed = (sizes.withColumn("place", F.xxhash64("doc_id", F.lit(seed)))
              .withColumn("stretch", F.shiftrightunsigned("place", 64 - ORDER_BITS)))
    before = Window.partitionBy("pattern").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (placed.groupBy("pattern", "stretch").agg(F.sum("size").alias("words"))
                 .select("pattern", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before")))
    within = (Window.partitionBy("pattern", "stretch").orderBy("place", *sizes.columns)
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("last_round") - F.col("before") - F.col("before_here")
    return (placed.withColumn("before_here", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(stretches, ["pattern", "stretch"])
            .join(F.broadcast(rounds), "pattern")  # at most MAX_PATTERNS rows
            .select(*sizes.columns, (F.col("whole_rounds") * F.col("size") + F.greatest(
                F.lit(0), F.least(F.col("size"), left))).alias("taken")))


def mix(sizes: DataFrame, weights: Mapping[Source, float], total: float | None = None,
        max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """Mix measured documents so that sources give words in proportion to ``weights``.

    ``total`` is the size of the mix, by default all words there are. Returns
    ``sizes`` with ``taken``. Reruns agree. An empty table gives an empty mix.
    """
    patterns = pattern_sizes(sizes)
    if total is None:
        total = sum(patterns.values())
    quotas = {s: round(t) for s, t in targets(source_sizes(patterns), weights, total, max_repeats).items()}
    return select_documents(sizes, route(patterns, quotas, max_repeats), patterns, seed)


def cycled_weights(sources, cycle=(5, 2, 1)) -> dict[Source, float]:
    """Weights that repeat ``cycle`` over the sources in their order."""
    return {s: cycle[i % len(cycle)] for i, s in enumerate(sources)}
