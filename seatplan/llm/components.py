"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from seatplan.llm.tables import stored


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest one among them and the node itself."""
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    smallest = stored(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "smallest")
    near = edges.join(smallest, "a")
    if both_ways:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smallest.select("a", F.col("least").alias("b")))
    return stored(moved.where("a != b").distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for all linked ids but the smallest themselves.

    ``links`` has the columns ``a`` and ``b``. Larger and smaller neighbours
    are linked to the smallest one in turn until every component is a star.
    No task holds all neighbours of a node, and each step is stored.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, now = None, state(links)
    while now != before and now[0]:
        links = _towards_smallest(_towards_smallest(links, both_ways=True), both_ways=False)
        before, now = now, state(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
