"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.storage import saved


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest b of each a.

    The smallest are saved first: Spark's skew join then splits the edges of a hub,
    which it can't do beside an aggregate by the same key.
    """
    return edges.join(saved(edges.groupBy("a").agg(F.min("b").alias("low")), "smallest"), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats, loops and
    rows with a null do not matter. Returns ``node``, ``component`` for each
    node that is not the smallest of its component (a component's smallest node
    is absent, as are nodes without edges: both are their own component).

    Alternates two steps until nothing changes: every node's larger neighbours
    are hung on its smallest neighbour, then every node's smaller neighbours
    are. The number of rounds grows with the logarithm of the longest path, and
    each round is saved, so no executor holds the graph.
    """
    stars = saved(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = (
            _with_smallest(both)
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        inward = _with_smallest(outward)
        stars = saved(
            inward.select("a", F.col("low").alias("b"))
            .unionByName(inward.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct(),
            "stars",
        )
