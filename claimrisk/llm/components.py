"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.llm.storage import materialise


def _to_least_neighbour(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least of them and itself.

    ``edges`` holds (a, b) with a > b. With ``larger_only`` the neighbours above
    the node move; otherwise those below it, and the node itself.
    """
    if larger_only:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = F.col("b") > F.col("a")
    else:
        both, moved = edges, F.lit(True)
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    pairs = both.join(least, "a").filter(moved).select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger_only:
        pairs = pairs.union(least.select("a", F.col("low").alias("b")))
    return pairs.filter("a > b").distinct()


def component_roots(edges: DataFrame, name: str) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the root is the least node it is connected to.

    Alternates between linking larger and smaller neighbours to the least one
    until nothing moves, which takes a number of turns that grows with the
    logarithm of the graph. No node's neighbours are gathered in one place.
    """
    edges = materialise(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), name
    )
    while True:
        edges = materialise(_to_least_neighbour(_to_least_neighbour(edges, True), False), name)
        # done when each node has one edge, to a node that has none itself
        chained = edges.join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        forked = edges.groupBy("a").count().filter("count > 1")
        if not chained.take(1) and not forked.take(1):
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
