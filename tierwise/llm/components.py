"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.shared import materialised


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node among them.

    ``edges`` holds ``(a, b)`` with ``a > b``. The large star moves the neighbours above a node, the
    small star those below it and the node itself.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    # Reversed keys make both sides shuffle anew, and Spark can split the neighbours of a hub; it can't
    # if one side comes straight from the aggregate.
    moved = both.join(least.withColumnRenamed("a", "of"), F.reverse("a") == F.reverse("of")).filter(F.col("b") > F.col("a") if large else F.lit(True)).select(
        F.col("b").alias("a"), F.col("root").alias("b"))
    if not large:
        moved = moved.unionByName(least.select("a", F.col("root").alias("b")))
    return moved.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected ``edges`` ``(a, b)``, but not for the roots.

    ``root`` is the smallest node that can be reached. The rounds grow with the logarithm of the
    number of nodes; a node with very many neighbours is one more row per neighbour, never a group
    in memory.
    """
    edges = materialised(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .filter("a > b").distinct(), "links")
    while True:
        # Done when each node hangs on one other, and that one on none.
        several = edges.groupBy("a").count().filter("count > 1").select("a")
        if several.unionByName(edges.select(F.col("b").alias("a")).join(edges.select("a"), "a", "left_semi")).isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = materialised(_star(_star(edges, True), False), "links")
