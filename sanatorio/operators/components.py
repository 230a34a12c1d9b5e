"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanatorio.session import materialise


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node reachable from each linked node, as columns ``node`` and ``component``.

    Links are rewired until every node points at its component's smallest
    one: a node hands its larger neighbours to its smallest neighbour, then
    its smaller ones.  Paths shrink to a fraction in each round, so a chain
    of n nodes takes about log(n) rounds whatever its order.  Nulls link
    nothing, and nodes without a link to another node aren't returned.
    """
    edges = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        edges = (both.join(least, "node").filter(F.col("to") > F.col("node"))
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        lower = edges.join(least, "node").filter(F.col("to") != F.col("least")).select("to", "least")
        edges = materialise(lower.union(least).distinct().toDF("node", "to"))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("to").distinct()
    return edges.union(roots.select("to", "to")).toDF("node", "component")
