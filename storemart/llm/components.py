"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each node (id, root), for nodes that are not their own root.

    Takes edges (a, b). Each turn hangs every node's larger neighbours, then
    its smaller ones, on its smallest neighbour, until only stars are left;
    the number of turns grows with the logarithm of the graph's size.
    """
    edges = saved(edges.filter("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct())
    state = None
    while True:
        rows = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if rows == state or not rows[0]:
            return edges
        state = rows
        both = edges.union(edges.select("root", "id"))
        least = both.groupBy("id").agg(F.least("id", F.min("root")).alias("least"))
        larger = both.filter("root > id").join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id").select(F.explode(F.array("id", "root")).alias("id"), F.col("least").alias("root"))
        edges = saved(smaller.filter("id <> root").distinct())
