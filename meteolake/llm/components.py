"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of the component of every node with an edge.

    ``edges`` has the columns ``a, b``.  Large stars and small stars alternate:
    every node's larger, then smaller neighbours are tied to the smallest
    neighbour, until all components are stars.  Only minima are aggregated, so a node
    with very many edges is no burden, and long chains shrink fast.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(least).where("a != b").distinct()
        edges = staged(small, "edges")
        # In a star a node either has one edge up or only edges down.
        roles = edges.selectExpr("a AS node", "1 AS up", "0 AS down").union(edges.selectExpr("b", "0", "1"))
        if not roles.groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles")).where("roles > 1").count():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(edges.select("b", "b").distinct())
