"""Connected components of links between numbered nodes, by joins and minimums only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of `links` (a, b); root is the component's smallest node.

    Each round first points a node's larger neighbours at its smallest one, then a node's smaller
    neighbours and itself, until every node points at a root. No task holds a node's neighbours.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        edges = written(edges, "components")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        passed_on = edges.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(passed_on.unionAll(least.withColumnRenamed("least", "b")).distinct(), "components")
        parents = edges.select(F.col("a").alias("b")).distinct()
        if passed_on.isEmpty() and edges.join(parents, "b", "left_semi").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select("b", "b").distinct())
