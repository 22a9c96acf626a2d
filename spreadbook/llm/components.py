"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Edges that one task handles at least; more tasks would mostly write empty shuffle blocks.
TASK_EDGES = 200_000


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: node and component. `edges` has two long columns, a and b.

    Alternates two steps until nothing changes: link each node's larger neighbours, then its smaller ones, to the
    smallest node around it. The number of passes grows with the logarithm of the longest path. Each pass only
    aggregates and joins, and is checkpointed. Nodes without an edge to another node are left out.
    """
    edges = edges.toDF("a", "b").where("a != b")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before, tasks = now, 1 + now[0] // TASK_EDGES
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_smallest(both.coalesce(tasks), F.col("b") > F.col("a"), tasks)
        edges = _to_smallest(edges, F.lit(True), tasks).checkpoint()


def _to_smallest(edges: DataFrame, moved: Column, tasks: int) -> DataFrame:
    """Links each node a, and its neighbours b for which `moved` holds, to the smallest node among a and its neighbours.

    Only neighbours given in `edges` count; the result has a > b.
    """
    smallest = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    neighbours = edges.where(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return neighbours.unionByName(smallest.select("a", F.col("least").alias("b"))).where("a > b").coalesce(tasks).distinct().coalesce(tasks)
