"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storelens.llm.stored import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.select(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``edges`` has two long columns, ``node`` and ``other``; direction,
    repeats and loops do not matter. Returns (node, component) for all nodes
    that a link between two different nodes touches, except the smallest of
    each component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The number
    of links never grows and each round is stored, so a lost executor never
    repeats earlier rounds.
    """
    edges = edges.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    edges = stored(edges, "links")
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        nearest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = (both.join(nearest, "node").where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        nearest = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = (larger.join(nearest, "node").where("other != least")
                   .select(F.col("other").alias("node"), F.col("least").alias("other")))
        edges = stored(smaller.unionByName(nearest.withColumnRenamed("least", "other")).distinct(), "links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("other").alias("component"))
