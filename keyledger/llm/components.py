"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.llm.staging import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = written(both.groupBy("high").agg(F.least("high", F.min("low")).alias("least")), "components-least")
    return (both.where("low > high").join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = written(edges.groupBy("high").agg(F.min("low").alias("least")), "components-least")
    moved = edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of ``links`` that has another node
    in its component; ``component`` is the smallest node reached.

    Rows with a null end and links of a node to itself add nothing.  Each
    step keeps one row per node at most beyond the links themselves, so a hub
    with millions of neighbours is an ordinary skewed join, never one group.
    """
    edges = written(
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"),
                     F.col(left).isNotNull().alias("l"), F.col(right).isNotNull().alias("r"))
        .where("l and r and high <> low").select("high", "low").distinct(), "components-edges")
    state = _state(edges)
    while True:
        edges = written(_large_star(edges).where("high <> low").distinct(), "components-edges")
        edges = written(_small_star(edges).where("high <> low").distinct(), "components-edges")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
