"""Connected components by alternating large-star and small-star steps.

Each step is a grouped minimum and an equi-join over the edges, so no task
gathers the neighbours of a node, however many it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.stored import store


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge's far end, and the smallest node among the near end and its neighbours."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return edges.join(smallest, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Edges run from larger to smaller."""
    moved = _to_smallest(edges).select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b; undirected, any comparable type).

    Returns ``node`` and ``root``, the smallest node that it is connected with,
    for every node but the roots themselves. Repeated edges, loops and edges
    with a null end change nothing.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = store(edges.where("a > b").distinct(), "component_edges")
    before = None
    while True:
        size, digest = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (size, digest) == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = size, digest
        edges = store(_small_star(_large_star(edges)), "component_edges")
