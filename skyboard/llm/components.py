"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyboard.llm.common import staged


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add ``m``, the smallest of ``u`` and its neighbours. A join, so that a node with very many links is split."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(smallest, "u")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node links to one node at most, and then none links to it."""
    ends = F.explode(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("linked")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("linked")),
    ))
    nodes = edges.select(ends.alias("e")).groupBy("e.node").agg(F.sum("e.links").alias("links"), F.max("e.linked").alias("linked"))
    return nodes.filter("links > 1 or links = 1 and linked = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every linked node but the roots; a root is its component's smallest node.

    ``edges`` has two columns of integers, ``u`` and ``v``. Links are turned
    to ever smaller neighbours, first those to larger nodes and then those
    to smaller ones, until each component is a star. The rounds grow with
    the logarithm of a component's size, and each is written out.
    """
    edges = staged(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    while not _all_stars(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _with_smallest(large)
        small = near.select("u", F.col("m").alias("v")).union(near.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = staged(small.distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
