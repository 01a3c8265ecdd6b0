"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distresskit.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has columns ``a`` and ``b`` (long), in any direction; loops and
    repeated edges do no harm. Returns ``node`` and ``component``; nodes that
    are the smallest of their component are left out. Each round links the
    neighbours of every node to its smallest neighbour, first the larger ones
    and then the smaller ones, until every component is a star. Edges never
    meet in one place: a node's smallest neighbour is an aggregate, and the
    join that follows can be split where a node has very many.
    """
    current = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "components",
    )
    seen = None
    while (state := _fingerprint(current)) != seen:
        seen = state
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = materialize(smaller.union(least).distinct(), "components")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
