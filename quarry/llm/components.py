"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the columns ``a`` and ``b``; the
    component is its smallest node.

    Alternating star contraction: neighbours of a node are linked to its
    smallest neighbour instead, first those above it, then those below, until
    every component is one star.  A few rounds do, each is written to shared
    storage, and no node's neighbours are ever collected.
    """

    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = staged(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-edges",
    )
    before = None
    while (now := state(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = (
            both.join(lowest(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        below = above.join(lowest(above), "a").select("a", "b", "low")
        pairs = staged(
            below.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct(),
            "component-edges",
        )
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
