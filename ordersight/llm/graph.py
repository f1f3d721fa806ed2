"""Connected components of a large graph, as joins and aggregations.

Works by alternating two kinds of step. In a large-star step every node tells its larger
neighbours about the smallest node it knows; in a small-star step it tells the smaller ones. The
edges turn into stars around the smallest node of each component in a number of rounds that grows
with the logarithm of the component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.session import stored


def _tell(edges: DataFrame) -> DataFrame:
    """Each edge (``a``, ``b``) with ``low``, the smallest node among ``a`` and its neighbours ``b``.

    ``low`` is written first, so that the join reads two plain tables and Spark can split a node
    that has a large share of all edges.
    """
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(stored(low, "components-lows"), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node of ``edges`` (``a``, ``b``).

    Edges may repeat and run either way; an edge from a node to itself says nothing. Nodes are of any
    ordered type and not NULL. No edges give no rows.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return stored(
            df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
            "components-edges",
        )

    edges, before = tidy(edges), None
    while (now := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(
            _tell(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
            "components-large",
        )
        told = _tell(large)
        edges = tidy(
            told.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
                told.select("a", F.col("low").alias("b"))
            )
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
