"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.plans.lineage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: (node, root).

    ``links`` has columns a and b of one whole-number type; each link counts
    in both directions. Nodes without links don't appear.

    Every round hangs the larger neighbours of a node under its smallest
    neighbour, then all smaller ones too, until nothing changes. The links end
    as stars around the roots, after a number of rounds that grows with the
    logarithm of the graph's size. Each round is written out, so a lost
    executor costs one round at most.
    """
    links = cut_lineage(links.where("a <> b").select("a", "b").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hang(both, F.col("b") > F.col("a"))
        down = larger.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        links = cut_lineage(_hang(down, F.lit(True), with_self=True))
        # An order-free fingerprint of the links.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _hang(links: DataFrame, which, with_self: bool = False) -> DataFrame:
    """Link the chosen neighbours b of each node a to the smallest of its neighbourhood."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn(
        "low", F.least("a", "low")
    )
    hung = links.join(smallest, "a").where(which).select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = smallest.select("a", F.col("low").alias("b"))
    if with_self:
        hung = hung.unionByName(own)
    return hung.where("a <> b").distinct()
