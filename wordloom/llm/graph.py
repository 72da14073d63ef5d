"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import checkpoint_root


def _smallest(edges: DataFrame) -> DataFrame:
    """Per ``u``, itself or its smallest neighbour ``v``."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the ends of the edges (a, b); a component is its smallest node.

    Alternating star contraction: every node first hands its larger neighbours,
    then itself and its smaller ones, to the smallest node it knows, until all
    edges point at the component's smallest node. The number of passes grows
    with the logarithm of the graph, not with its diameter, and no group is
    gathered in one place: minima are pre-aggregated and joined back. Edges
    with a missing end and loops are ignored.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a is not null and b is not null and a <> b")
    links = links.distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lows = _smallest(larger)
        smaller = larger.join(lows, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = smaller.union(lows.select("u", F.col("low").alias("v"))).where("u <> v").distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(links.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
