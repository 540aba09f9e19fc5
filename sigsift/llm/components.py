"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigsift.session import materialize


def _stars(pairs: DataFrame) -> DataFrame:
    """``pairs`` (u, v) with the smallest of u and all its v as column ``low``."""
    lowest = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return pairs.join(lowest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges`` (two columns of one type): node, component.

    ``component`` is the smallest node reachable. Edges with a NULL end are ignored; a node
    linked only to itself is its own component. The rounds rewire each node's neighbours
    to their smallest member (the large-star and small-star steps), which takes about
    log2(n) rounds and never gathers a node's neighbours in memory. Every round is
    written to the checkpoint folder, so a lost executor costs one round at most.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    own = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull())
    own = materialize(own.distinct(), "links")
    loops = own.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    links = own.where("u > v")
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v").distinct()
        small = _stars(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        links = materialize(small.where("u > v").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).union(loops)
    found = links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
    return found.groupBy("node").agg(F.min("component").alias("component"))
