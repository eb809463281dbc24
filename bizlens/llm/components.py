"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.sources.sinks import pin


def _to_least(edges: DataFrame) -> DataFrame:
    """Link each ``u``, and all that it is linked to, with the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's least node, for all nodes of edges ``u``, ``v``.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its least neighbour, then its smaller ones.  Every component
    shrinks to a star in a number of rounds that grows with the logarithm of its
    size.  Edges from a node to itself are dropped; repeated edges do no harm.
    """
    ordered = [F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")]
    edges = pin(edges.where("u != v").select(*ordered).distinct(), "component_edges")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").select(*ordered).distinct())
        small = _to_least(large).union(large.groupBy("u").agg(F.min("v").alias("v")))
        edges = pin(small.where("u != v").select(*ordered).distinct(), "component_edges")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
