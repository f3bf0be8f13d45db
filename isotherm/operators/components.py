"""Connected components of a graph given as a table of edges.

Stars grow around the smallest member: each node first hangs its larger
neighbours on the smallest node it knows, then its smaller neighbours and
itself. The number of rounds grows with the logarithm of a component's length,
and no step gathers a component in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` from ``(a, b)``: for every node with an edge, the
    smallest node it can reach. Loops are ignored."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    known = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        known = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        edges = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = (edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .where("a > b").distinct().checkpoint())
