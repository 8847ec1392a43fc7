"""Connected components of a large, sparse graph of links.

Alternates two steps until nothing changes: every vertex hands its larger
neighbours to its smallest one, then every vertex does so with its smaller
neighbours.  Paths shrink geometrically, so the number of rounds grows with the
logarithm of a component's size, not with its diameter.  Minima are aggregated
before the shuffle, and joins on a hub vertex are splittable by adaptive
execution.  Each step is checkpointed to the folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Edges (u, v), v < u.  Links u's larger (or smaller) neighbours to the smallest of u and its neighbours."""
    near = edges.select("u", "v")
    if both_ways:
        near = near.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = near.join(least, "u")
    if both_ways:
        return moved.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return moved.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
        least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Edges (u, v) of long ids, in any direction -> one row (id, component) per vertex that has an edge to another.

    ``component`` is the smallest id reachable.  Repeated edges and self-loops do no harm.
    """
    edges = edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = found
        # each step uses its input several times: a checkpoint between them keeps plans small
        edges = _point_to_smallest(edges, True).checkpoint()
        edges = _point_to_smallest(edges, False).checkpoint()
