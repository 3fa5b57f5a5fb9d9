"""Connected components of a graph given as an edge table.

Alternates two steps until nothing changes. In the first, every node links
its larger neighbours to the least node it knows; in the second, it links
itself and its smaller neighbours to that node. Both keep components intact
and never add edges, and long chains shrink to stars around their least node
in a logarithmic number of steps. Least neighbours are grouped minimums,
combined before the shuffle, and the joins that follow may be split by Spark
where one node has very many edges. Each round is checkpointed to the shared
checkpoint folder, so a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _point_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links each node's neighbours to the least of the node and its neighbours."""
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least.withColumn("least", F.least("a", "least")), "a")
    if larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a > b").distinct())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Labels every node of an edge with the least node of its component.

    Returns ``(node, component)``, one row per node, the least ones included.
    Repeated edges, loops and edges with a NULL end are allowed and add nothing;
    a node that has only such edges is not returned.
    """
    current = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("_a"),
                            F.col(b).alias("_b")).where("_a != _b").select("a", "b").distinct().checkpoint())
    known = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
        current = _point_to_least(_point_to_least(current, True), False).checkpoint()
    least = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(least)
