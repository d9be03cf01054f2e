"""Connected components by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medsafe.session import materialize


def _contracted(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to its smallest neighbour."""
    if larger:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
    else:
        both = edges
    least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    joined = both.join(least, "u")
    if larger:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
    moved = joined.select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(least.select("u", F.col("least").alias("v"))).where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the two-column table ``edges``.

    The component is its smallest node. Nodes may have any ordered type; loops and
    repeated edges are allowed, nulls are ignored. Each round halves path lengths, and
    its result goes to the shared checkpoint folder.
    """
    u, v = (F.col(c) for c in edges.columns)
    now = materialize(edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u > v").distinct())
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        now = materialize(_contracted(_contracted(now, True), False))
    roots = now.select(F.col("v").alias("node")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
