"""Connected components of a graph that is too large for one machine.

Alternating star contraction: each round points every node's larger
neighbours at its smallest neighbour, then every node at the smallest one it
knows. Links only ever move towards smaller nodes, so a chain of n nodes
shrinks to a star in about log(n) rounds. Each round is a few aggregations and
joins; nothing is collected but one row of totals that tells when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.tables import stored


def _closer(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of each node ``a`` at the smallest node among them and ``a``."""
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = near.join(least, "a").where("b > least" + (" AND b > a" if both_ways else "")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved if both_ways else moved.unionByName(least.select("a", F.col("least").alias("b")))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Turn links (``a``, ``b``) into one row (``node``, ``root``) per linked node.

    ``root`` is the smallest node of the component. Links may repeat, and come
    in either direction; links with a null end and loops are ignored, so a node
    that has no other links does not appear.
    """
    current = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        # Every link of `large` runs from a larger node to a smaller one.
        large = _closer(current, both_ways=True)
        current = stored(_closer(large, both_ways=False))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
