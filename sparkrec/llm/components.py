"""Connected components of an undirected graph by alternating star operations.

Every round points the neighbours of a node at the smallest node it sees, first
for larger neighbours, then for the node and its smaller neighbours. The edges
shrink to one star per component in a few rounds. Each step is a grouped
minimum (combined map-side) and a join, so a hub with very many neighbours needs
no large group anywhere, and each round's edges are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.config import checkpointed


def _pointed(directed: DataFrame, keep_larger: bool) -> DataFrame:
    """Edges (node, low) after pointing neighbours at each node's smallest one."""
    lowest = directed.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
    moved = directed.join(lowest, "node")
    if keep_larger:
        moved = moved.filter(F.col("other") > F.col("node")).select(F.col("other").alias("node"), "low")
    else:
        moved = moved.select(F.col("other").alias("node"), "low").unionByName(lowest)
    return moved.filter(F.col("node") != F.col("low")).distinct()


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to its centre and centres have none."""
    ends = edges.select(F.explode(F.array(F.struct("node", F.lit(1).alias("out")), F.struct(F.col("low").alias("node"), F.lit(0).alias("out")))).alias("e"))
    per_node = ends.select("e.*").groupBy("node").agg(F.sum("out").alias("outs"), F.count(F.lit(1)).alias("ends"))
    return per_node.filter((F.col("outs") > 1) | ((F.col("outs") == 1) & (F.col("ends") > 1))).isEmpty()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``edges``; component is its smallest node.

    Direction, repeats and self-loops don't matter; nodes that only have
    self-loops, and null ends, are left out. No edges give no rows.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    stars = checkpointed(
        edges.filter(F.col(a) != F.col(b)).select(high.alias("node"), low.alias("low")).distinct()
    )
    while not _is_stars(stars):
        both = stars.select("node", F.col("low").alias("other")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("node").alias("other"))
        )
        larger = _pointed(both, keep_larger=True)
        stars = checkpointed(_pointed(larger.withColumnRenamed("low", "other"), keep_larger=False))
    centres = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.withColumnRenamed("low", "component").unionByName(centres)
