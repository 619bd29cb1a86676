"""The densest part of a graph between two kinds of things, such as users and what they did.

The density of a group is its number of links divided by its number of members. Every
link shares out one unit between its two ends. However it is shared, no group is denser
than the highest load of any member, so the loads bound the answer from above. Each
round shifts the links' shares away from loaded members; the loads then level out at the
density of the densest group, and the members above some load form a group almost as
dense. The search ends when that group is provably close enough to the best.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.config import checkpointed
from sparkrec.operators.skew import count_heavy_keys, salted_join

# Loads are compared in this many steps when looking for the best group.
LEVELS = 1000
ROUNDS_PER_CHECK = 4


def densest_group(links: DataFrame, left: str, right: str, close: float = 0.8) -> DataFrame:
    """All links inside one dense group: left, right, density.

    The group's density is at least ``close`` (below 1) times the highest of any
    group. ``links`` holds text ids; repeats count once. No links give no rows.
    """
    links = checkpointed(links.select(left, right).distinct())
    if links.isEmpty():
        return links.withColumn("density", F.lit(0.0))
    heavy = {side: count_heavy_keys(links, side) for side in (left, right)}

    def with_members(members: DataFrame, value: str) -> DataFrame:
        joined = links
        for side in (left, right):
            own = members.filter(F.col("side") == side).select(F.col("id").alias(side), F.col(value).alias(f"{side}_{value}"))
            joined = salted_join(joined, own, side, heavy[side], "inner")
        return joined

    # A member's pressure is the sum of the logarithms of its loads so far.
    shared = links.withColumn("share", F.lit(0.5))
    members = None
    while True:
        for _ in range(ROUNDS_PER_CHECK):
            if members is not None:
                difference = F.col(f"{left}_pressure") - F.col(f"{right}_pressure")
                shared = with_members(members, "pressure").withColumn("share", 1 / (1 + F.exp(difference)))
            members = checkpointed(_loads(shared, left, right, members))
        top = members.agg(F.max("load")).first()[0]
        levelled = members.withColumn("level", F.floor(F.col("load") / top * LEVELS).cast("int"))
        inside = with_members(levelled, "level").withColumn("level", F.least(f"{left}_level", f"{right}_level"))
        n_links, n_members = _at_least(inside), _at_least(levelled)
        density = n_links / np.maximum(n_members, 1)
        best = int(density.argmax())
        if density[best] >= close * top:
            break
        if density[best] > 1:
            # Whoever has fewer links than a known density isn't in the densest group.
            for side in (left, right):
                linked = links.groupBy(side).count().filter(F.col("count") >= float(density[best]))
                links = salted_join(links, linked.select(side), side, heavy[side], "left_semi")
            links = checkpointed(links)
    group = checkpointed(inside.filter(F.col("level") >= best).select(left, right))
    ends = sum(group.select(side).distinct().count() for side in (left, right))
    return group.withColumn("density", F.lit(group.count() / ends))


def _loads(shared: DataFrame, left: str, right: str, before: DataFrame | None) -> DataFrame:
    """(side, id, load, pressure) of every member, from each link's ``share`` for its left end."""
    ends = F.array(
        F.struct(F.lit(left).alias("side"), F.col(left).alias("id"), F.col("share")),
        F.struct(F.lit(right).alias("side"), F.col(right).alias("id"), (1 - F.col("share")).alias("share")),
    )
    # A share can round to 0; a load of 0 would have no logarithm.
    load = F.greatest(F.sum("share"), F.lit(1e-9)).alias("load")
    loads = shared.select(F.inline(ends)).groupBy("side", "id").agg(load)
    if before is None:
        return loads.withColumn("pressure", F.log("load"))
    return loads.join(before.select("side", "id", "pressure"), ["side", "id"]).withColumn(
        "pressure", F.col("pressure") + F.log("load")
    )


def _at_least(rows: DataFrame) -> np.ndarray:
    """For each level, the number of rows at it or above."""
    counts = np.zeros(LEVELS + 1)
    for level, n in rows.groupBy("level").count().collect():
        counts[level] = n
    return counts[::-1].cumsum()[::-1]
