"""Reasons for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.config import checkpointed
from sparkrec.operators.scoring import common_rank, dot
from sparkrec.operators.skew import count_heavy_keys, salted_join
from sparkrec.operators.topk import unit_factors
from sparkrec.plans.assessment import LIKED_FROM


def explain_lists(lists: DataFrame, reviews: DataFrame, businesses: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``lists`` (user_id, pos, business_id, score) with because_id and similarity.

    The reason for a listed business is the other business most like it, by the cosine
    of their factors, among those the user has given ``LIKED_FROM`` stars or more. Both
    columns are null if none has a similarity above 0.

    A user's list is one row that meets each liked business once, so a busy user's
    ratings spread over several tasks, and only the best reason so far leaves a task.
    """
    lists = checkpointed(lists)
    directions = businesses.join(unit_factors(item_factors), businesses["business_map_id"] == F.col("id")).select(
        "business_id", "features"
    )
    liked = reviews.filter(F.col("stars") >= LIKED_FROM).select("user_id", "business_id").distinct()
    liked = salted_join(liked, directions, "business_id", count_heavy_keys(liked, "business_id"), how="inner").select(
        "user_id", F.col("business_id").alias("because_id"), F.col("features").alias("because")
    )
    listed = salted_join(lists, directions, "business_id", count_heavy_keys(lists, "business_id"), how="inner")
    packed = listed.groupBy("user_id").agg(F.collect_list(F.struct("pos", "business_id", "features")).alias("entries"))
    compared = (
        salted_join(liked, packed, "user_id", count_heavy_keys(liked, "user_id"), how="inner")
        .select("user_id", "because_id", "because", F.explode("entries").alias("entry"))
        .filter(F.col("entry.business_id") != F.col("because_id"))
    )
    cosine = dot(F.col("entry.features"), F.col("because"), common_rank(item_factors, item_factors))
    reasons = (
        compared.select("user_id", "entry.pos", "because_id", F.least(cosine, F.lit(1.0)).cast("float").alias("similarity"))
        .filter("similarity > 0")
        .groupBy("user_id", "pos")
        .agg(F.max(F.struct("similarity", "because_id")).alias("reason"))
    )
    return lists.join(reasons, ["user_id", "pos"], "left").select(
        "user_id", "pos", "business_id", "score", "reason.because_id", "reason.similarity"
    )
