"""Ratings: projection, strict typing, and coding ids through dictionaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.coercion import required, whole_rating
from sparkrec.operators.skew import salted_join


def review_projection(reviews: DataFrame) -> DataFrame:
    """User, business and stars of every review, as a bag (nothing filtered)."""
    return reviews.select("user_id", "business_id", "stars")


def typed_ratings(reviews: DataFrame, *more: str) -> DataFrame:
    """(user_id, business_id, rating FLOAT) and ``more`` columns; a null or non-whole value fails the job."""
    return reviews.select(
        required(F.col("user_id"), "user_id").alias("user_id"),
        required(F.col("business_id"), "business_id").alias("business_id"),
        whole_rating(F.col("stars"), "stars").alias("rating"),
        *more,
    )


def _known(code: str, key: str) -> Column:
    return F.when(
        F.col(code).isNull(),
        F.raise_error(F.concat(F.lit(f"no {code} for {key} "), F.col(key))),
    ).otherwise(F.col(code))


def encode_ratings(
    ratings: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    user_heavy: DataFrame | None = None,
    business_heavy: DataFrame | None = None,
) -> DataFrame:
    """Add user_map_id and business_map_id to every rating row.

    ``users`` is (user_id, user_map_id), ``businesses`` (business_id,
    business_map_id), one row per id. Row count is kept; an id without a code
    fails the job rather than dropping its rows. Heavy-key tables (see
    ``operators.skew``) spread very popular ids over several tasks.
    """
    with_users = salted_join(ratings, users.select("user_id", "user_map_id"), "user_id", user_heavy)
    coded = salted_join(
        with_users, businesses.select("business_id", "business_map_id"), "business_id", business_heavy
    )
    return coded.withColumn("user_map_id", _known("user_map_id", "user_id")).withColumn(
        "business_map_id", _known("business_map_id", "business_id")
    )
