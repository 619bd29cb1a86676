"""The input tables: one Parquet file or folder per table under a root folder.

Readers select only the columns a job needs so that Parquet scans are pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def reviews(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The review dump."""
    return read_table(spark, root, "reviews", columns)


def review_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_feed", ["feed_id", "received_at", "source", "payload"])


def user_codes(spark: SparkSession, root: str) -> DataFrame:
    """The stored user dictionary (user_id, user_map_id)."""
    return read_table(spark, root, "user_codes", ["user_id", "user_map_id"])


def business_codes(spark: SparkSession, root: str) -> DataFrame:
    """The stored business dictionary (business_id, business_map_id)."""
    return read_table(spark, root, "business_codes", ["business_id", "business_map_id"])


def user_factors(spark: SparkSession, root: str) -> DataFrame:
    """Stored user factors (id = user_map_id, features)."""
    return read_table(spark, root, "user_factors", ["id", "features"])


def item_factors(spark: SparkSession, root: str) -> DataFrame:
    """Stored business factors (id = business_map_id, features)."""
    return read_table(spark, root, "item_factors", ["id", "features"])
