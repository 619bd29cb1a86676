"""Ratings in the order in which they were given.

Dates are texts written ``yyyy-MM-dd HH:mm:ss``, which sort like the times they name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def real_date(date: str = "date") -> Column:
    """The date if it is a real date and time in the expected form, else null."""
    shaped = F.col(date).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(shaped & F.col(date).try_cast("timestamp_ntz").isNotNull(), F.col(date))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each business: user_id, business_id, rating, date.

    The latest date wins, and of equal ones the highest rating. Ratings without a real
    date are older than all others; their date becomes null. Results for parts of the
    ratings, joined and put through this function again, give the result for all of
    them, however often and in whatever order the parts come.
    """
    latest = F.max(F.struct(real_date().alias("date"), "rating")).alias("latest")
    return ratings.groupBy("user_id", "business_id").agg(latest).select("user_id", "business_id", "latest.rating", "latest.date")


def earlier_ratings(ratings: DataFrame, keys: list[str]) -> DataFrame:
    """What came before each moment at which a key was rated: the keys, date, ratings, mean, previous.

    ``ratings`` and ``mean`` are the number and mean of the key's strictly earlier
    ratings, ``previous`` is the latest of them (of equal dates the highest). Sums run
    over the key's days, then over the seconds of a day: no group holds more than
    the days there are or the seconds of one, however many ratings a key has.
    """
    totals = [F.sum("rows").alias("rows"), F.sum("stars").alias("stars"), F.max("latest").alias("latest")]
    moments = (
        ratings.groupBy(*keys, "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("rating").cast("double")).alias("stars"), F.max("rating").alias("best"))
        .select(*keys, "date", F.substring("date", 1, 10).alias("day"), "rows", "stars", F.struct("date", "best").alias("latest"))
    )

    def before(rows: DataFrame, within: list[str], order: str, prefix: str) -> DataFrame:
        earlier = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.select(
            *within,
            order,
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(f"{prefix}_rows"),
            F.coalesce(F.sum("stars").over(earlier), F.lit(0.0)).alias(f"{prefix}_stars"),
            F.max("latest").over(earlier).alias(f"{prefix}_latest"),
        )

    days = before(moments.groupBy(*keys, "day").agg(*totals), keys, "day", "days")
    seconds = before(moments, [*keys, "day"], "date", "seconds")
    rows = F.col("days_rows") + F.col("seconds_rows")
    return seconds.join(days, [*keys, "day"]).select(
        *keys,
        "date",
        rows.alias("ratings"),
        F.when(rows > 0, (F.col("days_stars") + F.col("seconds_stars")) / rows).alias("mean"),
        F.coalesce("seconds_latest", "days_latest")["best"].alias("previous"),
    )


def point_in_time_features(ratings: DataFrame) -> DataFrame:
    """Every dated rating with what its user and its business had been rated before it.

    Nothing later shows in a row, and ratings of the same second don't see each
    other. Ratings without a real date give no row and count for no other.
    """
    dated = ratings.select("user_id", "business_id", real_date().alias("date"), "rating").filter("date is not null")
    of_user = earlier_ratings(dated, ["user_id"]).withColumnsRenamed({"ratings": "user_ratings", "mean": "user_mean"})
    of_business = earlier_ratings(dated, ["business_id"]).withColumnsRenamed({"ratings": "business_ratings", "mean": "business_mean"})
    of_pair = earlier_ratings(dated, ["user_id", "business_id"])
    return (
        dated.join(of_user.drop("previous"), ["user_id", "date"])
        .join(of_business.drop("previous"), ["business_id", "date"])
        .join(of_pair.select("user_id", "business_id", "date", "previous"), ["user_id", "business_id", "date"])
        .select(
            "user_id", "business_id", "date", "rating", "user_ratings", "user_mean", "business_ratings", "business_mean",
            F.col("previous").alias("previous_rating"),
        )
    )
