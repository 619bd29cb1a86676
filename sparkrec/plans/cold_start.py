"""Ratings that the stored model cannot score, predicted without it."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.operators.cold_ratings import ColdRatings
from sparkrec.operators.scoring import keyed_factors
from sparkrec.operators.skew import count_heavy_keys, salted_join
from sparkrec.sources import files
from sparkrec.sources.review_json import replace_parquet

MODEL = "cold_rating_model"


def cold_rating_predictions(
    reviews: DataFrame,
    feed_ratings: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    state: str,
) -> DataFrame:
    """Learn from ``reviews``, predict the ``feed_ratings`` whose user or business has no factors.

    Returns feed_id, record_index, user_id, business_id, rating, prediction. The
    fitted model replaces its predecessor under ``state``; ``report.json`` there holds
    the number of rows, the root mean squared error of the predictions and that of
    always predicting the reviews' mean. Without reviews the job fails.
    """
    cold = feed_ratings.select("feed_id", "record_index", "user_id", "business_id", "rating", "date")
    for dictionary, factors, key, code in (
        (users, user_factors, "user_id", "user_map_id"),
        (businesses, item_factors, "business_id", "business_map_id"),
    ):
        known = keyed_factors(dictionary, factors, key, code, "features").filter("features_known")
        known = known.select(key, F.lit(True).alias(f"{key}_known"))
        cold = salted_join(cold, known, key, count_heavy_keys(feed_ratings, key))
    cold = cold.filter("user_id_known is null or business_id_known is null").drop("user_id_known", "business_id_known")

    learned = ColdRatings(reviews)
    learned.model.write().overwrite().save(f"{state}/{MODEL}")
    columns = ["feed_id", "record_index", "user_id", "business_id", "rating", "prediction"]
    predicted = replace_parquet(learned.predict(cold, feed_ratings).select(*columns), f"{state}/predictions")

    def rmse(guess):
        return F.sqrt(F.avg(F.pow(guess - F.col("rating").cast("double"), 2)))

    report = predicted.agg(
        F.count(F.lit(1)).alias("rows"), rmse(F.col("prediction")).alias("rmse"), rmse(F.lit(learned.mean)).alias("mean_rmse")
    ).first()
    files.write_text(reviews.sparkSession, f"{state}/report.json", json.dumps(report.asDict()))
    return predicted
