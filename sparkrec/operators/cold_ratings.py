"""Predicting ratings whose user or business a factor model does not know.

What is left to go by is how the user rates other businesses and how others rate the
business. Both are taken as offsets from the mean rating, drawn towards zero where
there are few ratings, and a linear regression on all reviews learns how much each
counts. A review never counts towards its own offsets.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.operators.dictionary import counts_of, keyed_counts
from sparkrec.operators.history import earlier_ratings, real_date
from sparkrec.operators.skew import heavy_keys, salted_join

KEYS = ("user_id", "business_id")
# As many ratings at the mean are added to those that a user or business has.
DOUBT = 5


class ColdRatings:
    """Totals of the reviews (user_id, business_id, rating) and the model fitted to them."""

    def __init__(self, reviews: DataFrame):
        self.mean = reviews.agg(F.avg(F.col("rating").cast("double"))).first()[0]
        if self.mean is None:
            raise ValueError("there are no reviews to learn from")
        self.totals = {
            key: reviews.groupBy(key).agg(
                F.count(F.lit(1)).alias(f"{key}_n"), F.sum(F.col("rating").cast("double")).alias(f"{key}_stars")
            )
            for key in KEYS
        }
        others = {key: self._offset(key, F.lit(-1), -F.col("rating")) for key in KEYS}
        rows = self._with_totals(reviews).select(F.col("rating").cast("double").alias("label"), *others.values())
        self.model: LinearRegressionModel = LinearRegression().fit(_assembled(rows))

    def _offset(self, key: str, more_ratings: Column, more_stars: Column) -> Column:
        n = F.coalesce(f"{key}_n", F.lit(0)) + more_ratings
        stars = F.coalesce(f"{key}_stars", F.lit(0.0)) + more_stars
        return ((stars - n * self.mean) / (n + DOUBT)).alias(f"{key}_offset")

    def _with_totals(self, rows: DataFrame) -> DataFrame:
        counts = keyed_counts(rows, list(KEYS)).persist()
        heavy = {key: heavy_keys(counts_of(counts, key), key) for key in KEYS}
        counts.unpersist()
        for key in KEYS:
            rows = salted_join(rows, self.totals[key], key, heavy[key])
        return rows

    def predict(self, rows: DataFrame, later_ratings: DataFrame) -> DataFrame:
        """``rows`` (user_id, business_id, date, ...) with a prediction from 1 to 5.

        Besides the reviews, only those of ``later_ratings`` count whose date is
        earlier than the row's. Without a real date a row rests on the reviews alone.
        """
        dated = later_ratings.select(*KEYS, real_date().alias("date"), "rating").filter("date is not null")
        found = self._with_totals(rows)
        for key in KEYS:
            earlier = earlier_ratings(dated, [key]).select(
                key, "date", F.col("ratings").alias(f"{key}_new"), F.round(F.col("ratings") * F.col("mean")).alias(f"{key}_new_stars")
            )
            found = found.join(earlier, [key, "date"], "left")
        offsets = [
            self._offset(key, F.coalesce(f"{key}_new", F.lit(0)), F.coalesce(f"{key}_new_stars", F.lit(0.0))) for key in KEYS
        ]
        predicted = self.model.transform(_assembled(found.select(*rows.columns, *offsets)))
        # Rounded, because fitting again may change the last digits.
        prediction = F.round(F.least(F.greatest("prediction", F.lit(1.0)), F.lit(5.0)), 6)
        return predicted.select(*rows.columns, prediction.alias("prediction"))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"{key}_offset" for key in KEYS], outputCol="features").transform(rows)
