"""Storing and loading factor models.

A model folder holds an MLlib ``ALSModel`` (metadata plus ``userFactors`` and
``itemFactors`` Parquet tables) and, beside it, the tables a later run needs to
decide whether the model still fits its inputs: the fingerprint, the tuning
table and the dictionaries the model was trained with.

Factor tables produced elsewhere (id, features) become a loadable model by
writing them in the same layout, so every model operator - prediction, top-k
ranking - runs through MLlib's own implementation.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.functions.coercion import int_code
from sparkrec.operators.scoring import common_rank
from sparkrec.sources import files

USER_COL = "user"
ITEM_COL = "item"

MODEL = "model"
FINGERPRINT = "fingerprint"
TUNING = "tuning"
USER_DICTIONARY = "user_dictionary"
BUSINESS_DICTIONARY = "business_dictionary"

# A model is ranked by as many tasks as its factors are read in, and a file of factors is never
# split. MLlib ranks blocks of as many rows.
FACTORS_PER_FILE = 4096


class StoredModelError(RuntimeError):
    """A stored model exists but cannot be read."""


def _factor_table(factors: DataFrame) -> DataFrame:
    return factors.select(int_code(F.col("id"), "factor id").alias("id"), F.col("features").cast("array<float>"))


def _write_factors(factors: DataFrame, path: str) -> None:
    factors.write.mode("overwrite").option("maxRecordsPerFile", FACTORS_PER_FILE).parquet(path)


def _metadata(spark: SparkSession, rank: int) -> str:
    params = {"userCol": USER_COL, "itemCol": ITEM_COL, "coldStartStrategy": "nan", "blockSize": 4096}
    return json.dumps(
        {
            "class": "org.apache.spark.ml.recommendation.ALSModel",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"ALS_{uuid.uuid4().hex[:12]}",
            "paramMap": params,
            "defaultParamMap": {
                "blockSize": 4096,
                "coldStartStrategy": "nan",
                "itemCol": "item",
                "predictionCol": "prediction",
                "userCol": "user",
            },
            "rank": rank,
        }
    )


def save_factors(user_factors: DataFrame, item_factors: DataFrame, path: str, rank: int | None = None) -> None:
    """Store two factor tables as one model at ``path``, replacing what is there.

    The ranks are checked before anything is written; a failed write raises.
    """
    spark = user_factors.sparkSession
    if rank is None:
        rank = common_rank(user_factors, item_factors)
    spark.createDataFrame([(_metadata(spark, rank),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/metadata"
    )
    _write_factors(_factor_table(user_factors), f"{path}/userFactors")
    _write_factors(_factor_table(item_factors), f"{path}/itemFactors")


def save_model(model: ALSModel, path: str) -> None:
    """Store a fitted model at ``path``, replacing what is there.

    MLlib writes one file for each block of the fit; the factors are stored again in smaller ones.
    """
    model.write().overwrite().save(path)
    _write_factors(model.userFactors, f"{path}/userFactors")
    _write_factors(model.itemFactors, f"{path}/itemFactors")


def load_model(spark: SparkSession, path: str) -> ALSModel:
    """Load a stored model; a folder that exists but cannot be read raises."""
    try:
        model = ALSModel.load(path)
        if model.rank <= 0 or not model.userFactors.columns:
            raise ValueError("model has no factors")
        return model
    except Exception as exc:
        raise StoredModelError(f"stored model at {path} cannot be read: {exc}") from exc


def model_from_factors(
    spark: SparkSession, user_factors: DataFrame, item_factors: DataFrame, path: str, rank: int | None = None
) -> ALSModel:
    """Store factor tables as a model at ``path`` and load it back."""
    save_factors(user_factors, item_factors, path, rank)
    return load_model(spark, path)


def model_exists(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/{MODEL}/metadata")
