"""Scoring (user, business) pairs with factor vectors, and holdout error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.operators.skew import salted_join

UNKNOWN_USER = "unknown_user"
UNKNOWN_BUSINESS = "unknown_business"
NO_USER_FACTORS = "no_user_factors"
NO_ITEM_FACTORS = "no_item_factors"


def dot(a: Column, b: Column, rank: int | None = None) -> Column:
    """Dot product of two float arrays, summed left to right in double precision.

    With the vector length known the sum is written out element by element,
    which compiles into the generated code of the stage (about five times
    faster than the general higher-order form used when it is not known).
    """
    if rank:
        total = None
        for i in range(rank):
            term = a[i].cast("double") * b[i].cast("double")
            total = term if total is None else total + term
        return total
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def common_rank(user_factors: DataFrame, item_factors: DataFrame) -> int:
    """The rank shared by both factor tables (one aggregate job); fails when
    any feature array has another length."""
    sizes = user_factors.select(F.lit("user").alias("side"), F.size("features").alias("n")).unionByName(
        item_factors.select(F.lit("item").alias("side"), F.size("features").alias("n"))
    )
    rows = {r["side"]: r for r in sizes.groupBy("side").agg(F.min("n").alias("lo"), F.max("n").alias("hi")).collect()}
    if set(rows) != {"user", "item"}:
        raise ValueError("factor table is empty")
    lengths = {rows[s]["lo"] for s in rows} | {rows[s]["hi"] for s in rows}
    if len(lengths) != 1:
        raise ValueError(f"feature arrays have different lengths: user factors {rows['user']['lo']}..{rows['user']['hi']}, "
                         f"item factors {rows['item']['lo']}..{rows['item']['hi']}")
    return int(lengths.pop())


def keyed_factors(dictionary: DataFrame, factors: DataFrame, key: str, code: str, features: str) -> DataFrame:
    """(key, code, features, ``<features>_known``) for every dictionary id; features null without factors."""
    f = factors.select(
        F.col("id").cast("long").alias("_fid"), F.col("features").alias(features), F.lit(True).alias(f"{features}_known")
    )
    d = dictionary.select(key, code)
    return d.join(f, d[code].cast("long") == f["_fid"], "left").drop("_fid")


def score_reviews(
    reviews: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    user_heavy: DataFrame | None = None,
    business_heavy: DataFrame | None = None,
) -> DataFrame:
    """Every review row with its codes, factor vectors and prediction.

    Dictionaries are joined to their factor tables first (small sides), so the
    review table is joined only twice. prediction is NaN when either id has no
    code or its code has no factors; such rows are kept.
    """
    rank = common_rank(user_factors, item_factors)
    uf = keyed_factors(users, user_factors, "user_id", "user_map_id", "_uf")
    bf = keyed_factors(businesses, item_factors, "business_id", "business_map_id", "_bf")
    joined = salted_join(reviews, uf, "user_id", user_heavy)
    joined = salted_join(joined, bf, "business_id", business_heavy)
    prediction = F.when(F.col("_uf").isNotNull() & F.col("_bf").isNotNull(), dot(F.col("_uf"), F.col("_bf"), rank)).otherwise(
        F.lit(float("nan"))
    )
    return joined.withColumn("prediction", prediction.cast("float"))


def unscored_reason() -> Column:
    """The first reason a scored review row has no prediction, else null."""
    return (
        F.when(F.col("user_map_id").isNull(), F.lit(UNKNOWN_USER))
        .when(F.col("business_map_id").isNull(), F.lit(UNKNOWN_BUSINESS))
        .when(F.col("_uf_known").isNull(), F.lit(NO_USER_FACTORS))
        .when(F.col("_bf_known").isNull(), F.lit(NO_ITEM_FACTORS))
    )


def unscored_summary(scored: DataFrame) -> DataFrame:
    """Rows and distinct ids per reason, for reasons that occur."""
    with_reason = scored.select(unscored_reason().alias("reason"), "user_id", "business_id").filter(
        F.col("reason").isNotNull()
    )
    concerned = F.when(F.col("reason").isin(UNKNOWN_USER, NO_USER_FACTORS), F.col("user_id")).otherwise(
        F.col("business_id")
    )
    per_id = with_reason.groupBy("reason", concerned.alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
    return per_id.groupBy("reason").agg(
        F.sum("_rows").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("ids")
    )


def rmse_summary(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: rows_scored, rows_dropped (NaN predictions), rmse in doubles.

    Fails with a clear error when no row can be scored.
    """
    p = F.col(prediction).cast("double")
    ok = ~F.isnan(p) & p.isNotNull()
    sq = F.pow(p - F.col(label).cast("double"), 2)
    agg = predictions.agg(
        F.count(F.when(ok, 1)).alias("rows_scored"),
        F.count(F.when(~ok, 1)).alias("rows_dropped"),
        F.sum(F.when(ok, sq)).alias("_sse"),
    )
    rmse = F.when(
        F.col("rows_scored") == 0, F.raise_error(F.lit("no rating row can be scored by the model"))
    ).otherwise(F.sqrt(F.col("_sse") / F.col("rows_scored")))
    return agg.select(
        F.col("rows_scored").cast("long"), F.col("rows_dropped").cast("long"), rmse.cast("double").alias("rmse")
    )
