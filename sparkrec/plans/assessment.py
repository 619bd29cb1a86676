"""Judging models on ratings that arrived after they were trained."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.config import checkpointed
from sparkrec.operators import als
from sparkrec.operators.scoring import common_rank, dot, keyed_factors, score_reviews
from sparkrec.operators.skew import count_heavy_keys, salted_join
from sparkrec.operators.topk import kth_best_scores
from sparkrec.plans import jobs

LIKED_FROM = 4  # stars


def challenge_stored_model(
    reviews: DataFrame,
    later_ratings: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    state: str,
    seed: int = als.SEED,
    ranks=als.RANKS,
    reg_params=als.REG_PARAMS,
) -> DataFrame:
    """Tune a model on ``reviews`` and compare it with the stored one on ``later_ratings``.

    Returns two rows, 'stored' and 'new': model, rows_scored, rows_dropped, rmse,
    mean_rmse, kept. Only ratings count whose user and business have factors in
    both models; ``mean_rmse`` is the error of always predicting the mean rating
    that the new model was trained on. A new model with the lower error is saved
    with its dictionaries and tuning table as the newest version under ``state``;
    otherwise no version is added. Without a rating that both models can score
    the job fails.
    """
    spark = reviews.sparkSession
    stored_rank = common_rank(user_factors, item_factors)
    coded, _, _ = jobs.extend_and_encode(reviews, users, businesses)
    tuned = jobs.tune(coded.ratings, state, seed=seed, ranks=ranks, reg_params=reg_params)
    mean = tuned.train.agg(F.avg(F.col(als.RATING).cast("double"))).first()[0]

    def in_both(stored: DataFrame, factors: DataFrame, extended: DataFrame, fitted: DataFrame, key: str, code: str, side: str) -> DataFrame:
        old = keyed_factors(stored, factors, key, code, f"stored_{side}").filter(f"stored_{side}_known")
        new = keyed_factors(extended, fitted, key, code, f"new_{side}").filter(f"new_{side}_known")
        return old.select(key, f"stored_{side}").join(new.select(key, f"new_{side}"), key)

    later = checkpointed(later_ratings.select("user_id", "business_id", "rating"))
    for dim, key in (
        (in_both(users, user_factors, coded.users, tuned.model.userFactors, "user_id", "user_map_id", "user"), "user_id"),
        (in_both(businesses, item_factors, coded.businesses, tuned.model.itemFactors, "business_id", "business_map_id", "item"), "business_id"),
    ):
        later_heavy = count_heavy_keys(later, key)
        later = salted_join(later, dim, key, later_heavy)

    scored = F.col("stored_user").isNotNull() & F.col("stored_item").isNotNull()

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.when(scored, F.pow(prediction - F.col("rating").cast("double"), 2))))

    found = later.agg(
        F.count(F.when(scored, 1)).alias("scored"),
        F.count(F.when(~scored, 1)).alias("dropped"),
        rmse(dot(F.col("stored_user"), F.col("stored_item"), stored_rank)).alias("stored"),
        rmse(dot(F.col("new_user"), F.col("new_item"), tuned.model.rank)).alias("new"),
        rmse(F.lit(mean)).alias("mean"),
    ).first()
    if not found.scored:
        raise ValueError("no later rating has a user and a business that both models know")
    new_wins = found.new < found.stored
    if new_wins:
        inputs = jobs.input_fingerprint(reviews, users, businesses, "extend")
        jobs.store_trained(spark, state, tuned, coded, inputs)
    return spark.createDataFrame(
        [
            ("stored", found.scored, found.dropped, found.stored, found.mean, not new_wins),
            ("new", found.scored, found.dropped, found.new, found.mean, new_wins),
        ],
        "model string, rows_scored bigint, rows_dropped bigint, rmse double, mean_rmse double, kept boolean",
    )


def ranking_backtest(
    reviews: DataFrame,
    later_ratings: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    model: ALSModel,
    k: int = jobs.K,
) -> DataFrame:
    """How many businesses that users later liked stand in their top ``k``.

    Returns two rows: ranking, users, liked_pairs, hits, hit_rate, recall. 'model'
    ranks all businesses of the model for each user, 'most_reviewed' by their number
    of reviews, alike for all. A liked pair is a hit if fewer than ``k`` businesses
    score higher, so ties at the last place all count. Without liked pairs the
    counts are 0 and both rates null.
    """
    pairs = checkpointed(later_ratings.filter(F.col("rating") >= LIKED_FROM).select("user_id", "business_id").distinct())
    heavy = {key: count_heavy_keys(pairs, key) for key in ("user_id", "business_id")}
    liked = checkpointed(
        score_reviews(
            pairs, users, businesses, model.userFactors, model.itemFactors,
            user_heavy=heavy["user_id"], business_heavy=heavy["business_id"],
        )
        .filter(F.col("_uf_known") & F.col("_bf_known"))
        .select("user_id", "business_id", "user_map_id", dot(F.col("_uf"), F.col("_bf"), model.rank).alias("score"))
    )

    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    known = keyed_factors(businesses, model.itemFactors, "business_id", "business_map_id", "features").filter("features_known")
    # Businesses of the model that the dictionary lacks have no reviews and stand above nothing.
    popular = checkpointed(known.select("business_id").join(counts, "business_id", "left").fillna(0, ["reviews"]))
    best = popular.orderBy(F.desc("reviews")).limit(k).agg(F.count(F.lit(1)), F.min("reviews")).first()
    kth_reviews = best[1] if best[0] == k else 0

    own = kth_best_scores(model, liked.select("user_map_id").distinct(), k)
    judged = salted_join(liked, own, "user_map_id", count_heavy_keys(liked, "user_map_id"))
    judged = salted_join(judged, popular, "business_id", heavy["business_id"])
    in_model = F.col("kth_score").isNull() | (F.col("score") >= F.col("kth_score"))
    per_user = checkpointed(
        judged.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("liked"),
            F.count(F.when(in_model, 1)).alias("model"),
            F.count(F.when(F.col("reviews") >= kth_reviews, 1)).alias("most_reviewed"),
        )
    )

    def summary(ranking: str) -> DataFrame:
        hits = F.col(ranking)
        return per_user.agg(
            F.count(F.lit(1)).alias("users"),
            F.coalesce(F.sum("liked"), F.lit(0)).alias("liked_pairs"),
            F.coalesce(F.sum(hits), F.lit(0)).alias("hits"),
            F.avg((hits > 0).cast("double")).alias("hit_rate"),
            F.avg(hits / F.col("liked")).alias("recall"),
        ).select(F.lit(ranking).alias("ranking"), "*")

    return summary("model").unionByName(summary("most_reviewed"))
