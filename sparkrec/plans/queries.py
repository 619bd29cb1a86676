"""The named queries: each reads the tables under ``tables_root`` and returns a DataFrame.

Every function takes ``(spark, tables_root)``, a folder holding
one Parquet table per name (reviews, review_feed, user_codes, business_codes,
user_factors, item_factors). Jobs that store results keep them in a per-query
folder of the workspace (see ``sparkrec.config``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec import schemas
from sparkrec.config import checkpointed, state_dir
from sparkrec.operators.dense_group import densest_group
from sparkrec.operators.dictionary import counts_of, dense_codes, distinct_keys, extend_dictionary, keyed_counts
from sparkrec.operators.encode import review_projection as project_reviews
from sparkrec.operators.encode import typed_ratings as type_ratings
from sparkrec.operators.history import latest_ratings, point_in_time_features, real_date
from sparkrec.operators.scoring import rmse_summary, score_reviews, unscored_summary
from sparkrec.operators.skew import heavy_keys
from sparkrec.plans import assessment, cold_start, explanations, jobs
from sparkrec.sources import files, model_store, tables
from sparkrec.sources.review_json import parse_review_payloads, replace_parquet, write_json
from sparkrec.streaming.feed import FeedPipeline, split_feed, unknown_feed_ids

# ------------------------------------------------------------------ sources


def review_json_scan(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every feed payload parsed into typed review records."""
    feed = tables.review_feed(spark, tables_root)
    return parse_review_payloads(feed, keep=["feed_id"])


def review_projection(spark: SparkSession, tables_root: str) -> DataFrame:
    """User, business and stars of every review, repeats kept."""
    return project_reviews(tables.reviews(spark, tables_root, ["user_id", "business_id", "stars"]))


def typed_ratings(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every review as (user_id, business_id, rating FLOAT); a bad value fails the job."""
    return type_ratings(tables.reviews(spark, tables_root, ["user_id", "business_id", "stars"]))


# ------------------------------------------------------------------ dictionaries


def distinct_users(spark: SparkSession, tables_root: str) -> DataFrame:
    """The exact set of user ids in the reviews."""
    return distinct_keys(tables.reviews(spark, tables_root, ["user_id"]), "user_id")


def distinct_businesses(spark: SparkSession, tables_root: str) -> DataFrame:
    """The exact set of business ids in the reviews."""
    return distinct_keys(tables.reviews(spark, tables_root, ["business_id"]), "business_id")


def _dense_dictionary(spark: SparkSession, tables_root: str, key: str, code: str, job: str, schema) -> DataFrame:
    keys = distinct_keys(tables.reviews(spark, tables_root, [key]), key)
    path = f"{state_dir(spark, tables_root, job)}/dictionary"
    write_json(dense_codes(keys, key, code), path)
    return spark.read.schema(schema).json(path)


def user_dictionary(spark: SparkSession, tables_root: str) -> DataFrame:
    """Dense user codes 0..U-1, written as JSON and read back."""
    return _dense_dictionary(spark, tables_root, "user_id", "user_map_id", "user_dictionary", schemas.USER_DICTIONARY)


def business_dictionary(spark: SparkSession, tables_root: str) -> DataFrame:
    """Dense business codes 0..B-1 (from business ids), written as JSON and read back."""
    return _dense_dictionary(
        spark, tables_root, "business_id", "business_map_id", "business_dictionary", schemas.BUSINESS_DICTIONARY
    )


def _extended(spark: SparkSession, tables_root: str, key: str, code: str, stored: DataFrame, job: str) -> DataFrame:
    keys = distinct_keys(tables.reviews(spark, tables_root, [key]), key)
    path = f"{state_dir(spark, tables_root, job)}/dictionary"
    return replace_parquet(extend_dictionary(stored, keys, key, code), path)


def extend_user_dictionary(spark: SparkSession, tables_root: str) -> DataFrame:
    """Stored user codes kept, new review users coded M+1..M+N."""
    return _extended(spark, tables_root, "user_id", "user_map_id", tables.user_codes(spark, tables_root), "extend_user_dictionary")


def extend_business_dictionary(spark: SparkSession, tables_root: str) -> DataFrame:
    """Stored business codes kept, new review businesses coded M+1..M+N."""
    return _extended(
        spark, tables_root, "business_id", "business_map_id", tables.business_codes(spark, tables_root), "extend_business_dictionary"
    )


def encode_ratings_incremental(spark: SparkSession, tables_root: str) -> DataFrame:
    """Reviews coded with the stored dictionaries extended for new ids."""
    coded, _, _ = jobs.extend_and_encode(
        _review_ratings(spark, tables_root), tables.user_codes(spark, tables_root), tables.business_codes(spark, tables_root)
    )
    out = state_dir(spark, tables_root, "encode_ratings_incremental")
    write_json(coded.ratings.select("user_map_id", "business_map_id", "rating"), f"{out}/ratings")
    return coded.ratings


def _review_ratings(spark: SparkSession, tables_root: str) -> DataFrame:
    return tables.reviews(spark, tables_root, ["user_id", "business_id", "stars"])


# ------------------------------------------------------------------ jobs


def incremental_prepare_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Coded ratings of the dump plus the feed, so that a stored model keeps its meaning.

    Not while another query codes the same feed.
    """
    feed = _pipeline(spark, tables_root, CODING_STREAM, coded=True)
    return jobs.prepare_with_feed(
        _review_ratings(spark, tables_root),
        feed.ratings(),
        tables.user_codes(spark, tables_root),
        tables.business_codes(spark, tables_root),
        feed.new_codes(),
        state_dir(spark, tables_root, "incremental_prepare_job"),
    ).ratings.select(*jobs.CODED_COLUMNS)


def prepare_ratings_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Dense dictionaries and coded ratings, each written as a JSON folder."""
    out = state_dir(spark, tables_root, "prepare_ratings_job")
    return jobs.prepare_ratings(_review_ratings(spark, tables_root), out).ratings


def _stored_inputs(spark: SparkSession, tables_root: str):
    return (
        tables.user_codes(spark, tables_root),
        tables.business_codes(spark, tables_root),
        tables.user_factors(spark, tables_root),
        tables.item_factors(spark, tables_root),
    )


def recommend_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Stored model if its dictionaries cover the reviews, else a tuned one;
    top-10 lists both ways written as packed JSON, returned flat."""
    state = state_dir(spark, tables_root, "recommend_job")
    choice = jobs.load_or_train(
        spark, _review_ratings(spark, tables_root), *_stored_inputs(spark, tables_root), state=state, coding="dense"
    )
    return jobs.serve_lists(choice.model, choice.users, choice.businesses, f"{state}/lists")


def load_or_train_model(spark: SparkSession, tables_root: str) -> DataFrame:
    """Reuse the stored model when it still covers the reviews, else tune one."""
    state = state_dir(spark, tables_root, "load_or_train_model")
    choice = jobs.load_or_train(
        spark, _review_ratings(spark, tables_root), *_stored_inputs(spark, tables_root), state=state, coding="extend"
    )
    uf_rows = choice.model.userFactors.count()
    if_rows = choice.model.itemFactors.count()
    schema = "decision string, unknown_users bigint, unknown_businesses bigint, user_factor_rows bigint, item_factor_rows bigint"
    return spark.createDataFrame(
        [(choice.decision, choice.unknown_users, choice.unknown_businesses, uf_rows, if_rows)], schema
    )


def model_fingerprint(spark: SparkSession, tables_root: str) -> DataFrame:
    """Counts and an order-free digest of extended dictionaries and coded ratings."""
    coded, _, _ = jobs.extend_and_encode(
        _review_ratings(spark, tables_root), tables.user_codes(spark, tables_root), tables.business_codes(spark, tables_root)
    )
    fp = jobs.fingerprint(coded.users, coded.businesses, coded.ratings)
    state = state_dir(spark, tables_root, "model_fingerprint")
    files.write_text(spark, f"{state}/{model_store.FINGERPRINT}", jobs._fingerprint_json(fp))
    return fp


def model_staleness_check(spark: SparkSession, tables_root: str) -> DataFrame:
    """Review ids against the stored dictionaries: unknown, retired, stale.

    One pass: distinct (kind, id) pairs of the reviews, full-outer-joined with
    the dictionary ids of the same kind, counted per kind.
    """
    reviews = tables.reviews(spark, tables_root, ["user_id", "business_id"])
    seen = keyed_counts(reviews, ["user_id", "business_id"]).select("kind", "id", F.lit(True).alias("_in_reviews"))
    known = (
        tables.user_codes(spark, tables_root)
        .select(F.lit("user_id").alias("kind"), F.col("user_id").alias("id"))
        .unionByName(
            tables.business_codes(spark, tables_root).select(
                F.lit("business_id").alias("kind"), F.col("business_id").alias("id")
            )
        )
        .withColumn("_in_dictionary", F.lit(True))
    )
    per_kind = (
        seen.join(known, ["kind", "id"], "full_outer")
        .groupBy("kind")
        .agg(
            F.count(F.when(F.col("_in_reviews"), 1)).alias("in_reviews"),
            F.count(F.when(F.col("_in_reviews") & F.col("_in_dictionary").isNull(), 1)).alias("unknown"),
            F.count(F.when(F.col("_in_dictionary") & F.col("_in_reviews").isNull(), 1)).alias("retired"),
        )
        .collect()
    )
    zero = {"in_reviews": 0, "unknown": 0, "retired": 0}
    found = {r["kind"]: r.asDict() for r in per_kind}
    u, b = found.get("user_id", zero), found.get("business_id", zero)
    schema = (
        "users_in_reviews bigint, unknown_users bigint, retired_users bigint, businesses_in_reviews bigint, "
        "unknown_businesses bigint, retired_businesses bigint, stale boolean"
    )
    stale = (u["unknown"] + b["unknown"]) > 0
    return spark.createDataFrame(
        [(u["in_reviews"], u["unknown"], u["retired"], b["in_reviews"], b["unknown"], b["retired"], stale)], schema
    )


# ------------------------------------------------------------------ stored model


def _stored_model(spark: SparkSession, tables_root: str, job: str):
    uf = tables.user_factors(spark, tables_root)
    itf = tables.item_factors(spark, tables_root)
    path = f"{state_dir(spark, tables_root, job)}/stored_{model_store.MODEL}"
    return model_store.model_from_factors(spark, uf, itf, path)


def model_save_load(spark: SparkSession, tables_root: str) -> DataFrame:
    """Save the factor tables as one model over an existing one, load it back."""
    uf = tables.user_factors(spark, tables_root)
    itf = tables.item_factors(spark, tables_root)
    target = f"{state_dir(spark, tables_root, 'model_save_load')}/{model_store.MODEL}"
    if not model_store.model_exists(spark, target.rsplit("/", 1)[0]):
        # Occupy the target with a different model (roles swapped) first.
        model_store.save_factors(itf, uf, target)
    model_store.save_factors(uf, itf, target)
    model = model_store.load_model(spark, target)
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("long").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("long").alias("id"), "features")
    return users.unionByName(items)


def predict_ratings(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every review scored by the stored model (NaN when it cannot be)."""
    return _scored_reviews(spark, tables_root).select(
        "review_id", "user_id", "business_id", F.col("stars").cast("float").alias("rating"), "prediction"
    )


def _scored_reviews(spark: SparkSession, tables_root: str) -> DataFrame:
    reviews = tables.reviews(spark, tables_root, ["review_id", "user_id", "business_id", "stars"])
    users, businesses, uf, itf = _stored_inputs(spark, tables_root)
    counts = keyed_counts(reviews, ["user_id", "business_id"]).persist()
    user_heavy = heavy_keys(counts_of(counts, "user_id"), "user_id")
    business_heavy = heavy_keys(counts_of(counts, "business_id"), "business_id")
    counts.unpersist()
    return score_reviews(reviews, users, businesses, uf, itf, user_heavy=user_heavy, business_heavy=business_heavy)


def holdout_rmse(spark: SparkSession, tables_root: str) -> DataFrame:
    """RMSE of the stored model on the reviews, with scored and dropped counts."""
    return rmse_summary(_scored_reviews(spark, tables_root), label="stars")


def unscored_reviews(spark: SparkSession, tables_root: str) -> DataFrame:
    """Reviews the stored model cannot score, by first reason."""
    return unscored_summary(_scored_reviews(spark, tables_root))


def top_items_per_user(spark: SparkSession, tables_root: str) -> DataFrame:
    """Ten best business codes per user code of the stored model, best first."""
    model = _stored_model(spark, tables_root, "top_items_per_user")
    return jobs.top_k_flat(model, jobs.USERS, jobs.K).select(
        F.col("owner_code").alias("user_code"), "pos", F.col("target_code").alias("business_code"), "score"
    )


def top_users_per_item(spark: SparkSession, tables_root: str) -> DataFrame:
    """Ten best user codes per business code of the stored model, best first."""
    model = _stored_model(spark, tables_root, "top_users_per_item")
    return jobs.top_k_flat(model, jobs.ITEMS, jobs.K).select(
        F.col("owner_code").alias("business_code"), "pos", F.col("target_code").alias("user_code"), "score"
    )


def decode_user_lists(spark: SparkSession, tables_root: str) -> DataFrame:
    """Ten best businesses per user of the stored model, with original ids, flat."""
    model = _stored_model(spark, tables_root, "decode_user_lists")
    users, businesses, _, _ = _stored_inputs(spark, tables_root)
    return jobs.decoded_user_lists(model, users, businesses)


def decode_item_lists(spark: SparkSession, tables_root: str) -> DataFrame:
    """Ten best users per business of the stored model, with original ids, flat."""
    model = _stored_model(spark, tables_root, "decode_item_lists")
    users, businesses, _, _ = _stored_inputs(spark, tables_root)
    return jobs.decoded_item_lists(model, users, businesses)


def similar_businesses(spark: SparkSession, tables_root: str) -> DataFrame:
    """The ten businesses most like each one, by the cosine of their factors."""
    return jobs.similar_businesses(
        tables.item_factors(spark, tables_root),
        tables.business_codes(spark, tables_root),
        f"{state_dir(spark, tables_root, 'similar_businesses')}/unit_{model_store.MODEL}",
    )


def recommend_new_users_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Ten best businesses for users unknown to the stored model, from their own ratings."""
    valid, _ = split_feed(tables.review_feed(spark, tables_root))
    columns = ["user_id", "business_id", "rating"]
    ratings = type_ratings(_review_ratings(spark, tables_root)).select(*columns).unionByName(valid.select(*columns))
    return jobs.recommend_new_users(
        ratings, *_stored_inputs(spark, tables_root), state_dir(spark, tables_root, "recommend_new_users_job")
    )


def challenge_stored_model_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """A newly tuned model against the stored one on the feed's ratings; the better one is kept."""
    valid, _ = split_feed(tables.review_feed(spark, tables_root))
    return assessment.challenge_stored_model(
        _review_ratings(spark, tables_root),
        valid,
        *_stored_inputs(spark, tables_root),
        state_dir(spark, tables_root, "challenge_stored_model_job"),
    )


def cold_rating_model_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Predictions for the feed's ratings whose user or business the stored model does not know."""
    valid, _ = split_feed(tables.review_feed(spark, tables_root))
    return cold_start.cold_rating_predictions(
        type_ratings(_review_ratings(spark, tables_root)),
        checkpointed(valid.select("feed_id", "record_index", "user_id", "business_id", "rating", "date")),
        *_stored_inputs(spark, tables_root),
        state_dir(spark, tables_root, "cold_rating_model_job"),
    )


def ranking_backtest_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Whether the stored model's top ten hold what users later rated well, beside the most-reviewed businesses."""
    valid, _ = split_feed(tables.review_feed(spark, tables_root))
    return assessment.ranking_backtest(
        tables.reviews(spark, tables_root, ["business_id"]),
        valid,
        tables.user_codes(spark, tables_root),
        tables.business_codes(spark, tables_root),
        _stored_model(spark, tables_root, "ranking_backtest_job"),
    )


def point_in_time_features_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each rating with what its user and business had been rated before it, stored for a ranking model.

    ``report.json`` beside the rows says how many ratings had no usable date.
    """
    state = state_dir(spark, tables_root, "point_in_time_features_job")
    valid, _ = split_feed(tables.review_feed(spark, tables_root))
    ratings = _dated_reviews(spark, tables_root).unionByName(valid.select("user_id", "business_id", "rating", "date"))
    counts = ratings.agg(F.count(F.lit(1)).alias("ratings"), F.count(real_date()).alias("dated")).first()
    report = {"ratings": counts["ratings"], "without_date": counts["ratings"] - counts["dated"]}
    files.write_text(spark, f"{state}/report.json", json.dumps(report))
    return replace_parquet(point_in_time_features(ratings), f"{state}/features")


def _dated_reviews(spark: SparkSession, tables_root: str) -> DataFrame:
    return type_ratings(tables.reviews(spark, tables_root, ["user_id", "business_id", "stars", "date"]), "date")


def review_ring_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """The users who most often gave the same businesses the same stars on the same days, and those ratings."""
    valid, _ = split_feed(tables.review_feed(spark, tables_root))
    ratings = _dated_reviews(spark, tables_root).unionByName(valid.select("user_id", "business_id", "rating", "date"))
    # Neither the day nor the rating holds a space, so the text can be taken apart again.
    burst = F.concat_ws(" ", F.substring(real_date(), 1, 10), F.col("rating").cast("string"), "business_id")
    links = ratings.filter(real_date().isNotNull()).select("user_id", burst.alias("burst"))
    day, rating, business = (F.split("burst", " ", 3)[i] for i in range(3))
    return densest_group(links, "user_id", "burst").select(
        "user_id", business.alias("business_id"), rating.cast("float").alias("rating"), day.cast("date").alias("day"), "density"
    )


def explain_lists_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each user's ten best businesses, each with the well-rated business that is most like it, written as JSON."""
    users, businesses, _, item_factors = _stored_inputs(spark, tables_root)
    lists = jobs.decoded_user_lists(_stored_model(spark, tables_root, "explain_lists_job"), users, businesses)
    reviews = tables.reviews(spark, tables_root, ["user_id", "business_id", "stars"])
    explained = explanations.explain_lists(lists, reviews, businesses, item_factors)
    path = f"{state_dir(spark, tables_root, 'explain_lists_job')}/lists"
    write_json(explained, path)
    return spark.read.schema(explained.schema).json(path)


# ------------------------------------------------------------------ splits and models


def als_grid_search(spark: SparkSession, tables_root: str) -> DataFrame:
    """Twelve (rank, regularisation) fits on one split; the lowest RMSE is chosen."""
    state = state_dir(spark, tables_root, "als_grid_search")
    coded = jobs.prepare_ratings(_review_ratings(spark, tables_root), f"{state}/prepared")
    tuned = jobs.tune(coded.ratings, state)
    jobs.store_model(state, tuned.model, tuned.tuning)
    return spark.read.schema(
        "rank int, reg_param double, grid_pos int, rmse double, test_rows_dropped bigint, chosen boolean"
    ).json(f"{state}/{model_store.TUNING}")


# ------------------------------------------------------------------ feed


# One stream codes new ids; every query that needs its codes resumes it, so these
# queries can't run at the same time over the same tables.
CODING_STREAM = "feed_coding"


def _pipeline(
    spark: SparkSession, tables_root: str, job: str, coded: bool = False, reviews: bool = False, current: bool = False
) -> FeedPipeline:
    state = state_dir(spark, tables_root, job)
    pipeline = FeedPipeline(
        spark,
        source=tables.table_path(tables_root, "review_feed"),
        state=state,
        users=tables.user_codes(spark, tables_root) if coded else None,
        businesses=tables.business_codes(spark, tables_root) if coded else None,
        review_folder=f"{state}/reviews" if reviews else None,
        keep_current=current,
    )
    pipeline.run()
    return pipeline


def feed_stream_ratings(spark: SparkSession, tables_root: str) -> DataFrame:
    """Valid feed ratings, streamed with a restartable checkpoint."""
    return _pipeline(spark, tables_root, "feed_stream_ratings").ratings().drop("batch_id")


def feed_stream_quarantine(spark: SparkSession, tables_root: str) -> DataFrame:
    """Feed documents and records that yield no valid rating, with the reason."""
    return _pipeline(spark, tables_root, "feed_stream_quarantine").quarantine().drop("batch_id")


def feed_stream_coded_ratings(spark: SparkSession, tables_root: str) -> DataFrame:
    """Valid feed ratings with ids coded, new ids coded on arrival; not while another query codes the same feed."""
    return _pipeline(spark, tables_root, CODING_STREAM, coded=True).coded().drop("batch_id")


def feed_stream_dictionary_upsert(spark: SparkSession, tables_root: str) -> DataFrame:
    """Stored dictionary rows plus the codes the stream gave new ids; not while another query codes the same feed."""
    return _pipeline(spark, tables_root, CODING_STREAM, coded=True).dictionary()


def feed_stream_current_ratings(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every user's current rating of every business: the dump's, brought up to date by the streamed feed."""
    job = "feed_stream_current_ratings"
    streamed = _pipeline(spark, tables_root, job, current=True).current()
    merged = latest_ratings(_dated_reviews(spark, tables_root).unionByName(streamed))
    return replace_parquet(merged, f"{state_dir(spark, tables_root, job)}/ratings_now")


def feed_append_reviews(spark: SparkSession, tables_root: str) -> DataFrame:
    """The review dump with the valid feed records appended (once per feed row)."""
    pipeline = _pipeline(spark, tables_root, "feed_append_reviews", reviews=True)
    dump = tables.reviews(spark, tables_root, schemas.REVIEW_COLUMNS)
    folder = pipeline.review_folder
    if not files.list_names(spark, folder):
        return dump
    appended = spark.read.schema(schemas.REVIEW).parquet(f"{folder}/feed_batch=*")
    return dump.unionByName(appended.select(*schemas.REVIEW_COLUMNS))


def feed_unknown_ids(spark: SparkSession, tables_root: str) -> DataFrame:
    """Ids in valid feed records that the stored dictionaries do not know."""
    valid, _ = split_feed(tables.review_feed(spark, tables_root))
    return unknown_feed_ids(valid, tables.user_codes(spark, tables_root), tables.business_codes(spark, tables_root))
