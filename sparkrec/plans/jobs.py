"""End-to-end jobs: prepare ratings, tune a model, rank and decode lists.

Every job takes its inputs as DataFrames and its output locations as folder
paths, writes what it stores by replacing the old content only after the new
content is complete, and lets every error propagate.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec import schemas
from sparkrec.config import checkpointed
from sparkrec.functions.hashing import multiset_digests
from sparkrec.operators import als
from sparkrec.operators.decode import decode_lists, pack_lists, require_codes
from sparkrec.operators.dictionary import buckets_for, counts_of, dense_codes, extend_dictionary, ids_per_kind, keyed_counts
from sparkrec.operators.encode import encode_ratings, typed_ratings
from sparkrec.operators.fold_in import fold_in
from sparkrec.operators.scoring import common_rank, keyed_factors
from sparkrec.operators.skew import count_heavy_keys, heavy_keys, salted_join
from sparkrec.operators.split import random_split
from sparkrec.operators.topk import ITEMS, USERS, nearest_lists, top_k_flat, top_k_lists, unit_factors
from sparkrec.sources import files, model_store
from sparkrec.sources.review_json import read_review_json, replace_parquet, write_json

K = 10

SPLIT_SCHEMA = f"{als.USER} int, {als.ITEM} int, {als.RATING} float, side string"

CODED_COLUMNS = ["user_id", "business_id", "user_map_id", "business_map_id", "rating"]


# ---------------------------------------------------------------- preparation


@dataclass
class Coded:
    """Coded ratings and the dictionaries that produced them."""

    ratings: DataFrame  # user_id, business_id, user_map_id, business_map_id, rating
    users: DataFrame  # user_id, user_map_id
    businesses: DataFrame  # business_id, business_map_id


def prepare_ratings(reviews: DataFrame, out_dir: str) -> Coded:
    """Dense dictionaries (codes 0..n-1) and integer-coded ratings.

    Writes ``user_dictionary``, ``business_dictionary`` and ``ratings`` (user
    code, business code, rating) as JSON folders under ``out_dir``. The
    dictionaries are read back from what was written, so the stored codes are
    the codes used. A null id or a non-whole rating fails the job.
    """
    spark = reviews.sparkSession
    ratings = typed_ratings(reviews)
    counts = keyed_counts(ratings, ["user_id", "business_id"]).persist()
    user_counts = counts_of(counts, "user_id")
    business_counts = counts_of(counts, "business_id")
    sizes = ids_per_kind(counts)
    write_json(
        dense_codes(user_counts.select("user_id"), "user_id", "user_map_id", buckets=buckets_for(sizes.get("user_id", 0))),
        f"{out_dir}/user_dictionary",
    )
    write_json(
        dense_codes(
            business_counts.select("business_id"),
            "business_id",
            "business_map_id",
            buckets=buckets_for(sizes.get("business_id", 0)),
        ),
        f"{out_dir}/business_dictionary",
    )
    users = spark.read.schema(schemas.USER_DICTIONARY).json(f"{out_dir}/user_dictionary")
    businesses = spark.read.schema(schemas.BUSINESS_DICTIONARY).json(f"{out_dir}/business_dictionary")
    coded = encode_ratings(
        ratings,
        users,
        businesses,
        user_heavy=heavy_keys(user_counts, "user_id"),
        business_heavy=heavy_keys(business_counts, "business_id"),
    ).select(*CODED_COLUMNS)
    coded = checkpointed(coded)
    counts.unpersist()
    write_json(coded.select("user_map_id", "business_map_id", "rating"), f"{out_dir}/ratings")
    return Coded(coded, users, businesses)


def prepare_ratings_from_json(spark: SparkSession, review_path: str, out_dir: str) -> Coded:
    """``prepare_ratings`` over a JSON review dump (JSON Lines or one-line
    arrays), read under the declared record schema."""
    reviews = read_review_json(spark, review_path).select("user_id", "business_id", "stars")
    return prepare_ratings(reviews, out_dir)


def extend_and_encode(reviews: DataFrame, stored_users: DataFrame, stored_businesses: DataFrame) -> tuple[Coded, DataFrame, DataFrame]:
    """Code reviews with the stored dictionaries extended for new ids.

    Returns the coded ratings with the extended dictionaries, and the two
    extended dictionaries with their ``is_new`` flags.
    """
    ratings = typed_ratings(reviews)
    counts = keyed_counts(ratings, ["user_id", "business_id"]).persist()
    user_counts = counts_of(counts, "user_id")
    business_counts = counts_of(counts, "business_id")
    users_ext = checkpointed(extend_dictionary(stored_users, user_counts.select("user_id"), "user_id", "user_map_id"))
    businesses_ext = checkpointed(
        extend_dictionary(stored_businesses, business_counts.select("business_id"), "business_id", "business_map_id")
    )
    users = users_ext.select("user_id", "user_map_id")
    businesses = businesses_ext.select("business_id", "business_map_id")
    coded = encode_ratings(
        ratings,
        users,
        businesses,
        user_heavy=heavy_keys(user_counts, "user_id"),
        business_heavy=heavy_keys(business_counts, "business_id"),
    ).select(*CODED_COLUMNS)
    coded = checkpointed(coded)
    counts.unpersist()
    return Coded(coded, users, businesses), users_ext, businesses_ext


# ---------------------------------------------------------------- fingerprints


def fingerprint(users: DataFrame, businesses: DataFrame, coded_ratings: DataFrame) -> DataFrame:
    """One row: dictionary and rating counts and an order-free digest.

    The digest depends only on the multisets of dictionary rows and of coded
    rating rows (user code, business code, rating). All three parts are
    aggregated in one distributed job; only nine numbers reach the driver.
    """
    spark = users.sparkSession
    digests = multiset_digests(
        {
            "users": (users, ["user_id", "user_map_id"]),
            "businesses": (businesses, ["business_id", "business_map_id"]),
            "ratings": (coded_ratings, ["user_map_id", "business_map_id", "rating"]),
        }
    )
    parts = [digests["users"], digests["businesses"], digests["ratings"]]
    text = "|".join(f"{p['rows']}:{p['sum1'] or 0}:{p['sum2'] or 0}" for p in parts)
    digest = hashlib.sha256(text.encode("ascii")).hexdigest()
    schema = "user_codes_count bigint, business_codes_count bigint, ratings_count bigint, digest string"
    return spark.createDataFrame([(parts[0]["rows"], parts[1]["rows"], parts[2]["rows"], digest)], schema)


def _fingerprint_json(fp: DataFrame) -> str:
    return json.dumps(fp.first().asDict(), sort_keys=True)


# ---------------------------------------------------------------- tuning


@dataclass
class Tuned:
    model: ALSModel
    tuning: DataFrame
    train: DataFrame  # the ratings that every candidate was fitted on


def tune(coded_ratings: DataFrame, folder: str, seed: int = als.SEED, ranks=als.RANKS, reg_params=als.REG_PARAMS) -> Tuned:
    """One random 80/20 row split shared by every candidate, then the grid.

    The split is stored once under ``folder``, one part for each side, so that
    all candidates read exactly the same rows, even if executors are lost.
    """
    spark = coded_ratings.sparkSession
    tagged = random_split(coded_ratings.select(als.USER, als.ITEM, als.RATING), 0.8, seed)
    tagged.write.mode("overwrite").partitionBy("side").parquet(f"{folder}/split")
    train, test = als.split_parts(spark.read.schema(SPLIT_SCHEMA).parquet(f"{folder}/split"))
    result = als.grid_search(train, test, ranks=ranks, reg_params=reg_params, seed=seed)
    return Tuned(result.best_model, als.tuning_table(spark, result), train)


def store_model(folder: str, model: ALSModel, tuning: DataFrame | None = None) -> None:
    model_store.save_model(model, f"{folder}/{model_store.MODEL}")
    if tuning is not None:
        write_json(tuning, f"{folder}/{model_store.TUNING}")


# ---------------------------------------------------------------- lists


def flat_lists_on_codes(model: ALSModel, k: int = K) -> DataFrame:
    """Both directions on codes: direction, owner_code, pos, target_code, score."""
    users = top_k_flat(model, USERS, k).withColumn("direction", F.lit("user"))
    items = top_k_flat(model, ITEMS, k).withColumn("direction", F.lit("item"))
    cols = ["direction", "owner_code", "pos", "target_code", "score"]
    return users.select(*cols).unionByName(items.select(*cols))


def ranked_lists(model: ALSModel, owners: str, k: int = K) -> DataFrame:
    """Materialised (owner_code, recs) lists: the all-pairs ranking runs once."""
    return checkpointed(top_k_lists(model, owners, k))


def decoded_user_lists(model: ALSModel, users: DataFrame, businesses: DataFrame, k: int = K) -> DataFrame:
    """user_id, pos, business_id, score for every user with factors."""
    lists = ranked_lists(model, USERS, k)
    return decode_lists(lists, users, "user_id", "user_map_id", businesses, "business_id", "business_map_id")


def decoded_item_lists(model: ALSModel, users: DataFrame, businesses: DataFrame, k: int = K) -> DataFrame:
    """business_id, pos, user_id, score for every business with factors."""
    lists = ranked_lists(model, ITEMS, k)
    return decode_lists(lists, businesses, "business_id", "business_map_id", users, "user_id", "user_map_id")


def write_lists(user_flat: DataFrame, item_flat: DataFrame, out_dir: str) -> None:
    """Packed JSON lists: (user_id, recommend_list), (business_id, recommend_list)."""
    write_json(pack_lists(user_flat, "user_id", "business_id"), f"{out_dir}/user_recommend_list")
    write_json(pack_lists(item_flat, "business_id", "user_id"), f"{out_dir}/item_recommend_list")


def serve_lists(model: ALSModel, users: DataFrame, businesses: DataFrame, out_dir: str, k: int = K) -> DataFrame:
    """Decode both directions, write packed JSON lists, return flat rows.

    Returns direction, owner_id, pos, target_id, score. Each direction is
    materialised once and feeds both the JSON folder and the returned rows.
    """
    user_flat = checkpointed(decoded_user_lists(model, users, businesses, k))
    item_flat = checkpointed(decoded_item_lists(model, users, businesses, k))
    write_lists(user_flat, item_flat, out_dir)
    cols = ["direction", "owner_id", "pos", "target_id", "score"]
    u = user_flat.select(
        F.lit("user").alias("direction"),
        F.col("user_id").alias("owner_id"),
        "pos",
        F.col("business_id").alias("target_id"),
        "score",
    )
    i = item_flat.select(
        F.lit("item").alias("direction"),
        F.col("business_id").alias("owner_id"),
        "pos",
        F.col("user_id").alias("target_id"),
        "score",
    )
    return u.select(*cols).unionByName(i.select(*cols))


def similar_businesses(item_factors: DataFrame, businesses: DataFrame, model_path: str, k: int = K) -> DataFrame:
    """business_id, pos, similar_business_id, similarity: the nearest others by cosine.

    Businesses whose factors are all zero have no direction and take no part.
    """
    require_codes(item_factors, businesses, "business_map_id")
    spark, unit = item_factors.sparkSession, unit_factors(item_factors)
    model = model_store.model_from_factors(spark, unit, unit, model_path, common_rank(item_factors, item_factors))
    targets = businesses.withColumnRenamed("business_id", "similar_business_id")
    return decode_lists(
        checkpointed(nearest_lists(model, k)),
        businesses, "business_id", "business_map_id",
        targets, "similar_business_id", "business_map_id",
    ).withColumnRenamed("score", "similarity")


def recommend_new_users(
    ratings: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    out_dir: str,
    k: int = K,
) -> DataFrame:
    """user_id, pos, business_id, score for users without factors, by folding them in.

    Writes the lists as packed JSON (``lists``) and the new users who rated no
    business with factors, and so get no list (``without_list``), under ``out_dir``.
    The stored model stays as it is.
    """
    require_codes(user_factors, users, "user_map_id")
    require_codes(item_factors, businesses, "business_map_id")
    rank = common_rank(user_factors, item_factors)
    known = keyed_factors(users, user_factors, "user_id", "user_map_id", "features").filter("features_known")
    rated = keyed_factors(businesses, item_factors, "business_id", "business_map_id", "features").filter("features_known")
    # One row for each user and business first: repeats are settled before any join.
    pairs = ratings.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total")
    )
    pairs = checkpointed(pairs.join(known.select("user_id"), "user_id", "left_anti"))
    usable = salted_join(
        pairs, rated.select("business_id", "features"), "business_id", count_heavy_keys(pairs, "business_id"), how="inner"
    )
    vectors = checkpointed(fold_in(usable, "user_id", rank))
    coded = checkpointed(dense_codes(vectors.select("user_id"), "user_id", "user_map_id"))
    factors = vectors.join(coded, "user_id").select(F.col("user_map_id").alias("id"), "features")
    model = model_store.model_from_factors(ratings.sparkSession, factors, item_factors, f"{out_dir}/folded_in", rank)
    lists = checkpointed(decoded_user_lists(model, coded, businesses, k))
    write_json(pack_lists(lists, "user_id", "business_id"), f"{out_dir}/lists")
    write_json(pairs.select("user_id").distinct().join(coded, "user_id", "left_anti"), f"{out_dir}/without_list")
    return lists


# ---------------------------------------------------------------- model choice


@dataclass
class ModelChoice:
    decision: str  # 'reused' or 'trained'
    unknown_users: int
    unknown_businesses: int
    model: ALSModel
    users: DataFrame
    businesses: DataFrame


def unknown_ids(reviews: DataFrame, users: DataFrame, businesses: DataFrame) -> tuple[int, int]:
    """Distinct review ids absent from the dictionaries (exact match).

    One pass over the reviews: distinct (kind, id) pairs anti-joined with the
    dictionary ids of the same kind, counted per kind.
    """
    seen = keyed_counts(reviews, ["user_id", "business_id"]).select("kind", "id")
    known = users.select(F.lit("user_id").alias("kind"), F.col("user_id").alias("id")).unionByName(
        businesses.select(F.lit("business_id").alias("kind"), F.col("business_id").alias("id"))
    )
    counts = {
        r["kind"]: r["n"]
        for r in seen.join(known, ["kind", "id"], "left_anti").groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    return int(counts.get("user_id", 0)), int(counts.get("business_id", 0))


def load_or_train(
    spark: SparkSession,
    reviews: DataFrame,
    stored_users: DataFrame,
    stored_businesses: DataFrame,
    stored_user_factors: DataFrame,
    stored_item_factors: DataFrame,
    state: str,
    coding: str = "extend",
    seed: int = als.SEED,
    ranks=als.RANKS,
    reg_params=als.REG_PARAMS,
) -> ModelChoice:
    """Reuse a model whose dictionaries cover the reviews; otherwise tune one.

    1. The given dictionaries cover every review id: the given factor tables
       are the model (stored under ``state`` as an MLlib model), no fit.
    2. A model saved by an earlier run under ``state`` carries a fingerprint of
       the reviews and stored dictionaries it was trained on; when the current
       inputs give the same one it is reused, without coding a single review.
    3. Otherwise reviews are coded (``coding='extend'``: stored dictionaries
       extended with the next free codes; ``'dense'``: fresh codes 0..n-1),
       a model is tuned, and model, tuning table, dictionaries and fingerprint
       are saved as one new version under ``state``. It counts once the
       fingerprint, written last, is complete; until then the old one does.

    A saved model that exists but cannot be read fails the job.
    """
    unknown_u, unknown_b = unknown_ids(reviews, stored_users, stored_businesses)
    if unknown_u == 0 and unknown_b == 0:
        model = model_store.model_from_factors(
            spark, stored_user_factors, stored_item_factors, f"{state}/stored_{model_store.MODEL}"
        )
        return ModelChoice("reused", 0, 0, model, stored_users, stored_businesses)

    if coding not in ("extend", "dense"):
        raise ValueError(f"coding must be 'extend' or 'dense', not {coding!r}")
    current = input_fingerprint(reviews, stored_users, stored_businesses, coding)
    newest = files.newest_version(spark, f"{state}/trained", model_store.FINGERPRINT)
    if newest is not None:
        # A stored model must be readable, even if it is about to be replaced.
        saved = _trained_model(spark, newest)
        if files.read_text(spark, f"{newest}/{model_store.FINGERPRINT}") == current:
            return ModelChoice("reused", unknown_u, unknown_b, *saved)

    if coding == "extend":
        coded, _, _ = extend_and_encode(reviews, stored_users, stored_businesses)
    else:
        coded = prepare_ratings(reviews, f"{state}/prepared")
    tuned = tune(coded.ratings, state, seed=seed, ranks=ranks, reg_params=reg_params)
    version = store_trained(spark, state, tuned, coded, current)
    return ModelChoice("trained", unknown_u, unknown_b, *_trained_model(spark, version))


def store_trained(spark: SparkSession, state: str, tuned: Tuned, coded: Coded, inputs: str) -> str:
    """Save a model with its tuning table and dictionaries as the newest version under ``state``.

    ``inputs`` is the fingerprint of what it was trained on. It is written last:
    until then the version before counts.
    """
    version = files.new_version(f"{state}/trained")
    store_model(version, tuned.model, tuned.tuning)
    coded.users.write.parquet(f"{version}/{model_store.USER_DICTIONARY}")
    coded.businesses.write.parquet(f"{version}/{model_store.BUSINESS_DICTIONARY}")
    files.write_text(spark, f"{version}/{model_store.FINGERPRINT}", inputs)
    return version


def _trained_model(spark: SparkSession, version: str) -> tuple[ALSModel, DataFrame, DataFrame]:
    """Model, user dictionary and business dictionary of one stored version."""
    return (
        model_store.load_model(spark, f"{version}/{model_store.MODEL}"),
        spark.read.parquet(f"{version}/{model_store.USER_DICTIONARY}"),
        spark.read.parquet(f"{version}/{model_store.BUSINESS_DICTIONARY}"),
    )


def input_fingerprint(reviews: DataFrame, users: DataFrame, businesses: DataFrame, coding: str) -> str:
    """A text that changes with any rating, dictionary row or the way of coding."""
    parts = multiset_digests(
        {
            "ratings": (reviews, ["user_id", "business_id", "stars"]),
            "users": (users, ["user_id", "user_map_id"]),
            "businesses": (businesses, ["business_id", "business_map_id"]),
        }
    )
    written = [f"{name}:{p['rows']}:{p['sum1'] or 0}:{p['sum2'] or 0}" for name, p in sorted(parts.items())]
    return "|".join([coding, *written])


def prepare_with_feed(
    reviews: DataFrame, feed_ratings: DataFrame, users: DataFrame, businesses: DataFrame, feed_codes: DataFrame, out_dir: str
) -> Coded:
    """Coded ratings of the dump and the feed together, under one dictionary.

    Ids keep their stored codes, then those the feed stream has given
    (``feed_codes``: kind, id, code); ids new to both get the next free ones. Both
    extended dictionaries and the coded ratings are stored under ``out_dir``.
    """

    def known(stored: DataFrame, kind: str, key: str, code: str) -> DataFrame:
        given = feed_codes.filter(F.col("kind") == kind).select(F.col("id").alias(key), F.col("code").alias(code))
        return stored.select(key, F.col(code).cast("int").alias(code)).unionByName(given)

    ratings = reviews.select("user_id", "business_id", "stars").unionByName(
        feed_ratings.select("user_id", "business_id", F.col("rating").cast("double").alias("stars"))
    )
    coded, _, _ = extend_and_encode(
        ratings,
        known(users, "user", "user_id", "user_map_id"),
        known(businesses, "business", "business_id", "business_map_id"),
    )
    replace_parquet(coded.users, f"{out_dir}/user_dictionary")
    replace_parquet(coded.businesses, f"{out_dir}/business_dictionary")
    write_json(coded.ratings.select("user_map_id", "business_map_id", "rating"), f"{out_dir}/ratings")
    return coded


def train_and_rank(coded_ratings: DataFrame, state: str, k: int = K, seed: int = als.SEED) -> DataFrame:
    """Always tune on the coded ratings, save the winner, rank both ways on codes.

    Both top-k lists are computed in full (materialised), not only planned. They come
    from the stored model, which is read in more parts than the fit has blocks.
    """
    tuned = tune(coded_ratings, state, seed=seed)
    store_model(state, tuned.model, tuned.tuning)
    stored = model_store.load_model(coded_ratings.sparkSession, f"{state}/{model_store.MODEL}")
    return checkpointed(flat_lists_on_codes(stored, k))
