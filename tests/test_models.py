"""Model storage, ALS fits, tuning and the end-to-end jobs."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from sparkrec.plans import jobs
from sparkrec.plans import queries as q
from sparkrec.sources import model_store


def test_saved_factors_load_back_bit_for_bit_and_overwrite(spark, scratch):
    uf = spark.createDataFrame([(0, [1.5, -2.25]), (7, [3.0e-8, 1.0])], "id bigint, features array<float>")
    itf = spark.createDataFrame([(2, [0.1, 0.2])], "id bigint, features array<float>")
    path = f"{scratch}/model_roundtrip"
    model_store.save_factors(itf, uf, path)
    model_store.save_factors(uf, itf, path)
    model = model_store.load_model(spark, path)
    assert sorted(map(tuple, model.userFactors.collect())) == sorted(map(tuple, uf.collect()))
    assert sorted(map(tuple, model.itemFactors.collect())) == sorted(map(tuple, itf.collect()))
    pred = model.transform(spark.createDataFrame([(7, 2)], "user int, item int")).first().prediction
    assert pred == pytest.approx(3.0e-8 * 0.1 + 0.2, rel=1e-6)


def test_unreadable_model_raises(spark, scratch):
    path = f"{scratch}/broken_model"
    os.makedirs(f"{path}/metadata")
    with open(f"{path}/metadata/part-00000", "w") as fh:
        fh.write("not json")
    with pytest.raises(model_store.StoredModelError):
        model_store.load_model(spark, path)


# Made-up ratings for the fit law: repeats and a re-rating included.
GOLDEN = [(0, 0, 5.0), (0, 0, 5.0), (0, 1, 3.0), (1, 0, 4.0), (1, 2, 1.0), (2, 1, 2.0), (2, 1, 4.0), (2, 3, 5.0)]


def test_prepare_ratings_invariants(spark, sf01, scratch):
    reviews = spark.read.parquet(os.path.join(sf01, "reviews.parquet")).select("user_id", "business_id", "stars")
    out = f"{scratch}/prepared"
    coded = jobs.prepare_ratings(reviews, out)
    rows = coded.ratings.collect()
    assert len(rows) == reviews.count()
    users = {r["user_id"]: r["user_map_id"] for r in spark.read.json(f"{out}/user_dictionary").collect()}
    businesses = {r["business_id"]: r["business_map_id"] for r in spark.read.json(f"{out}/business_dictionary").collect()}
    assert sorted(users.values()) == list(range(len(users)))
    assert sorted(businesses.values()) == list(range(len(businesses)))
    for r in rows:
        assert users[r.user_id] == r.user_map_id and businesses[r.business_id] == r.business_map_id
    stored = spark.read.json(f"{out}/ratings")
    assert stored.count() == len(rows)


def test_fingerprint_laws(spark):
    users = spark.createDataFrame([("a", 0), ("b", 1)], "user_id string, user_map_id int")
    businesses = spark.createDataFrame([("x", 0)], "business_id string, business_map_id int")
    ratings = spark.createDataFrame([(0, 0, 4.0), (1, 0, 3.0), (1, 0, 3.0)], "user_map_id int, business_map_id int, rating float")
    base = jobs.fingerprint(users, businesses, ratings).first()
    again = jobs.fingerprint(users.repartition(3), businesses, ratings.repartition(2)).first()
    assert base == again
    assert (base.user_codes_count, base.business_codes_count, base.ratings_count) == (2, 1, 3)
    changed = [
        jobs.fingerprint(users, businesses, ratings.limit(2)).first(),
        jobs.fingerprint(users, businesses, ratings.union(ratings.limit(1))).first(),
        jobs.fingerprint(users.replace("b", "c"), businesses, ratings).first(),
        jobs.fingerprint(users, businesses, ratings.replace(4.0, 5.0)).first(),
    ]
    assert len({c.digest for c in changed} | {base.digest}) == 5


def test_load_or_train_reuses_after_restart(spark, sf001):
    first = q.load_or_train_model(spark, sf001).first()
    assert first.decision == "trained"
    assert first.unknown_users > 0 or first.unknown_businesses > 0
    second = q.load_or_train_model(spark, sf001).first()
    assert second.decision == "reused"
    assert (second.user_factor_rows, second.item_factor_rows) == (first.user_factor_rows, first.item_factor_rows)


def test_prepare_from_json_dump(spark, scratch):
    folder = f"{scratch}/json_dump"
    os.makedirs(folder, exist_ok=True)
    # Made-up dump: the first two records repeat, as raw dumps do.
    records = [
        {"review_id": "r1", "user_id": "ua", "business_id": "bw", "stars": 3.0, "text": "x", "date": "2020-01-01 00:00:00"},
        {"review_id": "r1", "user_id": "ua", "business_id": "bw", "stars": 3.0, "text": "x", "date": "2020-01-01 00:00:00"},
        {"review_id": "r2", "user_id": "ub", "business_id": "bx", "stars": "5"},
    ]
    with open(f"{folder}/part.json", "w") as fh:
        fh.write(json.dumps(records) + "\n")
    coded = jobs.prepare_ratings_from_json(spark, folder, f"{scratch}/json_prepared")
    rows = sorted((r.user_id, r.business_id, r.user_map_id, r.business_map_id, r.rating) for r in coded.ratings.collect())
    assert rows == [("ua", "bw", 0, 0, 3.0), ("ua", "bw", 0, 0, 3.0), ("ub", "bx", 1, 1, 5.0)]


def test_factor_tables_of_different_rank_are_rejected(spark, scratch):
    uf = spark.createDataFrame([(0, [1.0, 2.0])], "id bigint, features array<float>")
    itf = spark.createDataFrame([(0, [1.0, 2.0, 3.0])], "id bigint, features array<float>")
    with pytest.raises(ValueError, match="different lengths"):
        model_store.save_factors(uf, itf, f"{scratch}/mixed_rank_model")


def test_load_or_train_retrains_when_inputs_change(spark, scratch):
    # Made-up reviews, stored dictionaries that miss some ids, and stored factors.
    rows = [("ua", "bw", 5.0), ("ua", "bx", 3.0), ("ub", "bw", 4.0), ("ub", "by", 1.0), ("uc", "bx", 2.0), ("uc", "bz", 5.0)] * 3
    reviews = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    users = spark.createDataFrame([("ua", 0), ("ub", 1)], "user_id string, user_map_id int")
    businesses = spark.createDataFrame([("bw", 0), ("bx", 1)], "business_id string, business_map_id int")
    uf = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "id bigint, features array<float>")
    itf = spark.createDataFrame([(0, [5.0, 4.0]), (1, [3.0, 2.0])], "id bigint, features array<float>")
    state = f"{scratch}/load_or_train_change"

    def run(df):
        return jobs.load_or_train(spark, df, users, businesses, uf, itf, state, ranks=(2,), reg_params=(0.1,))

    first = run(reviews)
    assert (first.decision, first.unknown_users, first.unknown_businesses) == ("trained", 1, 2)
    assert run(reviews).decision == "reused"
    changed = reviews.union(spark.createDataFrame([("ua", "by", 2.0)], reviews.schema))
    assert run(changed).decision == "trained"
    assert run(changed).decision == "reused"
    covered = reviews.filter("user_id != 'uc' AND business_id IN ('bw', 'bx')")
    assert run(covered).decision == "reused"


def test_unreadable_model_fails_even_when_inputs_changed(spark, scratch):
    # Made-up reviews and dictionaries.
    reviews = spark.createDataFrame([("ua", "bw", 5.0), ("ub", "bx", 3.0)] * 10, "user_id string, business_id string, stars double")
    users = spark.createDataFrame([("ua", 0)], "user_id string, user_map_id int")
    businesses = spark.createDataFrame([("bw", 0)], "business_id string, business_map_id int")
    factors = spark.createDataFrame([(0, [1.0])], "id bigint, features array<float>")
    state = f"{scratch}/unreadable"

    def run(df):
        return jobs.load_or_train(spark, df, users, businesses, factors, factors, state, "dense", ranks=(2,), reg_params=(0.1,))

    assert run(reviews).decision == "trained"
    prepared = os.stat(f"{state}/prepared/ratings").st_mtime_ns
    assert run(reviews).decision == "reused"
    assert os.stat(f"{state}/prepared/ratings").st_mtime_ns == prepared
    (version,) = os.listdir(f"{state}/trained")
    for name in os.listdir(f"{state}/trained/{version}/model/metadata"):
        if name.startswith("part-"):
            with open(f"{state}/trained/{version}/model/metadata/{name}", "w") as file:
                file.write("deliberately broken for this test")
    with pytest.raises(Exception):
        run(reviews.union(reviews))
