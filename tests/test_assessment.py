"""Models judged on later ratings, against plain Python."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from sparkrec.plans import assessment, jobs
from sparkrec.plans import queries as q
from sparkrec.sources import files, model_store, tables
from sparkrec.streaming.feed import split_feed


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _vectors(folder, codes, key, code, factors):
    """Features of each id, in doubles."""
    features = {r["id"]: np.array(r["features"], dtype=np.float64) for r in _rows(folder, factors)}
    return {r[key]: features[r[code]] for r in _rows(folder, codes) if r[code] in features}


def _stored(folder):
    return (
        _vectors(folder, "user_codes", "user_id", "user_map_id", "user_factors"),
        _vectors(folder, "business_codes", "business_id", "business_map_id", "item_factors"),
    )


def _later(spark, folder):
    return split_feed(tables.review_feed(spark, folder))[0].select("user_id", "business_id", "rating")


def _rates(per_user):
    """(users, liked pairs, hits, hit rate, recall) from (liked, hits) of each user."""
    n = len(per_user)
    return (
        n,
        sum(liked for liked, _ in per_user),
        sum(hits for _, hits in per_user),
        sum(hits > 0 for _, hits in per_user) / n,
        sum(hits / liked for liked, hits in per_user) / n,
    )


def test_backtest_matches_brute_force(spark, sf01):
    users, items = _stored(sf01)
    liked = {}
    for r in _later(spark, sf01).collect():
        if r.rating >= 4 and r.user_id in users and r.business_id in items:
            liked.setdefault(r.user_id, set()).add(r.business_id)
    all_items = np.array([r["features"] for r in _rows(sf01, "item_factors")], dtype=np.float64)
    reviews = Counter(r["business_id"] for r in _rows(sf01, "reviews"))
    own, popular = [], []
    for user, wanted in liked.items():
        scores = all_items @ users[user]
        own.append((len(wanted), sum(np.sum(scores > items[b] @ users[user] + 1e-12) < 10 for b in wanted)))
        popular.append((len(wanted), sum(sum(reviews[o] > reviews[b] for o in items) < 10 for b in wanted)))
    found = {r.ranking: tuple(r)[1:] for r in q.ranking_backtest_job(spark, sf01).collect()}
    assert found["model"] == pytest.approx(_rates(own))
    assert found["most_reviewed"] == pytest.approx(_rates(popular))


def _small_model(spark, path, items):
    def factors(rows):
        return spark.createDataFrame(list(enumerate(rows)), "id bigint, features array<float>")

    return model_store.model_from_factors(spark, factors([[1.0]]), factors([[x] for x in items]), path)


def _backtest(spark, path, items, later, k):
    codes = [(f"b{i}", i) for i in range(len(items))]
    return assessment.ranking_backtest(
        spark.createDataFrame([("b0",), ("b0",), ("b1",)], "business_id string"),
        spark.createDataFrame(later, "user_id string, business_id string, rating float"),
        spark.createDataFrame([("u", 0)], "user_id string, user_map_id int"),
        spark.createDataFrame(codes, "business_id string, business_map_id int"),
        _small_model(spark, path, items),
        k,
    )


def test_ties_at_the_last_place_all_count(spark, scratch):
    later = [("u", "b1", 5.0), ("u", "b1", 1.0), ("u", "b2", 4.0), ("u", "b3", 4.0), ("u", "b0", 3.0), ("x", "b1", 5.0), ("u", "x", 5.0)]
    rows = _backtest(spark, f"{scratch}/ties", [9.0, 2.0, 2.0, 1.0], later, 2).collect()
    assert {tuple(r) for r in rows} == {("model", 1, 3, 2, 1.0, 2 / 3), ("most_reviewed", 1, 3, 1, 1.0, 1 / 3)}
    rows = _backtest(spark, f"{scratch}/ties", [9.0, 2.0, 2.0, 1.0], later, 10).collect()  # fewer candidates than places
    assert {r.hits for r in rows} == {3}


def test_backtest_without_liked_pairs(spark, scratch):
    rows = _backtest(spark, f"{scratch}/none_liked", [1.0, 2.0], [("u", "b0", 3.0)], 1).collect()
    assert {tuple(r) for r in rows} == {("model", 0, 0, 0, None, None), ("most_reviewed", 0, 0, 0, None, None)}


def _challenge(spark, folder, state, later, item_factors):
    return assessment.challenge_stored_model(
        tables.reviews(spark, folder, ["user_id", "business_id", "stars"]), later,
        tables.user_codes(spark, folder), tables.business_codes(spark, folder),
        tables.user_factors(spark, folder), item_factors, state, ranks=(5,), reg_params=(0.1,),
    )


def test_the_better_model_is_kept(spark, sf01, scratch):
    later, stored = _later(spark, sf01), tables.item_factors(spark, sf01)
    # Factors of the wrong sign, made up for this test: such a model must lose.
    wrong = stored.selectExpr("id", "transform(features, x -> -x) AS features")
    state = f"{scratch}/challenge"
    found = {r.model: r for r in _challenge(spark, sf01, state, later, wrong).collect()}
    assert found["new"].kept and not found["stored"].kept
    assert found["new"].rmse < found["new"].mean_rmse < found["stored"].rmse

    version = files.newest_version(spark, f"{state}/trained", model_store.FINGERPRINT)
    model, users, businesses = jobs._trained_model(spark, version)

    def saved(codes, factors):
        features = {r.id: np.array(r.features, dtype=np.float64) for r in factors.collect()}
        return {r[0]: features[r[1]] for r in codes.collect() if r[1] in features}

    new_u, new_b, (old_u, old_b) = saved(users, model.userFactors), saved(businesses, model.itemFactors), _stored(sf01)
    rows = later.collect()
    both = [r for r in rows if r.user_id in new_u.keys() & old_u.keys() and r.business_id in new_b.keys() & old_b.keys()]
    assert (found["new"].rows_scored, found["new"].rows_dropped) == (len(both), len(rows) - len(both))
    for name, (u, b), sign in (("new", (new_u, new_b), 1), ("stored", (old_u, old_b), -1)):
        errors = [sign * (u[r.user_id] @ b[r.business_id]) - r.rating for r in both]
        assert found[name].rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))))


def test_a_worse_or_untested_model_is_not_saved(spark, sf001, scratch):
    state = f"{scratch}/challenge_lost"
    known_u, known_b = _stored(sf001)
    with pytest.raises(ValueError, match="both models know"):
        _challenge(spark, sf001, state, _later(spark, sf001).limit(0), tables.item_factors(spark, sf001))
    # Later ratings that are just what the stored model predicts, so that it must win.
    exact = [
        (r["user_id"], r["business_id"], float(known_u[r["user_id"]] @ known_b[r["business_id"]]))
        for r in _rows(sf001, "reviews")
        if r["user_id"] in known_u and r["business_id"] in known_b
    ]
    later = spark.createDataFrame(exact, "user_id string, business_id string, rating double")
    rows = _challenge(spark, sf001, state, later, tables.item_factors(spark, sf001)).collect()
    assert [r.kept for r in rows] == [True, False]
    assert files.newest_version(spark, f"{state}/trained", model_store.FINGERPRINT) is None
