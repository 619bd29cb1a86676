"""Similar businesses, and lists for users the stored model does not know."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparkrec.plans import jobs
from sparkrec.plans import queries as q


def _codes(spark, ids, key, code):
    return spark.createDataFrame([(name, i) for i, name in enumerate(ids)], f"{key} string, {code} int")


def _factors(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "id bigint, features array<float>")


def test_similar_businesses_match_brute_force(spark, sf01):
    items = pq.read_table(os.path.join(sf01, "item_factors.parquet")).to_pylist()
    names = {r["business_map_id"]: r["business_id"] for r in pq.read_table(os.path.join(sf01, "business_codes.parquet")).to_pylist()}
    x = np.array([r["features"] for r in items], dtype=np.float64)
    ids = [names[r["id"]] for r in items]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    cosines = x @ x.T
    found = {}
    for r in q.similar_businesses(spark, sf01).orderBy("business_id", "pos").collect():
        found.setdefault(r.business_id, []).append((r.pos, r.similar_business_id, r.similarity))
    assert set(found) == set(ids)
    for i, name in enumerate(ids):
        best = np.sort(np.delete(cosines[i], i))[::-1][:10]
        assert [p for p, _, _ in found[name]] == list(range(1, len(best) + 1))
        assert name not in [other for _, other, _ in found[name]]
        assert [s for _, _, s in found[name]] == pytest.approx(best, abs=1e-5)
        assert [cosines[i, ids.index(other)] for _, other, _ in found[name]] == pytest.approx(best, abs=1e-5)


def test_identical_and_zero_factors(spark, scratch):
    """Twelve alike, one scaled, one without direction: owners never list themselves."""
    factors = _factors(spark, [[1.0, 2.0]] * 12 + [[3.0, 6.0], [0.0, 0.0]])
    names = [f"b{i}" for i in range(14)]
    businesses = _codes(spark, names, "business_id", "business_map_id")
    rows = jobs.similar_businesses(factors, businesses, f"{scratch}/alike").collect()
    assert len(rows) == 13 * 10
    assert all(r.business_id != r.similar_business_id and r.similarity == pytest.approx(1) for r in rows)
    assert "b13" not in {r.business_id for r in rows} | {r.similar_business_id for r in rows}
    with pytest.raises(ValueError, match="not in its dictionary"):
        jobs.similar_businesses(factors, businesses.limit(5), f"{scratch}/alike")


def test_new_users_match_least_squares(spark, scratch):
    y = np.array([[1.0, 0.5], [0.2, 1.5], [2.0, 0.1]])
    users = _codes(spark, ["known", "unfitted"], "user_id", "user_map_id")
    businesses = _codes(spark, ["b0", "b1", "b2", "cold"], "business_id", "business_map_id")
    ratings = [
        ("known", "b0", 5.0), ("unfitted", "b1", 4.0), ("new", "b0", 5.0), ("new", "b0", 3.0), ("new", "b2", 1.0),
        ("new", "cold", 1.0), ("no list", "cold", 5.0), ("no list", "elsewhere", 5.0),
    ]
    found = jobs.recommend_new_users(
        spark.createDataFrame(ratings, "user_id string, business_id string, rating float"),
        users, businesses, _factors(spark, [[1.0, 1.0]]), _factors(spark, y.tolist()), f"{scratch}/new_users",
    )
    lists = {}
    for r in found.orderBy("user_id", "pos").collect():
        lists.setdefault(r.user_id, []).append((r.business_id, r.score))
    assert set(lists) == {"new", "unfitted"}
    for user, entries in lists.items():
        own = [(int(b[1]), r) for u, b, r in ratings if u == user and b != "cold"]
        a, r = y[[b for b, _ in own]], np.array([r for _, r in own])
        scores = y @ np.linalg.solve(a.T @ a + 0.1 * len(own) * np.eye(2), a.T @ r)
        order = np.argsort(-scores)
        assert [b for b, _ in entries] == [f"b{i}" for i in order]
        assert [s for _, s in entries] == pytest.approx(scores[order], rel=1e-5)
    assert [r.user_id for r in spark.read.json(f"{scratch}/new_users/without_list").collect()] == ["no list"]


def test_no_new_users_give_no_lists(spark, scratch):
    users = _codes(spark, ["known"], "user_id", "user_map_id")
    businesses = _codes(spark, ["b0"], "business_id", "business_map_id")
    factors = _factors(spark, [[1.0, 1.0]])
    ratings = spark.createDataFrame([("known", "b0", 5.0)], "user_id string, business_id string, rating float")
    assert jobs.recommend_new_users(ratings, users, businesses, factors, factors, f"{scratch}/none_new").isEmpty()


def test_new_users_of_the_tables(spark, sf001):
    rows = q.recommend_new_users_job(spark, sf001).collect()
    unknown = {r.user_id for r in rows}
    known = {r["user_id"]: r["user_map_id"] for r in pq.read_table(os.path.join(sf001, "user_codes.parquet")).to_pylist()}
    fitted = {r["id"] for r in pq.read_table(os.path.join(sf001, "user_factors.parquet")).to_pylist()}
    assert unknown and not any(known.get(u) in fitted for u in unknown)
    assert len({(r.user_id, r.pos) for r in rows}) == len(rows)
