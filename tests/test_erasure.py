"""Erasing users, against plain JSON handling of made-up deliveries."""

from __future__ import annotations

import json

import pytest

from sparkrec.plans.erasure import erase_users, newest_erasure


def record(user: object, **more: object) -> dict:
    return {"review_id": "r", "user_id": user, "business_id": "b", "stars": 4.0} | more


# Made up for the test: people with spaces around their ids, cut-off and wrongly shaped payloads.
PAYLOADS = [
    json.dumps(record("ann")),
    json.dumps(record(" ann\t\n")),
    json.dumps(record("Ann")),
    json.dumps(record("bob", text="ann said so")),
    json.dumps([record("ann"), record("bob", text='é "x", [1]', extra={"n": 12345678901234567890, "f": 1.50}), record("cleo")]),
    json.dumps([record("ann"), record("cleo "), record("ann")]),
    json.dumps([record("ann"), record("cleo "), record("ann")]),
    json.dumps(record("ann", text="long " * 50))[:-9],
    json.dumps(record("bob"))[:-9],
    json.dumps([record("bob"), "ann", "cleo"]),
    '"joanna"',
    '"jo-ann-a"',
    "[]",
    "",
    None,
]


def expected_feed() -> tuple[list, dict[str, int]]:
    kept, removed = [], {"ann": 0, "cleo": 0}
    for payload in PAYLOADS:
        try:
            value = json.loads(payload or "")
        except ValueError:
            value = None
        records = value if isinstance(value, list) else [value]
        if records and all(isinstance(r, dict) for r in records):
            names = [r["user_id"].strip(" \t\r\n") for r in records]
            for name in names:
                if name in removed:
                    removed[name] += 1
            rest = [r for r, name in zip(records, names) if name not in removed]
            if rest:
                kept.append(rest if isinstance(value, list) else value)
        else:
            inside = [name for name in removed if name in (payload or "")]
            for name in inside:
                removed[name] += 1
            if not inside:
                kept.append(payload)
    return kept, removed


def readable(payload: str | None) -> object:
    try:
        value = json.loads(payload or "")
    except ValueError:
        return payload
    return value if isinstance(value, dict) or (value and isinstance(value, list) and isinstance(value[-1], dict)) else payload


@pytest.fixture(scope="module")
def erased(spark, scratch):
    requests = spark.createDataFrame([("ann",), (" cleo",), ("cleo",), ("nobody",)], "user_id string")
    reviews = spark.createDataFrame([("ann", 1), ("ann ", 2), ("Ann", 3), ("bob", 4), ("cleo", 5)], "user_id string, n int")
    rows = [(i, None, "web", payload) for i, payload in enumerate(PAYLOADS)]
    feed = spark.createDataFrame(rows, "feed_id long, received_at timestamp, source string, payload string")
    users = spark.createDataFrame([("ann", 7), ("bob", 8), (" cleo", 9), ("cleo", 10)], "user_id string, user_map_id int")
    factors = spark.createDataFrame([(i, [1.0]) for i in (7, 8, 10, 11)], "id long, features array<float>")
    lists = spark.createDataFrame([("b", 1, "ann"), ("b", 2, "bob")], "business_id string, pos int, user_id string")
    inputs = {"reviews": reviews, "feed": feed, "users": users, "user_factors": factors, "more": {"item_lists": lists}}
    state = f"{scratch}/erasure"
    report = erase_users(requests, **inputs, state=state).collect()
    return state, requests, {(r.user_id, r.place): r.removed for r in report}


def read(spark, state: str, name: str):
    return spark.read.parquet(f"{newest_erasure(spark, state)}/{name}")


def test_report(erased):
    _, _, removed = erased
    in_feed = expected_feed()[1]
    want = {
        "ann": (2, in_feed["ann"], 1, 1),
        " cleo": (1, in_feed["cleo"], 2, 1),
        "cleo": (1, in_feed["cleo"], 2, 1),
        "nobody": (0, 0, 0, 0),
    }
    places = ("reviews", "review_feed", "user_codes", "user_factors")
    assert removed == {(user, place): n for user, counts in want.items() for place, n in zip(places, counts)}


def test_others_stay_as_they_were(spark, erased):
    state = erased[0]
    payloads = [r.payload for r in read(spark, state, "review_feed").orderBy("feed_id").collect()]
    assert [readable(p) for p in payloads] == expected_feed()[0]
    assert any("12345678901234567890" in (p or "") and "1.5" in p for p in payloads)
    assert {r.n for r in read(spark, state, "reviews").collect()} == {3, 4}
    assert [r.user_id for r in read(spark, state, "user_codes").collect()] == ["bob"]
    assert {r.id for r in read(spark, state, "user_factors").collect()} == {8, 11}
    assert [tuple(r) for r in read(spark, state, "item_lists").collect()] == [("b", 2, "bob")]
    assert {r.user_id for r in read(spark, state, "ratings").collect()} == {"Ann", "bob"}
    assert not any("cleo" in (r.payload or "") for r in read(spark, state, "quarantine").collect())


def test_second_run_removes_nothing(spark, erased):
    state, requests, _ = erased
    again = erase_users(
        requests,
        *(read(spark, state, name) for name in ("reviews", "review_feed", "user_codes", "user_factors")),
        state=f"{state}-again",
    )
    assert again.count() == 16 and again.filter("removed > 0").count() == 0


def test_an_unfinished_erasure_does_not_count(spark, erased, scratch):
    spark.range(1).write.parquet(f"{scratch}/unfinished/version-1/reviews")
    assert newest_erasure(spark, f"{scratch}/unfinished") is None
