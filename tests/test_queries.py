"""Named queries without expected SQL, checked against plain-Python statements."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

import feed_model
from sparkrec.plans import queries as q


def _table(folder, name, columns=None):
    return pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=columns).to_pylist()


@pytest.mark.parametrize("root", ["sf01", "odd"])
def test_encode_ratings_incremental_keeps_stored_codes(spark, request, root):
    folder = request.getfixturevalue(root)
    reviews = _table(folder, "reviews", ["user_id", "business_id", "stars"])
    stored_u = {r["user_id"]: r["user_map_id"] for r in _table(folder, "user_codes")}
    stored_b = {r["business_id"]: r["business_map_id"] for r in _table(folder, "business_codes")}
    rows = q.encode_ratings_incremental(spark, folder).collect()
    assert Counter((r.user_id, r.business_id, r.rating) for r in rows) == Counter(
        (r["user_id"], r["business_id"], float(r["stars"])) for r in reviews
    )
    u_codes, b_codes = {}, {}
    for r in rows:
        assert u_codes.setdefault(r.user_id, r.user_map_id) == r.user_map_id
        assert b_codes.setdefault(r.business_id, r.business_map_id) == r.business_map_id
    for codes, stored in ((u_codes, stored_u), (b_codes, stored_b)):
        new = sorted(c for i, c in codes.items() if i not in stored)
        top = max(stored.values())
        assert new == list(range(top + 1, top + 1 + len(new)))
        assert all(codes[i] == stored[i] for i in codes if i in stored)


def test_extend_business_dictionary_matches_encoding(spark, sf01):
    extended = {r.business_id: r.business_map_id for r in q.extend_business_dictionary(spark, sf01).collect()}
    coded = {r.business_id: r.business_map_id for r in q.encode_ratings_incremental(spark, sf01).collect()}
    assert all(extended[b] == c for b, c in coded.items())


def test_recommend_job_lists(spark, sf001):
    rows = q.recommend_job(spark, sf001).collect()
    lists = {}
    for r in rows:
        lists.setdefault((r.direction, r.owner_id), []).append((r.pos, r.target_id, r.score))
    reviews = _table(sf001, "reviews", ["user_id", "business_id"])
    users = {r["user_id"] for r in reviews}
    businesses = {r["business_id"] for r in reviews}
    owners_u = {o for d, o in lists if d == "user"}
    owners_b = {o for d, o in lists if d == "item"}
    assert owners_u <= users and owners_b <= businesses
    for (direction, _), entries in lists.items():
        entries.sort()
        candidates = len(owners_b) if direction == "user" else len(owners_u)
        assert len(entries) == min(10, candidates)
        assert [p for p, _, _ in entries] == list(range(1, len(entries) + 1))
        assert len({t for _, t, _ in entries}) == len(entries)
        assert all(a[2] >= b[2] for a, b in zip(entries, entries[1:]))


def _valid_feed_records(folder):
    out = []
    for row in _table(folder, "review_feed"):
        _, records = feed_model.parse_document(row["payload"])
        for i, rec in enumerate(records):
            t = feed_model.typed(rec)
            if feed_model.reason(t) is None:
                out.append((row["feed_id"], i, row["received_at"], t))
    return out


@pytest.mark.parametrize("root", ["sf01", "odd"])
def test_feed_coded_ratings_and_dictionary(spark, request, root):
    folder = request.getfixturevalue(root)
    valid = _valid_feed_records(folder)
    stored = {
        "user": {r["user_id"]: r["user_map_id"] for r in _table(folder, "user_codes")},
        "business": {r["business_id"]: r["business_map_id"] for r in _table(folder, "business_codes")},
    }
    dictionary = {(r.kind, r.id): (r.code, r.is_new) for r in q.feed_stream_dictionary_upsert(spark, folder).collect()}
    for kind, column in (("user", "user_id"), ("business", "business_id")):
        seen = {t[column] for _, _, _, t in valid}
        new_ids = seen - set(stored[kind])
        new_codes = sorted(dictionary[(kind, i)][0] for i in new_ids)
        top = max(stored[kind].values())
        assert new_codes == list(range(top + 1, top + 1 + len(new_ids)))
        assert all(dictionary[(kind, i)] == (c, False) for i, c in stored[kind].items())
        assert {i for (k, i), (_, is_new) in dictionary.items() if k == kind and is_new} == new_ids
    coded = {(r.feed_id, r.record_index): (r.user_map_id, r.business_map_id, r.rating) for r in q.feed_stream_coded_ratings(spark, folder).collect()}
    assert len(coded) == len(valid)
    for fid, idx, _, t in valid:
        codes = dictionary["user", t["user_id"]][0], dictionary["business", t["business_id"]][0]
        assert coded[(fid, idx)] == (*codes, t["stars"])


def test_coding_queries_agree_when_files_arrive_between_them(spark, sf001, scratch):
    feed = pq.read_table(os.path.join(sf001, "review_feed.parquet"))
    folder = f"{scratch}/growing_feed"
    os.makedirs(f"{folder}/review_feed.parquet")
    for name in ("user_codes", "business_codes"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), folder)
    half = len(feed) // 2
    pq.write_table(feed.slice(half), f"{folder}/review_feed.parquet/1.parquet")
    before = {(r.kind, r.id): r.code for r in q.feed_stream_dictionary_upsert(spark, folder).collect()}
    pq.write_table(feed.slice(0, half), f"{folder}/review_feed.parquet/2.parquet")
    coded = q.feed_stream_coded_ratings(spark, folder).collect()
    after = {(r.kind, r.id): r.code for r in q.feed_stream_dictionary_upsert(spark, folder).collect()}
    assert before.items() < after.items()
    ids = {(r.feed_id, r.record_index): r for r in q.feed_stream_ratings(spark, folder).collect()}
    assert len(coded) == len(ids)
    for r in coded:
        record = ids[r.feed_id, r.record_index]
        assert after["user", record.user_id] == r.user_map_id
        assert after["business", record.business_id] == r.business_map_id


def test_incremental_preparation_shares_one_dictionary(spark, sf001):
    rows = q.incremental_prepare_job(spark, sf001).collect()
    assert len(rows) == q.feed_append_reviews(spark, sf001).count()
    given = {(r.kind, r.id): r.code for r in q.feed_stream_dictionary_upsert(spark, sf001).collect()}
    for kind, key, code in (("user", "user_id", "user_map_id"), ("business", "business_id", "business_map_id")):
        codes = {r[key]: r[code] for r in rows}
        assert len(set(codes.values())) == len(codes)
        assert all(given.get((kind, i), c) == c for i, c in codes.items())
        stored = [r[code] for r in _table(sf001, f"{kind}_codes")]
        new = sorted(c for i, c in codes.items() if c > max(stored))
        assert new == list(range(max(stored) + 1, max(stored) + 1 + len(new)))


def test_feed_ratings_match_python(spark, sf01):
    valid = _valid_feed_records(sf01)
    got = {(r.feed_id, r.record_index): r for r in q.feed_stream_ratings(spark, sf01).collect()}
    assert set(got) == {(f, i) for f, i, _, _ in valid}
    for fid, idx, received, t in valid:
        row = got[(fid, idx)]
        assert (row.user_id, row.business_id, row.rating, row.date, row.review_id) == (
            t["user_id"], t["business_id"], t["stars"], t["date"], t["review_id"]
        )


def test_feed_append_reviews_adds_each_valid_record_once(spark, sf01):
    valid = _valid_feed_records(sf01)
    n_reviews = len(_table(sf01, "reviews", ["user_id"]))
    first = q.feed_append_reviews(spark, sf01).count()
    again = q.feed_append_reviews(spark, sf01).count()
    assert first == again == n_reviews + len(valid)
