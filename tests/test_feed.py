"""Feed payload parsing and the streaming feed pipeline."""

from __future__ import annotations

import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest

import feed_model
from sparkrec.plans import queries as q
from sparkrec.sources.review_json import parse_review_payloads, read_review_json
from sparkrec.streaming.feed import FeedPipeline, split_feed

FIELDS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]

# Made-up payloads covering every document and record shape.
ODD_PAYLOADS = [
    (1, '{"review_id":"r1","user_id":"u1","business_id":"b1","stars":4,"useful":2,"text":"fine","date":"2023-01-01 00:00:00"}'),
    (2, '[{"user_id":"u2","business_id":"b2","stars":"4.0"},{"user_id":"u3","business_id":"b3","stars":" 5 "}]'),
    (3, '{"user_id":"u4","business_id":"b4","stars":"NaN"}'),
    (4, '{"user_id":"u5","business_id":"b5","stars":"five"}'),
    (5, '{"user_id":"u6","business_id":"b6","stars":3.5}'),
    (6, '{"user_id":"u7","business_id":"","stars":3}'),
    (7, '{"user_id":null,"business_id":"b8","stars":3}'),
    (8, '{"business_id":"b9","stars":2}'),
    (9, '{"user_id":"u10\\t","business_id":" b10 ","stars":6}'),
    (10, '{"user_id":"u11","business_id":"b11","stars":1,"extra":{"x":[1,2]}}'),
    (11, '{"user_id":"u12","business_id":"b12","stars":2,"text":"trunc'),
    (12, ""),
    (13, None),
    (14, "   "),
    (15, "[]"),
    (16, "[1, 2]"),
    (17, '"just text"'),
    (18, '[{"user_id":"u13","business_id":"b13","stars":3}, null]'),
    (19, '{"user_id":123,"business_id":"b14","stars":3,"useful":"4","funny":1.0,"cool":7}'),
    (20, '{"user_id":"\\u00e9l\\u00e8ve","business_id":"café","stars":1e0}'),
    (21, "{'user_id':'u15','business_id':'b15','stars':3}"),
    (22, '{"user_id":"u16","business_id":"b16","stars":0}'),
    (23, '{"user_id":"u17","business_id":"b17","stars":true}'),
    (24, '{"user_id":"u18","business_id":"b18","stars":3}{"user_id":"u19","business_id":"b19","stars":3}'),
    (25, '{"user_id":"u20","business_id":"b20","stars":3} x'),
    (26, '{"user_id":"u21","business_id":"b21","stars":3}]'),
    (27, '{"user_id":"u22","business_id":"b22","stars":3}}'),
    (28, '{"user_id":"u23","business_id":"b23","stars":3,"more":1,"more":{"a":1,"a":2}}'),
    (29, ' {"user_id":"u24","business_id":"b24","stars":3} \n'),
    (30, '{"user_id":"u25","business_id":"b25","stars":3},{"user_id":"u26","business_id":"b26","stars":3}'),
]


def _feed_df(spark, rows):
    data = [(fid, None, "web", p) for fid, p in rows]
    return spark.createDataFrame(data, "feed_id bigint, received_at timestamp, source string, payload string")


def _expected_records(rows):
    out = []
    for fid, payload in rows:
        status, records = feed_model.parse_document(payload)
        for i, rec in enumerate(records):
            out.append((fid, i, feed_model.typed(rec)))
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def test_scan_matches_python_parser_on_odd_payloads(spark):
    got = {(r.feed_id, r.record_index): r for r in parse_review_payloads(_feed_df(spark, ODD_PAYLOADS)).collect()}
    want = _expected_records(ODD_PAYLOADS)
    assert len(got) == len(want)
    for fid, idx, rec in want:
        row = got[(fid, idx)]
        for f in FIELDS:
            assert _same(row[f], rec[f]), (fid, idx, f, row[f], rec[f])


def test_scan_matches_python_parser_on_feed_table(spark, sf01):
    path = os.path.join(sf01, "review_feed.parquet")
    rows = [(r["feed_id"], r["payload"]) for r in pq.read_table(path, columns=["feed_id", "payload"]).to_pylist()]
    got = {(r.feed_id, r.record_index): r for r in q.review_json_scan(spark, sf01).collect()}
    want = _expected_records(rows)
    assert len(got) == len(want)
    for fid, idx, rec in want:
        row = got[(fid, idx)]
        for f in FIELDS:
            assert _same(row[f], rec[f]), (fid, idx, f)


def test_object_and_array_forms_give_same_records(spark):
    a = '{"user_id":"u1","business_id":"b1","stars":3}'
    b = '{"user_id":"u2","business_id":"b2","stars":"4"}'
    separate = parse_review_payloads(_feed_df(spark, [(1, a), (2, b)])).drop("feed_id", "record_index")
    together = parse_review_payloads(_feed_df(spark, [(3, f"[{a},{b}]")])).drop("feed_id", "record_index")
    assert sorted(map(tuple, separate.collect())) == sorted(map(tuple, together.collect()))


def test_json_review_dump_lines_and_array_read_alike(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    recs = ['{"review_id":"r1","user_id":"a","business_id":"x","stars":3}', '{"review_id":"r2","user_id":"b","business_id":"y","stars":"5.0"}']
    os.makedirs(f"{folder}/lines")
    os.makedirs(f"{folder}/array")
    with open(f"{folder}/lines/part.json", "w") as fh:
        fh.write("\n".join(recs) + "\n")
    with open(f"{folder}/array/part.json", "w") as fh:
        fh.write("[" + ",".join(recs) + "]\n")
    lines = sorted(map(tuple, read_review_json(spark, f"{folder}/lines").collect()))
    array = sorted(map(tuple, read_review_json(spark, f"{folder}/array").collect()))
    assert lines == array
    assert [r[3] for r in lines] == [3.0, 5.0]


def test_split_feed_covers_every_document_once(spark):
    valid, quarantined = split_feed(_feed_df(spark, ODD_PAYLOADS))
    v = {(r.feed_id, r.record_index) for r in valid.collect()}
    bad = [(r.feed_id, r.record_index, r.reason) for r in quarantined.collect()]
    expected_valid, expected_bad = set(), []
    for fid, payload in ODD_PAYLOADS:
        status, records = feed_model.parse_document(payload)
        if status != "ok":
            expected_bad.append((fid, None, status))
        for i, rec in enumerate(records):
            why = feed_model.reason(feed_model.typed(rec))
            if why is None:
                expected_valid.add((fid, i))
            else:
                expected_bad.append((fid, i, why))
    assert v == expected_valid
    assert sorted(bad, key=str) == sorted(expected_bad, key=str)
    assert not v & {(f, i) for f, i, _ in bad}


def _write_feed(folder, rows, name):
    import pyarrow as pa

    table = pa.table(
        {
            "feed_id": pa.array([r[0] for r in rows], pa.int64()),
            "received_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
            "source": pa.array(["web"] * len(rows)),
            "payload": pa.array([r[2] for r in rows]),
        }
    )
    pq.write_table(table, os.path.join(folder, name))


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    import datetime as dt

    base = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    src = tempfile.mkdtemp(dir=scratch)
    state = tempfile.mkdtemp(dir=scratch)
    users = spark.createDataFrame([("u1", 0), ("u2", 5)], "user_id string, user_map_id int")
    businesses = spark.createDataFrame([("b1", 3)], "business_id string, business_map_id int")
    first = [(1, base, '{"user_id":"u1","business_id":"b1","stars":4}'), (2, base, '{"user_id":"new1","business_id":"b1","stars":2}')]
    _write_feed(src, first, "part-0.parquet")

    def pipeline():
        return FeedPipeline(spark, src, state, users=users, businesses=businesses, review_folder=f"{state}/reviews")

    pipeline().run()
    codes_before = {(r.kind, r.id): r.code for r in pipeline().dictionary().collect()}
    pipeline().run()  # restart with nothing new: no repeats
    assert pipeline().ratings().count() == 2

    second = [
        (3, base, '{"user_id":"new2","business_id":"nb","stars":5}'),
        (4, base, '{"user_id":"new1","business_id":"nb","stars":"3"}'),
        (5, base, "broken {"),
    ]
    _write_feed(src, second, "part-1.parquet")
    pipeline().run()
    p = pipeline()
    assert sorted(r.feed_id for r in p.ratings().collect()) == [1, 2, 3, 4]
    assert [(r.feed_id, r.reason) for r in p.quarantine().collect()] == [(5, "malformed")]
    codes = {(r.kind, r.id): (r.code, r.is_new) for r in p.dictionary().collect()}
    for key, code in codes_before.items():
        assert codes[key][0] == code
    assert codes[("user", "new1")] == (6, True)
    assert codes[("user", "new2")] == (7, True)
    assert codes[("business", "nb")] == (4, True)
    coded = {r.feed_id: (r.user_map_id, r.business_map_id) for r in p.coded().collect()}
    assert coded == {1: (0, 3), 2: (6, 3), 3: (7, 4), 4: (6, 4)}
    appended = spark.read.parquet(f"{state}/reviews/feed_batch=*")
    assert appended.count() == 4


def test_feed_queries_partition_every_feed_row(spark, sf01):
    ratings = q.feed_stream_ratings(spark, sf01)
    quarantine = q.feed_stream_quarantine(spark, sf01)
    feed_ids = {r.feed_id for r in q.review_json_scan(spark, sf01).select("feed_id").distinct().collect()}
    all_ids = {r["feed_id"] for r in pq.read_table(os.path.join(sf01, "review_feed.parquet"), columns=["feed_id"]).to_pylist()}
    seen = {r.feed_id for r in ratings.select("feed_id").collect()} | {r.feed_id for r in quarantine.select("feed_id").collect()}
    assert seen == all_ids
    assert feed_ids <= all_ids
    keys_r = {(r.feed_id, r.record_index) for r in ratings.collect()}
    keys_q = {(r.feed_id, r.record_index) for r in quarantine.collect()}
    assert not keys_r & keys_q


@pytest.mark.parametrize("root", ["sf01", "odd"])
def test_feed_unknown_ids_against_python(spark, request, root):
    folder = request.getfixturevalue(root)
    feed = pq.read_table(os.path.join(folder, "review_feed.parquet")).to_pylist()
    users = {r["user_id"] for r in pq.read_table(os.path.join(folder, "user_codes.parquet")).to_pylist()}
    businesses = {r["business_id"] for r in pq.read_table(os.path.join(folder, "business_codes.parquet")).to_pylist()}
    want = {}
    for row in feed:
        status, records = feed_model.parse_document(row["payload"])
        for rec in records:
            t = feed_model.typed(rec)
            if feed_model.reason(t) is not None:
                continue
            for kind, value, known in (("user", t["user_id"], users), ("business", t["business_id"], businesses)):
                if value in known:
                    continue
                n, first = want.get((kind, value), (0, None))
                at = row["received_at"]
                want[(kind, value)] = (n + 1, at if first is None or at < first else first)
    got = {(r.kind, r.id): (r.records, r.first_received_at) for r in q.feed_unknown_ids(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (n, first) in want.items():
        assert got[key][0] == n
        assert got[key][1].replace(tzinfo=None) == first.replace(tzinfo=None)


def test_continuous_stream_picks_up_new_files(spark, scratch):
    import datetime as dt

    base = dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc)
    src = tempfile.mkdtemp(dir=scratch)
    state = tempfile.mkdtemp(dir=scratch)
    _write_feed(src, [(10, base, '{"user_id":"a","business_id":"b","stars":5}')], "part-0.parquet")
    pipeline = FeedPipeline(spark, src, state)
    query = pipeline.start("1 second")
    try:
        query.processAllAvailable()
        _write_feed(src, [(11, base, '{"user_id":"c","business_id":"d","stars":"2"}'), (12, base, "")], "part-1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.feed_id for r in pipeline.ratings().collect()) == [10, 11]
    assert [(r.feed_id, r.reason) for r in pipeline.quarantine().collect()] == [(12, "empty")]


def test_backlog_is_split_into_bounded_batches(spark, scratch):
    import datetime as dt

    base = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)
    src = tempfile.mkdtemp(dir=scratch)
    state = tempfile.mkdtemp(dir=scratch)
    for n in range(3):
        _write_feed(src, [(100 + n, base, f'{{"user_id":"n{n}","business_id":"b","stars":4}}')], f"part-{n}.parquet")
    users = spark.createDataFrame([("u", 7)], "user_id string, user_map_id int")
    businesses = spark.createDataFrame([("b", 0)], "business_id string, business_map_id int")
    pipeline = FeedPipeline(spark, src, state, users=users, businesses=businesses, max_files_per_trigger=1)
    pipeline.run()
    assert pipeline.ratings().select("batch_id").distinct().count() == 3
    codes = sorted(r.code for r in pipeline.new_codes().collect())
    assert codes == [8, 9, 10]
