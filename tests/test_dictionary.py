"""Dense codes, dictionary extension, strict coercion and the salted join."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkrec.functions.coercion import int_code
from sparkrec.operators.dictionary import dense_codes, extend_dictionary
from sparkrec.operators.encode import typed_ratings
from sparkrec.operators.skew import heavy_keys, salted_join
from sparkrec.plans import queries as q


def _ids(spark, values, partitions):
    return spark.createDataFrame([(v,) for v in values], "id string").repartition(partitions)


def test_dense_codes_are_exact_range_and_partition_independent(spark):
    values = [f"id{i}" for i in range(500)] + ["ID1", "id1 ", "é", ""]
    a = {r.id: r.code for r in dense_codes(_ids(spark, values, 1), "id", "code").collect()}
    b = {r.id: r.code for r in dense_codes(_ids(spark, values, 7), "id", "code").collect()}
    assert sorted(a.values()) == list(range(len(values)))
    assert a == b


def test_dense_codes_start_offset_and_overflow(spark):
    coded = dense_codes(_ids(spark, ["a", "b", "c"], 2), "id", "code", start=10).collect()
    assert sorted(r.code for r in coded) == [10, 11, 12]
    with pytest.raises(Exception, match="exceeds 2147483647"):
        dense_codes(_ids(spark, ["a", "b"], 1), "id", "code", start=2147483647).collect()


def test_int_code_rejects_negative_and_large(spark):
    df = spark.createDataFrame([(5,), (-1,)], "v long")
    with pytest.raises(Exception, match="negative"):
        df.select(int_code(F.col("v"), "v")).collect()


def test_extend_keeps_stored_and_appends_next_codes(spark):
    stored = spark.createDataFrame([("a", 4), ("b", 9), ("gone", 2)], "k string, c int")
    keys = _ids(spark, ["a", "new1", "new2", "B"], 3).withColumnRenamed("id", "k")
    out = {r.k: (r.c, r.is_new) for r in extend_dictionary(stored, keys, "k", "c").collect()}
    assert out["a"] == (4, False) and out["b"] == (9, False) and out["gone"] == (2, False)
    assert sorted(v[0] for k, v in out.items() if v[1]) == [10, 11, 12]
    again = extend_dictionary(spark.createDataFrame([(k, v[0]) for k, v in out.items()], "k string, c int"), keys, "k", "c")
    assert again.filter("is_new").count() == 0


def test_extend_dictionary_query_laws(spark, sf01):
    stored = pq.read_table(os.path.join(sf01, "user_codes.parquet")).to_pylist()
    reviews = {r["user_id"] for r in pq.read_table(os.path.join(sf01, "reviews.parquet"), columns=["user_id"]).to_pylist()}
    top = max(r["user_map_id"] for r in stored)
    known = {r["user_id"] for r in stored}
    rows = q.extend_user_dictionary(spark, sf01).collect()
    old = {r.user_id: r.user_map_id for r in rows if not r.is_new}
    new = sorted(r.user_map_id for r in rows if r.is_new)
    assert old == {r["user_id"]: r["user_map_id"] for r in stored}
    assert {r.user_id for r in rows if r.is_new} == reviews - known
    assert new == list(range(top + 1, top + 1 + len(reviews - known)))


@pytest.mark.parametrize("query,key,code", [(q.user_dictionary, "user_id", "user_map_id"), (q.business_dictionary, "business_id", "business_map_id")])
def test_dense_dictionary_queries(spark, sf01, query, key, code):
    reviews = {r[key] for r in pq.read_table(os.path.join(sf01, "reviews.parquet"), columns=[key]).to_pylist()}
    rows = query(spark, sf01).collect()
    assert {r[key] for r in rows} == reviews
    assert sorted(r[code] for r in rows) == list(range(len(reviews)))


def test_typed_ratings_fail_loudly(spark):
    for bad, column in [
        (("u", "b", None), "stars"),
        (("u", "b", float("nan")), "stars"),
        (("u", "b", 3.5), "stars"),
        ((None, "b", 3.0), "user_id"),
        (("u", None, 3.0), "business_id"),
        (("u", "b", float("inf")), "stars"),
    ]:
        df = spark.createDataFrame([("u", "b", 4.0), bad], "user_id string, business_id string, stars double")
        with pytest.raises(Exception, match=column):
            typed_ratings(df).collect()


def test_salted_join_equals_plain_join(spark):
    facts = spark.createDataFrame(
        [(f"r{i}", "hot" if i % 3 else f"k{i % 17}", float(i)) for i in range(3000)] + [("x", "missing", 1.0)],
        "rid string, key string, v double",
    )
    dim = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i + 100) for i in range(17)], "key string, code int")
    counts = facts.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    heavy = heavy_keys(counts, "key", min_rows=100, rows_per_salt=50)
    assert [r["key"] for r in heavy.collect()] == ["hot"]
    assert heavy_keys(counts, "key", min_rows=10**9) is None
    salted = sorted(map(tuple, salted_join(facts, dim, "key", heavy).select("rid", "key", "v", "code").collect()), key=str)
    plain = sorted(map(tuple, facts.join(dim, "key", "left").select("rid", "key", "v", "code").collect()), key=str)
    assert salted == plain


def test_salted_encoding_and_scoring_equal_plain_on_hot_business(spark, sf01):
    from sparkrec.operators.dictionary import counts_of, keyed_counts
    from sparkrec.operators.encode import encode_ratings
    from sparkrec.operators.scoring import score_reviews
    from sparkrec.sources import tables

    reviews = tables.reviews(spark, sf01, ["review_id", "user_id", "business_id", "stars"])
    counts = keyed_counts(reviews, ["user_id", "business_id"])
    heavy_u = heavy_keys(counts_of(counts, "user_id"), "user_id", min_rows=20, rows_per_salt=10)
    heavy_b = heavy_keys(counts_of(counts, "business_id"), "business_id", min_rows=100, rows_per_salt=40)
    assert heavy_b is not None and heavy_b.count() >= 1
    users, businesses = tables.user_codes(spark, sf01), tables.business_codes(spark, sf01)
    uf, itf = tables.user_factors(spark, sf01), tables.item_factors(spark, sf01)
    cols = ["review_id", "user_id", "business_id", "stars", "prediction"]
    plain = score_reviews(reviews, users, businesses, uf, itf).select(*cols)
    salted = score_reviews(reviews, users, businesses, uf, itf, heavy_u, heavy_b).select(*cols)
    def key(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)

    assert sorted(map(key, plain.collect()), key=str) == sorted(map(key, salted.collect()), key=str)
    ratings = reviews.select("user_id", "business_id", "stars").withColumnRenamed("stars", "rating")
    u_dict = spark.createDataFrame(
        [(r.id, i) for i, r in enumerate(counts_of(counts, "user_id").select(F.col("user_id").alias("id")).collect())],
        "user_id string, user_map_id int",
    )
    b_dict = spark.createDataFrame(
        [(r.id, i) for i, r in enumerate(counts_of(counts, "business_id").select(F.col("business_id").alias("id")).collect())],
        "business_id string, business_map_id int",
    )
    a = encode_ratings(ratings, u_dict, b_dict).collect()
    b = encode_ratings(ratings, u_dict, b_dict, heavy_u, heavy_b).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_dense_codes_ignore_shuffle_settings(spark):
    values = [f"k{i}" for i in range(300)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = {r.id: r.code for r in dense_codes(_ids(spark, values, 2), "id", "code").collect()}
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = {r.id: r.code for r in dense_codes(_ids(spark, values, 5), "id", "code").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_recommended_settings_scale_with_input():
    from sparkrec.config import recommended_settings

    small = recommended_settings(8, 10 * 1024**2)
    large = recommended_settings(8000, 100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) > 16000
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_failed_replacement_keeps_the_old_content(spark, scratch):
    from sparkrec.sources.review_json import read_newest_parquet, replace_parquet

    target = f"{scratch}/kept_dictionary"
    good = spark.createDataFrame([("a", 0), ("b", 1)], "k string, c int")
    first = replace_parquet(good, target)
    bad = good.withColumn("c", int_code(F.col("c") - F.lit(5), "c"))
    with pytest.raises(Exception, match="negative"):
        replace_parquet(bad, target)
    assert sorted(map(tuple, read_newest_parquet(spark, target).collect())) == [("a", 0), ("b", 1)]
    replace_parquet(good.limit(1), target)
    assert read_newest_parquet(spark, target).count() == 1
    assert first.count() == 2
