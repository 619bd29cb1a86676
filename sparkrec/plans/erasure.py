"""Forgetting users who ask for it, everywhere their data is stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.config import checkpointed
from sparkrec.functions.json_fields import json_string
from sparkrec.operators.dictionary import counts_of, keyed_counts
from sparkrec.operators.skew import heavy_keys, salted_join
from sparkrec.sources import files
from sparkrec.sources.review_json import DOC_OK, JSON_OPTIONS, classify_documents
from sparkrec.streaming.feed import split_feed

REPORT = "report"


def bare(user_id: Column) -> Column:
    """An id without the spaces, tabs and line breaks around it."""
    return F.btrim(user_id, F.lit(" \t\r\n"))


def erase_users(
    requests: DataFrame,
    reviews: DataFrame,
    feed: DataFrame,
    users: DataFrame,
    user_factors: DataFrame,
    state: str,
    more: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Store all data without the users in ``requests`` and report what went.

    ``requests`` holds user_id, compared with white space around ids set aside.
    ``more`` names further tables with a user_id, such as recommendation lists.
    Everything goes into one new version under ``state``: reviews, review_feed,
    user_codes, user_factors, the ratings and quarantine of the remaining feed, and
    the tables in ``more``. The report is written last and makes the version count
    (see ``newest_erasure``); removing the older data is then up to its owner.

    Returns user_id as requested, place, removed: one row for each request and each
    of the first four tables. A blank request matches blank ids only.
    """
    spark = requests.sparkSession
    version = files.new_version(state)
    requested = checkpointed(requests.select("user_id", bare(F.col("user_id")).alias("bare_id")).distinct())
    ids = requested.select("bare_id").filter("bare_id is not null").distinct()

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{version}/{name}")
        return spark.read.parquet(f"{version}/{name}")

    def store_others(rows: DataFrame, name: str) -> DataFrame:
        """Store the rows of other users; return how many went for each id."""
        marked = rows.withColumn("bare_id", bare(F.col("user_id")))
        counts = checkpointed(counts_of(keyed_counts(marked, ["bare_id"]), "bare_id"))
        store(salted_join(marked, ids, "bare_id", heavy_keys(counts, "bare_id"), "left_anti").select(*rows.columns), name)
        return counts.join(ids, "bare_id", "left_semi")

    hits = checkpointed(_payload_hits(feed, ids))
    deliveries = feed.groupBy(_digest().alias("digest")).agg(F.count(F.lit(1)).alias("rows"))
    codes = users.select(bare(F.col("user_id")).alias("bare_id"), F.col("user_map_id").alias("id")).join(ids, "bare_id", "left_semi")
    codes = checkpointed(codes.distinct())
    removed = {
        "reviews": store_others(reviews, "reviews"),
        "review_feed": hits.join(deliveries, "digest").groupBy("bare_id").agg(F.sum("rows").alias("rows")),
        "user_codes": store_others(users, "user_codes"),
        "user_factors": user_factors.join(codes, "id").groupBy("bare_id").agg(F.count(F.lit(1)).alias("rows")),
    }
    remaining = store(_without_hits(feed, hits), "review_feed")
    store(user_factors.join(codes, "id", "left_anti").select(*user_factors.columns), "user_factors")
    ratings, quarantine = split_feed(remaining)
    store(ratings, "ratings")
    store(quarantine, "quarantine")
    for name, rows in (more or {}).items():
        store_others(rows, name)

    places = [
        requested.join(rows, "bare_id", "left").select(
            "user_id", F.lit(place).alias("place"), F.coalesce("rows", F.lit(0)).cast("long").alias("removed")
        )
        for place, rows in removed.items()
    ]
    return store(places[0].unionByName(places[1]).unionByName(places[2]).unionByName(places[3]), REPORT)


def newest_erasure(spark, state: str) -> str | None:
    """The folder of the last erasure that ran to its end."""
    return files.newest_version(spark, state, REPORT)


def _digest() -> Column:
    return F.sha2("payload", 256)


def _payload_hits(feed: DataFrame, ids: DataFrame) -> DataFrame:
    """(digest, record_index, bare_id) of each record to remove; no index where a whole payload goes.

    A payload that is no record or array of records can't be taken apart, so it goes
    if an id occurs anywhere in it. All its pieces that are as long as an id are
    looked up, so the work does not grow with the number of requests.
    """
    classified = classify_documents(feed.select("payload")).withColumn("digest", _digest())
    record_id = bare(json_string(F.col("record")["user_id"])).alias("bare_id")
    records = classified.filter(F.col("doc_status") == DOC_OK).select("digest", F.posexplode("records").alias("record_index", "record"))
    found = records.select("digest", "record_index", record_id)
    lengths = [r[0] for r in ids.select(F.length("bare_id")).distinct().collect() if r[0]]
    others = classified.filter(F.col("doc_status") != DOC_OK)
    for length in lengths:
        pieces = F.regexp_extract_all("payload", F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))
        found = found.unionByName(others.select("digest", F.lit(None).cast("int").alias("record_index"), F.explode(pieces).alias("bare_id")))
    return found.join(ids, "bare_id", "left_semi").distinct()


def _without_hits(feed: DataFrame, hits: DataFrame) -> DataFrame:
    """The feed without the records in ``hits``; other records keep their text."""
    gone = hits.groupBy("digest").agg(
        F.collect_set("record_index").alias("gone"), F.max(F.col("record_index").isNull()).alias("whole")
    )
    records = F.from_json("payload", "array<string>", JSON_OPTIONS)
    others = F.filter(records, lambda _, i: ~F.array_contains("gone", i))
    rest = F.when(~F.col("whole") & F.col("payload").rlike(r"^\s*\[") & (F.size(others) > 0), F.concat(F.lit("["), F.array_join(others, ","), F.lit("]")))
    return (
        feed.withColumn("digest", _digest())
        .join(gone, "digest", "left")
        .withColumn("payload", F.when(F.col("gone").isNull(), F.col("payload")).otherwise(rest))
        .filter(F.col("gone").isNull() | F.col("payload").isNotNull())
        .select(*feed.columns)
    )
