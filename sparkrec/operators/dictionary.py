"""Id dictionaries: distinct ids and dense integer codes.

Dense codes are computed without a single-partition window and without
collecting ids to the driver:

1. every distinct id goes to one of ``buckets`` hash buckets (a pure function
   of the id; the bucket count follows the number of ids, so the result never
   depends on input partitioning or shuffle settings);
2. within a bucket ids are numbered in sort order (one shuffle of the
   distinct ids, clustered by bucket);
3. bucket sizes (one row per bucket, a bounded table) give each bucket an
   offset by a running sum, broadcast back to the numbered ids.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.config import checkpointed
from sparkrec.functions.coercion import int_code


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The exact set of values of ``key`` (compared byte for byte)."""
    return df.select(key).distinct()


def keyed_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """(kind, id, rows) for several key columns in one scan and one shuffle.

    Each row contributes one (column name, value) pair per key column; the
    count is combined map-side before the shuffle.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).cast("string").alias("id")) for k in keys]))
    return df.select(pairs.alias("_p")).groupBy(F.col("_p.kind").alias("kind"), F.col("_p.id").alias("id")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def counts_of(counts: DataFrame, key: str) -> DataFrame:
    """The (key, rows) part of a ``keyed_counts`` table for one key column."""
    return counts.filter(F.col("kind") == F.lit(key)).select(F.col("id").alias(key), "rows")


# Ids numbered together in one sorted bucket (one task) at most.
KEYS_PER_BUCKET = 1_000_000


def buckets_for(n_keys: int) -> int:
    """Buckets for dense numbering of ``n_keys`` ids.

    Depending on nothing but the id set, the codes come out the same under any
    partitioning or shuffle setting (a replayed job gives the same codes).
    """
    return max(1, math.ceil(n_keys / KEYS_PER_BUCKET))


def bucket_count(keys: DataFrame) -> int:
    return buckets_for(keys.count())


def ids_per_kind(counts: DataFrame) -> dict[str, int]:
    """Distinct ids per key column of a ``keyed_counts`` table (one small job)."""
    return {r["kind"]: int(r["n"]) for r in counts.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}


def dense_codes(keys: DataFrame, key: str, code: str, start: int = 0, buckets: int | None = None) -> DataFrame:
    """Give each row of ``keys`` (distinct values) a code in start..start+n-1.

    Pass ``buckets`` (see ``buckets_for``) when the number of ids is known and
    ``keys`` is cheap to read twice; otherwise the ids are materialised and
    counted first. Fails the job when a code would not fit a 32-bit signed
    integer.
    """
    if buckets is None:
        # The id set is read three times (size, numbering, bucket offsets):
        # materialise it once instead of recomputing a distinct over the input.
        keys = checkpointed(keys)
    n = buckets or bucket_count(keys)
    bucketed = keys.select(key, F.pmod(F.xxhash64(key), F.lit(n)).alias("_bucket"))
    # One partition per bucket, so the numbering window needs no other shuffle.
    numbered = bucketed.repartition(n, "_bucket").withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    )
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # At most `n` rows: a single ordered partition is fine here.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # Every bucket has an offset; a left join keeps both branches identical so
    # the distinct-key shuffle is computed once and reused.
    coded = numbered.join(F.broadcast(offsets), "_bucket", "left")
    value = F.lit(start).cast("long") + F.col("_offset") + F.col("_rank") - F.lit(1)
    return coded.select(key, int_code(value, code).alias(code))


def max_code(dictionary: DataFrame, code: str) -> int:
    """The largest stored code, or -1 for an empty dictionary (one scalar)."""
    value = dictionary.agg(F.max(code).alias("m")).first()["m"]
    return -1 if value is None else int(value)


def extend_dictionary(stored: DataFrame, keys: DataFrame, key: str, code: str, buckets: int | None = None) -> DataFrame:
    """Upsert ``keys`` into ``stored``: stored rows keep their codes and the
    new keys get the next free codes M+1..M+N (M = largest stored code).

    Returns (key, code, is_new). Stored keys absent from ``keys`` are kept.
    """
    top = max_code(stored, code)
    new_keys = keys.join(stored.select(key), key, "left_anti")
    new_rows = dense_codes(new_keys, key, code, start=top + 1, buckets=buckets)
    return stored.select(key, F.col(code).cast("int").alias(code), F.lit(False).alias("is_new")).unionByName(
        new_rows.withColumn("is_new", F.lit(True))
    )
