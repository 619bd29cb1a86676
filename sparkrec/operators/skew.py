"""Joins that stay balanced when a few keys carry a large share of the rows.

Review data is heavily skewed: one business may hold a third of all reviews.
A plain shuffle join would send all of its rows to one task. Here the heavy
keys are found from exact per-key counts (a pre-aggregated, map-side combined
count), and each heavy key's rows are spread over a fan-out of salts sized by
its row count; the dimension side repeats only those keys' rows once per salt.
A heavy key has at least 1/10,000 of the rows, so there are at most 10,000 of
them, and broadcasting their table is safe at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A key is heavy from this many rows on (about one comfortable task's worth).
HEAVY_MIN_ROWS = 200_000
# Rows one salt of a heavy key should receive.
ROWS_PER_SALT = 200_000
# ... and from this share of all rows on, which bounds the number of heavy keys.
HEAVY_MIN_SHARE = 1 / 10_000


def heavy_keys(
    counts: DataFrame,
    key: str,
    rows: str = "rows",
    min_rows: int = HEAVY_MIN_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame | None:
    """(key, _fanout) for the heaviest keys of a per-key count table, or None.

    Evaluated at once: at most ``1 / HEAVY_MIN_SHARE`` rows come back, so the
    table is computed a single time however often it is joined, and with no heavy
    key the caller's joins stay plain joins.
    """
    fanout = F.ceil(F.col(rows) / F.lit(rows_per_salt)).cast("int")
    frequent = counts.filter(F.col(rows) >= F.lit(min_rows))
    if frequent.isEmpty():
        return None
    share = HEAVY_MIN_SHARE * counts.agg(F.sum(rows)).first()[0]
    found = (
        frequent.filter(F.col(rows) >= F.lit(share))
        .select(key, F.greatest(fanout, F.lit(2)).alias("_fanout"))
        .collect()
    )
    if not found:
        return None
    key_type = counts.schema[key].dataType.simpleString()
    return counts.sparkSession.createDataFrame([tuple(r) for r in found], f"{key} {key_type}, _fanout int")


def count_heavy_keys(df: DataFrame, key: str, **kwargs) -> DataFrame | None:
    """Heavy keys of ``df`` from an exact per-key count (combined map-side)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return heavy_keys(counts, key, **kwargs)


def salted_join(facts: DataFrame, dim: DataFrame, key: str, heavy: DataFrame | None, how: str = "left") -> DataFrame:
    """``facts.join(dim, key, how)`` with heavy keys spread over salts.

    ``dim`` must hold at most one row per key. Without ``heavy`` this is the
    plain join (the adaptive planner may still broadcast a small ``dim``).
    """
    if heavy is None:
        return facts.join(dim, key, how)
    h = F.broadcast(heavy.select(key, "_fanout"))
    # The salt is a hash of the row's scalar columns: deterministic, so a
    # retried task sends every row to the same salt again.
    scalars = [f.name for f in facts.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    salt = F.when(F.col("_fanout").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in scalars]), F.col("_fanout"))
    )
    salted_facts = facts.join(h, key, "left").withColumn("_salt", salt.cast("int")).drop("_fanout")
    copies = F.when(F.col("_fanout").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_fanout") - 1))
    salted_dim = dim.join(h, key, "left").withColumn("_salt", F.explode(copies)).drop("_fanout")
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")
