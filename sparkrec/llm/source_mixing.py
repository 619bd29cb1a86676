"""Mixing sources to target weights.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (natural shares) and normalised to weights. The exponent
is found by bisection: either the largest that keeps the weights' entropy at a
target, or the smallest that keeps the most repeated source within a repetition
limit. The weights are then realised as a training order:

- every source is read in one pseudo-random permutation per pass, until its
  weight times the token budget is used up;
- its stretch of tokens is cut evenly into blocks, so that every block holds
  all sources in their target weights, and each block is permuted again.

Only DataFrame functions are used. Running sums are built from sums per
(source, bucket), so no task ever holds a whole source.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.config import checkpointed
from sparkrec.llm.columns import spare_name, text_or_empty

MAX_REPEATS = 1.5
BLOCK_TOKENS = 2_000_000
# Documents of one source that share a bucket, at most on average.
ROWS_PER_BUCKET = 50_000
# Each round evaluates the 2^6 - 1 midpoints of six bisection steps in one job.
STEPS_PER_ROUND, ROUNDS = 6, 4


# Scripts that put no spaces between words: Thai and Lao, Burmese, Khmer, kana, Han.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"


def token_estimate(text: str) -> Column:
    """Words, numbers and punctuation runs of a text, plus one for its end mark.

    In scripts without spaces each character counts, as tokenizers rarely join many.
    """
    whole = text_or_empty(text)
    spaced = F.regexp_count(whole, F.lit(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"))
    mixed = rf"[{UNSPACED}]|[\p{{L}}&&[^{UNSPACED}]]+|\p{{N}}+|[^\s\p{{L}}\p{{N}}{UNSPACED}]+"
    tokens = F.when(whole.rlike(f"[{UNSPACED}]"), F.regexp_count(whole, F.lit(mixed))).otherwise(spaced)
    return tokens.cast("long") + 1


@dataclass
class Mix:
    """An exponent and what it leads to."""

    exponent: float
    normaliser: float  # sum of the exponentiated shares
    entropy: float  # of the weights, in nats
    budget: float  # tokens of the whole training order


def _evaluate(shares: DataFrame, exponents: list[float]) -> dict[float, tuple[float, float, float, float]]:
    """For each exponent: sum of p^a, sum of p^a ln p, smallest and largest p."""
    powered = shares.withColumn("a", F.explode(F.array(*[F.lit(float(a)) for a in exponents]))).withColumn(
        "w", F.pow("share", "a")
    )
    rows = powered.groupBy("a").agg(F.sum("w"), F.sum(F.col("w") * F.log("share")), F.min("share"), F.max("share"))
    return {r[0]: (r[1], r[2], r[3], r[4]) for r in rows.collect()}


def find_exponent(
    shares: DataFrame, tokens: float, target_entropy: float | None, max_repeats: float, budget: float | None
) -> Mix:
    """Bisect the exponent over ``shares`` (one row per source, column ``share``).

    Without a ``budget`` the order is as long as it takes to read the least
    favoured source exactly once, so every document occurs. A target that no
    exponent meets gives the nearest end of the range 0 to 1.
    """

    def mix(a: float, found) -> tuple[Mix, float]:
        z, z_log, least, most = found
        size = budget or tokens * z * most ** (1 - a)
        repeats = size / tokens * least ** (a - 1) / z
        return Mix(a, z, math.log(z) - a * z_log / z, size), repeats

    def high_enough(a: float, found) -> bool:
        """Whether the wanted exponent is at most ``a``."""
        m, repeats = mix(a, found)
        return m.entropy < target_entropy if target_entropy is not None else repeats <= max_repeats * (1 + 1e-9)

    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        parts = 2**STEPS_PER_ROUND
        grid = [low + (high - low) * i / parts for i in range(parts + 1)]
        found = _evaluate(shares, grid)
        values = [found[a] for a in grid]
        if high_enough(grid[0], values[0]):
            return mix(grid[0], values[0])[0]
        if not high_enough(grid[-1], values[-1]):
            return mix(grid[-1], values[-1])[0]
        i, j = 0, parts
        while j - i > 1:
            mid = (i + j) // 2
            i, j = (i, mid) if high_enough(grid[mid], values[mid]) else (mid, j)
        low, high = grid[i], grid[j]
    # The entropy target is met just below the step, the repetition limit just above it.
    return mix(low, values[i])[0] if target_entropy is not None else mix(high, values[j])[0]


def mix_sources(
    docs: DataFrame,
    tokens: str,
    key: str = "doc_id",
    source: str = "source",
    target_entropy: float | None = None,
    max_repeats: float = MAX_REPEATS,
    budget: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """``docs`` in training order: all columns plus mix_pass, mix_block and mix_order.

    ``tokens`` names the column with each document's token count, which must be
    positive (see ``token_estimate``). A document occurs once for each pass over
    its source that reaches it. Reading blocks in order, and each block by
    mix_order, keeps to the target weights at any point. A null source is a
    source of its own, and no documents give no rows. The three added columns get
    a longer name where ``docs`` has theirs already.
    """
    names = [spare_name(docs, c) for c in ("mix_pass", "mix_block", "mix_order")]
    total_rows = docs.count()
    if total_rows == 0:
        return docs.select("*", *[F.lit(0).cast(t).alias(n) for n, t in zip(names, ("int", "long", "long"))])
    buckets = math.ceil(total_rows / ROWS_PER_BUCKET)
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.struct(source).alias("source"),  # in a struct, null equals null
        F.xxhash64(F.col(key)).alias("draw"),
        F.pmod(F.xxhash64(F.lit("bucket"), F.col(key)), F.lit(buckets)).alias("bucket"),
        F.col(tokens).cast("double").alias("tokens"),
    )
    sums = checkpointed(rows.groupBy("source", "bucket").agg(F.sum("tokens").alias("bucket_tokens")))
    sizes = sums.groupBy("source").agg(F.sum("bucket_tokens").alias("source_tokens"))
    all_tokens = sums.agg(F.sum("bucket_tokens")).first()[0]
    shares = sizes.withColumn("share", F.col("source_tokens") / F.lit(all_tokens))
    mix = find_exponent(shares, all_tokens, target_entropy, max_repeats, budget)
    blocks = math.ceil(mix.budget / block_tokens)

    # The least favoured source of a mix without a budget is read exactly once:
    # rounding must not cut its last document off.
    quota = F.pow("share", F.lit(mix.exponent)) / F.lit(mix.normaliser) * F.lit(mix.budget * (1 + 1e-12))
    passes = F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("source_tokens")).cast("int") - 1)
    before = Window.partitionBy("source", "pass").orderBy(F.xxhash64("pass", "bucket"), "bucket")
    stretches = (
        sums.join(shares.withColumn("quota", quota).select("source", "source_tokens", "quota"), "source")
        .withColumn("pass", F.explode(passes))
        .withColumn("bucket_start", F.sum("bucket_tokens").over(before) - F.col("bucket_tokens"))
        .withColumn("bucket_start", F.col("bucket_start") + F.col("pass") * F.col("source_tokens"))
        .filter(F.col("bucket_start") < F.col("quota"))
        .select("source", "bucket", "pass", "quota", "bucket_start")
    )
    within = Window.partitionBy("source", "bucket", "pass").orderBy(F.xxhash64("pass", "draw"), "draw")
    placed = (
        rows.join(stretches, ["source", "bucket"])
        .withColumn("start", F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
        .withColumn("start", F.col("start") + F.col("bucket_start"))
        .filter(F.col("start") < F.col("quota"))
    )
    block = F.least(F.floor(F.col("start") / F.col("quota") * F.lit(blocks)), F.lit(blocks - 1)).cast("long")
    return placed.withColumn("block", block).select(
        "row.*",
        F.col("pass").alias(names[0]),
        F.col("block").alias(names[1]),
        F.xxhash64("block", "pass", "draw").alias(names[2]),
    )
