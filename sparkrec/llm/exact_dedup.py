"""Exact duplicates of texts, with very frequent texts handled apart.

Texts count as equal when they are identical after every run of ASCII white
space becomes one space. A text with a large share of all rows would send that
share to one task. So a Misra-Gries summary (``freqItems``) first names the
digests that may be frequent, an exact count verifies them, and the few that
are (at most ``1 / support``) are broadcast: their surplus rows are settled
where they are read. All other digests go through an ordinary shuffle, in which
each group is a minimum and a count, combined before the shuffle: no task holds
a group's rows.

Null texts count as empty. Of equal texts the row with the smallest id stays;
rows without an id come last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.config import checkpointed
from sparkrec.llm.columns import spare_name, text_or_empty

# Share of all rows from which a digest counts as frequent; the Misra-Gries
# summary and the broadcast table hold at most 1 / SUPPORT digests.
SUPPORT = 0.001


def text_digest(text: str) -> Column:
    """SHA-256 (lowercase hex) of a text with its white space normalised."""
    return F.sha2(F.regexp_replace(text_or_empty(text), r"[\x20\x09-\x0D]+", " "), 256)


def winners(digests: DataFrame, digest: str, key: str) -> DataFrame:
    """(digest, winner_id, copies): the smallest id of each digest, and its number of rows."""
    return digests.groupBy(digest).agg(F.min(key).alias("winner_id"), F.count(F.lit(1)).alias("copies"))


def frequent_winners(digests: DataFrame, digest: str, key: str, support: float = SUPPORT) -> DataFrame:
    """The winners of the digests that hold over ``support`` of the rows."""
    candidates = digests.stat.freqItems([digest], support).first()[0] or []
    counted = digests.filter(F.col(digest).isin(candidates)) if candidates else digests.limit(0)
    return winners(counted, digest, key)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", support: float = SUPPORT) -> DataFrame:
    """One row per document: key, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the id of the row that stays for this text. Rows that repeat
    both the id and the text of that row share its verdict. No documents give
    no rows.
    """
    digests = checkpointed(docs.select(F.col(key).alias("id"), text_digest(text).alias("digest")))
    marked = digests.join(F.broadcast(frequent_winners(digests, "digest", "id", support)), "digest", "left")
    frequent = marked.filter(F.col("copies").isNotNull())
    others = marked.filter(F.col("copies").isNull()).select("digest", "id")
    settled = frequent.unionByName(others.join(winners(others, "digest", "id"), "digest"))
    return settled.select(
        F.col("id").alias(key),
        F.col("winner_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("winner_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", support: float = SUPPORT
) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    Surplus rows of frequent texts are dropped map-side; what is left passes one
    shuffle by digest, where exactly one row of each text stays, even if several
    rows share the smallest id.
    """
    digest, winner, copies = (spare_name(docs, name) for name in ("digest", "winner_id", "copies"))
    digested = docs.withColumn(digest, text_digest(text))
    frequent = frequent_winners(digested.select(digest, F.col(key)), digest, key, support)
    frequent = frequent.withColumnsRenamed({"winner_id": winner, "copies": copies})
    left = digested.join(F.broadcast(frequent), digest, "left").filter(
        F.col(copies).isNull() | F.col(key).eqNullSafe(F.col(winner))
    )
    first = F.min_by(F.struct(*docs.columns), F.struct(F.col(key).isNull(), F.col(key)))
    return left.groupBy(digest).agg(first.alias("row")).select("row.*")
