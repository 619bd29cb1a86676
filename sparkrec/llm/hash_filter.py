"""Sets of hashes as bitmaps of a fixed size, which tasks can look things up in without a join by key.

What was put in is always found; a few other things may be found too, the more the
fuller the bitmap is. So a filter may save work, but never decides a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_BITS = 15  # a bitmap of Spark's has 2^15 bits


def hash_part(hashed: Column, bits: int) -> Column:
    """The part of a filter of 2^``bits`` bits that a 64-bit hash belongs to."""
    return F.shiftrightunsigned(hashed, 64 - (bits - PART_BITS)).cast("int")


def hash_bit(hashed: Column, bits: int) -> Column:
    """The place of a hash within its part."""
    return F.shiftrightunsigned(hashed, 64 - bits).bitwiseAND((1 << PART_BITS) - 1)


def hash_filter(rows: DataFrame, hashed: Column, bits: int, members: dict[str, Column]) -> DataFrame:
    """(part, a bitmap for each member): the hashes of the rows for which the member's condition holds.

    At most 2^(``bits`` - 15) rows, of 4 KB for each member.
    """
    placed = rows.select(
        hash_part(hashed, bits).alias("part"), hash_bit(hashed, bits).alias("bit"), *[c.alias(n) for n, c in members.items()]
    ).repartition("part")  # before bitmaps are made, as a row is smaller than a bitmap
    bitmaps = [F.bitmap_construct_agg(F.when(F.col(n), F.col("bit"))).alias(n) for n in members]
    return placed.groupBy("part").agg(*bitmaps)


def has_bit(bitmap: Column, bit: Column) -> Column:
    """Whether a part's bitmap holds the place ``bit``; null without a bitmap."""
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1
