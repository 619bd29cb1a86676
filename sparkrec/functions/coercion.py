"""Strict coercion of review fields into typed ratings.

A bad value fails the whole job with a message naming the column: ratings are
never silently dropped, averaged, clipped or coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647


def required(col: Column, name: str) -> Column:
    """``col`` unchanged, failing the job when it is null."""
    return F.when(col.isNull(), F.raise_error(F.lit(f"{name} is null"))).otherwise(col)


def whole_rating(col: Column, name: str = "stars") -> Column:
    """A rating as FLOAT; null, NaN, infinite or fractional values fail the job."""
    value = col.cast("double")
    bad = F.when(value.isNull(), F.lit(f"{name} is null")).when(
        F.isnan(value) | (F.abs(value) == F.lit(float("inf"))),
        F.concat(F.lit(f"{name} is not finite: "), value.cast("string")),
    ).when(
        value != F.floor(value),
        F.concat(F.lit(f"{name} is not a whole number: "), value.cast("string")),
    )
    return F.when(bad.isNotNull(), F.raise_error(bad)).otherwise(value).cast("float")


def int_code(col: Column, name: str) -> Column:
    """A non-negative integer code as INT; larger than 32 bits fails the job."""
    value = col.cast("long")
    return (
        F.when(value > F.lit(INT_MAX), F.raise_error(F.concat(F.lit(f"{name} exceeds 2147483647: "), value.cast("string"))))
        .when(value < F.lit(0), F.raise_error(F.concat(F.lit(f"{name} is negative: "), value.cast("string"))))
        .otherwise(value)
        .cast("int")
    )
