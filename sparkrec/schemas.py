"""Declared schemas. Nothing is read by schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a review record, as stored in the review dump.
REVIEW = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

REVIEW_COLUMNS = [f.name for f in REVIEW.fields]

# A review record inside a JSON document. Fields whose JSON type decides
# whether they are kept (strings must be JSON strings, stars may be a number
# or a numeric string) are declared VARIANT so the parser keeps that type;
# the vote counts are declared BIGINT, which admits JSON integers only.
REVIEW_JSON_RECORD = T.StructType(
    [
        T.StructField("review_id", T.VariantType()),
        T.StructField("user_id", T.VariantType()),
        T.StructField("business_id", T.VariantType()),
        T.StructField("stars", T.VariantType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.VariantType()),
        T.StructField("date", T.VariantType()),
    ]
)

# A document is one record or an array of records; the JSON reader wraps a
# lone object as a one-element array under this schema.
REVIEW_JSON_DOCUMENT = T.ArrayType(REVIEW_JSON_RECORD)

REVIEW_FEED = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

USER_DICTIONARY = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("user_map_id", T.IntegerType()),
    ]
)

BUSINESS_DICTIONARY = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("business_map_id", T.IntegerType()),
    ]
)
