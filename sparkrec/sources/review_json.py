"""Review records in JSON: feed payloads, JSON review dumps, JSON sinks.

A JSON document holds one review object or a one-line array of them. Both are
parsed under the declared record schema (``schemas.REVIEW_JSON_DOCUMENT``);
no schema is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec import schemas
from sparkrec.functions.json_fields import json_number_or_numeric_text, json_string
from sparkrec.sources import files

# Strict JSON: no single quotes, no bare NaN/Infinity.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

DOC_OK = "ok"
DOC_EMPTY = "empty"
DOC_MALFORMED = "malformed"


# Closes the array that a payload is wrapped in: whatever follows a payload's
# first value then either breaks the array or moves this mark.
_END = "end of payload \u241c"


def classify_documents(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``doc_status`` and ``records`` (array of parsed records) to ``df``.

    ``empty``: null or empty text. ``malformed``: not exactly one JSON value, or
    one that is neither an object nor a non-empty array of objects; ``records`` is
    then null. ``ok`` otherwise.
    """
    text = F.col(payload)
    wrapped = F.when(text.rlike(r"^\s*[\[{]"), F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    # One-element arrays bind each parsed value, so that no text is parsed twice.
    values = F.array(F.from_json(wrapped, "array<string>", JSON_OPTIONS))
    single = F.filter(values, lambda v: (F.size(v) == 2) & (F.get(v, F.lit(1)) == _END))
    parsed = F.transform(single, lambda v: F.from_json(F.get(v, F.lit(0)), schemas.REVIEW_JSON_DOCUMENT, JSON_OPTIONS))
    usable = F.filter(parsed, lambda records: (F.size(records) > 0) & ~F.exists(records, lambda r: r.isNull()))
    status = (
        F.when(text.isNull() | (text == ""), F.lit(DOC_EMPTY))
        .when(F.col("records").isNull(), F.lit(DOC_MALFORMED))
        .otherwise(F.lit(DOC_OK))
    )
    return df.withColumn("records", F.get(usable, F.lit(0))).withColumn("doc_status", status)


def typed_record_columns(record: Column) -> list[Column]:
    """The nine review fields of a parsed record under the typing rules."""
    return [
        json_string(record["review_id"]).alias("review_id"),
        json_string(record["user_id"]).alias("user_id"),
        json_string(record["business_id"]).alias("business_id"),
        json_number_or_numeric_text(record["stars"]).alias("stars"),
        record["useful"].alias("useful"),
        record["funny"].alias("funny"),
        record["cool"].alias("cool"),
        json_string(record["text"]).alias("text"),
        json_string(record["date"]).alias("date"),
    ]


def explode_records(classified: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record of each ``ok`` document, with ``record_index``."""
    exploded = classified.select(*keep, F.posexplode("records").alias("record_index", "record"))
    return exploded.select(*keep, F.col("record_index").cast("int").alias("record_index"), *typed_record_columns(F.col("record")))


def parse_review_payloads(feed: DataFrame, payload: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """Typed review records from a column of JSON documents.

    Null, empty, invalid and wrongly shaped documents yield no rows; nothing
    else is validated.
    """
    keep = keep if keep is not None else ["feed_id"]
    return explode_records(classify_documents(feed.select(*keep, payload), payload), keep)


def read_review_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON review dump: on each line one record or an array of them.

    Lines follow the same rules as feed payloads, but an invalid one fails the
    job. Empty lines are skipped.
    """
    lines = classify_documents(spark.read.text(path).filter(F.col("value") != ""), "value")
    invalid = F.raise_error(F.concat(F.lit("not a review record: "), F.substring("value", 1, 200)))
    checked = F.when(F.col("doc_status") == DOC_OK, F.col("records")).otherwise(invalid)
    return lines.select(F.explode(checked).alias("record")).select(*typed_record_columns(F.col("record")))


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as a JSON folder, replacing the old one."""
    df.write.mode("overwrite").json(path)


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the newest version under ``path`` and read it back.

    Readers take the newest version whose write has finished, so a write that
    fails at any point leaves the one before in place. Older versions stay, and so
    do the results that still read them.
    """
    version = files.new_version(path)
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def read_newest_parquet(spark: SparkSession, path: str) -> DataFrame:
    version = files.newest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing stored under {path}")
    return spark.read.parquet(version)
