"""Typing rules for fields of parsed JSON review records.

Polymorphic fields arrive as VARIANT values, which keep their JSON type, so a
rule can accept a value only when its JSON type is the expected one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional
# fraction, no exponent, no NaN or Infinity.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Surrounding white space allowed around a numeric string.
OUTER_SPACE = r"^\s+|\s+$"


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_type(v) == "STRING", v.cast("string"))


def is_json_number(v: Column) -> Column:
    t = json_type(v)
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def json_number_or_numeric_text(v: Column) -> Column:
    """A JSON number as is, or a string holding a decimal number once trimmed."""
    text = F.regexp_replace(v.cast("string"), OUTER_SPACE, "")
    from_text = F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))
    return F.when(is_json_number(v), v.cast("double")).when(json_type(v) == "STRING", from_text)
