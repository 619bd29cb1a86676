"""Where regular expressions match, with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,stop:int,value:string>"


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as array<struct<start, stop, value>>.

    Positions count code points from 0, the end is exclusive. The text between
    matches (``split``) and the matches themselves take turns, so their lengths
    add up to the positions. ``pattern`` must not match the empty string.
    """
    none = F.array().cast(f"array<{SPAN}>")
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

        def add(seen: Column, pair: Column) -> Column:
            begin = seen["at"] + F.length(pair["gap"])
            end = begin + F.length(pair["value"])
            span = F.struct(begin.alias("start"), end.alias("stop"), pair["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

        pairs = F.zip_with(gaps, matches, lambda g, m: F.struct(g.alias("gap"), m.alias("value")))
        return F.aggregate(pairs, start, add, lambda seen: seen["spans"])

    # Bound once, so that texts are searched once; most have no match and are not split.
    return F.transform(F.array(values), lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(none))[0]


def joined_spans(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans, comma-joined, by start and then by the order of ``kinds``."""
    names = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.array_position(names, s["kind"]).alias("place"),
            s["stop"].alias("stop"),
            s["kind"].alias("kind"),
        ),
    )
    written = F.transform(
        F.array_sort(keyed), lambda k: F.concat_ws(":", k["kind"], k["start"].cast("string"), k["stop"].cast("string"))
    )
    return F.concat_ws(",", written)
