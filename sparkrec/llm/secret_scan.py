r"""Finding secrets with a trigram index.

Every rule is a regular expression. From its syntax follows which character
triples a match must contain: ``api_?key`` needs {api, pik, ike, key} or
{api, pi_, i_k, _ke, key}. An inverted index lists the documents of each triple;
intersecting and uniting its lists as the rules demand leaves few candidates, and
only those are searched with the full expression. Rules without any mandatory
triple search every text.

Texts never move: they look up whether they are candidates in a bitmap of hashed
ids, whose size is fixed. The few others that it lets through only cost time.

All work on documents runs as DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.config import checkpointed
from sparkrec.llm.columns import text_or_empty
from sparkrec.llm.hash_filter import has_bit, hash_bit, hash_filter, hash_part
from sparkrec.llm.spans import SPAN, match_spans

FILTER_BITS = 25
_MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``group`` of the match must have ``at_least`` characters (0: the whole match)."""

    name: str
    pattern: str
    group: int = 0
    at_least: int = 1


RULES = [
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        at_least=6,
    ),
    # For one run of characters, asking for its length here or after the search is the same.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
]


# ------------------------------------------------ trigram queries from patterns

# All of the clauses must hold; a clause holds if all triples of one of its sets occur.
Query = list[list[frozenset[str]]]


def _strings(item) -> list[str] | None:
    """All strings that a parsed item can match, in lower case, or None if there are many."""
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        return [chr(value).lower()]
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if kind == "SUBPATTERN":
        return _joined(value[3])
    if kind == "BRANCH":
        each = [_joined(branch) for branch in value[1]]
        return None if None in each else [s for strings in each for s in strings]
    if kind == "MAX_REPEAT" and value[1] == 1 and (one := _joined(value[2])) is not None:
        return one if value[0] == 1 else ["", *one]
    return None


def _joined(items) -> list[str] | None:
    found = [""]
    for item in items:
        if (more := _strings(item)) is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = [a + b for a in found for b in more]
    return found


def trigram_query(pattern: str) -> Query:
    """What triples (in lower case) every match of ``pattern`` must contain."""
    clauses: Query = []

    def close(strings: list[str]) -> None:
        triples = [frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings]
        if all(triples):  # a set that holds another one adds nothing
            clauses.append([t for t in dict.fromkeys(triples) if not any(other < t for other in triples)])

    def walk(items) -> None:
        run = [""]
        for item in items:
            more = _strings(item)
            if more is not None and len(run) * len(more) <= _MOST_STRINGS:
                run = [a + b for a in run for b in more]
                continue
            close(run)
            run = more if more is not None else [""]
            if more is None and str(item[0]) == "SUBPATTERN":
                walk(item[1][3])
        close(run)

    walk(re._parser.parse(pattern))
    return clauses


# ------------------------------------------------------------ index and search


def any_triple(triples: list[str]) -> str:
    """A pattern that finds all of these triples in one pass, overlapping ones too, as group 1."""
    endings: dict[str, list[str]] = {}
    for triple in sorted(triples):
        endings.setdefault(triple[0], []).append(re.escape(triple[1:]))
    return "(?=(" + "|".join(f"{re.escape(first)}(?:{'|'.join(rest)})" for first, rest in endings.items()) + "))"


def trigram_index(docs: DataFrame, triples: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The postings (trigram, id) of the given triples, found in lower-cased texts."""
    present = F.array_distinct(F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(any_triple(triples)), F.lit(1)))
    return docs.filter(F.col(key).isNotNull()).select(F.explode(present).alias("trigram"), F.col(key).alias("id"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(id, rules): the documents that satisfy any rule's trigram query, and which."""
    per_document = index.groupBy("id").agg(F.collect_set("trigram").alias("present"))

    def holds(query: Query) -> Column:
        def has(triples: frozenset[str]) -> Column:
            return reduce(Column.__and__, [F.array_contains("present", t) for t in sorted(triples)])

        return reduce(Column.__and__, [reduce(Column.__or__, map(has, clause)) for clause in query])

    rules = F.array_compact(F.array(*[F.when(holds(q), F.lit(name)) for name, q in queries.items()]))
    return per_document.select("id", rules.alias("rules")).filter(F.size("rules") > 0)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """(key, spans) for every document; spans are array<struct<kind, start, stop>>.

    Positions count code points; the end is exclusive. Matches of one rule do not
    overlap, those of different rules may; a match that is too short is dropped as
    a whole. Null and empty texts have no spans. Rows without an id are not
    indexed: every rule searches them.
    """
    queries = {r.name: q for r in rules if (q := trigram_query(r.pattern))}
    whole = text_or_empty(text)
    hashed = F.xxhash64("id")
    searched = docs.select(F.col(key).alias("id"), whole.alias("text"))
    if queries:
        triples = sorted({t for q in queries.values() for clause in q for s in clause for t in s})
        found = candidates(trigram_index(docs, triples, key, text), queries)
        named = {name: F.array_contains("rules", name) for name in queries}
        marks = checkpointed(hash_filter(found, hashed, FILTER_BITS, named))
        searched = searched.withColumn("part", hash_part(hashed, FILTER_BITS)).join(F.broadcast(marks), "part", "left")
    none = F.array().cast(f"array<{SPAN}>")

    def spans(rule: Rule) -> Column:
        matches = match_spans(F.col("text"), rule.pattern)
        if rule.at_least > 1:
            matches = F.filter(
                matches, lambda s: F.length(F.regexp_extract(s["value"], rule.pattern, rule.group)) >= rule.at_least
            )
        if rule.name in queries:
            asked = F.col("id").isNull() | has_bit(F.col(rule.name), hash_bit(hashed, FILTER_BITS))
            matches = F.when(asked, matches).otherwise(none)
        return F.transform(
            matches, lambda s: F.struct(F.lit(rule.name).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"))
        )

    return searched.select(F.col("id").alias(key), F.concat(*[spans(r) for r in rules]).alias("spans"))
