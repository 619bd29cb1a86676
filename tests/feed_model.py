"""A plain-Python statement of how feed payloads are read, for checking.

It parses each payload with the standard ``json`` module and applies the
record rules one document at a time.
"""

from __future__ import annotations

import json
import math
import re

DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")


class _Reject(ValueError):
    pass


def _no_constants(name):
    raise _Reject(name)


def parse_document(payload):
    """('empty' | 'malformed' | 'ok', records)."""
    if payload is None or payload == "":
        return "empty", []
    try:
        doc = json.loads(payload, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return "malformed", []
    if isinstance(doc, dict):
        return "ok", [doc]
    if isinstance(doc, list) and doc and all(isinstance(x, dict) for x in doc):
        return "ok", doc
    return "malformed", []


def _string(v):
    return v if isinstance(v, str) else None


def _integer(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None


def _stars(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = v.strip()
        if DECIMAL_TEXT.match(t):
            return float(t)
    return None


def typed(record):
    return {
        "review_id": _string(record.get("review_id")),
        "user_id": _string(record.get("user_id")),
        "business_id": _string(record.get("business_id")),
        "stars": _stars(record.get("stars")),
        "useful": _integer(record.get("useful")),
        "funny": _integer(record.get("funny")),
        "cool": _integer(record.get("cool")),
        "text": _string(record.get("text")),
        "date": _string(record.get("date")),
    }


def reason(rec):
    if not rec["user_id"] or not rec["business_id"]:
        return "missing_id"
    s = rec["stars"]
    if s is None or math.isnan(s) or s != math.floor(s) or not 1 <= s <= 5:
        return "bad_stars"
    return None
