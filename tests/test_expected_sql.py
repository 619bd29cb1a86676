"""Queries with a unique answer, against their expected SQL run by DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from conftest import duck
from sparkrec.plans import queries as q
from sparkrec.plans import expected_sql as ref


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 5)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def test_predictions_are_exact_floats(spark, sf01):
    """The double-precision dot product rounds to the same float as DuckDB's."""
    got = {(r.review_id, r.user_id, r.business_id): r.prediction for r in q.predict_ratings(spark, sf01).collect()}
    want = {(r[0], r[1], r[2]): r[4] for r in duck(sf01, ref.PREDICT_RATINGS)}
    for key, value in want.items():
        if math.isnan(value):
            assert math.isnan(got[key])
        else:
            assert got[key] == value
