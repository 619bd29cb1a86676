"""Fill-in-the-middle: cuts against slicing strings, and exact round trips."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from sparkrec.llm.fill_in_middle import BoundaryIndex, boundaries, fill_in_middle, restored_text

TEXTS = [None, "", "a", "é", "<", "<P", "P>", "a<M>b", "plain words " * 40, "日本語" * 900 + "abc" * 900, "é" * 70000 + "x"]
TEXTS += ["<<<" * 5, "\x00\n\r", "🙂a" * 300, "a" * 5000 + "🙂" * 5000 + "b" * 5000]


def test_index_is_exact_everywhere():
    rng = np.random.default_rng(2)
    mixed = "".join(rng.choice(list("aé日🙂"), 4000, p=[0.7, 0.1, 0.1, 0.1]))
    for text in [*filter(None, TEXTS), mixed]:
        bounds = boundaries(text.encode())
        index = BoundaryIndex.fit(bounds)
        assert len(bounds) == len(text) + 1
        assert (index.offset(np.arange(len(bounds))) == bounds).all()
    assert len(BoundaryIndex.fit(boundaries(b"a" * 10**6)).knots) == 2


def expected(key, text):
    text = text or ""
    h = [int(hashlib.sha256(f"1:{key}".encode()).hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", n, None, None, text
    a, b = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    first, middle, last = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", n, a, b - a, f"<S>{last}<P>{first}<M>{middle}"
    return "psm", n, a, b - a, f"<P>{first}<S>{last}<M>{middle}"


def test_equals_slicing_and_comes_back(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(8 * len(TEXTS))] + [(3, "repeated id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fill_in_middle(docs).withColumn("restored", restored_text())
    got = sorted(tuple(r) for r in found.fillna(-1).collect())
    want = sorted((k, f, n, -1 if a is None else a, -1 if b is None else b, o, t or "") for k, t, _ in rows for f, n, a, b, o in [expected(k, t)])
    assert got == want
    assert {r.form for r in found.select("form").distinct().collect()} == {"plain", "psm", "spm"}


def test_no_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id long, text string")
    assert fill_in_middle(docs).select("output").distinct().count() == 1
    assert fill_in_middle(docs.limit(0)).count() == 0
    many = spark.range(20).selectExpr("id AS doc_id", "'some text' AS text")
    first, other = ([r.output for r in fill_in_middle(many, seed=s).orderBy("doc_id").collect()] for s in (1, 2))
    assert first != other
