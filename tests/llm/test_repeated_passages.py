"""Removal of repeated passages against a count of every window."""

import random
from collections import Counter

import numpy as np
import pytest

from sparkrec.llm.repeated_passages import remove_repeats, suffix_array


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, dtype=int)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = 1
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((kept, len(d), len(d) - len(kept), int((np.diff(np.concatenate([[0], gone])) == 1).sum())))
    return out


def invented_texts():
    """Texts that share passages, with small changes, at many offsets."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, line = prose(40), prose(6)
    texts = [None, "", "x", "a" * 500, "ab" * 300, passage, passage, passage[:-1] + "!"]
    texts += [prose(rng.randrange(30)) + passage[rng.randrange(30) :] + prose(rng.randrange(30)) for _ in range(60)]
    texts += [f"{prose(9)} {line} {prose(9)} {line}" for _ in range(30)]
    changed = passage[:90] + "#" + passage[91:]
    # Control characters, as made-up damage.
    texts += ["\x00" * 120, "\x00" * 70 + passage, "\x00\x00\x01" * 40, "\x00\x01" + prose(20)]
    return [*texts, changed, changed + prose(5), passage * 3]


@pytest.mark.parametrize("spread, shard_bytes", [(17, 1 << 20), (40, 2000), (9, 600)])
def test_equals_counting_every_window(spark, spread, shard_bytes):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, first string")
    found = {r.doc_id: r for r in remove_repeats(docs, length=50, spread=spread, shard_bytes=shard_bytes).collect()}
    for i, row in enumerate(expected(texts, 50)):
        got = found[i]
        assert (bytes(got.kept), got.n_bytes, got.n_removed, got.n_spans) == row, i


def test_table_equals_counting_every_window(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert sum(r.n_removed for r in found.values()) > 0
    for i, row in zip(texts, expected(texts.values(), 400)):
        got = found[i]
        assert (bytes(got.kept), got.n_bytes, got.n_removed, got.n_spans) == row, i


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "ab" * 40), (None, "ab" * 40), (3, "c" * 10)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(docs, length=50).collect()) == [0, 80, 80]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_suffix_array():
    rng = np.random.default_rng(1)
    for data in (b"banana", b"a" * 100, b"", rng.integers(97, 99, 500, dtype=np.uint8).tobytes()):
        if data:
            suffixes, places = suffix_array(np.frombuffer(data, dtype=np.uint8))
            assert suffixes.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
            assert (suffixes[places] == np.arange(len(data))).all()
