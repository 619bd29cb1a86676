"""Phrase mining against counting every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparkrec.llm import phrase_mining
from sparkrec.llm.phrase_mining import different_suffixes, mine_phrases, word_filter


def expected(rows, min_count, top, percent, longest=5):
    """rows are (language, text)."""
    found = defaultdict(Counter)
    all_words = Counter()
    for language, text in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            all_words[language or "und"] += len(words)
            for i in range(len(words)):
                for size in range(1, min(longest, len(words) - i) + 1):
                    found[language or "und"][tuple(words[i : i + size])] += 1
    out = []
    for language, counts in found.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        around = Counter()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        around[p[i:j]] = max(around[p[i:j]], a)
        scored = []
        for p, a in candidates.items():
            if around[p] and 100 * around[p] >= percent * a:
                continue
            n = all_words[language]
            cuts = [(1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]], n))
        for rank, (score, a, p, l, r, n) in enumerate(sorted(scored)[:top], 1):
            out.append((language, rank, p.decode(), -a, l, r, n, -score))
    return sorted(out)


def invented_texts():
    """Texts of a few words, one pair of which is very common; odd characters within words."""
    rng = random.Random(3)
    words = ["the", "The", "a", "of", "oft", "of\x01", "\x01", "é", "É", "日本", "end", "x" * 50, "퟿", "of a"]
    rows = []
    for i in range(300):
        text = ""
        for _ in range(rng.randrange(40)):
            text += rng.choice(words[: 4 + i % 11]) + rng.choice([" ", "  ", "\t", " of the ", ", ", "\n", "."])
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    return [*rows, ("en", None), ("en", ""), ("de", " . "), ("fr", "a " * 500), ("en", "of the end " * 90)]


@pytest.mark.parametrize("shard_words, percent", [(10**6, 100), (900, 100), (90, 60)])
def test_equals_counting_every_phrase(spark, monkeypatch, shard_words, percent):
    """Small shards put phrases on their edges."""
    rows = invented_texts()
    monkeypatch.setattr(phrase_mining, "SHARD_WORDS", shard_words)
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1)).repartition(3)
    found = mine_phrases(docs, min_count=5, top=400, absorbed_percent=percent)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 400, percent)
    assert mine_phrases(docs.limit(0)).count() == 0


def test_table_equals_counting_every_phrase(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("lang", "text")
    want = expected([tuple(r) for r in docs.collect()], 100, 2000, 100)
    assert want and sorted(map(tuple, mine_phrases(docs).collect())) == want


def test_suffixes_of_large_vocabularies():
    """Numbers of words that don't fit one integer together."""
    import numpy as np

    codes = np.array([9, 8, 7, 0, 9, 8, 7, 6, 5, 4, 0, 1], dtype=np.int32)
    for size in (9, 10**6, 4 * 10**6):
        columns, times = different_suffixes(codes, size, 5)
        rows = sorted((*map(int, row), int(n)) for *row, n in zip(*columns, times))
        assert rows == sorted([(9, 8, 7, 0, 0, 1), (8, 7, 0, 0, 0, 1), (9, 8, 7, 6, 5, 1), (8, 7, 6, 5, 4, 1), (7, 6, 5, 4, 0, 1), (6, 5, 4, 0, 0, 1), (5, 4, 0, 0, 0, 1)])


def test_filter_knows_every_frequent_word(spark):
    words = [("en", w) for w in ("a", "é", "\x01", "日本" * 30, "x" * 100)]
    bitmap = word_filter(spark.createDataFrame(words, "language string, phrase string"))
    codes = phrase_mining._Codes("en", bitmap)
    assert [codes[w.encode()] for _, w in words] == [1, 2, 3, 4, 5]
    assert codes["b".encode()] == codes[b"\xff"] == 0
