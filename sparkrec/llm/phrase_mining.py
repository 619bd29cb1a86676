"""Collocations: word sequences that occur far more often than their parts suggest.

Phrases are counted by sorting suffixes, the text from each word on:

1. Words are counted by language. A phrase can't be more frequent than its words,
   so rare words end suffixes. Tasks know the frequent ones by a bitmap of their
   hashes; its size is fixed, and the few rare words it lets through only cost time.
2. Each task sends every different suffix once, with its count, packed by shards. The
   suffixes' leading words route them: shards are ranges of the sorted suffixes, with
   borders taken from a sample, so that they are about equally large however common one
   word or phrase is.
3. A multikey quicksort parts each shard's suffix pointers in three by one word, goes
   one word deeper in the middle part, and abandons parts that are too infrequent.
   The size of a middle part is the count of its phrase. The few phrases that a border
   cuts in two are counted on both sides, whatever their size.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.config import checkpointed
from sparkrec.llm.columns import text_or_empty
from sparkrec.llm.hash_filter import hash_filter

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
FILTER_BITS = 26
# Words that start suffixes of one shard, about, and borders sampled for each shard.
SHARD_WORDS, SAMPLES_PER_SHARD = 2_000_000, 20
MOST_SAMPLES = 1_000_000
_WORDS_AT_ONCE = 4_000_000
_DIFFERENT_WORDS_AT_ONCE = 500_000
_SEED = 42

_BREAK = b"\xff"  # no byte of UTF-8
_LOWER = bytes(range(256)).lower()
_CHARACTERS = bytes(_BREAK[0] if chr(c) in ".,;:!?\n\x0b\x0c\r" else _LOWER[c] for c in range(256))


def split_words(text: str) -> list[bytes]:
    """Words in lower case (A-Z only), and a break wherever punctuation or a line end stands."""
    return text.encode().translate(_CHARACTERS).replace(_BREAK, b" \xff ").split()


# ------------------------------------------------------------------- words


def _suffix(words: list[bytes], start: int, depth: int) -> list[bytes]:
    found = words[start : start + depth]
    return found[: found.index(_BREAK)] if _BREAK in found else found


def _count_words(batches: Iterator[pa.RecordBatch], depth: int, sample_every: int) -> Iterator[pa.RecordBatch]:
    """(language, phrase, sampled, times): words with their counts, null for all words, and some suffixes."""
    counts: defaultdict[str, Counter] = defaultdict(Counter)
    samples: defaultdict[str, list[bytes]] = defaultdict(list)
    wait = 0  # words until the next sample

    def rows() -> Iterator[pa.RecordBatch]:
        for language, words in counts.items():
            del words[_BREAK]
            some = samples[language]
            phrases, times = [*words, None, *some], [*words.values(), words.total(), *[1] * len(some)]
            sampled = np.arange(len(phrases)) > len(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(sampled), pa.array(times)],
                names=["language", "phrase", "sampled", "times"],
            )
        counts.clear()
        samples.clear()

    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = split_words(text.as_py())
            counts[language].update(words)
            for at in range(wait, len(words), sample_every):
                if len(suffix := _suffix(words, at, depth)) > 1:
                    samples[language].append(b" ".join(suffix))
            wait = (wait - len(words)) % sample_every
        if sum(map(len, counts.values())) > _DIFFERENT_WORDS_AT_ONCE:
            yield from rows()
    yield from rows()


def word_filter(words: DataFrame) -> bytes:
    """A bitmap of the hashes of (language, word as ``phrase``), 2^FILTER_BITS bits at any number of words."""
    parts = hash_filter(words, F.xxhash64(F.concat_ws(" ", "language", "phrase")), FILTER_BITS, {"bits": F.lit(True)})
    bitmap = bytearray(1 << (FILTER_BITS - 3))
    for row in parts.toLocalIterator():
        start = row.part * len(row.bits)
        bitmap[start : start + len(row.bits)] = row.bits
    return bytes(bitmap)


class _Codes(dict):
    """Numbers from 1 for the words of one language that the filter lets through; 0 for all else."""

    def __init__(self, language: str, bitmap: bytes) -> None:
        self.prefix, self.bitmap, self.words = language.encode() + b" ", bitmap, []
        self[_BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        place = xxhash.xxh64_intdigest(self.prefix + word, _SEED) >> (64 - FILTER_BITS)
        code = 0
        if self.bitmap[place >> 3] >> (place & 7) & 1:
            self.words.append(word)
            code = len(self.words)
        self[word] = code
        return code


# ---------------------------------------------------------------- suffixes


def different_suffixes(codes: np.ndarray, size: int, depth: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Columns of the words of every different suffix of two words or more, and how often it occurs.

    ``codes`` are words from 1 to ``size``, with 0 for breaks. Suffixes end at a break or
    after ``depth`` words; missing words are 0. They come sorted by their words' numbers.
    """
    codes = np.concatenate([codes, np.zeros(depth, dtype=codes.dtype)])
    starts = np.flatnonzero((codes[:-1] != 0) & (codes[1:] != 0))
    columns = [codes[starts]]
    for k in range(1, depth):
        columns.append(np.where(columns[-1] != 0, codes[starts + k], 0))
    base = size + 1
    key, span = columns[0].astype(np.int64), base
    for column in columns[1:]:
        if span * base >= 1 << 63:  # number the different keys anew to make room
            different, key = np.unique(key, return_inverse=True)
            span = len(different)
        key, span = key * base + column, span * base
    _, first, times = np.unique(key, return_index=True, return_counts=True)
    return [c[first] for c in columns], times


Border = tuple  # a language, then the words of the first suffix behind the border


def shard_borders(samples: list[tuple[str, str]], shards: int) -> list[Border]:
    """Suffixes that part the sampled ones, (language, phrase), in ``shards`` parts of about equal size."""
    ordered = sorted((language, *phrase.encode().split(b" ")) for language, phrase in samples)
    return sorted({ordered[i * len(ordered) // shards] for i in range(1, shards)}) if ordered else []


def _pack_shards(
    language: str, names: list[bytes], columns: np.ndarray, times: np.ndarray, borders: list[Border]
) -> Iterator[tuple[int, str, bytes, bytes, bytes]]:
    """(shard, language, words, codes, times) for each shard that sorted suffixes fall in.

    ``names`` are the sorted words behind the numbers in ``columns``, with an empty one
    for 0. The packed numbers count a shard's own words only.
    """

    def suffix(i: int) -> Border:
        return (language, *(names[c] for c in columns[:, i] if c))

    first, last = bisect_left(borders, (language,)), bisect_right(borders, language, key=lambda b: b[0])
    cuts = [bisect_left(range(len(times)), border, key=suffix) for border in borders[first:last]]
    for shard, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(times)]), first):
        if start < end:
            part = columns[:, start:end]
            used = np.zeros(len(names), dtype=bool)
            used[part] = used[0] = True
            own = np.flatnonzero(used)[1:].tolist()
            codes = (np.cumsum(used) - 1).astype(np.min_scalar_type(len(own)))[part]
            yield shard, language, b" ".join([names[i] for i in own]), codes.tobytes(), times[start:end].astype(np.uint32).tobytes()


_PACKED = "shard int, language string, words binary, codes binary, times binary"


def _packed_suffixes(
    batches: Iterator[pa.RecordBatch], bitmap: bytes, depth: int, borders: list[Border]
) -> Iterator[pa.RecordBatch]:
    codes: dict[str, _Codes] = {}
    texts: defaultdict[str, list[np.ndarray]] = defaultdict(list)
    size, gap = 0, np.zeros(1, dtype=np.int32)
    types = [pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary()]

    def rows() -> Iterator[pa.RecordBatch]:
        for language, parts in texts.items():
            words = codes[language].words
            order = sorted(range(len(words)), key=words.__getitem__)
            place = np.zeros(len(words) + 1, dtype=np.int32)
            place[np.array(order, dtype=np.int64) + 1] = np.arange(1, len(words) + 1)
            columns, times = different_suffixes(place[np.concatenate(parts)], len(words), depth)
            for row in _pack_shards(language, [b"", *(words[i] for i in order)], np.stack(columns), times, borders):
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=[c.split()[0] for c in _PACKED.split(", ")])
        codes.clear()
        texts.clear()

    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if language not in codes:
                codes[language] = _Codes(language, bitmap)
            words = split_words(text.as_py())
            texts[language] += [np.fromiter(map(codes[language].__getitem__, words), np.int32, len(words)), gap]
            size += len(words) + 1
            if size >= _WORDS_AT_ONCE:
                yield from rows()
                size = 0
    yield from rows()


# --------------------------------------------------------------- quicksort


def frequent_prefixes(columns: list[np.ndarray], times: np.ndarray, minimum: int) -> Iterator[tuple[int, int, int]]:
    """(suffix, words, count) for every phrase of two words or more that occurs ``minimum`` times.

    The phrase is what the suffix of that number begins with. ``columns`` hold the suffixes'
    words as numbers, 0 behind their ends; ``times`` says how often each suffix occurs.
    """
    parts = [(np.arange(len(times)), 0)]
    while parts:
        suffixes, depth = parts.pop()
        words = columns[depth][suffixes]
        middle = len(words) // 2
        pivot = np.partition(words, middle)[middle]
        for side in (words < pivot, words > pivot):
            part = suffixes[side]
            if times[part].sum() >= minimum:
                parts.append((part, depth))
        part = suffixes[words == pivot]
        if pivot and (count := int(times[part].sum())) >= minimum:
            if depth:
                yield int(part[0]), depth + 1, count
            if depth + 1 < len(columns):
                parts.append((part, depth + 1))


def _count_shard(rows: pd.DataFrame, depth: int, minimum: int, borders: list[Border]) -> pd.DataFrame:
    """Counts of a shard's phrases: those that reach ``minimum``, and those that its borders cut in two."""
    shard, found = int(rows["shard"].iloc[0]), []
    for language, packed in rows.groupby("language"):
        numbers: dict[bytes, int] = {b"": 0}
        parts = []
        for words, codes in zip(packed["words"], packed["codes"]):
            own = [0, *(numbers.setdefault(w, len(numbers)) for w in words.split(b" "))]
            matrix = np.frombuffer(codes, dtype=np.min_scalar_type(len(own) - 1)).reshape(depth, -1)
            parts.append(np.array(own, dtype=np.int32)[matrix])
        columns = list(np.concatenate(parts, axis=1))
        times = np.frombuffer(b"".join(packed["times"]), dtype=np.uint32).astype(np.int64)
        names = list(numbers)
        counts = {
            tuple(names[columns[k][suffix]] for k in range(size)): count
            for suffix, size, count in frequent_prefixes(columns, times, minimum)
        }
        for border in borders[max(shard - 1, 0) : shard + 1]:
            for size in range(2, len(border) - 1) if border[0] == language else ():
                phrase = border[1 : size + 1]
                same = [c == numbers.get(w, -1) for c, w in zip(columns, phrase)]
                counts[phrase] = int(times[np.logical_and.reduce(same)].sum())
        found += [(language, b" ".join(phrase).decode(), count) for phrase, count in counts.items()]
    return pd.DataFrame(found, columns=["language", "phrase", "times"])


# ----------------------------------------------------------------- the job


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases (single words included) that reach ``min_count``, and all words of each language.

    ``docs`` has the columns language and text, both without nulls. The first table
    has the columns language, phrase, times, the second one language, all_words.
    """
    texts = docs.select("language", "text")
    sample_every = max(1, SHARD_WORDS // SAMPLES_PER_SHARD)
    words = checkpointed(
        texts.mapInArrow(
            lambda b: _count_words(b, max_words, sample_every), "language string, phrase string, sampled boolean, times long"
        )
        .groupBy("language", "phrase", "sampled")
        .agg(F.sum("times").alias("times"))
        .filter(F.col("phrase").isNull() | F.col("sampled") | (F.col("times") >= min_count))
    )
    frequent = words.filter(F.col("phrase").isNotNull() & ~F.col("sampled")).drop("sampled")
    totals = words.filter("phrase is null").select("language", F.col("times").alias("all_words"))
    bitmap = word_filter(frequent)
    shards = math.ceil((totals.agg(F.sum("all_words")).first()[0] or 1) / SHARD_WORDS)
    samples = words.filter("sampled").select("language", "phrase")
    share = min(1.0, MOST_SAMPLES / max(1, samples.count()))
    borders = shard_borders([tuple(r) for r in samples.sample(share, seed=_SEED).collect()], shards)
    longer = (
        texts.mapInArrow(lambda b: _packed_suffixes(b, bitmap, max_words, borders), _PACKED)
        .groupBy("shard")
        .applyInPandas(
            lambda rows: _count_shard(rows, max_words, min_count, borders), "language string, phrase string, times long"
        )
        .groupBy("language", "phrase")
        .agg(F.sum("times").alias("times"))
        .filter(F.col("times") >= min_count)
    )
    return checkpointed(frequent.unionByName(longer)), totals


def mine_phrases(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    top: int = TOP,
    absorbed_percent: int = 100,
) -> DataFrame:
    """Each language's ``top`` phrases by score: language, rank, phrase, a, l, r, n, score.

    Phrases have 2 to ``max_words`` words within a piece of text (punctuation and line ends
    part pieces) and occur ``a`` times, ``min_count`` or more. A phrase cut in two has parts
    that occur ``l`` and ``r`` times among all ``n`` words; its score is 1000·a·n / (l·r),
    rounded down, of the cut that makes it lowest (the first of equal ones). A phrase goes
    if a longer one around it occurs at least ``absorbed_percent`` of 100 as often. Equal scores
    rank by count, then by phrase.

    A null language is named 'und'; null texts have no words, and no words give no rows.
    """
    name = F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("language")
    counts, totals = phrase_counts(docs.select(name, text_or_empty(text).alias("text")), max_words, min_count)
    sized = counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))

    def part(start: int | str, size: str) -> str:
        return f"array_join(slice(words, {start}, {size}), ' ')"

    inner = (
        sized.filter("size > 2")
        .select("language", "times", F.explode(F.expr(f"array({part(1, 'size - 1')}, {part(2, 'size - 1')})")).alias("phrase"))
        .groupBy("language", "phrase")
        .agg(F.max("times").alias("around"))
    )
    kept = (
        sized.filter("size > 1")
        .join(inner, ["language", "phrase"], "left")
        .filter(F.col("around").isNull() | (F.col("around") * 100 < F.col("times") * absorbed_percent))
    )
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).selectExpr(
        "language", "phrase", "times AS a", "k", f"{part(1, 'k')} AS head", f"{part('k + 1', 'size - k')} AS tail"
    )
    # Whole-number arithmetic in decimals: products exceed 64 bits.
    whole = "CAST({} AS DECIMAL(18, 0))".format
    score = f"({whole('a')} * {whole('n')} * 1000BD) div ({whole('l')} * {whole('r')})"
    scored = (
        cuts.join(counts.selectExpr("language", "phrase AS head", "times AS l"), ["language", "head"])
        .join(counts.selectExpr("language", "phrase AS tail", "times AS r"), ["language", "tail"])
        .join(totals.withColumnRenamed("all_words", "n"), "language")
        .withColumn("score", F.expr(score))
        .groupBy("language", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("language", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    best = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select(
        F.col("language").alias(language), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
