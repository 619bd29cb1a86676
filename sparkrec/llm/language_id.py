"""Language identification in two steps: first the family, then the language.

Texts become counts of hashed letter 1- to 3-grams. A linear support vector
machine separates each language family from the rest; within the winning family,
one machine for each pair of languages votes. The machines are fitted on a
bounded sample of labelled rows and are small enough to travel with the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Language families by two-letter code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "fy"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "mk", "sr", "hr", "bs", "sl"),
    "finnic": ("fi", "et"),
    "indic": ("hi", "mr", "ne", "bn", "pa", "gu"),
}
UNDETERMINED = "und"
FEATURE_BITS = 13
# Labelled rows for fitting, at most, for each language.
SAMPLE_PER_LANGUAGE = 400
_CODES_AT_ONCE = 1 << 20
# A feature that is not zero. Places count down, so packed vectors sort like whole ones.
_PACKED = np.dtype([("place", ">u2"), ("value", "<f4")])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def letter_features(text: str | None) -> np.ndarray | None:
    """A unit vector of hashed n-gram counts (square roots), or None for a text without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4")
    counts = np.zeros(1 << FEATURE_BITS)
    for at in range(0, len(codes), _CODES_AT_ONCE):
        part = codes[at : at + _CODES_AT_ONCE]
        letters = _letters()[part]
        if not letters.any():
            continue
        grams = np.where(letters, part, 0).astype(np.uint32)  # all else is a gap between words
        counts += _counted(grams[letters])
        pairs = grams[1:] + grams[:-1] * np.uint32(0x01000193)
        counts += _counted(pairs[letters[1:] | letters[:-1]])
        counts += _counted((grams[2:] + pairs[:-1] * np.uint32(0x01000193))[letters[1:-1]])
    norm = np.sqrt(counts.sum())
    return np.sqrt(counts).astype(np.float32) / np.float32(norm) if norm else None


def _counted(grams: np.ndarray) -> np.ndarray:
    mixed = grams * np.uint32(0x9E3779B1)
    return np.bincount(mixed >> np.uint32(32 - FEATURE_BITS), minlength=1 << FEATURE_BITS)


def pack_features(x: np.ndarray) -> bytes:
    """The features that are not zero: a fraction of the vector's size."""
    places = np.flatnonzero(x)
    packed = np.empty(len(places), dtype=_PACKED)
    packed["place"], packed["value"] = len(x) - places, x[places]
    return packed.tobytes()


def unpack_features(vectors: list[bytes]) -> np.ndarray:
    """One row for each packed vector, with a constant 1 after its features."""
    x = np.zeros((len(vectors), (1 << FEATURE_BITS) + 1), dtype=np.float32)
    x[:, -1] = 1
    for row, vector in zip(x, vectors):
        packed = np.frombuffer(vector, dtype=_PACKED)
        row[(1 << FEATURE_BITS) - packed["place"].astype(np.int64)] = packed["value"]
    return x


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, steps: int = 400) -> np.ndarray:
    """Weights of a linear support vector machine (hinge loss) for rows that end with a constant 1.

    Solves the dual by accelerated projected gradient steps. Both classes weigh
    the same, whatever their sizes.
    """
    sign = np.where(positive, 1.0, -1.0)
    gram = (x @ x.T).astype(np.float64)
    gram *= sign[:, None]
    gram *= sign
    limit = cost * len(x) / 2 / np.where(positive, max(positive.sum(), 1), max((~positive).sum(), 1))
    step = 1 / np.abs(gram).sum(axis=1).max()
    alpha = ahead = np.zeros(len(x))
    for i in range(steps):
        new = np.clip(ahead + step * (1 - gram @ ahead), 0, limit)
        ahead = new + i / (i + 3) * (new - alpha)
        alpha = new
    return (x.T @ (alpha * sign)).astype(np.float32)


@dataclass
class LanguageModel:
    """Fitted machines. ``families`` maps each family to its languages."""

    families: dict[str, list[str]]
    family_weights: dict[str, np.ndarray] = field(default_factory=dict)
    pair_weights: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score from 0 to 1); ('und', 0.0) for a text without letters."""
        x = letter_features(text)
        if x is None or not self.families:
            return UNDETERMINED, 0.0

        def margin(weights: np.ndarray) -> float:
            return float(weights[:-1] @ x + weights[-1])

        margins = {f: margin(w) for f, w in self.family_weights.items()}
        family = max(margins, key=margins.get) if margins else next(iter(self.families))
        languages = self.families[family]
        votes, sums = dict.fromkeys(languages, 0), dict.fromkeys(languages, 0.0)
        for a, b in combinations(languages, 2):
            m = margin(self.pair_weights[a, b])
            votes[a if m >= 0 else b] += 1
            sums[a] += m
            sums[b] -= m
        best = max(languages, key=lambda name: (votes[name], sums[name]))
        surest = [margins[family]] if margins else []
        surest += [sums[best] / (len(languages) - 1)] if len(languages) > 1 else []
        return best, float(1 / (1 + np.exp(-2 * min(surest)))) if surest else 1.0


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def labelled_sample(docs: DataFrame, key: str, text: str, language: str, size: int) -> DataFrame:
    """(language, text) of the ``size`` rows of each language whose ids have the lowest hashes.

    Each language's row count first gives a limit for the hashes that leaves about
    four times ``size`` rows, so that the sort never sees a whole language. Texts
    are read for the ids drawn only; rows that repeat an id count one by one.
    """
    draw = F.xxhash64("id")
    lowest = Window.partitionBy("language").orderBy(draw, "id")
    labelled = docs.select(F.col(key).alias("id"), F.col(language).alias("language")).dropna()
    counts = labelled.groupBy("language").agg(F.count(F.lit(1)).alias("rows"))
    few = (
        labelled.join(F.broadcast(counts), "language")
        .filter(draw / F.lit(2.0**64) + 0.5 <= F.lit(4.0 * size) / F.col("rows"))
        .select("id", "language")
        .distinct()
    )
    ids = few.withColumn("place", F.row_number().over(lowest)).filter(F.col("place") <= size).drop("place")
    return (
        docs.select(F.col(key).alias("id"), F.col(language).alias("language"), F.col(text).alias("text"))
        .join(F.broadcast(ids), ["id", "language"])
        .withColumn("place", F.row_number().over(lowest))
        .filter(F.col("place") <= size)
        .select("language", "text")
    )


def fit_languages(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fit on at most ``sample_per_language`` rows of each language in ``docs``.

    The sample is drawn by a hash of the id, so it repeats. Rows without a
    language, an id or a letter are not used. Without any usable row the model
    knows no language and answers 'und'.
    """
    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        found = [letter_features(t) for t in texts]
        return pd.Series([None if x is None else pack_features(x) for x in found], dtype=object)

    sample = labelled_sample(docs, key, text, language, sample_per_language)
    rows = sample.select("language", features("text").alias("features")).collect()
    rows = [r for r in rows if r.features is not None]
    rows.sort(key=lambda r: (r.language, r.features))  # the same model whatever order rows arrive in
    languages = np.array([r.language for r in rows])
    x = unpack_features([r.features for r in rows])
    families: dict[str, list[str]] = {}
    for name in sorted(set(languages.tolist())):
        families.setdefault(family_of(name), []).append(name)
    model = LanguageModel(families)
    if len(families) > 1:
        for family, members in families.items():
            model.family_weights[family] = fit_svm(x, np.isin(languages, members))
    for members in families.values():
        for a, b in combinations(members, 2):
            chosen = np.isin(languages, [a, b])
            model.pair_weights[a, b] = fit_svm(x[chosen], languages[chosen] == a)
    return model


def language_column(model: LanguageModel, text: str = "text") -> Column:
    """A struct column (lang_pred, score) for the whole text."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predicted(F.col(text))
