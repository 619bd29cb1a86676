"""Fill-in-the-middle: texts cut in three and put in another order for training.

A text becomes prefix, middle and suffix, and the middle moves to the end, so that
a model learns to write what is missing between two known parts. Cuts are counted
in code points, while texts are UTF-8 bytes. Where a code point begins is answered
by a learned index: straight segments predict the byte offset of every boundary
within an error bound, and a stored residual of one byte corrects each prediction.
A text of one-byte characters needs one segment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
# Of 100 texts, how many are cut, and how many of these start with their suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
MOST_ERROR = 127  # residuals fit one signed byte


@dataclass
class BoundaryIndex:
    """Byte offsets of all code points of a text, and of its end."""

    knots: np.ndarray  # where segments meet: numbers of code points
    offsets: np.ndarray  # the byte offsets there
    residuals: np.ndarray  # what each prediction lacks

    @classmethod
    def fit(cls, boundaries: np.ndarray) -> BoundaryIndex:
        """Halve segments until none is off by more than ``MOST_ERROR`` bytes anywhere."""
        places = np.arange(len(boundaries))
        knots = np.unique([0, len(boundaries) - 1])
        while True:
            index = cls(knots, boundaries[knots], np.zeros(0, dtype=np.int8))
            residuals = boundaries - index.predict(places)
            wrong = np.flatnonzero(np.abs(residuals) > MOST_ERROR)
            if not len(wrong):
                index.residuals = residuals.astype(np.int8)
                return index
            left = np.unique(np.searchsorted(knots, wrong, "right")) - 1
            knots = np.union1d(knots, (knots[left] + knots[left + 1]) // 2)

    def predict(self, places: np.ndarray) -> np.ndarray:
        if len(self.knots) == 1:
            return np.full(len(places), self.offsets[0])
        left = np.minimum(np.searchsorted(self.knots, places, "right"), len(self.knots) - 1) - 1
        width, rise = np.diff(self.knots), np.diff(self.offsets)
        return self.offsets[left] + (places - self.knots[left]) * rise[left] // width[left]

    def offset(self, places: np.ndarray) -> np.ndarray:
        """The exact byte offsets of the code points with these numbers."""
        return self.predict(places) + self.residuals[places]


def boundaries(data: bytes) -> np.ndarray:
    """Where code points begin in UTF-8 bytes, and where the last one ends."""
    codes = np.frombuffer(data, dtype=np.uint8)
    return np.append(np.flatnonzero((codes & 0xC0) != 0x80), len(codes))


@dataclass
class Transformed:
    form: str  # 'plain', 'psm' (prefix, suffix, middle) or 'spm'
    n_chars: int
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def transform(text: str, draws: tuple[int, int, int, int], cut_percent: int, suffix_first_percent: int) -> Transformed:
    """One text, cut and ordered as four random numbers say."""
    data = text.encode()
    bounds = boundaries(data)
    n = len(bounds) - 1
    if not n or draws[2] % 100 >= cut_percent or any(m in text for m in MARKERS):
        return Transformed("plain", n, None, None, text)
    cuts = np.sort([draws[0] % (n + 1), draws[1] % (n + 1)])
    a, b = BoundaryIndex.fit(bounds).offset(cuts).tolist()
    prefix, middle, suffix = (part.decode() for part in (data[:a], data[a:b], data[b:]))
    prefix_chars, middle_chars = int(cuts[0]), int(cuts[1] - cuts[0])
    if draws[3] % 100 < suffix_first_percent:
        return Transformed("spm", n, prefix_chars, middle_chars, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}")
    return Transformed("psm", n, prefix_chars, middle_chars, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}")


def draws(seed: int, key: object) -> tuple[int, int, int, int]:
    """Four numbers below 2^32 that depend on the seed and the key alone; a null key counts as empty."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    cut_percent: int = CUT_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """One row per document: key, form, n_chars, prefix_chars, middle_chars, output.

    Both cuts fall between any two code points with equal chance, so that each part
    may be empty. Empty and null texts, and those that contain a marker themselves,
    stay as they are (``form`` is 'plain', and they have no parts). Another ``seed``
    gives other cuts; rows that repeat a key are cut by the same draws.
    """

    @F.pandas_udf("form string, n_chars long, prefix_chars long, middle_chars long, output string")
    def transformed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for keys, texts in batches:
            rows = [
                transform(value or "", draws(seed, k), cut_percent, suffix_first_percent)
                for k, value in zip(keys, texts)
            ]
            yield pd.DataFrame(
                {
                    "form": [r.form for r in rows],
                    "n_chars": [r.n_chars for r in rows],
                    "prefix_chars": pd.array([r.prefix_chars for r in rows], dtype="Int64"),
                    "middle_chars": pd.array([r.middle_chars for r in rows], dtype="Int64"),
                    "output": [r.output for r in rows],
                }
            )

    cut = transformed(F.col(key).cast("string"), F.col(text)).alias("transformed")
    return docs.select(F.col(key), cut).select(key, "transformed.*")


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` started from."""
    # No marker's first character occurs again in a marker, so none can arise where parts meet.
    parts = F.split(output, "|".join(MARKERS), -1)
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )
