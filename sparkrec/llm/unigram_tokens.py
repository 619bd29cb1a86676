"""Counting the tokens of a unigram vocabulary without building them.

A unigram tokenizer cuts a text into the pieces with the highest total score.
One Aho-Corasick pass lists every piece that ends at each position; dynamic
programming then carries only the best score and the number of pieces. Of equal
scores the longest last piece wins, as in the tokenizers library.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in vocabularies
UNKNOWN_PENALTY = 10.0
KEPT_WORDS = 1_000_000
KEPT_WORD_CHARS = 64


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with scores. Unknown characters count one token for each UTF-8 byte with
    ``byte_fallback``, else one token for each run of them."""

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = True


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces and scores of a sentencepiece model file, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = tuple((model.id_to_piece(i), model.get_score(i)) for i in plain)
    return Vocabulary(pieces, any(model.is_byte(i) for i in ids))


class TokenCounter(dict):
    """Token counts of words, filled on demand and emptied when full."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.byte_fallback = vocabulary.byte_fallback
        self.unknown = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        # Where no piece continues from a letter into a space, words don't affect each other.
        crossing = regex.compile(f"[^{SPACE}]{SPACE}").search
        whole = any(crossing(piece) for piece, _ in vocabulary.pieces)
        self.words = (lambda text: [text]) if whole else regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall

    def __missing__(self, word: str) -> int:
        found = self.count_word(word)
        if len(word) <= KEPT_WORD_CHARS:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = found
        return found

    def count_word(self, word: str) -> int:
        size = len(word)
        best: list[float | None] = [0.0] + [None] * size
        tokens = [0] * (size + 1)
        in_unknown = bytearray(size + 1)  # whether the best way here ends with an unknown character
        done = 0

        def close(end: int) -> None:
            """Fill positions up to ``end``; an unknown character steps in where no piece of its length did."""
            nonlocal done
            while done < end:
                done += 1
                if not single[done]:
                    score = best[done - 1] + self.unknown
                    if best[done] is None or score > best[done]:
                        best[done] = score
                        more = len(word[done - 1].encode()) if self.byte_fallback else not in_unknown[done - 1]
                        tokens[done] = tokens[done - 1] + more
                        in_unknown[done] = 1

        single = bytearray(size + 1)
        for last, (length, score) in self.matches.iter(word):  # by end, longest first
            end = last + 1
            close(end - 1)
            single[end] |= length == 1
            total = best[end - length] + score
            if best[end] is None or total > best[end]:
                best[end], tokens[end] = total, tokens[end - length] + 1
        close(size)
        return tokens[size]

    def count(self, text: str | None) -> int:
        """Tokens of a text; spaces are marked and one is put before it. An empty text has none."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.words(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=2)
def counter(vocabulary: Vocabulary) -> TokenCounter:
    """The counter of a vocabulary, built once per Python process."""
    built = TokenCounter(vocabulary)
    gc.freeze()  # its tables stay: keep them out of later garbage collections
    return built


def token_count(vocabulary: Vocabulary, text: str = "text") -> Column:
    """The number of tokens of each whole text; 0 for null and empty texts."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(vocabulary).count
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return counted(F.col(text))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens) for every document."""
    return docs.select(F.col(key), token_count(vocabulary, text).alias("n_tokens"))
