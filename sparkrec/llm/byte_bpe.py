"""Byte-level BPE: exact encoding in linear time, and decoding by an offset table.

Encoding a piece of text takes the longest token that matches at each position
(one Aho-Corasick pass finds them all) and checks each token against the one
before it. Two neighbours are compatible when no merge would have joined bytes
across their border; the answers are kept in a table. Where the longest token
does not fit, shorter ones are tried, then the encoder steps back, never testing
a position twice from the same end. The result equals applying the merges in
order of rank.

Decoding copies all tokens' bytes from one buffer by their offsets.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

# How byte-level tokenizers cut a text before merging: contractions, then words,
# numbers and symbol runs with one leading space, then white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts in which letters are Latin and digits are ASCII, in the
# standard library's faster expressions.
_LETTERS = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
PLAIN_PIECES = rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+"
NOT_PLAIN = rf"[^\t-\r -~{_LETTERS}]"
# Encoded pieces and token pairs remembered during a task: the last ones used, up to twice as many.
KEPT_PIECES, KEPT_PAIRS = 120_000, 100_000
KEPT_PIECE_LENGTH = 64
_ROWS_AT_ONCE = 256  # encoded lists held at a time


def byte_letters() -> dict[str, str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes get the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): chr(b) for b in own} | {chr(0x100 + i): chr(b) for i, b in enumerate(others)}


class _Recent(dict):
    """Results computed on demand. A full dictionary makes way for a new one, which takes over what is used again."""

    def __init__(self, compute: Callable, size: int) -> None:
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key: str | tuple[str, str]):
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        if len(key) <= KEPT_PIECE_LENGTH:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found

    def release(self) -> None:
        self.older = {}
        self.clear()


class ByteBpe:
    """A byte-level BPE tokenizer from the JSON text of its vocabulary file.

    Inside, bytes are kept as strings of Latin-1 characters.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        letters = str.maketrans(byte_letters())
        self.ids = {token.translate(letters): i for token, i in spec["model"]["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.parts: dict[str, tuple[str, str]] = {}
        self.ranks: dict[tuple[str, str], int] = {}
        for rank, (a, b) in enumerate(merges):
            a, b = a.translate(letters), b.translate(letters)
            self.ranks.setdefault((a, b), rank)
            self.parts.setdefault(a + b, (a, b))
        self.matches = ahocorasick.Automaton()
        # A node's branches are searched in the order they were added: common ones first.
        for token in sorted(self.ids, key=lambda t: (len(t) == 1, self.ids[t])):
            self.matches.add_word(token, token)
        self.matches.make_automaton()
        self.packed = {token: i.to_bytes(4, "little") for token, i in self.ids.items()}
        self.pairs = _Recent(self.compatible, KEPT_PAIRS)
        self.pieces = _Recent(self.encode_piece, KEPT_PIECES)
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.added = {t: np.array([i], dtype="<u4").tobytes() for t, i in added.items()}
        by_length = sorted(added, key=len, reverse=True)
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")").split if added else None
        self.find_any, self.find_plain = regex.compile(PIECES).findall, re.compile(PLAIN_PIECES).findall
        self.not_plain = re.compile(NOT_PLAIN).search

        names = {i: t.encode("latin-1") for t, i in self.ids.items()} | {i: t.encode() for t, i in added.items()}
        tokens = [names.get(i, b"") for i in range(max(names) + 1)]
        self.offsets = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
        self.buffer = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def release(self) -> None:
        """Forget what texts have left behind, so that an idle worker holds the vocabulary only."""
        self.pairs.release()
        self.pieces.release()

    def compatible(self, pair: tuple[str, str]) -> bool:
        """Whether the merges leave a border between these two tokens."""
        # Undo the merges on both sides of the border, latest first. A merge across
        # it would have come first if it ranks before what happened next on either
        # side; of equal ranks the leftmost comes first.
        never = len(self.ranks)
        (a, b), a_until, b_until = pair, never, never
        while True:
            across = self.ranks.get((a, b), never)
            if across < a_until and across <= b_until and across < never:
                return False
            a_made = self.ranks[self.parts[a]] if a in self.parts else -1
            b_made = self.ranks[self.parts[b]] if b in self.parts else -1
            if a_made < 0 and b_made < 0:
                return True
            if b_made >= a_made:
                b, b_until = self.parts[b][0], b_made
            else:
                a, a_until = self.parts[a][1], a_made

    def next_shorter(self, token: str) -> str:
        """The longest token that ``token`` begins with, itself excluded; empty if there is none."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), "")

    def find_pieces(self, text: str) -> list[str]:
        return self.find_any(text) if self.not_plain(text) else self.find_plain(text)

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of a piece, packed."""
        if not piece.isascii():
            piece = piece.encode().decode("latin-1")
        longest = [""] * (len(piece) + 1)
        for end, token in self.matches.iter(piece):  # by end: the last one kept for a start is the longest
            longest[end - len(token) + 1] = token
        pairs, size = self.pairs, len(piece)
        tokens: list[str] = []
        at, dead, last, token = 0, bytearray(size + 1), "", longest[0]
        while at < size:
            while token:
                if not dead[at + len(token)] and (not last or pairs[last, token]):
                    break
                token = self.next_shorter(token)
            if token:
                tokens.append(token)
                at += len(token)
                last, token = token, longest[at]
            else:  # nothing fits here: this position is no border
                dead[at] = 1
                token = tokens.pop()
                at -= len(token)
                last = tokens[-1] if tokens else ""
        return b"".join([self.packed[t] for t in tokens])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the strings of added tokens become those tokens."""
        parts = self.split_added(text) if self.split_added else [text]
        encoded = [
            self.added[part] if i % 2 else b"".join(map(self.pieces.__getitem__, self.find_pieces(part)))
            for i, part in enumerate(parts)
        ]
        return np.frombuffer(b"".join(encoded), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        out = []
        for part in range(0, len(ids), 1 << 14):
            some = ids[part : part + (1 << 14)]
            starts, sizes = self.offsets[some], self.offsets[some + np.uint32(1)] - self.offsets[some]
            shift = np.repeat(starts - np.cumsum(sizes, dtype=np.int32) + sizes, sizes)
            out.append(self.buffer[shift + np.arange(len(shift), dtype=np.int32)].tobytes())
        return b"".join(out).decode(errors="replace")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ByteBpe:
    bpe = ByteBpe(definition)
    gc.freeze()  # its tables stay: keep them out of later garbage collections
    return bpe


@contextmanager
def tokenizer(definition: str) -> Iterator[ByteBpe]:
    """The tokenizer of a vocabulary file's text, built once per Python process, for the length of a task."""
    bpe = _tokenizer(definition)
    try:
        yield bpe
    finally:
        bpe.release()


def round_trip(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_tokens, ids_sha256, decoded_sha256.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the text decoded from them, in UTF-8. Null texts count as
    empty. ``definition`` is the vocabulary file's text.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with tokenizer(definition) as bpe:
            for texts in batches:
                rows = []
                for value in texts:
                    ids = bpe.encode(value or "")
                    decoded = bpe.decode(ids).encode()
                    rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(key), coded(F.col(text)).alias("coded")).select(key, "coded.*")


def encode_documents(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text in an added column ``ids``, which replaces one of that name.

    Null and empty texts have no tokens: their lists are empty.
    """
    docs = docs.drop(ids)
    schema = StructType([*docs.schema.fields, StructField(ids, ArrayType(IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tokenizer(definition) as bpe:
            for batch in batches:
                for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                    rows = batch.slice(at, _ROWS_AT_ONCE)
                    found = [bpe.encode(value or "") for value in rows.column(text).to_pylist()]
                    offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(offsets, np.concatenate(found).view(np.int32))
                    yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=schema.names)

    return docs.mapInArrow(encoded, schema)


def decode_documents(docs: DataFrame, definition: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of each list of token ids in an added column ``text``."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with tokenizer(definition) as bpe:
            for lists in batches:
                yield pd.Series([None if x is None else bpe.decode(np.asarray(x, dtype=np.uint32)) for x in lists], dtype=object)

    return docs.withColumn(text, decoded(F.col(ids)))
