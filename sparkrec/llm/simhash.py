"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint bit is 1 if it is set in over half of the 64-bit hashes of the
text's word shingles. Documents link when their fingerprints differ in at most
``radius`` bits, and linked documents form groups.

BK-trees find the links: each child hangs from its parent by their Hamming
distance, so a search follows only the edges within the radius. One tree over
all fingerprints would neither fit a task nor a broadcast. So distinct
fingerprints are dealt to shards by pigeonhole: of ``radius + 1`` parts of the
bits, two linked fingerprints agree on at least one. A shard with more than
``tree_size`` fingerprints is dealt again by parts of its remaining bits, so a
large group of near copies never lands in one tree, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.config import checkpointed
from sparkrec.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 2
TREE_SIZE = 20_000
_SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # on bytes: only A-Z, only ASCII white space
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS):
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(F.col(text))


def part_masks(free: int, parts: int) -> list[int]:
    """The set bits of ``free``, cut into ``parts`` masks of about equal size."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    return [sum(bits[i * len(bits) // parts : (i + 1) * len(bits) // parts]) for i in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


class BKTree:
    """Integers in a tree whose edges carry the Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node, children = self.root
        while (distance := (node ^ value).bit_count()) in children:
            node, children = children[distance]
        children[distance] = (value, {})

    def within(self, value: int, radius: int) -> Iterator[int]:
        found = [self.root] if self.root else []
        while found:
            node, children = found.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            for edge in range(max(0, distance - radius), distance + radius + 1):
                if edge in children:
                    found.append(children[edge])


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the same values as all links within the shard do, one fewer than values at most."""
    tree, leader = BKTree(), {v: v for v in values}

    def top(v: int) -> int:
        while leader[v] != v:
            leader[v] = v = leader[leader[v]]
        return v

    for value in values:
        for near in tree.within(value, radius):
            if (a := top(value)) != (b := top(near)):
                leader[a] = b
                yield value, near
        tree.add(value)


def _link_shards(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of each run of rows with one shard; rows come sorted by shard."""
    shard, values = None, []

    def links() -> list[tuple[int, int]]:
        return list(shard_links(values, radius)) if len(values) > 1 else []

    for batch in batches:
        found = []
        part, key, prints = (batch.column(i).to_numpy() for i in range(3))
        cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(key) != 0)) + 1
        for at, end in zip([0, *cuts], [*cuts, len(prints)]):
            if end == at:
                continue
            now = (int(part[at]), int(key[at]))
            if now != shard:
                found += links()
                shard, values = now, []
            values += (prints[at:end].view(np.uint64)).tolist()
        yield _as_batch(found)
    yield _as_batch(links())


def _as_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """(a, b) links between distinct fingerprints (column ``fingerprint``), enough to connect all within ``radius``."""
    whole = (1 << 64) - 1
    masks = part_masks(whole, radius + 1)
    shards = prints.withColumn("part", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])))
    links = None
    while True:
        shards = shards.withColumn("shard", F.col("fingerprint").bitwiseAND(F.col("part")))
        sizes = shards.groupBy("part", "shard").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > 1)
        sized = checkpointed(shards.join(sizes, ["part", "shard"]).select("part", "shard", "fingerprint", "size"))
        # Once few bits are free, a shard is small by itself.
        last = min(64 - m.bit_count() for m in masks) <= max(radius + 1, tree_size.bit_length() - 1)
        fits = sized if last else sized.filter(F.col("size") <= tree_size)
        found = (
            fits.select("part", "shard", "fingerprint")
            .repartition("part", "shard")
            .sortWithinPartitions("part", "shard", "fingerprint")
            .mapInArrow(lambda batches: _link_shards(batches, radius), "a long, b long")
        )
        links = found if links is None else links.unionByName(found)
        if last or (large := sized.filter(F.col("size") > tree_size)).isEmpty():
            return links
        finer = {m: [m | p for p in part_masks(whole & ~m, radius + 1)] for m in masks}
        masks = sorted({m for ms in finer.values() for m in ms})
        parts = F.create_map(*[x for m, ms in finer.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(n)) for n in ms]))])
        shards = large.select("fingerprint", F.explode(parts[F.col("part")]).alias("part"))


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """One row per document: key, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id reachable by links, its own included.
    Null and empty texts have fingerprint 0 and link like any other. Rows without
    an id count in a group but never name it. No documents give no rows.
    """
    printed = checkpointed(docs.select(F.col(key).alias("id"), fingerprint_column(text, shingle_words).alias("fingerprint")))
    lowest = checkpointed(printed.groupBy("fingerprint").agg(F.min("id").alias("low")))
    linked = connected_components(fingerprint_links(lowest.select("fingerprint"), radius, tree_size), "a", "b")
    grouped = lowest.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns unchanged.

    The document with the group's smallest id stays. Rows that share an id stay or
    go together, and rows without an id always stay.
    """
    found = near_duplicates(docs.filter(F.col(key).isNotNull()), key, text, **options)
    dropped = found.groupBy(key).agg(F.max(F.col(key) == F.col("component_id")).alias("stays")).filter(~F.col("stays"))
    return docs.join(dropped.select(key), key, "left_anti").select(*docs.columns)
