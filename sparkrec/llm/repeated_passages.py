"""Removing passages that occur more than once, with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
else, in the same or another document. Suffix arrays find such strings, but only
where a repeat is possible, and each text is only compared with those that can
share it:

1. Every window of ``length`` bytes is labelled with its anchor, the piece of it
   with the smallest hash. Equal windows have equal anchors. Neighbouring windows
   with one anchor form a segment, about one for each half ``SPREAD`` bytes.
2. Segments with an anchor of their own repeat nothing. Of the others, one copy of
   each different segment goes to the shard of its anchor, with its number of copies.
3. There a suffix array (Larsson and Sadakane's refinement) and the common prefixes
   of its neighbours (Kasai) tell which windows occur twice. What they say of a segment
   holds for all its copies.
4. An anchor with very many different segments has them spread over several
   shards. Windows that one shard can't settle are merged by digest: sorted lists
   of all shards, binary searches for each other's entries.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.config import checkpointed

LENGTH = 400
SPREAD = 257  # windows of neighbouring starts among which an anchor is shared, at most
SHARD_BYTES = 1 << 20
MERGE_ROWS = 200_000
_STARTS_AT_ONCE = 1 << 17
_POSITION = (1 << 28) - 1


# ------------------------------------------------------------------- segments


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the 256 bytes, and the powers of an odd base and of its inverse, modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    values = np.random.default_rng(3).integers(0, 1 << 63, 256, dtype=np.uint64)

    def powers(b: int) -> np.ndarray:
        factors = np.full(size, b, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return values, powers(base), powers(pow(base, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def segments(data: np.ndarray, borders: np.ndarray, length: int = LENGTH, spread: int = SPREAD) -> tuple[np.ndarray, ...]:
    """(text, first start, last start, anchor hash, content hash) of every segment.

    ``data`` holds the bytes of many texts, text i those between ``borders[i]`` and the
    next border. Starts count from the beginning of their text.
    """
    spread = min(spread, length)
    piece = length - spread + 1
    values, powers, inverse = _powers(_STARTS_AT_ONCE + length + 1)
    begins, ends = borders[:-1], borders[1:]
    long = ends - begins >= length
    # Windows between a text's last one and the next text's first one hold parts of several texts.
    cuts = np.sort(np.concatenate([begins[long], ends[long] - length + 1]))
    found = [(np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),) * 2]
    for offset in range(borders[0], borders[-1] - length + 1, _STARTS_AT_ONCE):
        part = data[offset : min(offset + _STARTS_AT_ONCE + length - 1, borders[-1])]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * powers[: len(part)], out=sums[1:])
        hashes = _mixed((sums[piece:] - sums[:-piece]) * inverse[: len(sums) - piece])
        # The smallest hash of each window, the leftmost of equal ones.
        smallest = (hashes & np.uint64(~_POSITION & (1 << 64) - 1)) | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered * 2 <= spread:
            smallest = np.minimum(smallest[:-covered], smallest[covered:])
            covered *= 2
        if covered < spread:
            smallest = np.minimum(smallest[: covered - spread], smallest[spread - covered :])
        anchor = (smallest & np.uint64(_POSITION)).astype(np.int64)
        new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new[cuts[slice(*np.searchsorted(cuts, [offset, offset + len(anchor)]))] - offset] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(anchor)) - 1
        text = np.searchsorted(begins, first + offset, "right") - 1
        inside = first + offset + length <= ends[text]
        text, first, last = text[inside], first[inside], last[inside]
        content = _mixed((sums[last + length] - sums[first]) * inverse[first])
        place = (anchor[first] - first).astype(np.uint64)
        moved = offset - begins[text]
        found.append((text, first + moved, last + moved, hashes[anchor[first]], content + place))
    return tuple(np.concatenate(column) for column in zip(*found))


def _segment_rows(batches: Iterator[pa.RecordBatch], length: int, spread: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        _, borders, data = texts.buffers()
        if not data:
            continue
        borders = np.frombuffer(borders, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        text, first, last, anchor, content = segments(np.frombuffer(data, dtype=np.uint8), borders, length, spread)
        columns = [batch.column(0).to_numpy()[text], first.astype(np.int32), last.astype(np.int32), anchor.view(np.int64), content.view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "first", "last", "anchor", "content"])


# -------------------------------------------------------------- suffix arrays


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of up to 2^21 - 2 bytes and its inverse, by prefix doubling.

    Only suffixes that still share their place are sorted again, by the places of
    the suffixes that follow after the part already compared. Suffix and places are
    packed into one integer, so that a plain sort does it.
    """
    n, bits = len(data), np.uint64(21)
    low = np.uint64((1 << 21) - 1)
    depth = 5
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(depth, dtype=np.uint64)])
    keys = np.zeros(n, dtype=np.uint64)
    for i in range(depth):
        keys = keys * np.uint64(257) + padded[i : n + i]
    order = np.sort(keys << bits | np.arange(n, dtype=np.uint64))
    slots = np.arange(n)
    rank = np.zeros(n + 1, dtype=np.int64)  # 1 + first slot of the group; 0 behind the end
    suffixes = np.zeros(n, dtype=np.int64)
    while True:
        at, group = (order & low).astype(np.int64), order >> bits
        suffixes[slots] = at
        starts = np.concatenate([[True], group[1:] != group[:-1]])
        rank[at] = slots[np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))] + 1
        shared = ~(starts & np.concatenate([starts[1:], [True]]))
        if not shared.any():
            return suffixes, rank[:n] - 1
        at, slots = at[shared], slots[shared]
        following = rank[np.minimum(at + depth, n)]
        order = np.sort((rank[at].astype(np.uint64) << bits | following.astype(np.uint64)) << bits | at.astype(np.uint64))
        depth *= 2


def common_prefixes(data: np.ndarray, suffixes: np.ndarray, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Common prefix of each suffix in ``starts`` (ascending) with the one before it in order.

    If a suffix shares its first byte with its neighbour, and the next suffix's neighbour
    is the one that follows there, the next one shares a byte less. Only the others are
    compared, eight bytes at a time. Each start lies in a piece that ends with 0xFF.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    others = np.where(places[starts] > 0, suffixes[places[starts] - 1], len(data))
    padded = np.concatenate([data, np.full(16, 0xFF, dtype=np.uint8)])
    alike = data[starts] == padded[others]
    follows = (np.diff(starts) == 1) & (np.diff(others) == 1) & alike[:-1]
    compared = np.flatnonzero(np.concatenate([[True], ~follows]))
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view("<u8")[:, 0]

    shared = np.zeros(len(compared), dtype=np.int64)
    left = np.flatnonzero(alike[compared])
    ours, theirs = starts[compared[left]], others[compared[left]]
    while len(left):
        differing = words[ours] ^ words[theirs]
        ended = differing != 0
        lowest = differing[ended] & (~differing[ended] + np.uint64(1))  # the lowest differing bit
        shared[left[ended]] += np.log2(lowest.astype(np.float64)).astype(np.int64) >> 3
        left, ours, theirs = left[~ended], ours[~ended] + 8, theirs[~ended] + 8
        shared[left] += 8
    return np.repeat(shared + compared, np.diff(np.append(compared, len(starts)))) - np.arange(len(starts))


def shard_windows(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece and each window start in it: a number that equal windows share."""
    # 0xFF is no byte of UTF-8: with a number behind it, no match runs on into the next piece.
    data = np.frombuffer(b"".join(p + b"\xff" + i.to_bytes(3, "big") for i, p in enumerate(pieces)), dtype=np.uint8)
    sizes = np.array([len(p) for p in pieces])
    counts = sizes - length + 1
    ends = np.cumsum(counts)
    starts = np.arange(ends[-1]) + np.repeat(np.cumsum(sizes + 4) - sizes - 4 - ends + counts, counts)
    suffixes, places = suffix_array(data)
    new = np.ones(len(data), dtype=bool)
    new[places[starts]] = common_prefixes(data, suffixes, places, starts) < length
    window = np.cumsum(new)[places[starts]]
    return np.split(window, ends[:-1])


def _settle(rows: list[dict], length: int, lists: int) -> Iterator[tuple]:
    """Runs of repeated window starts in one shard's segments, and lists for the merge.

    A run is (doc, first, last), or (None, first, last, anchor, content) for a segment with
    several copies, counted from its first window. Segments of anchors that other shards hold too add each different window's
    digest to one of ``lists`` sorted lists: (list, digests, docs, starts), with a
    start of -1 for windows that are settled already.
    """
    shard = shard_windows([r["piece"] for r in rows], length)
    copies = np.zeros(max(w.max() for w in shard) + 1, dtype=np.int64)
    for row, windows in zip(rows, shard):
        np.add.at(copies, windows, row["copies"])
    told, open_windows = set(), []
    nothing = (None,) * 4
    for row, windows in zip(rows, shard):
        repeated = copies[windows] > 1
        edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated, [0]])))
        for a, b in edges.reshape(-1, 2).tolist():
            if row["copies"] == 1:
                yield row["doc"], row["first"] + a, row["first"] + b - 1, None, None, *nothing
            else:
                yield None, a, b - 1, row["anchor"], row["content"], *nothing
        if row["split"]:
            for i, window in enumerate(windows.tolist()):
                if window not in told:
                    told.add(window)
                    digest = hashlib.blake2b(row["piece"][i : i + length], digest_size=16).digest()
                    open_windows.append((digest, row["doc"], -1 if repeated[i] else row["first"] + i))
    for number, found in groupby(sorted(open_windows), lambda w: int.from_bytes(w[0][:4], "big") * lists >> 32):
        digests, docs, starts = zip(*found)
        yield None, None, None, None, None, number, b"".join(digests), docs, starts


_SETTLED = (
    "doc long, first int, last int, anchor long, content long, "
    "list int, digests binary, docs array<long>, starts array<int>"
)


def _settle_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int, lists: int
) -> Iterator[pa.RecordBatch]:
    """Fill shards with whole (anchor, part) groups; rows come sorted by these."""
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    types += [pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = [column.split()[0] for column in _SETTLED.split(", ")]
    shard, size, now = [], 0, None

    def settled() -> pa.RecordBatch:
        columns = list(zip(*_settle(shard, length, lists))) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for batch in batches:
        for row in batch.to_pylist():
            group = row["anchor"], row["part"]
            if group != now and size >= shard_bytes:
                yield settled()
                shard, size = [], 0
            now = group
            shard.append(row)
            size += len(row["piece"])
    if shard:
        yield settled()


def _merge(lists: pd.DataFrame) -> pd.DataFrame:
    """The open windows that another shard's list holds too, by binary search in the sorted digests."""
    digests = np.concatenate([np.frombuffer(d, dtype="S16") for d in lists["digests"]])
    docs, starts = np.concatenate(lists["docs"].to_list()), np.concatenate(lists["starts"].to_list())
    ordered = np.sort(digests)
    times = np.searchsorted(ordered, digests, "right") - np.searchsorted(ordered, digests, "left")
    again = (times > 1) & (starts >= 0)
    return pd.DataFrame({"doc": docs[again], "first": starts[again], "last": starts[again]})


# --------------------------------------------------------------------- the job


def repeated_windows(
    docs: DataFrame, length: int = LENGTH, spread: int = SPREAD, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """(doc, first, last): runs of window starts whose ``length`` bytes also start elsewhere.

    ``docs`` has the columns doc (unique integers) and text, both without nulls.
    """
    found = checkpointed(
        docs.select("doc", "text").mapInArrow(
            lambda batches: _segment_rows(batches, length, spread),
            "doc long, first int, last int, anchor long, content long",
        )
    )
    different = found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "first", "last")).alias("copy")
    )
    anchors = different.groupBy("anchor").agg(F.sum("copies").alias("total"), F.count(F.lit(1)).alias("kinds"))
    shared = checkpointed(different.join(anchors.filter("total > 1"), "anchor"))

    per_part = shard_bytes // (4 * length)
    parts = F.ceil(F.col("kinds") / per_part)
    part = F.pmod(F.xxhash64("content"), parts).alias("part")
    names = ["copies", "anchor", "content", "split", "part"]
    pieces = (
        shared.select("copy.*", "copies", "anchor", "content", (parts > 1).alias("split"), part)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("first", "last", *names)).alias("pieces"))
    )
    split_windows = F.sum(F.when(parts > 1, F.col("copy.last") - F.col("copy.first") + 1))
    lists = math.ceil((shared.agg(split_windows).first()[0] or 1) / MERGE_ROWS)
    cut = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("last") - F.col("first") + length)
    windows = checkpointed(
        docs.select("doc", "text")
        .join(pieces, "doc")
        .select("doc", "text", F.explode("pieces").alias("p"))
        .select("doc", "text", "p.*")
        .select("doc", "first", *names, cut.alias("piece"))
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(lambda batches: _settle_shards(batches, length, shard_bytes, lists), _SETTLED)
    )
    columns = ["doc", "first", "last"]
    settled = windows.filter("doc is not null").select(*columns)
    of_copies = windows.filter("anchor is not null").selectExpr("anchor", "content", "first AS start", "last AS stop")
    copied = found.join(of_copies, ["anchor", "content"]).selectExpr("doc", "first + start AS first", "first + stop AS last")
    open_windows = windows.filter("list is not null").select("list", "digests", "docs", "starts")
    merged = open_windows.groupBy("list").applyInPandas(_merge, "doc long, first int, last int")
    return copied.unionByName(settled).unionByName(merged)


def _spans(runs: list, length: int) -> list[tuple[int, int]]:
    """Maximal byte spans covered by the windows that start in ``runs``."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in runs):
        if spans and first <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], last + length)
        else:
            spans.append((first, last + length))
    return spans


def remove_repeats(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = LENGTH,
    spread: int = SPREAD,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """One row per document: key, kept (the bytes that stay), n_bytes, n_removed, n_spans.

    Texts are judged as UTF-8 bytes, as they come in; ``n_spans`` counts the maximal
    removed runs. Null texts count as empty. Ids are integers that tell documents
    apart; rows without an id go by a hash of their text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    named = docs.select(F.col(key).alias("id"), whole.alias("text"))
    named = named.withColumn("doc", F.coalesce(F.col("id").cast("long"), F.xxhash64("text")))
    runs = repeated_windows(named, length, spread, shard_bytes)
    per_document = runs.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for value, found in zip(texts, runs):
            data, kept, at = value.encode(), [], 0
            spans = _spans(found, length) if found is not None else []
            for start, stop in spans:
                kept.append(data[at:start])
                at = stop
            kept = b"".join([*kept, data[at:]])
            rows.append((kept, len(data), len(data) - len(kept), len(spans)))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = named.join(per_document, "doc", "left")
    return joined.select(F.col("id").alias(key), cut("text", "runs").alias("cut")).select(key, "cut.*")
