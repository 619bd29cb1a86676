"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are scaled to length 1. Each of several tables projects them on random
Gaussian directions and cuts every projection into steps of a fixed width; near
vectors fall into the same bucket of at least one table with high probability.
Within a bucket the exact cosine decides, in double precision. The more vectors there
are, the more projections a table has, so that work grows little faster than the input.

Equal vectors are compared once. Buckets emit no pairs: for each vector they give
the number of links that no earlier table has seen, and enough links to join
what is connected. Buckets over ``block`` vectors are compared block by block, in
tasks of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.config import checkpointed
from sparkrec.llm.components import connected_components

MIN_COSINE = 0.93
# The probability of finding a link at the lowest cosine; nearer vectors are found more surely.
FOUND = 0.93
WIDTH = 2.0
# At most about this many unrelated vectors share a bucket.
UNRELATED = 64
BLOCK = 2048
# Buckets up to this size are compared many at a time.
SMALL_BUCKET = 32
_SEED = 7


def same_step(cosine: float, width: float) -> float:
    """The probability that one projection puts two unit vectors into the same step."""
    steps = width / math.sqrt(2 - 2 * cosine)
    return math.erf(steps / math.sqrt(2)) - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-(steps**2) / 2))


def table_sizes(vectors: int, min_cosine: float, found: float, width: float) -> tuple[int, int]:
    """The number of tables, and of projections in each, for so many vectors.

    Each projection parts about half of the unrelated vectors, so buckets stay small
    however many vectors there are. It also parts some near ones; more tables make up for it.
    """
    projections = max(1, math.ceil(math.log(max(vectors, 1) / UNRELATED) / -math.log(same_step(0, width))))
    missed = 1 - same_step(min_cosine, width) ** projections
    return max(1, math.ceil(math.log(1 - found) / math.log(missed))), projections


def comparable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    x = vectors.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def bucket_hashes(vectors: np.ndarray, tables: int, projections: int, width: float) -> np.ndarray:
    """One hash of ``projections`` steps for each vector and table."""
    rng = np.random.default_rng([_SEED, vectors.shape[1]])
    directions = rng.standard_normal((vectors.shape[1], tables * projections))
    offsets = rng.uniform(0, width, tables * projections)
    steps = np.floor((_unit(vectors) @ directions + offsets) / width).astype(np.int64)
    mixers = rng.integers(1, 1 << 62, projections) | 1
    return (steps.reshape(len(vectors), tables, projections) * mixers).sum(axis=2)


def hash_column(vector: str, tables: int, projections: int, width: float) -> Column:
    @F.pandas_udf("array<long>")
    def hashes(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for _, same_size in vectors.groupby(vectors.map(len)):
            found = bucket_hashes(np.stack(same_size.to_list()), tables, projections, width)
            for at, row in zip(same_size.index, found):
                out[at] = row
        return out

    return hashes(F.col(vector))


Rows = dict[str, np.ndarray]  # of some vectors: id, size, hashes, unit
Links = Iterator[tuple[int, int, int | None]]


class _Tally:
    """Links between some vectors, reported as each vector's number and as few links as connect the same."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.ids, self.sizes = ids, sizes
        self.linked, self.leader = np.zeros(len(ids), dtype=np.int64), list(range(len(ids)))

    def _top(self, v: int) -> int:
        leader = self.leader
        while leader[v] != v:
            leader[v] = v = leader[leader[v]]
        return v

    def add(self, a: np.ndarray, b: np.ndarray) -> Links:
        """Count links from ``a`` to ``b``; yields (id, 0, peer) where they connect something new."""
        np.add.at(self.linked, a, self.sizes[b])
        np.add.at(self.linked, b, self.sizes[a])
        for x, y in zip(a.tolist(), b.tolist()):
            if (p := self._top(x)) != (q := self._top(y)):
                self.leader[p] = q
                yield int(self.ids[x]), 0, int(self.ids[y])

    def totals(self) -> Links:
        """(id, vectors linked to it, None)"""
        for x in np.flatnonzero(self.linked):
            yield int(self.ids[x]), int(self.linked[x]), None


def _block_links(left: Rows, right: Rows | None, table: int, min_cosine: float) -> Links:
    """Links within ``left``, or between it and ``right``, that no earlier table has shown."""
    other = right or left
    shift = len(left["id"]) if right else 0
    tally = _Tally(*(np.concatenate([left[c], right[c]]) if right else left[c] for c in ("id", "size")))
    for at in range(0, len(left["id"]), 256):
        near = left["unit"][at : at + 256] @ other["unit"].T >= min_cosine
        if not right:
            near &= np.arange(near.shape[1]) > np.arange(at, at + len(near))[:, None]
        a, b = np.nonzero(near)
        a += at
        new = ~(left["hashes"][a, :table] == other["hashes"][b, :table]).any(axis=1)
        yield from tally.add(a[new], b[new] + shift)
    yield from tally.totals()


def _small_bucket_links(rows: Rows, bucket: np.ndarray, table: np.ndarray, min_cosine: float) -> Links:
    """The same for many small buckets at once: each row is compared with the next one of its bucket, the one after, ..."""
    tally = _Tally(rows["id"], rows["size"])
    a, step = np.arange(len(bucket)), 0
    while len(a):
        step += 1
        a = a[a + step < len(bucket)]
        a = a[bucket[a] == bucket[a + step]]
        near = a[np.einsum("ij,ij->i", rows["unit"][a], rows["unit"][a + step]) >= min_cosine]
        same = rows["hashes"][near] == rows["hashes"][near + step]
        shown = (same & (np.arange(same.shape[1]) < table[near][:, None])).any(axis=1)
        yield from tally.add(near[~shown], near[~shown] + step)
    yield from tally.totals()


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where a new key begins in sorted rows."""
    return np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])


def _whole_bucket_links(batch: pa.RecordBatch, min_cosine: float) -> Links:
    """Links in rows that hold whole buckets, or whole pairs of a large bucket's blocks."""
    all_keys = _keys(batch)
    labels = _starts(all_keys[:, :1])
    for at, end in zip(labels, [*labels[1:], len(all_keys)]):
        # Vectors of one label hash have one length.
        part, keys = batch.slice(at, end - at), all_keys[at:end]
        rows = {c: part.column(c).to_numpy() for c in ("id", "size", "own")}
        rows["hashes"], vectors = (part.column(c).flatten().to_numpy().reshape(len(keys), -1) for c in ("hashes", "vector"))
        rows["unit"] = _unit(vectors)
        starts = _starts(keys)
        sizes = np.diff([*starts, len(keys)])
        small = (sizes <= SMALL_BUCKET) & (keys[starts, 3] == keys[starts, 4])
        together = np.repeat(small, sizes)
        bucket = np.repeat(np.arange(len(starts)), sizes)[together]
        yield from _small_bucket_links({c: v[together] for c, v in rows.items()}, bucket, keys[together, 1], min_cosine)
        for start, size in zip(starts[~small], sizes[~small]):
            _, table, _, i, j = keys[start].tolist()
            run = {c: v[start : start + size] for c, v in rows.items()}
            left, right = (run, None) if i == j else ({c: v[run["own"] == k] for c, v in run.items()} for k in (i, j))
            yield from _block_links(left, right, table, min_cosine)


def _bucket_links(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Links of all rows, which come sorted by bucket and pair of blocks."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.concat_batches([rest, batch]) if rest else batch
        last = int(_starts(_keys(rows))[-1])  # may go on in the next batch
        if last:
            yield _as_batch(list(_whole_bucket_links(rows.slice(0, last), min_cosine)))
        rest = rows.slice(last)
    if rest:
        yield _as_batch(list(_whole_bucket_links(rest, min_cosine)))


_RUN = ["label_hash", "bucket_table", "hash", "i", "j"]


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(c).to_numpy().astype(np.int64) for c in _RUN], axis=1)


def _as_batch(links: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*links)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "linked", "peer"])


def similar_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    min_cosine: float = MIN_COSINE,
    found: float = FOUND,
    width: float = WIDTH,
    block: int = BLOCK,
) -> DataFrame:
    """One row per vector: key, n_links, component_id, kept.

    Vectors link at a cosine of ``min_cosine`` or more, if they have the same
    label and length; one at ``min_cosine`` (below 1) itself is found with probability
    ``found``. ``n_links`` counts the vectors linked directly,
    ``component_id`` is the smallest id reachable, itself included, and a vector is
    kept if it is that one. Null and zero vectors, those with null or non-finite
    components, and those without a label or an id link with nothing. No vectors
    give no rows. Ids are integers.
    """
    usable = comparable(vector) & F.col(label).isNotNull() & F.col(key).isNotNull()
    content = [F.col(label), F.col(vector)]
    rows = vectors.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).alias("vector"),
        F.xxhash64(F.col(label), F.size(vector)).alias("label_hash"),
        F.when(usable, F.struct(F.xxhash64(*content), F.xxhash64(F.lit(1), *content))).alias("content"),
    )
    distinct = (
        rows.filter(F.col("content").isNotNull())
        .groupBy("content")
        .agg(
            F.min("id").alias("id"),
            F.count(F.lit(1)).alias("size"),
            F.first("label_hash").alias("label_hash"),
            F.first("vector").alias("vector"),
        )
    )
    tables, projections = table_sizes(vectors.count(), min_cosine, found, width)
    distinct = checkpointed(distinct.withColumn("hashes", hash_column("vector", tables, projections, width)))

    buckets = distinct.select("id", "label_hash", F.posexplode("hashes").alias("bucket_table", "hash"))
    shared = buckets.groupBy("label_hash", "bucket_table", "hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    of_vector = (
        buckets.join(shared, ["label_hash", "bucket_table", "hash"])
        .groupBy("id")
        .agg(F.collect_list(F.struct("bucket_table", "hash", F.ceil(F.col("n") / block).cast("int").alias("blocks"))).alias("b"))
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    compared = (
        distinct.join(of_vector, "id")
        .withColumn("b", F.explode("b"))
        .select("id", "size", "label_hash", "vector", "hashes", "b.*")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
        .select(*_RUN, "id", "size", "own", "vector", "hashes")
        .repartition(*_RUN)
        .sortWithinPartitions(*_RUN)
    )
    links = checkpointed(
        compared.mapInArrow(lambda batches: _bucket_links(batches, min_cosine), "id long, linked long, peer long")
    )
    linked = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    groups = connected_components(links.filter(F.col("peer").isNotNull()), "id", "peer")
    by_content = (
        distinct.select("content", "id", "size")
        .join(linked, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "content",
            (F.col("size") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "id")
    return rows.select("id", "content").join(by_content, "content", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
