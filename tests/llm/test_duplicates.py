"""Exact, near and embedding duplicates against comparisons of all pairs."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from sparkrec.llm.components import connected_components
from sparkrec.llm.embedding_dedup import similar_vectors
from sparkrec.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from sparkrec.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicates


def groups_of(nodes, links):
    """Smallest member of each node's component."""
    leader = {n: n for n in nodes}

    def top(n):
        while leader[n] != n:
            n = leader[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        leader[b] = a
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("support", [0.001, 0.3])
def test_exact_duplicates(spark, sf001, support):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    texts += [None, "", " ", "\t\n", "a  b", "a\x0bb", "a\xa0b"] + ["hot  text", "hot\ntext"] * 200
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, digest int")
    plain = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in texts]
    members = {p: [i for i, q in enumerate(plain) if p == q] for p in set(plain)}
    found = exact_duplicates(docs, support=support).collect()
    assert len(found) == len(texts)
    for r in found:
        same = members[plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (same[0], len(same), same[0] == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    kept = drop_exact_duplicates(docs, support=support)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(m[0] for m in members.values())


def test_exact_duplicates_of_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_exact_duplicates(docs).collect()
    assert sorted((r.text or "") for r in kept) == ["", "a", "b"]
    assert exact_duplicates(docs).count() == 6
    assert exact_duplicates(docs.limit(0)).count() == drop_exact_duplicates(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates(spark, sf001):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    texts += [None, "", "  ", "One", "one", "a b c", "A b C d", "É\xa0x y z", "same " * 50]
    base = [str(i) for i in range(900)]
    rng = random.Random(2)
    for _ in range(60):
        changed = list(base)
        changed[rng.randrange(900)] = "new"
        texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component int")
    prints = [plain_fingerprint(t) for t in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    groups = groups_of(range(len(texts)), [(a, b) for a, b in pairs if (prints[a] ^ prints[b]).bit_count() <= 2])
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    for i in range(len(texts)):
        assert (found[i].fingerprint, found[i].component_id) == (f"{prints[i]:016x}", groups[i])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(groups.values())
    assert drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tree_size", [20_000, 16])
def test_links_survive_splitting_large_shards(spark, tree_size):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(400)}
    prints |= {rng.getrandbits(64) for _ in range(200)}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    rows = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in fingerprint_links(rows, 2, tree_size).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    near = [(a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 2]
    assert groups_of(prints, links) == groups_of(prints, near)


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201), (201, 200)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rng.shuffle(links)
    nodes = {n for a, b in links for n in (a, b) if a != b}
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == groups_of(nodes, [x for x in links if x[0] != x[1]])
    assert len(found) == len(nodes)


@pytest.mark.parametrize("block", [2048, 20])
def test_similar_vectors(spark, block):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    near = centres[rng.integers(0, 30, 500)] + rng.standard_normal((500, 16)) * 0.12
    vectors = [*near.tolist(), *([near[0].tolist()] * 40), *(near[:20] * 3).tolist()]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [], near[0][:8].tolist()]
    labels = [int(x) for x in rng.integers(0, 2, len(vectors))]
    rows = [(i, v, x) for i, (v, x) in enumerate(zip(vectors, labels))]
    rows += [(len(rows) + i, v, 0) for i, v in enumerate([*odd, [1e-30] * 16])] + [(5000, vectors[0], None)]
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=block).collect()}
    assert len(found) == len(rows)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    links, count = linked.sum(axis=1), np.array([found[i].n_links for i in range(len(vectors))])
    assert (count <= links).all() and count.sum() >= 0.95 * links.sum() > 1000
    groups = groups_of(range(len(vectors)), np.argwhere(linked).tolist())
    same = [found[i].component_id == groups[i] for i in range(len(vectors))]
    assert np.mean(same) > 0.9
    for r in found.values():
        assert r.kept == (r.component_id == r.vec_id)
        assert r.vec_id < len(vectors) or (r.n_links, r.component_id) == (0, r.vec_id)
