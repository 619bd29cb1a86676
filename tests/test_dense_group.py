"""The densest group of linked ids, against a search through all groups."""

from __future__ import annotations

import itertools
import random

import pytest

from sparkrec.operators.dense_group import densest_group


def highest_density(links: set[tuple[str, str]]) -> float:
    """For each set of left ids, the best-linked right ids first."""
    lefts = sorted({a for a, _ in links})
    best = 0.0
    for size in range(1, len(lefts) + 1):
        for chosen in itertools.combinations(lefts, size):
            linked: dict[str, int] = {}
            for a, b in links:
                if a in chosen:
                    linked[b] = linked.get(b, 0) + 1
            total = 0
            for members, n in enumerate(sorted(linked.values(), reverse=True), start=size + 1):
                total += n
                best = max(best, total / members)
    return best


def check(spark, links: list[tuple[str, str]]) -> set[tuple[str, str]]:
    rows = densest_group(spark.createDataFrame(links, "who string, what string"), "who", "what").collect()
    group = {(r.who, r.what) for r in rows}
    who, what = {a for a, _ in group}, {b for _, b in group}
    assert len(rows) == len(group)
    assert group == {(a, b) for a, b in links if a in who and b in what}
    assert len({r.density for r in rows}) == 1
    assert rows[0].density == pytest.approx(len(group) / (len(who) + len(what)))
    assert rows[0].density >= 0.8 * highest_density(set(links))
    return group


def test_random_links(spark):
    draw = random.Random(5)
    check(spark, [(f"u{draw.randrange(9)}", f"b{int(draw.paretovariate(0.6)) % 40}") for _ in range(90)])


def test_a_ring_among_busier_users(spark):
    # Made up for the test: 6 users who did the same 8 things, and 3 who did 60 things of their own each.
    # The users and things share some ids, and one id is empty.
    ring = [(f"{u}" if u else "", f"{b}") for u in range(6) for b in range(8)]
    busy = [(f"busy {u}", f"{u} {b}") for u in range(3) for b in range(60)]
    assert check(spark, ring + busy + ring[:5] + [("busy 1", "3")]) == set(ring)


def test_without_links(spark):
    none = densest_group(spark.createDataFrame([], "who string, what string"), "who", "what")
    assert none.columns == ["who", "what", "density"] and none.count() == 0
