"""Centroid clustering against a plain computation over all centroids, on made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from tundra.llm import centroids


def brute_force(rows, k, rounds, size, scale):
    kept = [(i, [max(-centroids.LIMIT, min(centroids.LIMIT, math.floor(scale * x))) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    code = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    centres = [v for _, v in sorted(kept, key=lambda r: (code(r[0]), r[1]))[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, own in groups.items():
            centres[n] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept]
    within = lambda c: sum(d for _, n, d in found if c in (None, n))
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [(i, n, d, within(n), within(None), names[n]) for i, n, d in found]


def made_up_vectors():
    pick = random.Random(4)
    rows = [(i, [pick.choice([-1.0, 0.0, 0.5, 2.25, 0.01 * (i % 5)]) for _ in range(6)]) for i in range(300)]
    rows += [(500 + i, [0.25] * 6) for i in range(200)] + [rows[3], (None, rows[4][1])]
    return rows + [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (904, [math.nan] * 6),
                   (905, [math.inf] + [0.0] * 5), (906, [1e30, -1e30, 0.0, 0.0, 0.0, 0.0])]


@pytest.mark.parametrize("count, k", [(None, 16), (5, 16), (None, 1)])
def test_clusters_match_brute_force(spark, count, k):
    rows = made_up_vectors()[:count]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    found, _ = centroids.cluster_vectors(table.repartition(5), k, size=6)
    order = lambda r: (r[0] is None, r[0] or 0, r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(brute_force(rows, k, 3, 6, 64), key=order)


def test_search_finds_the_nearest_of_many():
    pick = np.random.default_rng(2)
    many, asked = pick.integers(-50, 50, (400, 8)), pick.integers(-60, 60, (1000, 8))
    all_distances = ((asked[:, None] - many) ** 2).sum(axis=2)
    number, distance = centroids.Search(many).nearest(asked)
    assert (number == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<double>")
    assert centroids.cluster_vectors(table)[0].count() == 0
    assert centroids.cluster_vectors(table.limit(0))[0].count() == 0
