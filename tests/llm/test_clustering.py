"""Bit-plane clustering against the same steps in plain Python integers."""

from __future__ import annotations

import random
from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from tunekiln.llm import clustering

SCHEMA = "vec_id long, embedding array<double>, row string, cluster string, planes int"


def test_planes_hold_any_integers():
    draw = np.random.default_rng(3)
    for size in (1, 2, 60, 1 << 27):
        a, b = draw.integers(-size, size, (7, 64)), draw.integers(-3 * size // 4, size, (5, 64))
        x, y = clustering.pack_planes(a), clustering.pack_planes(b)
        assert (clustering.unpack_planes(x) == a).all()
        assert (clustering.dot_products(x[:, None], y[None]) == a @ b.T).all()


def brute_force(rows, clusters, rounds):
    kept = [(r[0], [floor(64 * x) for x in r[1]]) for r in rows
            if r[1] and len(r[1]) == 64 and all(x is not None and isfinite(x) for x in r[1])]
    order = sorted(kept, key=lambda r: sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]

    def place(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[place(v)[1]].append(v)
        centroids = [[sum(column) // len(m) for column in zip(*m)] if m else c
                     for m, c in zip(members, centroids)]
    placed = [(i, *place(v)) for i, v in kept]
    total = [sum(d for _, d, c in placed if c == k) for k in range(len(centroids))]
    return [(i, c, d, total[c], sum(total),
             sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, d, c in placed]


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around five centres, of very different sizes, with
    unusable ones and repeated rows."""
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    vectors = [[x + draw.gauss(0, 0.4) for x in draw.choice(centres)] for _ in range(150)]
    vectors[7], vectors[8] = [0.0] * 64, [x * 900 for x in vectors[8]]
    vectors += [vectors[3], None, [], [1.0] * 63, [1.0] * 65, [nan] + [0.0] * 63, [inf] + [0.0] * 63,
                [None] + [0.0] * 63]
    out = [(k, v, "x", "y", 2) for k, v in enumerate(vectors)]
    return [*out, out[11], out[11]]


@pytest.mark.parametrize("clusters,rounds", [(16, 3), (4, 0), (300, 1)])
def test_clusters(spark, rows, clusters, rounds):
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = clustering.cluster_vectors(table, clusters=clusters, rounds=rounds)
    assert got.columns[:3] == ["vec_id", "row", "planes"]
    got = got.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, clusters, rounds))


def test_no_usable_vectors(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert clustering.cluster_vectors(table.limit(0)).count() == 0
    assert clustering.cluster_vectors(table.where("embedding is null")).count() == 0
