"""Bit-plane clustering against plain whole-number arithmetic."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from wordtally.llm import centroids as C


def _plain(rows, clusters=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centres = [v for _, v in first]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((far(v, c), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for c, members in groups.items():
            centres[c] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    placed = [(i, *reversed(nearest(v))) for i, v in kept]
    held = {}
    for _, c, distance in placed:
        held[c] = held.get(c, 0) + distance
    digest = lambda c: hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
    return sorted((i, c, d, held[c], sum(held.values()), digest(c)) for i, c, d in placed)


def test_clusters_equal_plain_arithmetic(spark):
    rng = random.Random(2)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]) for i in range(120)]
    rows += [(200 + i, rows[0][1]) for i in range(9)] + [rows[1], rows[1]]  # ties and repeated rows
    rows += [(300, None), (301, []), (302, [0.5] * 63), (303, [None] + [0.1] * 63), (304, [float("nan")] * 64), (305, [float("-inf")] * 64), (306, [90.5] * 64)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, inertia string")
    assert sorted(tuple(r) for r in C.cluster(table.repartition(3)).collect()) == _plain(rows)


def test_few_and_no_vectors(spark):
    rows = [(i, [float(i)] * 64) for i in range(3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(tuple(r) for r in C.cluster(table).collect()) == _plain(rows)
    assert C.cluster(table.where("vec_id > 9")).count() == 0
    with pytest.raises(ValueError):
        C.cluster(spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>"))


def test_planes_keep_products_and_sums():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**11), 2**11, (50, 64)), rng.integers(-(2**11), 2**11, (7, 64))
    assert (C.dot(C.pack(a, 12), C.pack(b, 12)) == a @ b.T).all()
    assert (C.total(C.pack(a, 12)) == a.sum(axis=0)).all()
