import hashlib

import numpy as np

from ledgerline.llm import centroids as C


def brute_force(rows, clusters, rounds):
    """Plain integer arithmetic over (id, vector)."""
    values = [(i, [int(np.floor(64 * np.float64(x))) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    values = [(i, [max(-C.LARGEST, min(C.LARGEST, x)) for x in v]) for i, v in values]
    centers = [v for _, v in sorted(values, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]]
    away = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers))
    for _ in range(rounds):
        best = [away(v)[1] for _, v in values]
        for k in set(best):
            own = [v for (_, v), b in zip(values, best) if b == k]
            centers[k] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (away(v)[1], away(v)[0]) for i, v in values}, centers


def test_equals_plain_arithmetic(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(i % 5, 0.7, 64).tolist()) for i in range(300)]
    rows += [(300 + i, [0.25] * 64) for i in range(150)]  # one vector has a third of all rows
    rows += [(500, None), (501, []), (502, [1.0] * 63), (503, [None] + [1.0] * 63), (504, [float("nan")] * 64), (505, [float("-inf")] * 64), (506, [1e30, -1e30] * 32), (507, [-1.0] * 64), (508, [0.0] * 64)]
    table = spark.createDataFrame([(*r, "clash", 3) for r in rows], "vec_id long, embedding array<double>, cluster string, id int")
    found, centers = C.cluster(table, clusters=7)
    expected, own = brute_force(rows, 7, C.ROUNDS)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert centers.tolist() == own


def test_planes_give_exact_products():
    rng = np.random.default_rng(1)
    for size in (0, 1, 5, 1000, C.LARGEST):
        a, b = rng.integers(-size, size + 1, (9, 64)), rng.integers(-3, 200, (4, 64))
        assert (C.dot_products(C.to_planes(a), C.to_planes(b)) == a @ b.T).all()
        assert (C.plane_sums(C.to_planes(a)) == a.sum(axis=0)).all()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64)], "vec_id long, embedding array<float>")
    found, centers = C.cluster(table)
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0)] * 2 and len(centers) == 2
    found, centers = C.cluster(table.limit(0))
    assert found.count() == 0 and len(centers) == 0
