"""Near-duplicate vectors against all pairs."""

import math

import numpy as np
import pytest

from wordloom.llm.near_vectors import cell_plan, enough_collisions, near_duplicate_vectors


def invented(seed=1, groups=30, length=16):
    """Random directions, each with some vectors around it: copies, scaled ones, and ones near the limit."""
    random = np.random.default_rng(seed)
    rows = []
    for _ in range(groups):
        centre = random.standard_normal(length)
        centre /= np.linalg.norm(centre)
        for spread in random.choice([0, 0.05, 0.12, 0.2, 0.3], random.integers(1, 12)):
            off = random.standard_normal(length)
            rows.append(((centre + spread * off / np.linalg.norm(off)) * random.choice([1, 1, 3]), int(random.integers(0, 2))))
    ids = random.permutation(len(rows)).tolist()
    return [(i, np.float32(v).tolist(), label) for i, (v, label) in zip(ids, rows)]


def brute_force(rows, cosine=0.98):
    fine = [i is not None and label is not None and bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v) for i, v, label in rows]
    near = [[] for _ in rows]
    for a, (_, v, label) in enumerate(rows):
        for b, (_, w, other) in enumerate(rows):
            if a != b and fine[a] and fine[b] and label == other and len(v) == len(w) and np.dot(v, w) / math.sqrt(np.dot(v, v) * np.dot(w, w)) >= cosine:
                near[a].append(b)
    root = [r[0] for r in rows]
    while True:
        new = [min([root[a], *(root[b] for b in near[a])]) if near[a] else root[a] for a in range(len(rows))]
        if new == root:
            break
        root = new
    return sorted(((str(r[0]), len(n), str(c), c == r[0]) for r, n, c in zip(rows, near, root)))


@pytest.mark.parametrize("plan", [None, (30, 3)])
def test_equals_all_pairs(spark, plan):
    rows = invented()
    rows += [rows[3]] * 3 + [(1000, None, 1), (1001, [], 1), (1002, [0.0] * 16, 1), (1003, [float("nan")] * 16, 1), (1004, [None] * 16, 1),
                             (1005, rows[3][1], None), (None, rows[3][1], rows[3][2]), (1006, [1.0, 2.0], 0), (1007, [1.0, 2.0], 0), (1008, [1e30, 2e30], 0)]
    # Columns whose names the operator uses itself.
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, label int, id int, cell int").repartition(3)
    found = near_duplicate_vectors(table, plan=plan).collect()
    assert sorted((str(r.vec_id), r.n_links, str(r.component_id), r.kept) for r in found) == brute_force(rows)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_calibration():
    assert enough_collisions(1, 3.0, 0.01) == 1 and enough_collisions(1, 3.0, 0.001) == 0
    assert enough_collisions(100, 1.0, 0.5) in (68, 69)
    tables, lines = cell_plan(10**9, 0.2)
    near = 1 - 0.2 * math.sqrt(2 / math.pi) / 2
    assert (1 - near**lines) ** tables <= 1e-4 and cell_plan(1000, 0.2) == (1, 0)
