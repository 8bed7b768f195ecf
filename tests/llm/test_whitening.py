"""Whitening against a dense eigenvalue decomposition."""

import numpy as np
import pytest

from wordloom.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, id int, steps string"


@pytest.mark.parametrize("length,count", [(40, 20), (60, 5), (5, 5), (3, 2)])
def test_leading_eigenvectors(length, count):
    random = np.random.default_rng(length)
    axes = np.linalg.qr(random.standard_normal((length, length)))[0]
    # Close eigenvalues, as of vectors that point everywhere.
    values = np.sort(1 + 0.2 * random.random(length))[::-1]
    matrix = (axes * values) @ axes.T
    found, vectors = leading_eigenvectors(lambda block: matrix @ block, length, count)
    assert np.allclose(found, values[:count], rtol=1e-12)
    assert np.allclose(np.abs((vectors * axes[:, :count]).sum(axis=0)), 1, atol=1e-12)


def test_whiten_equals_dense_decomposition(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((80, 6)) * [5, 4, 3, 2, 1, 0.5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())] * 3
    odd = [(100, None), (101, [None] * 6), (102, [1.0] * 5 + [float("nan")]), (103, [float("-inf")] + [1.0] * 5), (104, [1.0]), (105, []), (106, [1e30] * 6)]
    table = spark.createDataFrame([(*r, 1, "s") for r in rows + odd], SCHEMA).repartition(4)
    found = whiten(table, 3).toPandas()
    x = np.array([np.floor(64 * np.float32(v).astype(float)) for _, v in rows]).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = (x - 1_000_000) - (x - 1_000_000).mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(found) == 3 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    assert sorted(int(d) for d in found.deviation[found.component == 1]) == sorted(((n * x - sums) ** 2).sum(axis=1).tolist())
    for k in range(3):
        part = found[found.component == k + 1].sort_values("vec_id")
        own = expected[np.argsort([i for i, _ in rows], kind="stable"), k]
        assert np.allclose(part.whitened, own * np.sign(own @ part.whitened.to_numpy()))
        assert np.allclose(part.explained, values[::-1][k] / values.sum())


def test_tables_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(i, [1.0, 2.0], 1, "s") for i in range(4)], SCHEMA)).count() == 0
    # One direction only: one component.
    assert {r.component for r in whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], 1, "s") for i in range(4)], SCHEMA)).collect()} == {1}
