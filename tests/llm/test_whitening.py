"""Whitening against the covariance of all rows in plain numpy."""

import numpy as np
import pytest

from cohortlens.llm.whitening import eigenvectors, whiten, whole_vectors


def test_equal_to_a_dense_solution(spark):
    rng = np.random.default_rng(2)
    values = (rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)] + [(800, values[0].tolist(), "copy"), (None, values[1].tolist(), "no id")]
    odd = [(900, None, ""), (901, [None] * 12, ""), (902, [float("nan")] * 12, ""), (903, [float("inf")] * 12, ""), (904, [], ""), (905, [1.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string").repartition(4)
    got = whiten(whole_vectors(table)).toPandas()
    x = np.floor(np.array([r[1] for r in rows], float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    v = np.cov(x.T, bias=True)
    e, vectors = np.linalg.eigh(v)
    assert len(got) == 8 * n and set(got.n) == {n} and set(got.component) == set(range(1, 9))
    exact = {r[0]: int(((n * row - sums) ** 2).sum()) for r, row in zip(rows, x, strict=True)}
    known = got[got.vec_id.notna()]
    assert all(d == exact[i] for i, d in zip(known.vec_id, known.deviation, strict=True))
    ids = [r[0] for r in rows if r[0] is not None]
    at = [i for i, r in enumerate(rows) if r[0] is not None]
    for k in range(1, 9):
        own = known[known.component == k].set_index("vec_id").loc[ids]
        expected = (x - sums / n)[at] @ vectors[:, -k] / np.sqrt(e[-k])
        sign = np.sign(expected[0] * own.whitened.iloc[0])
        assert np.allclose(own.whitened, sign * expected, atol=1e-9)
        assert np.allclose(own.explained, e[-k] / e.sum(), rtol=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


@pytest.mark.parametrize("values", [
    [1e9, 1e9 - 1e-4, 1e9 - 2e-4, 5, 4, 4, 4, 1e-3],
    [3, 3 - 1e-9, 3 - 2e-9, 1, 1 - 1e-8, 0.5, 0, 0],
    [2.0] * 8,
])
def test_eigenvectors_of_close_eigenvalues(values):
    """Residuals and angles at double precision, far below the single precision they start from."""
    q = np.linalg.qr(np.random.default_rng(3).normal(size=(8, 8)))[0].astype(np.longdouble)
    for _ in range(3):
        q = q @ (3 * np.eye(8) - q.T @ q) / 2
    matrix = ((q * np.array(values)) @ q.T).astype(float)
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    assert np.allclose(found, values, rtol=0, atol=4e-16 * max(values) * 8)
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 2e-15 * max(values)


def test_odd_tables(spark):
    """No vectors, one vector, equal vectors, entries too large for a squared long."""
    schema = "vec_id long, embedding array<double>"
    assert whiten(whole_vectors(spark.createDataFrame([], schema))).count() == 0
    alike = whiten(whole_vectors(spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], schema))).collect()
    assert [(r.deviation, r.whitened, r.identity_error) for r in alike] == [(0, None, 0.0)] * 4
    large = whiten(whole_vectors(spark.createDataFrame([(1, [1e9, 0.0]), (2, [-1e9, 1.0]), (3, [0.0, 3.0])], schema))).collect()
    assert len(large) == 6 and {r.deviation for r in large if r.vec_id == 1} == {None}
    assert all(abs(r.identity_error) < 1e-9 for r in large)
