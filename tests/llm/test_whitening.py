"""Whitening against NumPy's eigenvalues, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from sporecast.llm.whitening import count_above, deviations, fit, leading_eigenpairs, whiten, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, vector string, component int"


def test_pivot_signs_count_eigenvalues():
    rng = np.random.default_rng(0)
    for size in (1, 2, 7, 30):
        a = rng.standard_normal((size, size))
        a += a.T
        values = np.linalg.eigvalsh(a)
        for shift in (*(values[:-1] + values[1:]) / 2, values[0] - 1, values[-1] + 1):
            assert count_above(a, shift) == (values > shift).sum()
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("values", [[9, 5, 3, 2, 1, 0.5], [4, 4, 4, 1, 0, 0], [2, 2 - 1e-12, 1, 1, 1, 1], [7, 0, 0, 0, 0, 0], [0] * 6])
def test_leading_eigenpairs(values):
    basis, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))
    matrix = basis @ np.diag(values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 4)
    expected = [v for v in values[:4] if v > 0]
    assert np.allclose(found, expected, atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-12)


def test_whitened_rows(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((80, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5]) + 10
    rows = [(i, v.tolist(), "clash", 9) for i, v in enumerate(vectors)]
    rows += [(0, vectors[0].tolist(), "", 0), (500, vectors[3].tolist(), None, 0), (501, [1.0, 2.0], "", 0), (502, [], "", 0)]
    dropped = [(900, None), (901, [1.0, None, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame([*rows, *((i, v, "", 0) for i, v in dropped)], SCHEMA).repartition(3)

    whole = whole_vectors(table)
    model, error = fit(spark, whole)
    found = whiten(spark, whole, model).collect()

    x = np.array([np.floor(256 * np.pad(np.float32(r[1]).astype(float), (0, 6 - len(r[1])))) for r in rows])
    distinct = np.unique(x, axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    expected = np.abs((x - distinct.mean(axis=0)) @ directions[:, :1:-1] / np.sqrt(values[:1:-1]))
    expected_rows = sorted((r[0], c + 1, float(expected[i, c])) for i, r in enumerate(rows) for c in range(4))
    assert np.allclose(sorted((r.vec_id, r.component, abs(r.whitened)) for r in found), expected_rows)
    assert error < 1e-9
    n, sums = len(distinct), distinct.sum(axis=0).astype(int)
    exact = {r[0]: int(((n * x[i].astype(int) - sums) ** 2).sum()) for i, r in enumerate(rows)}
    assert all(r.n == n and r.deviation == exact[r.vec_id] for r in found)
    shares = {r.component: r.explained for r in found}
    assert [shares[c] for c in (1, 2, 3, 4)] == pytest.approx((values[:1:-1] / values.sum()).tolist())


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "", 0)] * 3, [(1, None, "", 0)]])
def test_tables_without_variance_give_no_rows(spark, rows):
    whole = whole_vectors(spark.createDataFrame(rows, SCHEMA))
    model, error = fit(spark, whole)
    assert whiten(spark, whole, model).count() == 0 and error == 0


def test_deviations_beyond_a_long_are_null():
    x = np.array([[2**33, 0], [1, 1]])
    assert deviations(x, 3, np.array([3, 3])).to_pylist() == [None, 0]
