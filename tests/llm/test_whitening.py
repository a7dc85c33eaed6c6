"""Whitening against numpy's eigenvalues, on vectors that the tests build."""

from __future__ import annotations

import numpy as np
import pytest

from tablesift.llm import whitening

SCHEMA = "vec_id long, vector array<long>, length string, values string"


def table(spark, vectors):
    """Vectors with columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def made_up(n, size, seed=1):
    rng = np.random.default_rng(seed)
    return (1_000_000 + rng.normal(0, 20, (n, size)) @ rng.normal(0, 1, (size, size))).astype(int)


def test_components_equal_numpy(spark):
    x = made_up(500, 7)
    x[:, 6] = x[:, 0] + 3  # one direction without variance
    found = whitening.whiten(table(spark, [*x.tolist(), None, []]), components=9).orderBy("id", "component").collect()
    values, vectors = np.linalg.eigh(np.cov(x.T, ddof=0))
    values, vectors = values[::-1][:6], vectors[:, ::-1][:, :6]
    want = (x - x.mean(0)) @ vectors / np.sqrt(values)
    got = np.array([r["whitened"] for r in found]).reshape(500, 6)
    signs = np.sign((want * got).sum(0))
    assert np.allclose(got, want * signs, atol=1e-8)
    assert [r["explained"] for r in found[:6]] == pytest.approx(values / values.sum())
    assert found[0]["deviation"] == sum(int(v) ** 2 for v in 500 * x[0] - x.sum(0))
    assert np.allclose(np.cov(got.T, ddof=0), np.eye(6)) and found[0]["identity_error"] < 1e-9


def test_every_length_is_fitted_by_itself(spark):
    a, b = made_up(60, 3), made_up(40, 2, seed=2)
    both = whitening.whiten(table(spark, [*a.tolist(), *b.tolist()]))
    alone = whitening.whiten(table(spark, a.tolist()))
    key = lambda r: (r["id"], r["component"])
    assert sorted((r for r in both.collect() if r["id"] < 60), key=key) == sorted(alone.collect(), key=key)
    assert both.count() == 60 * 3 + 40 * 2


@pytest.mark.parametrize("vectors", [[], [None, []], [[1, 2]], [[5, 5]] * 4])
def test_without_variance_there_are_no_rows(spark, vectors):
    assert whitening.whiten(table(spark, vectors)).count() == 0


def test_factors_of_an_ill_conditioned_matrix():
    scales = 10.0 ** -np.arange(0, 12, 2)
    base = np.linalg.qr(np.random.default_rng(3).normal(size=(6, 6)))[0]
    matrix = base * scales @ base.T
    factor = whitening.pivoted_cholesky(matrix)
    assert np.allclose(factor @ factor.T, matrix, atol=1e-15)
    assert (whitening.orthogonal_columns(factor) ** 2).sum(0) == pytest.approx(scales, rel=1e-5)
