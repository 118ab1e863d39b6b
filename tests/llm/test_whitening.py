"""Whitened embeddings against numpy's eigenvectors, on small made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, part int"


def rows_of(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x", 1) for i, v in enumerate(vectors)]
    return whitening.on_grid(spark.createDataFrame(rows, SCHEMA).drop("x").repartition(3))


def made_up_vectors() -> list:
    rng = np.random.default_rng(3)
    found = (rng.normal(size=(150, 12)) * np.linspace(3, 0.2, 12)).tolist()
    found += found[:40] + found[:1] * 60  # equal vectors, one of them often
    return found + [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 5]


def test_whitening_matches_eigenvectors(spark):
    vectors = made_up_vectors()
    rows = rows_of(spark, vectors)
    fit = whitening.fit_whitening(rows, 5)
    found = {r["vec_id"]: r for r in whitening.whitened(rows, fit).collect()}
    assert set(found) == set(range(250))
    x = np.floor(64 * np.array(vectors[:250], np.float32).astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = (n * distinct - sums) / n
    variances, vectors_of = np.linalg.eigh(centred.T @ centred / n)
    variances, vectors_of = variances[::-1], vectors_of[:, ::-1]
    assert fit.n == n and (fit.sums == sums).all() and fit.identity_error < 1e-10
    assert np.allclose(fit.variances, variances[:5], rtol=1e-12)
    assert fit.total_variance == pytest.approx(variances.sum())
    assert np.allclose(np.abs((fit.components * vectors_of[:, :5]).sum(0)), 1, atol=1e-12)
    values = np.array([found[i]["whitened"] for i in range(250)])
    assert np.allclose(values, (n * x - sums) / n @ fit.components / np.sqrt(fit.variances), atol=1e-12)
    assert [int(found[i]["deviation"]) for i in range(250)] == ((n * x - sums) ** 2).sum(1).tolist()


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_no_components_without_two_distinct_vectors(spark, vectors):
    rows = rows_of(spark, vectors)
    fit = whitening.fit_whitening(rows)
    assert len(fit.variances) == 0
    assert all(row["whitened"] == [] for row in whitening.whitened(rows, fit).collect())


def test_huge_entries_and_exact_large_deviations(spark):
    rows = rows_of(spark, [[1e30, 0.0], [-1e30, 1.0], [0.0, 5.0]])
    fit = whitening.fit_whitening(rows)
    shift, edge = 1_000_000, 1 << 31
    x = [[edge + shift, shift], [-edge + shift, 64 + shift], [shift, 320 + shift]]
    sums = [sum(column) for column in zip(*x, strict=True)]
    expected = [sum((3 * c - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in x]
    found = sorted(whitening.whitened(rows, fit).collect(), key=lambda row: row["vec_id"])
    assert [int(row["deviation"]) for row in found] == expected


@pytest.mark.parametrize(
    ("matrix", "count"),
    [
        (np.random.default_rng(1).normal(size=(300, 40)) * np.logspace(0, -6, 40), 5),  # ends early
        (np.repeat(np.vstack([np.eye(9), -np.eye(9)]), 2, 0) * [5, 5, 5, 3, 3, 1, 1, 1, 1], 6),  # equal deviations
        (np.random.default_rng(2).normal(size=(90, 3)) @ np.random.default_rng(4).normal(size=(3, 20)), 5),  # rank 3
    ],
)
def test_leading_singular_vectors(matrix, count):
    def product(w):
        u = matrix @ w
        return matrix.T @ u, float(u @ u)

    values, vectors = whitening.leading(product, matrix.shape[1], count)
    expected = np.linalg.svd(matrix, compute_uv=False)
    expected = expected[expected > 1e-9][:count]
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ vectors.T), vectors.T * values**2, atol=1e-10 * expected[0] ** 2)
