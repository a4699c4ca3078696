"""Whitening of vectors against a plain eigendecomposition, on close eigenvalues and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from climatelake.llm.whitening import eigenvectors, fit_whitening, identity_error


@pytest.mark.parametrize("values", [
    np.linspace(1, 3, 40) ** 4 * 1e4, np.ones(40), np.repeat([5, 3, 3 + 1e-9, 0], 10), 1 + 1e-8 * np.arange(40)],
    ids=["apart", "equal", "clusters", "chain"])
def test_eigenvectors_in_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(5).standard_normal((40, 40)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, x = eigenvectors(matrix)
    assert np.allclose(found, np.sort(values)[::-1], rtol=1e-13, atol=1e-13 * values.max())
    assert np.abs(x.T @ x - np.eye(40)).max() < 1e-14
    assert np.abs(x.T @ matrix @ x - np.diag(found)).max() < 1e-13 * values.max()


def test_vectors_become_uncorrelated(spark):
    draw = np.random.default_rng(6)
    vectors = draw.standard_normal((300, 6)) @ draw.standard_normal((6, 6))
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, "extra") for i, v in enumerate([*vectors.tolist(), vectors[0].tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(5)
    model = fit_whitening(table, components=4, scale=1024, shift=100_000)
    whitened = model.apply(table)
    assert identity_error(whitened, 4) < 1e-12
    found = {r.vec_id: r for r in whitened.collect()}
    assert found.keys() == set(range(301))
    x = np.floor(1024 * np.vstack([vectors, vectors[:1]])).astype(np.int64) + 100_000
    centred = x - x.sum(axis=0) / 301
    values, turn = np.linalg.eigh(centred.T @ centred / 301)
    plain = (centred @ turn / np.sqrt(values))[:, ::-1][:, :4]
    own = np.array([found[i].whitened for i in range(301)])
    assert np.allclose(own * np.sign((own * plain).sum(axis=0)), plain, atol=1e-11)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert [int(found[i].deviation) for i in range(301)] == [
        sum(int(d) ** 2 for d in row) for row in 301 * x - x.sum(axis=0)]


def test_tables_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        table = spark.createDataFrame(rows, schema)
        model = fit_whitening(table)
        assert model.explained == [] and identity_error(model.apply(table), 0) == 0
        assert [r.whitened for r in model.apply(table).collect()] == [[] for r in rows if r[1]]
