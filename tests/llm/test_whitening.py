"""Whitened vectors against a plain eigendecomposition; all vectors are made up for the tests."""

import math

import numpy as np
import pytest

from tickbars.llm.whitening import grid_points, leading_directions, whiten

SCHEMA = "vec_id long, embedding array<double>, x string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "other", 0) for i, v in enumerate(vectors)], SCHEMA)


def test_whitened_vectors_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 40)) * np.linspace(3, 0.5, 40)
    rows = [*vectors.tolist(), *vectors[:50].tolist(), vectors[7].tolist(), None, [math.nan] * 40,
            [None] * 40, [math.inf] * 40, [1.0, 2.0], []]
    found = {}
    for r in whiten(grid_points(table(spark, rows))).collect():
        found.setdefault(r.vec_id, {})[r.component] = r
    assert sorted(found) == list(range(351))

    x = np.floor(64 * np.array(rows[:351])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, parts = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, parts = values[::-1], parts[:, ::-1]
    expected = (x - fit.mean(axis=0)) @ parts[:, :16] / np.sqrt(values[:16])
    got = np.array([[found[i][c].whitened for c in range(1, 17)] for i in range(351)])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got * signs, expected, atol=1e-8)
    for i in (0, 7, 350):
        row = found[i][16]
        assert row.n == n and row.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert row.explained == pytest.approx(values[15] / values.sum(), rel=1e-9) and row.identity_error < 1e-9


def test_directions_are_certain_for_flat_and_steep_spectra():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    for spectrum in (np.linspace(1.2, 1, 200), np.exp(-np.arange(200) / 4), np.r_[9, np.full(199, 1.0)]):
        matrix = (turn * spectrum) @ turn.T
        values, directions = leading_directions(lambda q, m=matrix: m @ q, 200, 8)
        assert np.allclose(values, np.sort(spectrum)[::-1][:8], atol=1e-12)
        assert np.abs(matrix @ directions - directions * values).max() < 1e-11


def test_tables_without_variance_give_no_rows(spark):
    points = grid_points(table(spark, [[1.0, 2.0]] * 5 + [None]))
    assert whiten(points).collect() == [] and whiten(points.limit(0)).collect() == []
    flat = whiten(grid_points(table(spark, [[1.0, 2.0], [1.0, 5.0], [1.0, 2.0]]))).collect()
    assert {(r.vec_id, r.component) for r in flat} == {(0, 1), (1, 1), (2, 1)}


def test_deviations_beyond_64_bits_are_null(spark):
    far = whiten(grid_points(table(spark, [[0.0, 1.0], [1e8, 0.0], [0.0, 0.0]])))
    assert {r.vec_id: r.deviation is None for r in far.where("component = 1").collect()} == {0: True, 1: True, 2: True}
