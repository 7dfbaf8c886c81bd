"""Whitened embeddings against numpy's eigenvectors, and the solver on awkward matrices."""

import numpy as np
import pytest

from segwise.llm.bidiagonal import principal_directions
from segwise.llm.whitening import fit_whitening, whiten

RNG = np.random.default_rng(7)


def constant_and_equal_columns():
    rows = RNG.standard_normal((100, 12))
    rows[:, 3], rows[:, 7] = 0, rows[:, 8]
    return rows


@pytest.mark.parametrize(
    "rows",
    [
        RNG.standard_normal((500, 40)), constant_and_equal_columns(), np.eye(9), np.zeros((4, 4)), RNG.standard_normal((3, 8)),
        np.diag([2.0, 2, 2, 1, 1]), np.diag(10.0 ** -np.arange(8)), np.array([[3.0]]),
    ],
    ids=["random", "constant and equal columns", "equal values", "zero", "few rows", "ties", "graded", "one"],
)
def test_directions_are_eigenvectors(rows):
    factor = np.linalg.qr(rows, mode="r")
    factor = np.vstack([factor, np.zeros((rows.shape[1] - len(factor), rows.shape[1]))])
    values, found = principal_directions(factor, rows.shape[1])
    product = rows.T @ rows
    np.testing.assert_allclose(values, np.linalg.eigvalsh(product)[::-1], atol=1e-12 * max(values[0], 1))
    np.testing.assert_allclose(product @ found, found * values[: found.shape[1]], atol=1e-12 * max(values[0], 1))
    np.testing.assert_allclose(found.T @ found, np.eye(found.shape[1]), atol=1e-12)
    assert found.shape[1] == np.linalg.matrix_rank(rows)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string, grid int")


def test_whitened_vectors(spark):
    points = RNG.standard_normal((300, 6)) @ RNG.standard_normal((6, 6)) + 5
    rows = [(i, p.tolist(), "x", 1) for i, p in enumerate(points)]
    # Repeated vectors count once in the fit; those that can't be used are left out.
    rows += [(1000 + i, points[0].tolist(), "x", 1) for i in range(200)]
    rows += [(2000, None, "x", 1), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x", 1), (2002, [float("nan")] * 6, "x", 1), (2003, [1.0], "x", 1), (2004, [], "x", 1)]
    table = vectors(spark, rows)
    model = fit_whitening(table, "embedding", components=4)
    got = {r.vec_id: r for r in whiten(table, model, "vec_id", "embedding").collect()}

    grid = np.floor(64 * points.astype(np.float32).astype(float)).astype(np.int64)
    different = np.unique(grid, axis=0)
    n, sums = len(different), different.sum(0)
    centred = different - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    want = (grid - sums / n) @ directions / np.sqrt(values)
    found = np.array([got[i].whitened for i in range(300)])
    np.testing.assert_allclose(found * np.sign((found * want).sum(0)), want, atol=1e-9)
    assert set(got) == {*range(300), *range(1000, 1200)}
    assert [got[i].deviation for i in range(300)] == ((n * grid - sums) ** 2).sum(1).tolist()
    np.testing.assert_allclose(model.explained, values / np.trace(centred.T @ centred / n))
    assert model.n == n and model.identity_error < 1e-9


def test_no_usable_vectors_and_no_differences(spark):
    for rows in ([], [(1, None, "x", 1)], [(1, [], "x", 1)]):
        table = vectors(spark, rows)
        assert whiten(table, fit_whitening(table, "embedding"), "vec_id", "embedding").collect() == []
    table = vectors(spark, [(1, [1.0, 2.0], "x", 1), (1, [1.0, 2.0], "x", 1)])
    rows = whiten(table, fit_whitening(table, "embedding"), "vec_id", "embedding").collect()
    assert [(r.vec_id, r.deviation, r.whitened) for r in rows] == [(1, 0, []), (1, 0, [])]


def test_numbers_that_a_long_cannot_hold(spark):
    table = vectors(spark, [(1, [1e15], "x", 1), (2, [-1e15], "x", 1), (3, [0.0], "x", 1)])
    rows = whiten(table, fit_whitening(table, "embedding"), "vec_id", "embedding").orderBy("vec_id").collect()
    assert [r.deviation is None for r in rows] == [True, True, False]
    assert [round(abs(r.whitened[0]), 6) for r in rows] == [1.224745, 1.224745, 0]
