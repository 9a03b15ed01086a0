"""Whitening against numpy's eigenvectors on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from martsmith.llm import whitening

#: ``steps``, ``component`` and ``n`` clash with names of the result.
SCHEMA = "vec_id long, embedding array<float>, steps int, component string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(at, vector, 1, "x", 2) for at, vector in enumerate(vectors)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    chance = np.random.default_rng(4)
    return (chance.standard_normal((120, 40)) * np.linspace(2, 0.2, 40)).astype(np.float32).tolist()


def test_equals_an_exact_solution(spark, vectors):
    odd = [None, [], [None] * 40, [float("nan")] * 40, [float("inf")] * 40, [1e30] * 40, [1.0, 2.0]]
    rows = whitening.whiten(table(spark, [*vectors, *vectors[:30], *odd]), components=5).collect()
    steps = np.floor(64 * np.array(vectors, float)) + 1_000_000
    centred = steps - steps.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 120)
    values, axes = values[::-1], axes[:, ::-1]
    white = centred @ axes[:, :5] / np.sqrt(values[:5])
    got = np.zeros((150, 5))
    for row in rows:
        got[row["vec_id"], row["component"] - 1] = row["whitened"]
        assert row["n"] == 120 and row["identity_error"] < 1e-9
        assert row["explained"] == pytest.approx(values[row["component"] - 1] / values.sum())
    assert len(rows) == 150 * 5
    white = np.vstack([white, white[:30]])
    assert np.abs(got - white * np.sign((got * white).sum(0))).max() < 1e-8
    exact = [sum((120 * int(x) - int(total)) ** 2 for x, total in zip(row, steps.sum(0), strict=True)) for row in steps]
    assert all(int(row["deviation"]) == (exact + exact[:30])[row["vec_id"]] for row in rows)


def test_tables_without_spread(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [None, []])).count() == 0
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 4)).count() == 0
    line = whitening.whiten(table(spark, [[float(x), 0.0, float(x)] for x in range(9)])).collect()
    assert [row["component"] for row in line] == [1] * 9 and line[0]["explained"] == pytest.approx(1)


def test_large_entries_keep_exact_deviations():
    found = whitening.Components(3, [3 << 40, 0], np.ones(1), np.ones((2, 1)), 1.0)
    assert found.deviations(np.array([[0, 1], [1 << 41, 0]])) == [(3 << 40) ** 2 + 9, (3 << 40) ** 2]


@pytest.mark.parametrize("width", [1, 7, 150])
def test_leading_eigenvectors_of_close_and_equal_values(width):
    values = 3 + np.concatenate([[50.0] * min(width, 2), np.linspace(1, 0, max(0, width - 2))])
    axes = np.linalg.qr(np.random.default_rng(1).standard_normal((width, width)))[0]
    matrix = axes * values @ axes.T
    found, vectors = whitening.leading_eigenvectors(lambda block: matrix @ block, width, min(width, 6))
    assert found == pytest.approx(values[:6])
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-10
