"""Whitened embeddings against their definition."""

import numpy as np
import pytest

from brightwork.llm.whitening import leading_eigenvectors, whitened_components


def table(rows):
    found = {}
    for r in rows:
        found.setdefault(r.vec_id, []).append(r)
    return {i: sorted(x, key=lambda r: r.component) for i, x in found.items()}


@pytest.mark.parametrize("shift", [0, 10**6])
def test_equals_the_definition(spark, shift):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((400, 12)) * np.linspace(3, 60, 12)).astype(int) + shift
    vectors = spark.createDataFrame([(i, [int(a) for a in v], "x") for i, v in enumerate(x)],
                                    "vec_id long, embedding array<long>, component string")
    found = table(whitened_components(vectors, components=5).collect())
    assert found.keys() == set(range(400)) and all([r.component for r in rows] == [1, 2, 3, 4, 5] for rows in found.values())
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    white = np.array([[r.whitened for r in found[i]] for i in range(400)])
    expected = (x - x.mean(axis=0)) @ directions[:, :-6:-1] / np.sqrt(values[:-6:-1])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-8)
    assert np.abs(white.T @ white / 400 - np.eye(5)).max() < 1e-9
    sums = [int(s) for s in x.sum(axis=0)]
    for i, rows in found.items():
        assert {r.deviation for r in rows} == {sum((400 * int(a) - s) ** 2 for a, s in zip(x[i], sums))}
        assert {r.n for r in rows} == {400} and {r.identity_error for r in rows} == {found[0][0].identity_error}
        assert np.allclose([r.explained for r in rows], values[:-6:-1] / np.trace(covariance))
    assert found[0][0].identity_error < 1e-9


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0, 5.0]), (2, [3.0, 0.0, 5.0]), (2, [3.0, 0.0, 5.0]), (3, None), (4, [None, 1.0, 2.0]), (5, [1.0]), (6, []),
            (7, [float("nan"), 0.0, 0.0]), (8, [float("inf"), 0.0, 0.0]), (None, [9.0, 9.0, 9.0])]
    vectors = spark.createDataFrame([(i, x, 1) for i, x in rows], "vec_id long, embedding array<double>, n int")
    found = whitened_components(vectors).collect()
    # They vary in one direction only.
    assert sorted((r.vec_id, r.component, r.n) for r in found) == [(1, 1, 3), (2, 1, 3), (2, 1, 3)]
    assert all(abs(r.explained - 1) < 1e-12 and abs(abs(r.whitened) - (2 if r.vec_id == 1 else 1) / 2**0.5) < 1e-12 for r in found)
    for few in (vectors.limit(0), vectors.where("vec_id = 1"), vectors.where("vec_id = 2"), vectors.where("vec_id = 3")):
        assert whitened_components(few).collect() == []


def test_deviation_beyond_a_long_is_null(spark):
    vectors = spark.createDataFrame([(i, [i * 10**9, 1]) for i in range(4)], "vec_id long, embedding array<long>")
    found = {r.vec_id: r.deviation for r in whitened_components(vectors).collect()}
    exact = {i: (4 * i * 10**9 - 6 * 10**9) ** 2 for i in range(4)}
    assert found == {i: x if x < 2**63 else None for i, x in exact.items()} and None in found.values()


@pytest.mark.parametrize("values", [[5, 5, 5, 5, 1, 0], [1], [2, 1], [0, 0, 0], [3] * 20, list(range(40, 0, -1)), [1, 1 - 1e-14, 1e-9, 0]])
def test_eigenvectors_at_right_angles_whatever_the_values(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = (turn * np.array(values, float)) @ turn.T
    found, vectors = leading_eigenvectors(matrix, len(values))
    assert np.allclose(found, values, atol=1e-13 * max(values, default=1) + 1e-300)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-13 * (max(values) or 1))
