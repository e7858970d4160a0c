"""Whitened components against a dense eigenvalue decomposition, odd vectors included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from backlogflow.llm.whitening import eigenvalues_above, exact_deviation, leading_components, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", None) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def expected(vectors, components=4):
    """The same figures from all vectors at once."""
    x = np.floor(256 * np.array(vectors, np.float32).astype(float))
    fit = np.unique(x, axis=0)
    mean = fit.mean(axis=0)
    values, directions = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return len(fit), (x - mean) @ directions / np.sqrt(values), values / ((fit - mean) ** 2).mean(axis=0).sum(), ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)


def test_components_match_a_dense_decomposition(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((300, 12)) * np.linspace(3, 0.2, 12)).tolist()
    vectors += vectors[:50] + [vectors[7]] * 40
    odd = [None, [None] * 12, [float("nan")] * 12, [math.inf] + [0.0] * 11]
    count, whitened, explained, deviation = expected(vectors)
    got = whitened_vectors(rows_of(spark, vectors + odd)).collect()
    assert len(got) == 4 * len(vectors)
    table = np.full((len(vectors), 4), np.nan)
    for row in got:
        assert row["n"] == count and row["deviation"] == deviation[row["vec_id"]] and row["identity_error"] < 1e-9
        assert row["explained"] == pytest.approx(explained[row["component"] - 1], rel=1e-9)
        table[row["vec_id"], row["component"] - 1] = row["whitened"]
    signs = np.sign((table * whitened).sum(axis=0))
    np.testing.assert_allclose(table * signs, whitened, atol=1e-9)


def test_vectors_without_variance_and_short_ones(spark):
    same = whitened_vectors(rows_of(spark, [[1.0, 2.0], [1.0, 2.0]])).collect()
    assert {(row["component"], row["n"], row["deviation"], row["whitened"], row["explained"], row["identity_error"]) for row in same} == {
        (1, 1, 0, None, 0.0, None), (2, 1, 0, None, 0.0, None)
    }
    short = whitened_vectors(rows_of(spark, [[1.0], [1.0, 0.0], [3.0, 0.0], []])).collect()
    assert {row["n"] for row in short} == {3} and len(short) == 8
    assert [row["whitened"] for row in short if row["component"] == 2] == [None] * 4
    assert whitened_vectors(rows_of(spark, [None])).count() == 0
    assert whitened_vectors(rows_of(spark, [[1.0]]).where("false")).count() == 0


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1], [3, 2, 1, 0, 0], [1, 1, 1, 1, 1], [0, 0, 0, 0, 0]])
def test_equal_and_zero_eigenvalues(values):
    base = np.linalg.qr(np.random.default_rng(1).standard_normal((5, 5)))[0]
    matrix = base @ np.diag(np.array(values, float)) @ base.T
    found, vectors = leading_components(matrix, 4)
    np.testing.assert_allclose(found, values[:4], atol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert [eigenvalues_above(matrix, shift) for shift in (-1, 0.5, 2.5, 6)] == [sum(v > shift for v in values) for shift in (-1, 0.5, 2.5, 6)]


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[2**40, 0], [1, 1]])
    assert exact_deviation(x, 2, [2**40 + 1, 1]) == [None, None]
    assert exact_deviation(np.array([[2**29, 0], [0, 0]]), 2, [2**29, 0]) == [2**58, 2**58]
