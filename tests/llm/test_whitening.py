"""Whitening against numpy's own eigenvectors and exact integer sums."""

from __future__ import annotations

import numpy as np
import pytest

from moodstream.llm.whitening import fit_whitening, polar_factor, spectral_components, usable_vectors, whitened_components

SCHEMA = "vec_id long, vector array<long>, component string"


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64])
def test_components_are_eigenvectors(size):
    rows = np.random.default_rng(size).normal(size=(300, size)) * np.geomspace(1, 100, size)
    covariance = np.cov(rows.T).reshape(size, size)
    values, vectors = spectral_components(covariance)
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1], rtol=1e-11, atol=1e-13 * values[0])
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-13
    assert np.abs(covariance @ vectors - vectors * values).max() < 1e-13 * values[0]


def test_equal_and_zero_variances():
    assert np.allclose(spectral_components(np.diag([3.0, 1, 3, 0, 1, 3]))[0], [3, 3, 3, 1, 1, 0])
    assert np.allclose(spectral_components(np.zeros((3, 3)))[0], 0)
    sign = polar_factor(np.diag([1e-9, -5.0, 2.0]))
    assert np.allclose(sign, np.diag([1, -1, 1]))


def test_whitened_vectors(spark):
    rows = np.floor(np.random.default_rng(1).normal(size=(800, 12)) @ np.diag(range(1, 13)) * 20).astype(int) + 1_000_000
    odd = [(None, rows[0].tolist(), "x"), (5, None, "x"), (6, [None] * 12, "x"), (7, [1, 2], "x"), (8, [], "x"), (0, rows[0].tolist(), "x")]
    table = spark.createDataFrame([(i, x.tolist(), "x") for i, x in enumerate(rows)] + odd, SCHEMA)
    found = whitened_components(table, 5).toPandas()
    used = np.vstack([rows, rows[:1], rows[:1]])
    n, sums = len(used), used.sum(axis=0)
    assert len(found) == 5 * n and set(found["component"]) == {1, 2, 3, 4, 5} and set(found["n"]) == {n}
    covariance = np.cov(used.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    first = found[found["vec_id"] < 800].drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    white = first["whitened"].to_numpy().reshape(800, 5)
    other = (rows - sums / n) @ vectors[:, :5] / np.sqrt(values[:5])
    assert np.allclose(np.abs(white), np.abs(other), atol=1e-9)
    assert np.allclose(found.groupby("component")["explained"].first(), values[:5] / values.sum(), rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9
    exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums, strict=True)) for row in rows]
    assert [int(x) for x in first["deviation"][::5]] == exact


def test_large_entries_stay_exact(spark):
    rows = [[10**9, 5, 0], [-(10**9), 7, 1], [3, -(10**8), 2], [10**9 - 1, 0, 4]]
    table = spark.createDataFrame([(i, x, "") for i, x in enumerate(rows)], SCHEMA)
    found = whitened_components(table, 9).where("component = 1").orderBy("vec_id").collect()
    sums = [sum(x) for x in zip(*rows, strict=True)]
    assert [int(x["deviation"]) for x in found] == [sum((4 * a - s) ** 2 for a, s in zip(x, sums, strict=True)) for x in rows]
    model = fit_whitening(usable_vectors(table))
    assert np.allclose(model.explained.sum(), 1)


def test_nothing_to_whiten(spark):
    assert whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_components(spark.createDataFrame([(1, None, "")], SCHEMA)).count() == 0
    same = spark.createDataFrame([(1, [4, 4], ""), (2, [4, 4], "")], SCHEMA)
    assert whitened_components(same).count() == 0
