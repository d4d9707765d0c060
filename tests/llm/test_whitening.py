"""Whitened vectors, against a full eigendecomposition in numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marquee.llm import whitening

SCHEMA = "deviation string, vec_id long, embedding array<float>, n string, component string"


def table(spark, vectors):
    return spark.createDataFrame([("d", i, vector, "n", "c") for i, vector in vectors], SCHEMA)


def expected(vectors: list[list[float]], k: int = 8):
    """Grid values, covariance and its leading eigenpairs."""
    grid = np.floor(1024 * np.array(vectors, dtype=np.float32).astype(float)) + 100_000
    covariance = np.cov(grid.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    return grid, covariance, values[::-1][:k], axes[:, ::-1][:, :k]


@pytest.mark.parametrize("dimensions", [3, 70])
def test_components_equal_a_full_decomposition(spark, dimensions):
    random = np.random.default_rng(1)
    scales = np.linspace(3, 1, dimensions)
    good = (random.standard_normal((400, dimensions)) * scales).astype(np.float32).tolist()
    good += good[:3]
    # Rows that can't be used, and a repeated id.
    bad = [None, [], [None] * dimensions, [math.nan] * dimensions, [1.0] * (dimensions - 1) + [-math.inf]]
    rows = [(max(i, 1), vector) for i, vector in enumerate(good)] + [(9000 + i, vector) for i, vector in enumerate(bad)]
    found = whitening.whitened_vectors(table(spark, rows)).toPandas()
    grid, covariance, values, axes = expected(good)
    k = min(8, dimensions)
    assert len(found) == k * len(good)
    assert set(found["n"]) == {len(good)}
    assert found["identity_error"].max() < 1e-9

    unique = found[(found["vec_id"] > 1)].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (grid - grid.mean(axis=0)) @ axes / np.sqrt(values)
    want = want[2:] * np.sign((want[2:] * unique).sum(axis=0))
    np.testing.assert_allclose(unique, want, atol=1e-7)
    explained = found.groupby("component")["explained"].first().to_numpy()
    np.testing.assert_allclose(explained, values / np.trace(covariance), rtol=1e-9)

    whole, n = grid.astype(int), len(good)
    deviations = [sum((n * int(x) - int(total)) ** 2 for x, total in zip(row, whole.sum(axis=0), strict=True)) for row in whole]
    assert found[found["component"] == 1].sort_values("vec_id")["deviation"].tolist()[2:] == deviations[2:]


def test_vectors_without_variance_give_no_rows(spark):
    assert whitening.whitened_vectors(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    assert whitening.whitened_vectors(table(spark, [(1, None)])).collect() == []
    on_a_line = whitening.whitened_vectors(table(spark, [(i, [float(i), 2.0 * i]) for i in range(5)])).collect()
    assert {row.component for row in on_a_line} == {1}


def test_vectors_of_different_length_are_refused(spark):
    with pytest.raises(ValueError, match="length"):
        whitening.whitened_vectors(table(spark, [(1, [1.0, 2.0]), (2, [1.0])]))


@pytest.mark.parametrize("leading", [[1e6, 1e3, 30, 29, 28.9, 20, 19, 18], [3, 2.9, 2.8, 2.7, 2.6, 2.5, 2.4, 2.3]])
def test_directions_are_certified_in_few_passes(leading):
    random = np.random.default_rng(2)
    basis = np.linalg.qr(random.standard_normal((300, 300)))[0]
    covariance = (basis * np.append(leading, np.linspace(2, 0.5, 292))) @ basis.T
    passes = []

    def multiply(block):
        passes.append(block.shape)
        return covariance @ block

    values, axes, _ = whitening.leading_pairs(multiply, 300, 8, float(np.trace(covariance)))
    np.testing.assert_allclose(values, leading, rtol=1e-8)
    np.testing.assert_allclose(np.abs((axes * basis[:, :8]).sum(axis=0)), 1, rtol=1e-10)
    assert len(passes) < 120
