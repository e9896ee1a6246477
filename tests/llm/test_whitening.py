"""Whitening against a full eigendecomposition, on random vectors."""

import numpy as np
import pytest

from coppice.llm.whitening import whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n int"


def whitened(x, k):
    """Coordinates of whole-number vectors by NumPy alone, and the share of variance."""
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    order = np.argsort(-values)[:k]
    return (x - fit.mean(axis=0)) @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum(), fit


@pytest.mark.parametrize("width", [6, 70])
def test_equals_full_decomposition(spark, width):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(900, width)).astype(np.float32) * np.linspace(2, 1, width).astype(np.float32)
    vectors[600:] = vectors[0]  # a third of all rows are copies of one vector
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0), (1001, [None] + [0.0] * (width - 1), 0), (1002, [float("nan")] * width, 0),
             (1003, [float("inf")] * width, 0), (1004, [1.0], 0), (1005, [], 0)]
    got = whitened_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(3)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    k = min(16, width)
    want, share, fit = whitened(x, k)
    assert len(got) == 900 * k and set(got.vec_id) == set(range(900)) and set(got.n) == {len(fit)} == {600}
    white = got.whitened.to_numpy().reshape(900, k)
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got.explained.to_numpy()[:k], share, rtol=1e-10) and got.identity_error.max() < 1e-10
    exact = ((len(fit) * x - fit.sum(axis=0))**2).sum(axis=1)
    assert (got.deviation.to_numpy().reshape(900, k)[:, 0] == exact).all()


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], 0) for i in range(5)], SCHEMA)
    assert whitened_embeddings(same).count() == 0
    assert whitened_embeddings(same.limit(0)).count() == 0
    flat = spark.createDataFrame([(i, [0.5, float(i)], 0) for i in range(5)], SCHEMA)
    assert {r["component"] for r in whitened_embeddings(flat).collect()} == {1}
