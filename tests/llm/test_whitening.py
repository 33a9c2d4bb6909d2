"""Vectors here are made up for the tests."""

import numpy as np
import pytest

from colloscope.llm import whitening
from colloscope.llm.whitening import Spectrum, fit_whitening, identity_error, whiten


def frame(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in row], "own") for i, row in enumerate(rows)], "vec_id long, vector array<double>, whitened string")


@pytest.mark.parametrize("rank, repeats", [(12, 1), (5, 1), (4, 60)])
def test_spectrum_equals_direct_eigendecomposition(rank, repeats):
    draw = np.random.default_rng(rank)
    rows = np.repeat(draw.normal(size=(300 // repeats, rank)) @ draw.normal(size=(rank, 12)) + 1000, repeats, axis=0)
    parts = [Spectrum.empty(12) for _ in range(3)]
    for i, block in enumerate(np.array_split(rows, 7)):
        parts[i % 3].add_vectors(block)
    for other in parts[1:]:
        parts[0].merge(other)
    scatter = np.cov(rows.T, bias=True) * len(rows)
    largest = np.abs(scatter).max()
    assert parts[0].n == len(rows) and np.allclose(parts[0].mean, rows.mean(axis=0))
    assert np.abs(parts[0].values - np.linalg.eigvalsh(scatter)).max() < 1e-9 * largest
    assert np.abs(parts[0].vectors * parts[0].values @ parts[0].vectors.T - scatter).max() < 1e-9 * largest
    assert np.abs(parts[0].vectors.T @ parts[0].vectors - np.eye(12)).max() < 1e-11


def test_whitened_vectors_have_unit_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED_AT_ONCE", 3)
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(400, 9)) @ np.diag(np.arange(1.0, 10)) + 100_000
    table = frame(spark, rows).repartition(7)
    model = fit_whitening(table, 4)
    values, directions = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-10)
    assert model.total_variance == pytest.approx(values.sum(), rel=1e-10)
    found = whiten(table, model)
    assert found.columns == ["vec_id", "vector", "whitened"] and identity_error(found, 4) < 1e-9
    expected = (rows - rows.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    ours = np.array([r.whitened for r in sorted(found.collect())])
    assert np.allclose(np.abs(ours), np.abs(expected), atol=1e-8)


def test_odd_tables(spark):
    assert fit_whitening(frame(spark, []), 4) is None
    assert len(fit_whitening(frame(spark, [[1, 2, 3]] * 5), 4).variances) == 0
    assert len(fit_whitening(frame(spark, [[1, 2, 3], [1, 2, 4], [1, 2, 4]]), 4).variances) == 1
    with pytest.raises(ValueError, match="between 2 and 3"):
        fit_whitening(frame(spark, [[1, 2, 3], [1, 2]]), 4)
