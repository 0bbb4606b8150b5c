"""Whitening against a dense eigendecomposition and exact integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hostsift.llm import whitening
from tests.conftest import scale_dir

TABLE = "vec_id long, embedding array<float>, component string"


def check(found, vectors, components=4):
    """Compare result rows with numpy; ``vectors`` maps each remaining id to its embedding."""
    x = {i: [math.floor(256 * float(c)) for c in v] for i, v in vectors.items()}
    fit = np.array(sorted({tuple(v) for v in x.values()}), object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit * n - sums).astype(float) / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    rows = {(r.vec_id, r.component): r for r in found}
    assert set(rows) == {(i, c) for i in x for c in range(1, len(values) + 1)} and len(rows) == len(found)
    for c in range(1, len(values) + 1):
        sign = None
        for i, v in x.items():
            r = rows[i, c]
            assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(v, sums))
            assert r.explained == pytest.approx(values[c - 1] / np.trace(covariance), rel=1e-9)
            assert r.identity_error < 1e-9
            want = (np.array(v) - (sums / n).astype(float)) @ directions[:, c - 1] / math.sqrt(values[c - 1])
            if sign is None and abs(want) > 0.1:
                sign = math.copysign(1, want * r.whitened)
            assert r.whitened == pytest.approx((sign or 1) * want, abs=1e-8) or sign is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_embeddings(spark, scale):
    table = spark.read.parquet(f"{scale_dir(scale)}/embeddings.parquet")
    held = {}
    for r in table.collect():
        if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding):
            held[r.vec_id] = r.embedding
    found = whitening.embedding_whitening(spark, scale_dir(scale)).distinct().collect()
    check(found, held)


def test_odd_vectors(spark):
    draw = np.random.default_rng(3)
    good = [(i, (draw.standard_normal(6) * [9, 7, 5, 3, 1, 1]).tolist(), "x") for i in range(40)]
    bad = [(90, None, "x"), (91, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (92, [math.nan] * 6, "x"), (93, [math.inf] * 6, "x"), (94, [1.0], "x"), (95, [], "x")]
    copies = [(100 + i, good[0][1], "x") for i in range(30)]
    table = spark.createDataFrame(good + bad + copies, TABLE)
    check(whitening.whiten(table).collect(), {i: np.array(v, np.float32) for i, v, _ in good + copies})
    assert whitening.whiten(spark.createDataFrame(bad[:4], TABLE)).count() == 0
    flat = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 5.0], "x"), (2, [1.0, 5.0], "x")], TABLE)).collect()
    assert sorted((r.vec_id, r.component, r.whitened is None) for r in flat) == sorted([(1, 1, False), (1, 2, True)] + 2 * [(2, 1, False), (2, 2, True)])


@pytest.mark.parametrize("size", [1, 3, 40, 120])
def test_solver_reaches_double_precision(size):
    draw = np.random.default_rng(size).standard_normal((size, 3 * size))
    matrix = draw @ draw.T
    values, directions = whitening.leading_directions(lambda x: matrix @ x, size, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], rtol=1e-12)
    assert np.abs(matrix @ directions - directions * values).max() < 1e-12 * values[0]


def test_solver_copes_with_equal_and_zero_values():
    for diagonal in ([5.0] * 5 + [1.0] * 40, [3.0] + [0.0] * 40, [0.0] * 40):
        matrix = np.diag(diagonal)
        values, directions = whitening.leading_directions(lambda x, m=matrix: m @ x, len(matrix), 4)
        assert np.allclose(values, sorted(diagonal)[::-1][:4], atol=1e-12)
        assert np.allclose(directions.T @ directions, np.eye(4), atol=1e-12)
