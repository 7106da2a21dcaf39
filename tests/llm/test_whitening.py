"""Whitening against sums in Python integers and numpy's covariance."""

from __future__ import annotations

import math

import numpy as np

from touchline.llm.queries import whitened_vectors
from touchline.llm.whitening import products, whiten


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for x in (rng.integers(-90, 90, (201, 5)), rng.integers(-(2**40), 2**40, (70, 3)), np.full((3, 2), -7), np.array([[5, 0]])):
        expected = [[sum(int(r[i]) * int(r[j]) for r in x) for j in range(x.shape[1])] for i in range(x.shape[1])]
        assert products(x).tolist() == expected


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string, x string, n int").repartition(3)


def test_against_definition(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(150, 20)) @ rng.normal(size=(20, 20)) / 4).astype("float32").tolist()
    # Odd rows: copies, a vector that differs below the rounding, null, not finite, empty and too short.
    near = [math.floor(c * 64) / 64 for c in vectors[0]]
    odd = [vectors[0], vectors[0], near, None, [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [], [1.0]]
    rows = [(k, v, "a", "b", 1) for k, v in enumerate(vectors + odd)] + [(None, vectors[1], "a", "b", 1)]
    table(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitened_vectors(spark, str(tmp_path)).collect()

    x = {k: [math.floor(64 * float(c)) + 1_000_000 for c in v] for k, v, *_ in rows if v and len(v) == 20 and np.isfinite(np.array(v, float)).all()}
    fit = sorted(set(map(tuple, x.values())))
    n, sums = len(fit), [sum(column) for column in zip(*fit, strict=True)]
    variance = np.sort(np.linalg.eigvalsh(np.cov(np.array(fit, float).T, bias=True)))[::-1]
    assert n == 150 and len(found) == 16 * 154
    white = np.zeros((n, 16))
    for r in found:
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums, strict=True))
        assert math.isclose(r.explained, variance[r.component - 1] / variance.sum(), rel_tol=1e-9)
        white[fit.index(tuple(x[r.vec_id])), r.component - 1] = r.whitened
    assert np.allclose(np.cov(white.T, bias=True), np.eye(16), atol=1e-9)
    # Projecting back: whitened values are those of unit eigenvectors.
    centred = np.array(fit, float) - np.array(sums) / n
    axes = np.linalg.lstsq(centred, white * np.sqrt(variance[:16]), rcond=None)[0]
    assert np.allclose(np.linalg.norm(axes, axis=0), 1)


def test_nothing_to_whiten(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, [1.0, 2.0], "a", "b", 1), (2, [1.0, 2.0], "a", "b", 1)])).count() == 0


def test_few_dimensions_and_large_entries(spark):
    rows = [(k, [float(k % 7) * 2.0**14, float(k % 2), 3.0], "a", "b", 1) for k in range(20)]
    found = whiten(table(spark, rows)).collect()
    assert len(found) == 2 * 20 and {r.component for r in found} == {1, 2} and found[0].identity_error < 1e-4
