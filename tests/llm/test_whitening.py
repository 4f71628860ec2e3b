"""Eigenvectors and whitening against numpy, on small matrices and tables."""

from __future__ import annotations

import numpy as np
import pytest

from tally.llm import eigen, whitening


@pytest.mark.parametrize("values", [[3.0], [2.0, 1.0], [5.0] * 7 + [1.0] * 5 + [0.0] * 6, [7.0, 7 + 1e-9, 2.0, 1.0] * 12, list(range(60))])
def test_leading_eigenvectors(values):
    n = len(values)
    q, _ = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))
    matrix = q @ np.diag(values) @ q.T
    found, vectors = eigen.leading((matrix + matrix.T) / 2, min(n, 16))
    assert np.allclose(found, sorted(values, reverse=True)[:16], atol=1e-12 * n)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * n)


def test_whitening_matches_numpy(spark):
    random = np.random.default_rng(4)
    table = (random.normal(size=(400, 12)) @ random.normal(size=(12, 12)) + 3).round(2)
    rows = [(i, v, "x") for i, v in enumerate(table.tolist())]
    # Copies, a null id, and vectors that are left out.
    rows += [rows[0]] * 50 + [(None, rows[1][1], None), (900, None, "x"), (901, [None] * 12, "x"), (902, [float("nan")] * 12, "x"), (903, [1.0], "x"), (904, [], "x")]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string"), 5).toPandas()
    x = np.floor(64 * table).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 5 * 451 and found["vec_id"].isna().sum() == 5 and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-9
    for component, part in found.dropna().drop_duplicates(["vec_id", "component"]).groupby("component"):
        part = part.sort_values("vec_id")
        expected = (x - total / n) @ vectors[:, component - 1] / np.sqrt(values[component - 1])
        assert np.allclose(np.abs(part["whitened"]), np.abs(expected), atol=1e-8)
        assert np.allclose(part["explained"], values[component - 1] / values.sum())
        assert part["deviation"].tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()


def test_nothing_to_whiten(spark):
    rows = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(3)], "vec_id int, embedding array<float>")
    assert whitening.whiten(rows).isEmpty()
    none = whitening.whiten(rows.limit(0))
    assert none.isEmpty() and none.columns == whitening.whiten(rows).columns


def test_squares_beyond_64_bits_are_null():
    assert whitening._exact_squares(np.array([[3, 4], [4_000_000_000, 1]])).to_pylist() == [25, None]
