"""Whitening against a dense eigendecomposition, with damaged and degenerate vectors."""

from __future__ import annotations

import numpy as np
import pytest

from sheaf.llm import whitening
from sheaf.llm.bidiagonal import bidiagonalise, right_vectors, squared_singular_values

SCHEMA = "vec_id bigint, embedding array<double>, n int, component string"


@pytest.mark.parametrize("kind", ["graded", "equal", "flat", "zero"])
def test_decomposition(kind):
    rng = np.random.default_rng(3)
    a = {
        "graded": rng.normal(size=(200, 30)) * np.logspace(0, -7, 30),
        "equal": np.diag([3.0] * 9 + [1.0] * 9),
        "flat": rng.normal(size=(200, 4)) @ rng.normal(size=(4, 20)),
        "zero": np.zeros((12, 12)),
    }[kind]
    diagonal, above, v = bidiagonalise(np.linalg.qr(a, mode="r"))
    squares = squared_singular_values(diagonal, above)
    expected = np.linalg.svd(a, compute_uv=False) ** 2
    top = squares[:8][squares[:8] > 1e-12]
    assert np.allclose(squares, expected, rtol=1e-10, atol=1e-13 * max(expected[0], 1e-300))
    found = v @ right_vectors(diagonal, above, top)
    assert np.allclose(a.T @ (a @ found), found * top, atol=1e-10)
    assert np.allclose(found.T @ found, np.eye(len(top)), atol=1e-12)


def test_whole_vectors_are_whitened(spark):
    rng = np.random.default_rng(5)
    good = rng.normal(size=(300, 6)) * [3, 2.5, 2, 1.5, 1, 0.5]
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(good)]
    rows += [rows[7], rows[7]]
    bad = [None, [], [1.0] * 5, [None] * 6, [1.0] * 5 + [float("nan")], [float("inf")] + [0.0] * 5, [1e30] * 6]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(bad)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    fitted = whitening.fit(df, 4)
    found = whitening.whiten(df, fitted).toPandas().sort_values(["vec_id", "component"])

    x = np.floor(np.vstack([good, good[7], good[7]]) * 1024).astype(int) + 100_000
    n = len(x)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 4 * n and set(found["n"]) == {n}
    far = {i: int(((n * v - x.sum(axis=0)) ** 2).sum()) for i, v in enumerate(x[:300])}
    for component in range(1, 5):
        part = found[found["component"] == component].drop_duplicates("vec_id")
        assert [int(d) for d in part["deviation"]] == [far[i] for i in part["vec_id"]]
        ours, theirs = part["whitened"].to_numpy(), expected[:300, component - 1]
        assert np.allclose(ours * np.sign(ours @ theirs), theirs, atol=1e-9)
        assert np.allclose(part["explained"], values[::-1][component - 1] / values.sum())
    assert whitening.identity_error(df, fitted) < 1e-10


def test_nothing_to_whiten(spark):
    assert whitening.fit(spark.createDataFrame([(1, None, 0, "x")], SCHEMA), 8) is None
    assert whitening.fit(spark.createDataFrame([], SCHEMA), 8) is None
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, "x") for i in range(5)], SCHEMA)
    assert whitening.whiten(same, whitening.fit(same, 8)).count() == 0


def test_far_vectors_are_exact():
    huge = np.array([[1 << 40, 3], [5, 7]])
    assert [int(d.as_py()) for d in whitening._decimals(huge)] == [(1 << 80) + 9, 74]
