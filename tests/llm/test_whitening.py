"""Whitened vectors against numpy's own decomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm.whitening import eigen, whiten

SCHEMA = "id long, vector array<bigint>, n string"


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40), np.r_[np.full(10, 3.0), np.linspace(1, 2, 9)], np.r_[5, 5 + 1e-9, 5 + 2e-9, 5 + 1e-12, 1, 2],
    np.r_[np.full(4, 1e6), 1e-3, 0, 0], np.zeros(3), np.ones(1)])
def test_eigenvectors_are_right_to_double_precision(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    found, x = eigen(a)
    size = max(values.max(), 1)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * size, rtol=0)
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-14
    assert np.abs(a @ x - x * found).max() < 1e-14 * size


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(90, 6)) * [40, 30, 20, 10, 5, 2] + 1e6).astype(np.int64)
    x[60:] = x[7]  # a third are copies
    rows = [(i, v.tolist(), "own") for i, v in enumerate(x)]
    odd = [(900, None, "o"), (901, [], "o"), (902, [1, None, 2, 3, 4, 5], "o"), (903, [1, 2], "o"), (None, x[0].tolist(), "o")]
    found = whiten(spark.createDataFrame([*rows, *odd], SCHEMA).repartition(5), F.col("vector"), components=4)
    assert found.columns == ["id", "vector", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    got = {(r.id, r.component): r for r in found.collect()}
    assert len(got) == 4 * 91
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T - sums[:, None] / n, bias=True))
    for c in range(4):
        want = (x - sums / n) @ axes[:, -1 - c] / np.sqrt(values[-1 - c])
        have = np.array([got[i, c + 1].whitened for i in range(90)])
        assert np.allclose(have * np.sign(have[0] * want[0]), want, atol=1e-9)
        assert got[0, c + 1].explained == pytest.approx(values[-1 - c] / values.sum())
    assert all(r.n == n and r.identity_error < 1e-9 for r in got.values())
    assert [int(got[i, 1].deviation) for i in range(90)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert got[None, 2].whitened == got[0, 2].whitened


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [3, 4], "x"), (2, [3, 4], "x")]])
def test_nothing_to_whiten(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA), F.col("vector")).collect() == []
