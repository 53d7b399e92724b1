"""Whitened coordinates against an eigendecomposition on made-up vectors."""

import numpy as np
import pytest

from canopy.llm import whitening


@pytest.mark.parametrize("kind", ["plain", "dependent"])
def test_equals_an_eigendecomposition(spark, kind):
    rng = np.random.default_rng(2)
    table = (rng.normal(size=(400, 12)) * np.linspace(3, 0.1, 12)).astype(np.float32)
    if kind == "dependent":
        table[:, 3], table[:, 4] = 0.5, table[:, 0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)] + [(7, [float(x) for x in table[7]])]
    odd = [(900, None), (901, [None] + [1.0] * 11), (902, [float("nan")] * 12), (903, [1.0] * 11 + [float("inf")])]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, n int").repartition(5)
    got = whitening.whiten(df, components=8, scale=1024, offset=100000).collect()

    x = np.floor(1024 * np.array([r[1] for r in rows])).astype(np.int64) + 100000
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes[:, :8] / np.sqrt(values[:8])
    deviation = ((n * x - x.sum(0)) ** 2).sum(1)
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    assert max(r.identity_error for r in got) < 1e-9
    signs = {}
    for r in got:
        expected = want[r.vec_id, r.component - 1]
        if abs(expected) > 1e-3:
            sign = signs.setdefault(r.component, np.sign(expected * r.whitened))
            assert abs(sign * r.whitened - expected) < 1e-7
        assert r.deviation == deviation[r.vec_id]
        assert abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-9


def test_few_equal_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    two = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (None, [])], schema)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in two) == [(i, c) for i in (0, 1, 2) for c in (1, 2)]
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0


def test_deviation_beyond_floats():
    x = np.array([[3, 2 ** 31], [1, 0]])
    assert whitening.squared_deviation(x, 2, x.sum(0)) == [2 ** 62 + 4] * 2
    assert whitening.squared_deviation(x * 4, 2, 4 * x.sum(0)) == [None] * 2
