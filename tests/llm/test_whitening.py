"""Whitening against dense linear algebra over small rows."""

import numpy as np
import pytest

from clickledger.llm import whitening


def matrices():
    rng = np.random.default_rng(3)
    yield rng.standard_normal((30, 30))
    yield rng.standard_normal((40, 40)) * np.logspace(0, -9, 40)
    yield np.diag([3.0, 3.0, 3.0, 1.0, 0.0])
    yield np.eye(6) + 1e-9 * rng.standard_normal((6, 6))
    yield np.outer(rng.standard_normal(9), rng.standard_normal(9))
    yield np.array([[2.0]])
    yield np.array([[0.0, 1.0], [0.0, 0.0]])


@pytest.mark.parametrize("r", list(matrices()))
def test_values_and_directions_equal_a_dense_decomposition(r):
    a, b, v = whitening.bidiagonal(r)
    want = np.linalg.svd(r, compute_uv=False)
    got = whitening.squared_singular_values(a, b)
    assert np.allclose(np.sqrt(got), want, rtol=1e-12, atol=1e-13 * want[0])
    top = got[got > got[0] * 1e-12][:8]
    z = v @ whitening.directions(a, b, top)
    assert np.allclose(z.T @ z, np.eye(len(top)), atol=1e-7)
    assert np.allclose(r.T @ (r @ z), z * top, atol=1e-9 * want[0] ** 2)


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(9)
    base = rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(base)] + [(7, [0.0] * 12), (7, [0.0] * 12), (None, [0.5] * 12)]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [1.0]), (905, [])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, n string")
    return rows, df.repartition(40)


def test_whitened_rows_are_uncorrelated_and_match(table):
    rows, df = table
    found = whitening.whiten(df, most=8).toPandas()
    assert len(found) == 8 * len(rows)
    x = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9 and found["identity_error"].nunique() == 1
    deviation = {i: d for i, d in zip(found["id"], found["deviation"])}
    for (i, _), row in zip(rows, x.tolist()):
        if i not in (7, None):
            assert deviation[i] == sum((n * a - s) ** 2 for a, s in zip(row, x.sum(axis=0).tolist()))
    for c in range(1, 9):
        own = found[found["component"] == c]
        assert own["explained"].iloc[0] == pytest.approx(values[-c] / values.sum(), rel=1e-9)
        want = centred @ vectors[:, -c] / np.sqrt(values[-c])
        assert np.allclose(np.sort(np.abs(own["whitened"])), np.sort(np.abs(want)), atol=1e-7)


def test_tables_without_variance_give_no_rows(spark, table):
    df = table[1]
    assert whitening.whiten(df.limit(0)).count() == 0
    assert whitening.whiten(df.where("vec_id = 7").where("embedding[0] = 0")).count() == 0
    assert whitening.whiten(df.where("vec_id in (1, 2, 3)")).groupBy("id").count().where("count = 2").count() == 3
