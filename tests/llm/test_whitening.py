"""Whitened vectors against numpy's eigenvectors over small made-up rows."""

import numpy as np
import pytest

from shopkeep.llm.whitening import bidiagonalise, whiten, whitened_embeddings


def eigen(x):
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    return values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("spread", [np.geomspace(1, 1e-5, 20), np.repeat([5.0, 5, 3, 1], 5), np.ones(20), np.append(np.ones(6), np.zeros(14))])
def test_bidiagonalisation_finds_the_greatest_singular_values(spread):
    rng = np.random.RandomState(3)
    u, v = np.linalg.qr(rng.standard_normal((60, 20)))[0], np.linalg.qr(rng.standard_normal((20, 20)))[0]
    x = (u * spread) @ v.T
    values, axes = bidiagonalise(lambda w: np.append((x @ w) @ x, (x @ w) @ (x @ w)), 20, 5, (x**2).sum())
    assert np.allclose(values[:5], np.sort(spread)[::-1][:5], rtol=1e-10)
    assert np.allclose(np.linalg.norm(x @ axes[:, :5], axis=0), values[:5], rtol=1e-9)
    assert np.allclose(axes[:, :5].T @ axes[:, :5], np.eye(5), atol=1e-12)


def test_components_equal_eigenvectors(spark):
    rng = np.random.RandomState(5)
    x = np.floor(rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) * 40).astype(int) + 1000000
    x[7] = x[8]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(None, x[9].tolist(), None), (500, None, "x"), (501, [], "x"), (502, [1, None], "x"), (503, [1, 2, 3], "x")]
    vectors = spark.createDataFrame(rows + odd, "`the id` bigint, vector array<bigint>, whitened string").repartition(4)
    found, fitted, error = whiten(vectors, ["the id", "whitened"], 5)
    x = np.vstack([x, x[9]])
    values, axes = eigen(x)
    assert fitted.n == 401 and fitted.sums == x.sum(0).tolist() and error < 1e-10
    assert np.allclose(fitted.explained, values[:5] / values.sum(), rtol=1e-10)
    got = {r.doc["the id"]: r for r in found.collect()}
    assert set(got) == {*range(400), None}
    y = np.array([got[i].whitened for i in range(400)])
    want = (x[:400] - x.mean(0)) @ axes[:, :5] / np.sqrt(values[:5])
    assert np.allclose(np.abs(y), np.abs(want), atol=1e-9)
    assert [got[i].deviation for i in range(400)] == [sum((401 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(0))) for v in x[:400]]


def test_rows_that_do_not_vary_and_empty_tables(spark):
    same = spark.createDataFrame([(1, [4, 5]), (2, [4, 5])], "vec_id bigint, vector array<bigint>")
    found, fitted, error = whiten(same, ["vec_id"])
    assert [tuple(r)[1:] for r in found.collect()] == [(0, [])] * 2 and fitted.axes.shape == (2, 0) and error == 0
    assert whiten(same.filter("false"), ["vec_id"])[0].count() == 0
    line = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(9)], "vec_id bigint, vector array<bigint>")
    assert {len(r.whitened) for r in whiten(line, ["vec_id"])[0].collect()} == {1}


def test_embeddings_are_scaled_and_listed_by_component(spark, workdir):
    rng = np.random.RandomState(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((50, 3)))]
    rows += [(90, [1.0, None, 2.0]), (91, [float("nan"), 1.0, 1.0]), (92, [float("-inf"), 1.0, 1.0]), (93, None)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{workdir}/embeddings.parquet")
    got = whitened_embeddings(spark, workdir).collect()
    assert {(r.vec_id, r.component) for r in got} == {(i, c) for i in range(50) for c in (1, 2, 3)}
    x = np.floor(64 * np.array([v for _, v in rows[:50]]).astype(np.float32).astype(float)) + 1000000
    values, axes = eigen(x)
    want = np.abs((x - x.mean(0)) @ axes / np.sqrt(values))
    assert all(np.isclose(abs(r.whitened), want[r.vec_id, r.component - 1]) and r.n == 50 and r.identity_error < 1e-9 for r in got)
    spark.createDataFrame(rows[50:], "vec_id bigint, embedding array<float>").write.parquet(f"{workdir}/none/embeddings.parquet")
    assert whitened_embeddings(spark, f"{workdir}/none").count() == 0
