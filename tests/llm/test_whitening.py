"""Whitening against numpy's eigenvectors of the covariance matrix."""

import numpy as np
import pytest

from tidepool.llm import whitening


def table(spark, values, kind):
    rows = [(i, [x.item() for x in v], "x") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, whitened string")


@pytest.mark.parametrize("kind", ["long", "double", "float"])
def test_components_and_coordinates(spark, kind):
    random = np.random.default_rng(4)
    values = random.normal(size=(400, 6)) * [50, 20, 9, 4, 2, 1] @ np.linalg.qr(random.normal(size=(6, 6)))[0] + (1e6 if kind == "long" else 3)
    values = np.floor(values).astype(np.int64) if kind == "long" else values.astype(np.float32 if kind == "float" else np.float64)
    odd = spark.createDataFrame([(-1, None), (-2, []), (-3, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (-4, [float("nan")] * 6), (-5, [float("inf")] * 6), (-6, [1.0, 2.0]), (None, values[0].astype(float).tolist())],
                                "vec_id long, embedding array<double>").selectExpr("vec_id", f"CASE WHEN vec_id IN (-4, -5) AND '{kind}' = 'long' THEN NULL ELSE embedding END AS embedding")
    rows = table(spark, values, kind).select("vec_id", "embedding").unionByName(odd.selectExpr("vec_id", f"CAST(embedding AS array<{kind}>) AS embedding"))
    fitted = whitening.fit(rows, components=4)
    used = np.vstack([values, values[:1]]).astype(np.longdouble)
    centred = (used - used.mean(axis=0)).astype(float)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(used))
    variances, axes = variances[::-1][:4], axes[:, ::-1][:, :4]
    assert fitted.n == 401 and np.allclose(fitted.variances, variances, rtol=1e-12)
    signs = np.sign((fitted.components * axes).sum(axis=0))
    assert np.allclose(fitted.components, axes * signs, atol=1e-11) and fitted.identity_error < 1e-11
    assert np.isclose(fitted.total_variance, (centred**2).sum() / len(used), rtol=1e-12)
    got = whitening.whiten(rows, fitted).collect()
    assert len(got) == 401
    expected = centred @ (axes * signs) / np.sqrt(variances)
    assert all(np.allclose(r.whitened, expected[-1 if r.vec_id is None else r.vec_id], atol=1e-10) for r in got)


def test_constant_directions_and_empty_tables(spark):
    random = np.random.default_rng(6)
    base = random.integers(0, 50, (60, 2))
    rows = table(spark, np.hstack([base, base.sum(axis=1, keepdims=True), np.full((60, 1), 7)]), "long")
    fitted = whitening.fit(rows)
    assert fitted.components.shape == (4, 2) and fitted.identity_error < 1e-10
    same = whitening.fit(rows.where("vec_id = 1"))
    assert same.components.shape == (4, 0) and [r.whitened for r in whitening.whiten(rows.where("vec_id = 1"), same).collect()] == [[]]
    none = rows.limit(0)
    assert whitening.fit(none).n == 0 and whitening.whiten(none, whitening.fit(none)).collect() == []
