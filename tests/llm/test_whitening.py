"""Whitening against a dense eigendecomposition, and its results for odd rows."""

import numpy as np
import pytest

from record_bridge.llm.whitening import fit_whitening, whiten, whitened_embeddings


def table(spark, x):
    return spark.createDataFrame([(i, [float(c) for c in row]) for i, row in enumerate(x)], "id int, v array<double>").repartition(3)


@pytest.mark.parametrize("offset", [0.0, 1e6])
def test_components_equal_a_dense_decomposition(spark, offset):
    # made-up vectors with correlated entries
    draw = np.random.default_rng(3)
    x = np.floor(draw.standard_normal((300, 12)) @ draw.standard_normal((12, 12)) * 50) + offset
    model = fit_whitening(table(spark, x), "v", components=5)
    values, vectors = np.linalg.eigh(np.cov((x - offset).T, bias=True))
    assert np.allclose(model.deviations ** 2, values[::-1][:5], rtol=1e-10)
    assert np.allclose(np.abs(np.sum(model.components * vectors[:, ::-1][:, :5], axis=0)), 1, atol=1e-12)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum(), rtol=1e-10)
    assert model.identity_error < 1e-9
    rows = whiten(table(spark, x), "v", model).orderBy("id").collect()
    z = np.array([r.whitened for r in rows])
    assert np.allclose(np.cov(z.T, bias=True), np.eye(5), atol=1e-9) and np.allclose(z.mean(0), 0, atol=1e-9)


def test_directions_without_variance_are_left_out(spark):
    # made-up vectors on a plane, with equal variance along two directions
    x = [[a, b, a + b, 7.0] for a in (-1, 1) for b in (-1, 1)]
    model = fit_whitening(table(spark, x), "v")
    assert np.allclose(model.deviations ** 2, [3, 1]) and np.isclose(model.explained.sum(), 1)
    assert len(fit_whitening(table(spark, [[1.0, 2.0]] * 3), "v").deviations) == 0
    assert fit_whitening(table(spark, x).where("false"), "v") is None


def test_equal_variances_give_all_their_components(spark):
    x = np.vstack([np.eye(6), -np.eye(6)])
    model = fit_whitening(table(spark, x), "v")
    assert np.allclose(model.deviations ** 2, [1 / 6] * 6) and model.identity_error < 1e-10


def test_the_query_counts_usable_vectors_and_keeps_exact_deviations(spark, tmp_path):
    draw = np.random.default_rng(5)
    good = np.round(draw.standard_normal((40, 4)), 3).astype(np.float32)
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(good)]
    rows += [(0, rows[0][1]), (90, None), (91, [1.0, None, 0.0, 0.0]), (92, [float("nan")] * 4), (93, [float("inf"), 0.0, 0.0, 0.0]), (94, []), (95, [1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    found = got.orderBy("vec_id", "component").collect()
    x = np.array([[int(np.floor(64 * float(c))) + 1_000_000 for c in v] for _, v in rows[:41]], object)
    want = sorted((i, int(((41 * v - x.sum(0)) ** 2).sum())) for (i, _), v in zip(rows, x))
    assert [(r.vec_id, r.deviation) for r in found if r.component == 1] == want
    assert len(found) == 41 * 4 and {r.n for r in found} == {41} and {r.component for r in found} == {1, 2, 3, 4}
    assert found[0].identity_error < 1e-4


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0
