"""Whitened embeddings against a whole-matrix decomposition."""

import numpy as np
import pytest

from requeue.llm import whitening

SCHEMA = "vec_id long, vector array<float>, component string"


def rows_of(matrix):
    return [(i, [float(v) for v in row], "clash") for i, row in enumerate(matrix)]


@pytest.fixture(scope="module")
def matrix():
    draw = np.random.default_rng(2)
    scales = 10.0 ** -np.arange(8)  # A spread of variances that one Gram matrix can't resolve.
    return (draw.normal(size=(400, 8)) * scales @ np.linalg.qr(draw.normal(size=(8, 8)))[0]).astype(np.float32)


def test_components_match_the_whole_matrix(spark, matrix):
    bad = [(900, None, "x"), (901, [1.0] * 7 + [None], "x"), (902, [float("nan")] * 8, "x"), (903, [float("inf")] * 8, "x")]
    table = spark.createDataFrame(rows_of(matrix) + bad, SCHEMA).repartition(5)
    found = whitening.whiten(table, 6).collect()
    assert len(found) == 400 * 6
    centred = matrix.astype(float) - matrix.astype(float).mean(axis=0)
    _, deviations, axes = np.linalg.svd(centred, full_matrices=False)
    wanted = centred @ axes[:6].T / (deviations[:6] / 20)
    got = np.zeros((400, 6))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
    signs = np.sign((got * wanted).sum(axis=0))
    assert np.allclose(got * signs, wanted, atol=1e-5)
    shares = {r.component: r.explained for r in found}
    assert np.allclose([shares[k] for k in range(1, 7)], deviations[:6] ** 2 / (deviations**2).sum(), rtol=1e-6)
    assert {r.identity_error for r in found} == {found[0].identity_error} and found[0].identity_error < 1e-6


def test_vectors_in_fewer_dimensions(spark):
    flat = np.array([[1, 2, 3, 4], [2, 4, 3, 4], [4, 8, 3, 4], [4, 8, 3, 4]], float) + 1e6
    found = whitening.whiten(spark.createDataFrame(rows_of(flat), SCHEMA), 3).collect()
    assert [r.component for r in found] == [1] * 4
    assert found[0].explained == pytest.approx(1) and found[0].identity_error < 1e-6


def test_nothing_to_whiten(spark):
    table = spark.createDataFrame(rows_of(np.ones((3, 4))), SCHEMA)
    for rows in (table, table.where("false")):
        found = whitening.whiten(rows)
        assert found.columns == ["vec_id", "component", "whitened", "explained", "identity_error"]
        assert found.count() == 0
    uneven = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, vector array<double>")
    with pytest.raises(ValueError):
        whitening.whiten(uneven)


def test_embeddings_in_exact_steps(spark, tmp_path, matrix):
    spark.createDataFrame(rows_of(matrix), SCHEMA).withColumnRenamed("vector", "embedding").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    x = np.floor(64 * matrix.astype(float)).astype(int) + 1_000_000
    wanted = {i: int(d) for i, d in enumerate(((400 * x - x.sum(axis=0)) ** 2).sum(axis=1))}
    found = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert {(r.vec_id, r.n, r.deviation) for r in found} == {(i, 400, d) for i, d in wanted.items()}
    assert found[0].identity_error < 1e-4
