"""Whitening by repeated Gram passes, against a dense solution."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindle.llm import whitening


def vectors(spark, x):
    return spark.createDataFrame([(r.tolist(),) for r in x], "v array<double>").repartition(3)


def exact_axes(x):
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    return variances[::-1], axes[:, ::-1]


def test_components_equal_the_dense_solution_far_from_the_origin(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 6)) @ np.diag([30, 9, 3, 1, 0.3, 0.1]) @ rng.normal(size=(6, 6)) + 1e6
    model = whitening.fit_whitening(vectors(spark, x), 4)
    variances, axes = exact_axes(x)
    assert model.variances == pytest.approx(variances[:4], rel=1e-7)
    assert np.abs((model.axes * axes[:, :4]).sum(axis=0)) == pytest.approx(np.ones(4), abs=1e-7)
    assert model.total_variance == pytest.approx(variances.sum(), rel=1e-7)
    assert whitening.identity_error(vectors(spark, x), model) < 1e-6


def test_small_components_survive_beside_large_ones(spark):
    x = np.random.default_rng(2).normal(size=(500, 3)) * [1e6, 1.0, 1e-5]
    model = whitening.fit_whitening(vectors(spark, x), 3)
    centred = np.linalg.svd(x - x.mean(axis=0))[1] ** 2 / len(x)
    assert model.variances == pytest.approx(centred, rel=1e-4)


@pytest.mark.parametrize("x, rank", [([[1, 2, 3]], 0), ([[0.1, 2, 3]] * 50, 0), ([[1, 2, 3], [2, 2, 5], [1, 2, 3]], 1), ([[5, i, 2 * i] for i in range(9)], 1)])
def test_components_without_variance_are_left_out(spark, x, rank):
    model = whitening.fit_whitening(vectors(spark, np.array(x, float)), 3)
    assert len(model.variances) == rank
    assert whitening.identity_error(vectors(spark, np.array(x, float)), model) < 1e-9
    if rank:
        assert model.variances[0] == pytest.approx(exact_axes(np.array(x, float))[0][0])


def test_unusable_vectors_are_dropped_and_other_columns_kept(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, "a", [1.0, 2.0]), (1, "a", [1.0, 2.0]), (None, None, [0.0, 5.0]), (2, "b", None), (3, "c", []),
        (4, "d", [1.0, None]), (5, "e", [nan, 1.0]), (6, "f", [1.0, -inf]), (7, "g", [1.0, 2.0, 3.0]), (8, "h" * 10**5, [4.0, 4.0]),
    ]
    table = spark.createDataFrame(rows, "whitened long, row string, vector array<double>")
    usable = whitening.usable_vectors(table, F.col("vector"))
    model = whitening.fit_whitening(usable.select("vector"), 8)
    out = whitening.whiten(usable, F.col("vector"), model).collect()
    assert sorted((r.row.whitened or 0, len(r.whitened)) for r in out) == [(0, 2), (1, 2), (1, 2), (8, 2)]
    assert model.n == 4


def test_empty_table(spark):
    empty = whitening.usable_vectors(spark.createDataFrame([], "v array<float>"), F.col("v"))
    assert whitening.fit_whitening(empty, 8) is None


def test_embeddings(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").toPandas().set_index("vec_id")
    x = np.floor(1024 * np.stack(table["embedding"]).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    deviation = dict(zip(table.index, ((n * x - sums) ** 2).sum(axis=1)))
    variances, axes = exact_axes(x - 100_000)
    scores = np.abs((x - sums / n) @ axes[:, :8] / np.sqrt(variances[:8]))
    out = whitening.whitened_embeddings_query(spark, f"{data_root}/sf0.001").toPandas()
    assert len(out) == 8 * n and (out.n == n).all() and out.identity_error.max() < 1e-9
    assert (out.deviation == out.vec_id.map(deviation)).all()
    place = {v: i for i, v in enumerate(table.index)}
    expected = [scores[place[v], c - 1] for v, c in zip(out.vec_id, out.component)]
    assert out.whitened.abs().to_numpy() == pytest.approx(np.array(expected), abs=1e-8)
    assert out.explained.to_numpy() == pytest.approx((variances / variances.sum())[out.component - 1])
