"""Whitening against plain linear algebra on small made-up vectors."""

import numpy as np

from shoplens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def test_components_equal_plain_algebra(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(60, 5)) * [5, 3, 2, 1, 0.5], 2)
    vectors[40:50] = vectors[40]  # copies weigh no more than one
    odd = [(100, None, 0), (101, [], 0), (102, [1.0, None, 1.0, 1.0, 1.0], 0), (103, [float("nan")] * 5, 0), (104, [float("inf")] * 5, 0), (105, [1.0], 0)]
    rows = [(i, v.tolist(), 7) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist(), 7), (None, vectors[4].tolist(), 7)]
    found = whitening.whitened_embeddings(spark.createDataFrame(rows + odd, SCHEMA), most=3).collect()

    grid = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:3]
    expected = np.abs((grid - sums / n) @ directions[:, order] / np.sqrt(values[order]))
    assert len(found) == 3 * 62 and n == 51
    for r in found:
        i = 4 if r.vec_id is None else r.vec_id
        assert abs(abs(r.whitened) - expected[i, r.component - 1]) < 1e-9
        assert r.deviation == ((n * grid[i] - sums) ** 2).sum() and r.n == n
        assert abs(r.explained - values[order][r.component - 1] / values.sum()) < 1e-12
        assert r.identity_error < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]):
        assert whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_directions_without_variance_have_no_component(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0], 0) for i in range(9)]
    found = whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component for r in found} == {1} and len(found) == 9
    assert abs(sum(r.whitened**2 for r in found) / 9 - 1) < 1e-9
