"""Hard negatives and whitening of made-up vectors, against brute force and numpy."""

from __future__ import annotations

import numpy as np
import pytest

from cellscope.llm import hard_negatives, whitening

ROWS = "vec_id long, embedding array<double>, label int, n long, rank string"


def embeddings(n: int, width: int, seed: int) -> list[tuple]:
    """Clusters of vectors around a few centres, with ties and repeats."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 0.2, (6, width)) + 0.05
    made = centres[draw.integers(0, 6, n)] + draw.normal(0, 0.08, (n, width)) * np.linspace(0.2, 2, width)
    made[5:9] = made[4]
    return [(i, v.tolist(), int(draw.integers(0, 3)), 7, "own") for i, v in enumerate(made)]


def mined(rows: list[tuple], anchors: list[int]) -> set[tuple]:
    x = {i: np.floor(256 * np.array(v)).astype(int) for i, v, *_ in rows}
    label, out = {r[0]: r[2] for r in rows}, set()
    for a in anchors:
        ranked = sorted((-int(x[a] @ x[b]), b) for b in x if b != a)
        for p, positive in [(-s, b) for s, b in ranked if label[b] == label[a]][:5]:
            fit = [(-s, b) for s, b in ranked if label[b] != label[a] and 50 * p <= -100 * s <= 95 * p][:3]
            out |= {(a, positive, i + 1, b, p, s) for i, (s, b) in enumerate(fit)}
    return out


def test_hard_negatives_equal_brute_force(spark):
    rows = embeddings(400, 37, 1)
    odd = [(500, None, 1, 0, ""), (501, [None] * 37, 1, 0, ""), (502, [float("nan")] * 37, 1, 0, ""), (503, rows[0][1], None, 0, ""), (None, rows[0][1], 1, 0, "")]
    table = spark.createDataFrame([*rows, *odd], ROWS)
    vectors = hard_negatives.whole_vectors(table, 256, "label")
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0 or vec_id is null"), rows_per_block=64, anchors_per_block=16)
    assert {tuple(r) for r in found.collect()} == mined(rows, list(range(0, 400, 10)))
    assert hard_negatives.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_copied_anchors_are_never_broadcast(spark):
    """20 anchors are small, but their copies for 100 blocks of rows are not."""
    draw = np.random.default_rng(4)
    table = spark.createDataFrame([(i, draw.integers(0, 99, 2000).tolist(), i % 2) for i in range(200)], "vec_id long, vector array<long>, label int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    try:
        found = hard_negatives.hard_negatives(table, table.where("vec_id % 10 = 0"), low=0, high=200, rows_per_block=2, anchors_per_block=5)
        assert len(found.collect()) == 20 * 5 * 3
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_segment_bounds_hold():
    draw = np.random.default_rng(3)
    a, b = draw.integers(-99, 99, (8, 21)), draw.integers(-99, 99, (50, 21))
    for q in range(8):
        seen = []
        hard_negatives.survivors(q, hard_negatives.summaries(a), hard_negatives.summaries(b), np.arange(50), lambda least, most: seen.append((least, most)) or np.ones(50, bool))
        for least, most in seen:
            assert (least <= b @ a[q]).all() and (b @ a[q] <= most).all()
        assert (seen[1][1] - seen[1][0]).mean() < (seen[0][1] - seen[0][0]).mean()


def test_whitening_equals_numpy(spark):
    rows = embeddings(300, 12, 2)
    rows = [(i, [*v, 3.0 + v[0], 1000.0], *r) for i, v, *r in rows]  # one dimension follows another, one is constant
    odd = [(900, None, 1, 0, ""), (901, [None] * 14, 1, 0, ""), (902, [float("inf")] * 14, 1, 0, ""), (None, rows[0][1], 1, 0, "")]
    found = whitening.whitened_embeddings(spark.createDataFrame([*rows, *odd, rows[7]], ROWS)).toPandas()
    assert len(found) == 4 * 302
    x = {i: np.floor(256 * np.array(v)) for i, v, *_ in rows}
    fit = np.unique(list(x.values()), axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(found.n) == {len(fit)} and found.identity_error.max() < 1e-9
    for component, part in found[found.vec_id.notna()].groupby("component"):
        want = [(x[int(i)] - fit.mean(0)) @ vectors[:, -component] / np.sqrt(values[-component]) for i in part.vec_id]
        assert np.abs(part.whitened.to_numpy()) == pytest.approx(np.abs(want), abs=1e-8)
        assert part.explained.iloc[0] == pytest.approx(values[-component] / values.sum())
        exact = [sum((len(fit) * int(v) - int(s)) ** 2 for v, s in zip(x[int(i)], fit.sum(0))) for i in part.vec_id]
        assert part.deviation.tolist() == exact


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whitened_embeddings(spark.createDataFrame([], ROWS)).count() == 0
    assert whitening.whitened_embeddings(spark.createDataFrame([(1, [0.5, 1.0], 1, 1, ""), (2, [0.5, 1.0], 1, 1, "")], ROWS)).count() == 0


def test_cholesky_and_jacobi_keep_small_eigenvalues():
    """Eigenvalues from 1 down to 1e-24, in a matrix whose columns differ as much."""
    draw = np.random.default_rng(5)
    scale = 10.0 ** -np.arange(0, 13)
    base = draw.normal(size=(13, 13)) + 13 * np.eye(13)
    matrix = (base @ base.T) * np.outer(scale, scale)
    factor = whitening.pivoted_cholesky(matrix)
    assert factor @ factor.T == pytest.approx(matrix)
    turned = whitening.orthogonal_columns(factor)
    assert (turned**2).sum(0)[:6] == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:6], rel=1e-6)
    directions = turned / np.sqrt((turned**2).sum(0))
    assert np.abs(directions.T @ directions - np.eye(directions.shape[1])).max() < 1e-12
