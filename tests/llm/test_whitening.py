"""Whitening against a full eigendecomposition."""

import numpy as np
import pytest

from gridlens.llm import whitening


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "kept") for i, v in rows], "vec_id long, embedding array<double>, component string")


def check(spark, c, odd=(), wanted=4):
    rows = [(i, v.tolist()) for i, v in enumerate(c)]
    found = whitening.whiten(vectors(spark, rows + list(odd)), wanted).collect()
    x = np.floor(c * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    apart = x - sums / n
    values, axes = np.linalg.eigh(apart.T @ apart / n)
    values, axes = values[::-1], axes[:, ::-1]
    k = min(wanted, int((values > 1e-9 * values[0]).sum()))
    assert len(found) == n * k
    for j in range(k):
        mine = sorted((r for r in found if r.component == j + 1), key=lambda r: r.vec_id)
        assert [r.vec_id for r in mine] == list(range(n)) and {r.n for r in mine} == {n}
        assert [r.deviation for r in mine] == ((n * x - sums) ** 2).sum(1).tolist()
        assert mine[0].explained == pytest.approx(values[j] / values.sum(), rel=1e-9) and mine[0].identity_error < 1e-9
        if min(abs(values[j] - v) for i, v in enumerate(values) if i != j) > 1e-6 * values[0]:
            y = apart @ axes[:, j] / np.sqrt(values[j])
            got = np.array([r.whitened for r in mine])
            assert min(np.abs(got - y).max(), np.abs(got + y).max()) < 1e-7


def test_matches_an_eigendecomposition(spark):
    gen = np.random.default_rng(1)
    odd = [(90, None), (91, []), (92, [1.0] * 5 + [None]), (93, [float("inf")] * 6), (94, [1e200] * 6), (95, [1.0, 2.0])]
    check(spark, gen.standard_normal((40, 6)) * [5, 3, 2, 1, 1, 0.5], odd)


def test_flat_vectors_have_fewer_components(spark):
    gen = np.random.default_rng(2)
    check(spark, np.round(gen.standard_normal((30, 2)) * 64) / 64 @ np.array([[1.0, 0, 1, 1], [0, 1, 1, -1]]))


def test_equal_or_no_vectors_give_no_rows(spark):
    assert whitening.whiten(vectors(spark, [(i, [1.0, 2.0]) for i in range(5)])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0])])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, None)])).count() == 0


@pytest.mark.parametrize("values", [[9, 9, 9, 4, *[1] * 26], [50, 7, 7, *np.linspace(3, 1, 27)]])
def test_equal_deviations_are_not_missed(values):
    gen = np.random.default_rng(3)
    turn = np.linalg.qr(gen.standard_normal((30, 30)))[0]
    square = turn @ np.diag(np.array(values, float) ** 2) @ turn.T
    found, axes = whitening.components(lambda v: square @ v, 30, 4)
    assert found == pytest.approx(values[:4], rel=1e-7)
    assert np.abs(axes @ axes.T - np.eye(4)).max() < 1e-9 and np.abs(square @ axes.T - axes.T * found ** 2).max() < 1e-5


def test_deviations_stay_exact():
    x = np.array([[1 << 40, 5], [7, 1 << 41]])
    assert whitening.deviations(x, 2, [int(s) for s in x.sum(0)]) == [None, None]
    assert whitening.deviations(np.array([[3, 5], [7, 5]]), 2, [10, 10]) == [16, 16]
