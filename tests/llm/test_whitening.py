"""Whitening against numpy on small vectors, and its exact sums against Python integers."""

import numpy as np
import pytest

from tillroll.llm.whitening import cross_products, fixed_point, learn_whitening, whiten


@pytest.mark.parametrize("spread", [1, 3, 1000, 1 << 40])
def test_cross_products_are_exact(spread):
    x = np.random.default_rng(spread).integers(-spread, spread, (333, 5)) + 1_000_000
    expected = x.T.astype(object) @ x.astype(object)
    assert (cross_products(x) == expected).all()


def test_whitened_rows_are_uncorrelated(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(x)]
    # Copies of one vector, null and shorter ones don't change what is learnt.
    rows += [(1000 + i, x[0].tolist(), "copy") for i in range(500)] + [(2000, None, ""), (2001, [1, 2], "")]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string").repartition(7)
    model = learn_whitening(df, most=4)
    assert (model.count, model.sums) == (400, x.sum(0).tolist())
    variances = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1]
    assert np.allclose(model.explained, variances[:4] / variances.sum()) and model.identity_error < 1e-9
    out = {r.vec_id: r for r in whiten(df, model).collect()}
    assert sorted(out) == sorted(r[0] for r in rows[:900])
    assert np.allclose(np.cov(np.array([out[i].whitened for i in range(400)]).T, bias=True), np.eye(4))
    assert out[1000].whitened == out[0].whitened
    for i in (0, 399):
        assert int(out[i].deviation) == sum((400 * int(c) - s) ** 2 for c, s in zip(x[i], model.sums))


def test_large_values_stay_exact(spark):
    rows = [(0, [1 << 40, 0]), (1, [0, 1 << 41]), (2, [5, 7])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    model = learn_whitening(df)
    for row in whiten(df, model).collect():
        assert int(row.deviation) == sum((3 * c - s) ** 2 for c, s in zip(row.vector, model.sums))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [4, 4]), (2, [4, 4])]])
def test_without_variance_there_are_no_components(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert whiten(df, learn_whitening(df)).count() == 0


def test_fixed_point_takes_whole_finite_vectors_only(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([0.5, -0.01],), ([],), (None,), ([1.0, None],), ([nan],), ([-inf],)]
    df = spark.createDataFrame(rows, "v array<float>").select(fixed_point("v", 64).alias("x"))
    assert [r.x for r in df.collect()] == [[32, -1], None, None, None, None, None]
