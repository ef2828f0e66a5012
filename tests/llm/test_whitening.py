"""Whitening against a covariance matrix computed at once, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sensorlake.llm.whitening import Spectrum, fit_whitening, fixed_point
from sensorlake.session import checkpoint_root


def test_updates_and_merges_give_the_scatter_matrix():
    rng = np.random.default_rng(3)
    for dims in (1, 2, 12):
        rows = rng.integers(-50, 50, (300, dims)) * rng.integers(1, 9, dims) + 1_000_000
        if dims == 12:
            rows[:, 1], rows[:, 2] = rows[:, 0], 7
        one, two = Spectrum.none(dims), Spectrum.none(dims)
        one.add(rows[:200])
        two.add(rows[200:])
        one.merge(two)
        off = rows - rows.mean(0)
        want = off.T @ off
        np.testing.assert_allclose(one.vectors * one.values @ one.vectors.T, want, atol=1e-9 * np.trace(want))
        np.testing.assert_allclose(one.vectors.T @ one.vectors, np.eye(dims), atol=1e-12)
        assert (one.sums == rows.sum(0)).all() and one.n == 300


def test_whitened_vectors_match_a_plain_computation(spark):
    checkpoint_root(spark)
    rng = np.random.default_rng(4)
    distinct = np.unique(rng.integers(-20, 20, (9000, 6)) @ rng.integers(-3, 4, (6, 6)) + 10**6, axis=0)
    given = [(i, v.tolist()) for i, v in enumerate(np.r_[distinct, distinct[:50], np.repeat(distinct[:1], 3000, axis=0)])]
    odd = [(-1, None), (-2, []), (-3, [1, 2])]
    vectors = spark.createDataFrame(given + odd, "id long, vector array<long>").withColumn("deviation", F.lit("clash"))
    found = fit_whitening(vectors, most=4)
    n, sums = len(distinct), distinct.sum(0)
    off = (n * distinct - sums) / n
    values = np.linalg.eigvalsh(off.T @ off / n)[::-1]
    assert found.n == n and (found.sums == sums).all() and found.identity_error < 1e-9
    np.testing.assert_allclose(found.explained, values[:4] / values.sum(), rtol=1e-10)
    rows = {r["id"]: r for r in found.apply(vectors, "id").collect()}
    assert set(rows) == {i for i, _ in given}
    white = np.array([rows[i]["whitened"] for i in range(n)])
    np.testing.assert_allclose(white.T @ white / n, np.eye(4), atol=1e-9)
    assert all(int(rows[i]["deviation"]) == ((n * np.array(v) - sums) ** 2).sum() for i, v in given)


def test_sums_beyond_long_stay_exact(spark):
    checkpoint_root(spark)
    given = [(0, [0, 5]), (1, [2**61, 5]), (2, [-(2**61), 6])]
    vectors = spark.createDataFrame(given, "id long, vector array<long>")
    rows = {r["id"]: int(r["deviation"]) for r in fit_whitening(vectors).apply(vectors, "id").collect()}
    assert rows[1] == (3 * 2**61) ** 2 + 1 and rows[0] == 1


def test_nothing_to_whiten(spark):
    checkpoint_root(spark)
    for rows in ([], [(1, None)], [(1, [3, 4]), (2, [3, 4])]):
        assert fit_whitening(spark.createDataFrame(rows, "id long, vector array<long>")) is None


def test_fixed_point_refuses_what_is_not_finite(spark):
    nan, inf = float("nan"), float("inf")
    given = [[0.5, -0.01], None, [1.0, None], [nan, 0.0], [0.0, -inf], []]
    rows = spark.createDataFrame([(x,) for x in given], "v array<float>").select(fixed_point(F.col("v"))).collect()
    assert [r[0] for r in rows] == [[32, -1], None, None, None, None, []]
