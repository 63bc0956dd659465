"""Profiles against numpy on values built here (with NULLs and repeats)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from strata.operators import profiling as P

# Made up for the test: a skewed sample with repeats and NULLs.
VALUES = [71.9, 73.0, 73.0, 55.5, None, 88.25, 12.0, 99.99, 73.0, None, 64.1, 64.1, 40.0]


@pytest.fixture()
def df(spark):
    return spark.createDataFrame([(v, "A" if i % 3 else "B") for i, v in enumerate(VALUES)], "v double, g string")


def test_summary(df):
    xs = np.array([v for v in VALUES if v is not None])
    r = P.summary(df, "v").first()
    assert r["n"] == len(xs)
    assert math.isclose(r["mean"], xs.mean(), rel_tol=1e-12)
    assert r["median"] == float(np.median(xs))
    assert math.isclose(r["stddev"], xs.std(ddof=1), rel_tol=1e-12)


def test_histogram_counts(df):
    xs = np.array([v for v in VALUES if v is not None])
    lo, hi, bins = xs.min(), xs.max(), 30
    w = (hi - lo) / bins
    want = np.zeros(bins, dtype=int)
    for x in xs:
        want[min(int(math.floor((x - lo) / w)), bins - 1)] += 1
    got = {r["bin"]: r["n"] for r in P.histogram(df, "v", bins).collect()}
    assert [got[i] for i in range(bins)] == list(want)
    assert sum(got.values()) == len(xs)


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    rows = P.histogram(const, "v", 4).collect()
    assert [r["n"] for r in sorted(rows, key=lambda r: r["bin"])] == [2, 0, 0, 0]
    assert P.histogram(spark.createDataFrame([(None,)], "v double"), "v").count() == 0


def test_density_matches_brute_force(df):
    xs = np.array([v for v in VALUES if v is not None])
    n, s = len(xs), xs.std(ddof=1)
    h = s * n ** (-0.2)
    grid = xs.min() + np.arange(200) * ((xs.max() - xs.min()) / 199)
    want = np.array([np.exp(-0.5 * ((x - xs) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi)) for x in grid])
    got = sorted(P.density(df, "v").collect(), key=lambda r: r["point"])
    assert len(got) == 200
    assert np.allclose([r["density"] for r in got], want, rtol=1e-12, atol=0)
    assert np.allclose([r["x"] for r in got], grid, rtol=0, atol=1e-12)


def test_box_stats_match_numpy(df):
    rows = {r["g"]: r for r in P.box_stats(df, "g", "v").collect()}
    for g in ("A", "B"):
        xs = np.array([v for i, v in enumerate(VALUES) if v is not None and ("A" if i % 3 else "B") == g])
        q1, med, q3 = np.percentile(xs, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = rows[g]
        assert r["n"] == len(xs)
        assert math.isclose(r["q1"], q1, rel_tol=1e-12) and math.isclose(r["q3"], q3, rel_tol=1e-12)
        assert math.isclose(r["median"], med, rel_tol=1e-12)
        assert r["whisker_low"] == xs[xs >= lo].min() and r["whisker_high"] == xs[xs <= hi].max()
        assert r["n_outliers"] == int(((xs < lo) | (xs > hi)).sum())
    positions = sorted(rows.values(), key=lambda r: r["position"])
    assert [r["median"] for r in positions] == sorted(r["median"] for r in positions)


def test_null_counts_and_shape(spark):
    df = spark.createDataFrame([(None, "", None), (1, None, (None,))], "a long, b string, s struct<x: long>")
    got = {(r["source"], r["column"]): r["n_null"] for r in P.null_counts({"t": df}).collect()}
    assert got == {("t", "a"): 1, ("t", "b"): 1, ("t", "s"): 1}
    shape = P.shape({"t": df}).first()
    assert (shape["n_rows"], shape["n_columns"], list(shape["column_names"])) == (2, 3, ["a", "b", "s"])
