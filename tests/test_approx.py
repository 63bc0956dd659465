"""Sketch-based jobs stay within their stated error bounds at the largest sample."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs
from strata.plans import reports as R


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1", "odd"])
def test_distinct_schools_within_bounds(spark, root, sample):
    src = f"{root}/{sample}"
    approx = {r["co_municipio"]: (r["n_lines"], r["approx_schools"]) for r in jobs.estimate_schools_by_municipality(spark, src).collect()}
    census = spark.read.parquet(f"{src}/school_census.parquet").where("CO_ENTIDADE IS NOT NULL AND CO_MUNICIPIO IS NOT NULL")
    exact = {r[0]: (r[1], r[2]) for r in census.groupBy("CO_MUNICIPIO").agg(F.count(F.lit(1)), F.count_distinct("CO_ENTIDADE")).collect()}
    assert set(approx) == set(exact)
    within10 = 0
    for k, (lines, d) in exact.items():
        n, a = approx[k]
        assert n == lines and 1 <= a <= n
        assert abs(a - d) <= 0.25 * d
        within10 += abs(a - d) <= 0.10 * d
    assert within10 >= 0.95 * len(exact)


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_quartile_ranks_within_bounds(spark, root, sample):
    src = f"{root}/{sample}"
    gold = jobs.build_gold_municipality_indicator(spark, src)
    q = {r["co_uf"]: r for r in R.approx_literacy_quantiles_by_state(gold).collect()}
    values = {}
    for r in gold.where("pc_alfabetizado_aeeb_2025 IS NOT NULL").select("co_uf", "pc_alfabetizado_aeeb_2025").collect():
        values.setdefault(r[0], []).append(r[1])
    for uf, xs in values.items():
        xs.sort()
        n = len(xs)
        row = q[uf]
        assert row["n"] == n and row["p25"] <= row["p50"] <= row["p75"]
        for p, v in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            lo_rank = xs.index(v) + 1
            hi_rank = n - xs[::-1].index(v)
            import math
            tol_lo, tol_hi = math.floor(p * n - 0.01 * n), math.ceil(p * n + 0.01 * n)
            assert hi_rank >= tol_lo and lo_rank <= tol_hi, (uf, p, v, lo_rank, hi_rank, n)
