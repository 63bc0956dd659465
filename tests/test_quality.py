"""Declarative checks: every status reached, boundaries, empty input, the verdict."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators import quality as Q


def _results(spark, df, checks):
    return {r["name"]: (r["status"], r["value"]) for r in Q.table_results(Q.TableChecks("l", "t", df, checks)).collect()}


def test_pass_and_fail(spark):
    df = spark.createDataFrame([(1, 50.0), (1, 101.0), (None, -1.0), (None, None), (2, 100.0)], "k long, pct double")
    r = _results(spark, df, [Q.MinRows(6), Q.NotNull("k"), Q.Unique(["k"]), Q.InRange("pct")])
    assert r["volume_minimo"] == ("FAIL", 5.0)
    assert _results(spark, df, [Q.MinRows(5)])["volume_minimo"] == ("PASS", 5.0)
    assert r["nulos_em_k"] == ("FAIL", 2.0)
    assert r["duplicidade_k"] == ("FAIL", 2.0)
    assert r["range_0_100_pct"] == ("FAIL", 2.0)


def test_coverage_boundaries(spark):
    def cov(filled, total):
        df = spark.createDataFrame([(1.0 if i < filled else None,) for i in range(total)], "c double")
        return _results(spark, df, [Q.Coverage("c", "cov")])["cov"]

    assert cov(95, 100) == ("PASS", 95.0)
    assert cov(94, 100) == ("WARN", 94.0)
    assert cov(80, 100) == ("WARN", 80.0)
    assert cov(79, 100) == ("FAIL", 79.0)
    assert cov(2, 3) == ("FAIL", 66.67)


def test_empty_table_coverage_is_zero_fail(spark):
    df = spark.createDataFrame([], "c double")
    assert _results(spark, df, [Q.Coverage("c", "cov"), Q.MinRows(1)]) == {"cov": ("FAIL", 0.0), "volume_minimo": ("FAIL", 0.0)}


def test_references_and_derived(spark):
    child = spark.createDataFrame([(1, 80.0, 70.0, 10.0), (2, 80.0, 70.0, 10.1), (None, 1.0, 1.0, 5.0), (3, None, 1.0, 9.0)],
                                  "k long, a double, b double, gap double")
    parent = spark.createDataFrame([(1, 3), (2, 3), (3, 5)], "k long, net long")
    r = _results(spark, child, [
        Q.References("k", parent, "ref", parent_filter=F.col("net") == 3),
        Q.Derived("gap", F.col("a") - F.col("b"), ["a", "b"], "calc", 0.05),
    ])
    assert r["ref"] == ("FAIL", 2.0)
    assert r["calc"] == ("FAIL", 2.0)


def test_summary_warn_does_not_fail(spark):
    res = spark.createDataFrame([("PASS",), ("WARN",), ("PASS",)], "status string")
    row = Q.enforce(Q.summarize(res))
    assert (row["n_pass"], row["n_warn"], row["n_fail"], row["total"], row["ok"]) == (2, 1, 0, 3, True)
    bad = spark.createDataFrame([("FAIL",)], "status string")
    try:
        Q.enforce(Q.summarize(bad))
        raise AssertionError("expected failure")
    except Q.AuditFailed:
        pass


def test_audit_trend_compares_each_run_with_the_one_before(spark):
    from datetime import datetime

    from strata.plans.audits import audit_trend

    day = [datetime(2025, 1, d) for d in range(1, 5)]
    rows = [
        (1, day[0], "gold", "t", "c", "FAIL", 5.0),
        (2, day[0], "gold", "t", "c", "WARN", 4.0),  # stored again: this one counts
        (3, day[1], "gold", "t", "other", "PASS", 1.0),
        (4, day[2], "gold", "t", "c", "PASS", None),
        (5, day[3], "gold", "t", "c", "FAIL", 9.0),
    ]
    history = spark.createDataFrame(rows, "result_id long, run_ts timestamp, layer string, table string, name string, status string, value double")
    found = audit_trend(history).filter("name = 'c'").orderBy("run_no").collect()
    assert [(r["run_no"], r["status"], r["previous_status"], r["value_change"], r["change"]) for r in found] == [
        (1, "WARN", None, None, None), (3, "PASS", "WARN", None, "better"), (4, "FAIL", "PASS", None, "worse"),
    ]
