"""Cleaning and relational operators on small rows built here, odd rows included."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from strata.operators import cleaning as C
from strata.operators import relational as R


def test_drop_header_rows_is_exact_and_drops_null_markers(spark):
    df = spark.createDataFrame(
        [("ANO", "1"), ("2025", "1"), (None, "1"), ("2025", ""), ("2025", None), (" ANO", "2"), ("2025", " ")],
        "f0 string, key string",
    )
    kept = C.drop_header_rows(df, {"f0": ["ANO"]}, required=["key"]).collect()
    assert sorted(tuple(r) for r in kept) == [(" ANO", "2"), ("2025", " "), ("2025", "1")]


def test_conform_by_position_keeps_bad_rows(spark):
    df = spark.createDataFrame([("abc", "71,5"), ("12", "x")], "a string, b string")
    out = C.conform(df, [C.ColumnSpec(0, "code", "int_text"), C.ColumnSpec(1, "pct", "decimal_text")])
    assert [tuple(r) for r in out.collect()] == [(None, 71.5), (12, None)]


def test_eligible_reads_null_as_zero(spark):
    df = spark.createDataFrame([(1, None), (None, 3), (None, None), (0, 0), (2, -1)], "flag long, n long")
    assert C.eligible(df, "flag", "n").count() == 2


def test_coalesce_join_fills_per_column_and_keeps_null_keys(spark):
    pref = spark.createDataFrame([(1, None, 5.0), (None, "x", None), (3, "p", None)], "k long, a string, b double")
    fb = spark.createDataFrame([(1, "f", 9.0), (2, "g", 8.0), (None, "n", 7.0)], "k long, a string, b double")
    got = Counter(tuple(r) for r in R.coalesce_join(pref, fb, "k", ["a", "b"]).collect())
    assert got == Counter([(1, "f", 5.0), (None, "x", None), (3, "p", None), (2, "g", 8.0), (None, "n", 7.0)])


def test_orphans_treat_null_key_as_orphan(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k long")
    parent = spark.createDataFrame([(1, 3), (2, 5), (None, 3)], "k long, net long")
    got = sorted((r[0] is None, r[0]) for r in R.orphans(child, parent, "k", F.col("net") == 3).collect())
    assert got == [(False, 2), (False, 2), (True, None)]


def test_first_per_key_orders_nulls_first(spark):
    df = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (2, "c")], "k long, label string")
    got = sorted(tuple(r) for r in R.first_per_key(df, ["k"], [F.col("label").asc_nulls_first()]).collect())
    assert got == [(1, None), (2, "c")]


def test_sample_n_is_exact_repeatable_and_whole_when_small(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    a = R.sample_n(df, 15, seed=3).collect()
    b = R.sample_n(df, 15, seed=3).collect()
    c = R.sample_n(df, 15, seed=4).collect()
    assert len(a) == 15 and a == b and a != c
    assert R.sample_n(df.limit(5), 15, seed=3).count() == 5


def test_duplicate_keys_groups_nulls(spark):
    df = spark.createDataFrame([(None,), (None,), (1,), (2,), (2,)], "k long")
    assert sorted((r[0] is None, r[1]) for r in R.duplicate_keys(df, ["k"]).collect()) == [(False, 2), (True, 2)]


def test_stack_grains_types_missing_columns(spark):
    a = spark.createDataFrame([(1, 2.0)], "code long, x double")
    b = spark.createDataFrame([(3,)], "code long")
    out = R.stack_grains({"m": a, "u": b}, "nivel")
    assert out.schema["x"].dataType.simpleString() == "double"
    assert sorted(tuple(r) for r in out.collect()) == [("m", 1, 2.0), ("u", 3, None)]
