"""Column expressions: lenient parsing, rounding, guarded arithmetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.functions import expressions as X


def _eval(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whole_numbers(spark):
    got = _eval(spark, X.safe_int, ["12", " 12 ", "+7", "-3", "12.0", "abc", "", None, "1e3", " 1 2"])
    assert got == [12, 12, 7, -3, None, None, None, None, None, None]


def test_decimal_comma(spark):
    values = ["71,9", " 71.9 ", "1.234,5", "> 80", "80.5%", "-", "n/d", "NaN", "", None, "  ", ".5", "7e1", "1,5d"]
    assert _eval(spark, X.decimal_comma, values) == [71.9, 71.9, None, None, None, None, None, None, None, None, None, 0.5, 70.0, None]


@pytest.mark.parametrize("value,digits,expected", [
    (1.005, 2, 1.0), (2.675, 2, 2.68), (0.125, 2, 0.13), (-0.125, 2, -0.13), (-0.001, 2, 0.0), (0.33335, 4, 0.3334),
])
def test_round_half_away_on_binary_value(spark, value, digits, expected):
    got = _eval(spark, lambda c: X.round_to(c, digits), [value], "double")[0]
    assert got == expected and str(got) != "-0.0"


def test_delta_reached_ratio_percent(spark):
    df = spark.createDataFrame([(80.0, 75.5, 10, 3), (None, 75.0, 0, 0), (75.0, 75.0, 5, None)], "a double, b double, n long, d long")
    rows = df.select(
        X.delta("a", "b").alias("gap"), X.reached("a", "b").alias("ok"),
        X.ratio("n", "d").alias("r"), X.percent("n", "d").alias("p"),
    ).collect()
    assert [tuple(r) for r in rows] == [(4.5, True, 3.33, 333.33), (None, None, None, None), (0.0, True, None, None)]


def test_label_like_matches_accents_and_case(spark):
    got = _eval(spark, lambda c: X.label_like(c, "%P%BLICA%"), ["Pública", "PUBLICA", "NÃO PÚBLICA", "ESTADUAL", None])
    assert got == [True, True, True, False, None]


def test_mean_takes_any_double_in_any_order(spark):
    from itertools import permutations

    from strata.functions.measures import mean

    for values, wanted in (([1e30, 1.0, None, -1e30], 1 / 3), ([1e-20, 3e-20], 2e-20), ([0.1, 0.2, 0.3], 0.2), ([1e300], 1e300), ([None], None)):
        found = {
            spark.createDataFrame([(v,) for v in order], "x double").agg(mean("x", None)).first()[0]
            for order in list(permutations(values))[:4]
        }
        assert len(found) == 1 and (found == {None} if wanted is None else abs(found.pop() / wanted - 1) < 1e-12)
