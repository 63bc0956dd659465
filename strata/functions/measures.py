"""Aggregate measures (use inside ``groupBy(...).agg`` or a global ``agg``).

All of them are algebraic (partial aggregation before the shuffle) except the
exact distinct count, which Spark plans as a two-level aggregation keyed on the
distinct value, so a hot group is still spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.expressions import col, round_to

# Wide decimal that holds all digits of a double below 10**15 or so; its sums don't depend on their order.
EXACT_SUM_TYPE = "decimal(38,15)"
# Factors that bring very small and very large values into that range.
SMALL, LARGE = 1e20, 1e-20


def row_count() -> Column:
    return F.count(F.lit(1))


def distinct_count(c: str | Column) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(col(c))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL does not count."""
    return F.count_if(cond)


def category_counts(c: str | Column, categories: dict[str, object]) -> list[Column]:
    """One count column per category value, named by the dict key."""
    return [F.count_if(col(c) == F.lit(v)).alias(name) for name, v in categories.items()]


def total(*cols: str | Column) -> Column:
    """Sum of one column, or several added together, NULL read as 0."""
    expr = None
    for c in cols:
        term = F.coalesce(col(c), F.lit(0))
        expr = term if expr is None else expr + term
    return F.sum(expr)


def flag_share(c: str | Column, digits: int = 4) -> Column:
    """Share of rows with a 0/1 flag set (NULL as 0), on a 0-1 scale."""
    return round_to(F.avg(F.coalesce(col(c), F.lit(0)).cast("double")), digits)


def mean(c: str | Column, digits: int | None = 2) -> Column:
    """Unweighted mean of the non-NULL values, NULL if none.

    Sums are taken as wide decimals, so the result does not depend on the order in
    which partitions are combined.  Values below 1e-5 and from 1e15 on are summed
    apart, scaled; those beyond 1e35, infinite or not a number are added as doubles.
    """
    x = col(c).cast("double")
    size = F.abs(x)
    exact = lambda which, factor: F.coalesce(
        F.sum(F.when(which, (x * factor).try_cast(EXACT_SUM_TYPE))).cast("double") / factor, F.lit(0.0)
    )
    plain = F.sum(F.when((size < 1e15) & ((size >= 1e-5) | (size == 0)), col(c).try_cast(EXACT_SUM_TYPE))).cast("double")
    s = (
        F.coalesce(plain, F.lit(0.0))
        + exact((size < 1e-5) & (size > 0), SMALL)
        + exact((size >= 1e15) & (size < 1e35), LARGE)
        + F.coalesce(F.sum(F.when(size >= 1e35, x)), F.lit(0.0))
    )
    m = F.try_divide(s, F.count(col(c)).cast("double"))
    return m if digits is None else round_to(m, digits)
