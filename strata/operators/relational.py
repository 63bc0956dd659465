"""Relational operators: enrich joins, fallback joins, orphans, first row per key,
sampling, previews and stacking tables of different grain.

No operator here picks a join algorithm: sizes are only known at run time, so
adaptive query execution chooses broadcast or sort-merge from the real sizes of
the (already aggregated) sides.
"""

from __future__ import annotations

from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def enrich(base: DataFrame, lookups: Iterable[DataFrame], on: str | Sequence[str]) -> DataFrame:
    """Left equi-join ``base`` to each lookup in turn; misses stay NULL and
    duplicate lookup keys multiply rows."""
    out = base
    for lk in lookups:
        out = out.join(lk, on=on, how="left")
    return out


def coalesce_join(
    preferred: DataFrame,
    fallback: DataFrame,
    on: str,
    cols: Sequence[str],
) -> DataFrame:
    """Full outer join on ``on``; every column takes the preferred side's value
    when it is not NULL, else the fallback's, independently per column.

    Rows with a NULL key never pair and pass through from their own side.
    """
    p = preferred.select(*[F.col(c).alias(f"_p_{c}") for c in dict.fromkeys([on, *cols])])
    f = fallback.select(*[F.col(c).alias(f"_f_{c}") for c in dict.fromkeys([on, *cols])])
    joined = p.join(f, F.col(f"_p_{on}") == F.col(f"_f_{on}"), "full")
    return joined.select(*[F.coalesce(F.col(f"_p_{c}"), F.col(f"_f_{c}")).alias(c) for c in dict.fromkeys([on, *cols])])


def orphans(
    child: DataFrame,
    parent: DataFrame,
    on: str,
    parent_filter: Column | None = None,
    parent_on: str | None = None,
) -> DataFrame:
    """Child rows whose key is NULL or matches no (filtered) parent row."""
    parent_on = parent_on or on
    keys = parent if parent_filter is None else parent.where(parent_filter)
    keys = keys.select(F.col(parent_on).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.join(keys, child[on] == keys["_parent_key"], "left_anti")


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Key groups with more than one row; a NULL key is a group like any other."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Keep the first row of each key in the given order.

    Planned as a window with a group limit, so each task keeps only one row per
    key before anything is sorted in full.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def sample_n(
    df: DataFrame, n: int = 15, keys: Sequence[str] | None = None, seed: int = 0, draw_col: str | None = None
) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly without replacement (all if fewer).

    Rows are ranked by a seeded hash (of ``keys`` when given, else of the whole
    row and its number among equal rows) and the ``n`` smallest are kept: a top-k that each task pre-trims to n
    rows, so nothing unbounded reaches one task.  The same seed and input give
    the same draw.  ``draw_col`` keeps the draw key, which orders the drawn rows.
    """
    cols = [F.col(k) for k in keys] if keys else [F.col(c) for c in df.columns]
    alike = Window.partitionBy("_draw").orderBy("_draw")
    ranked = df.withColumn("_draw", F.xxhash64(F.lit(seed), *cols))
    if not keys:
        ranked = ranked.withColumn("_draw", F.xxhash64("_draw", F.row_number().over(alike)))
    drawn = ranked.orderBy("_draw", *(keys or df.columns)).limit(n)
    return drawn.withColumnRenamed("_draw", draw_col) if draw_col else drawn.drop("_draw")


def preview(df: DataFrame, n: int = 5, order_by: Sequence[Column] | None = None, position_col: str | None = None) -> DataFrame:
    """First ``n`` rows in a stated order, optionally numbered 1..n.

    The numbering window runs over at most ``n`` rows (after the top-k limit).
    """
    ordered = df.orderBy(*order_by) if order_by else df
    out = ordered.limit(n)
    if position_col:
        w = Window.orderBy(*order_by) if order_by else Window.orderBy(F.monotonically_increasing_id())
        out = out.withColumn(position_col, F.row_number().over(w))
        out = out.select(position_col, *[c for c in df.columns])
    return out


def stack_grains(parts: Mapping[str, DataFrame], level_col: str = "nivel") -> DataFrame:
    """Stack tables of different grain with a literal level tag; duplicates are
    kept and columns a part lacks become typed NULLs."""
    out = None
    for level, df in parts.items():
        tagged = df.select(F.lit(level).alias(level_col), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
