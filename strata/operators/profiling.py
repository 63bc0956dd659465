"""Profiling operators: shape, NULL counts, summary statistics, histograms,
kernel density and box-plot statistics of a numeric column.

Exact quantiles use Spark's ``percentile``, which aggregates a map of distinct
value -> count per group with partial aggregation, so its memory grows with the
number of distinct values (for two-decimal percentages at most 10,001), not with
the number of rows.  The kernel density evaluates the grid per task with numpy
on Arrow batches and sums the per-task partial curves, so no value-by-grid
pairs are ever materialised.
"""

from __future__ import annotations

import math
from typing import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shape(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per source: rows, top-level columns and their names in table order."""
    out = None
    for name, df in sources.items():
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("source"),
            "n_rows",
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def null_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per (source, top-level column) with at least one NULL: the NULL count.
    One aggregation per source; a struct is NULL only when the whole struct is."""
    out = None
    for name, df in sources.items():
        counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        long = counts.select(
            F.inline(F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("n_null")) for i, c in enumerate(df.columns)
            ]))
        ).where(F.col("n_null") > 0)
        part = long.select(F.lit(name).alias("source"), "column", "n_null")
        out = part if out is None else out.unionByName(part)
    return out


def summary(df: DataFrame, col: str) -> DataFrame:
    """One row: count, mean, exact median and sample standard deviation of the
    non-NULL values (stddev NULL with fewer than two values)."""
    v = F.col(col)
    return df.where(v.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean"),
        F.median(v).alias("median"),
        F.stddev_samp(v).alias("stddev"),
    )


def _range_stats(df: DataFrame, col: str) -> dict:
    """Count, min, max and sample stddev of a column: one tiny aggregation
    whose single row of scalars parameterises the grid of later steps."""
    v = F.col(col)
    row = df.where(v.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"), F.stddev_samp(v).alias("s")
    ).first()
    return row.asDict()


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), empty bins kept."""
    spark = df.sparkSession
    st = _range_stats(df, col)
    if not st["n"]:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, n bigint")
    lo, hi = float(st["lo"]), float(st["hi"])
    w = (hi - lo) / bins
    v = F.col(col)
    if w == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((v - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(bins - 1))
    counts = df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_lo"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def density(df: DataFrame, col: str, points: int = 200, bandwidth: float | None = None) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max.

    Bandwidth defaults to s * n^(-1/5) (s the sample standard deviation).  Each
    task sums the kernel over its values for every grid point; the partial
    curves are then added per grid point.  No rows when n < 2 or h = 0.
    """
    spark = df.sparkSession
    empty = spark.createDataFrame([], "point int, x double, density double")
    st = _range_stats(df, col)
    n = st["n"] or 0
    if n < 2 or st["s"] is None:
        return empty
    h = float(bandwidth) if bandwidth is not None else float(st["s"]) * n ** (-0.2)
    if h == 0:
        return empty
    lo, hi = float(st["lo"]), float(st["hi"])
    grid = lo + np.arange(points) * ((hi - lo) / (points - 1)) if points > 1 else np.array([lo])

    def partial_curves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(len(grid))
        for pdf in batches:
            vals = pdf["v"].to_numpy(dtype="float64")
            for start in range(0, len(vals), 4096):
                z = (grid[:, None] - vals[None, start:start + 4096]) / h
                acc += np.exp(-0.5 * z * z).sum(axis=1)
        yield pd.DataFrame({"point": np.arange(len(grid), dtype="int32"), "k": acc})

    sums = (
        df.where(F.col(col).isNotNull())
        .select(F.col(col).cast("double").alias("v"))
        .mapInPandas(partial_curves, "point int, k double")
        .groupBy("point")
        .agg(F.sum("k").alias("k"))
    )
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    xs = spark.createDataFrame([(int(i), float(x)) for i, x in enumerate(grid)], "point int, x double")
    return xs.join(sums, "point", "left").select(
        "point", "x", (F.coalesce(F.col("k"), F.lit(0.0)) * F.lit(norm)).alias("density")
    )


def order_by_median(df: DataFrame, group: str, col: str) -> DataFrame:
    """Groups with their exact median, ranked ascending (NULL medians last,
    ties by group ascending, NULL group last)."""
    med = df.groupBy(group).agg(F.median(F.col(col)).alias("median"))
    w = Window.orderBy(F.col("median").asc_nulls_last(), F.col(group).asc_nulls_last())
    return med.withColumn("position", F.row_number().over(w).cast("int"))


def box_stats(df: DataFrame, group: str, col: str, whisker: float = 1.5) -> DataFrame:
    """Per group: n, quartiles (linear interpolation), whiskers at the most
    extreme values within ``whisker`` IQRs, outlier count, and the group's
    position by median (groups without values last)."""
    v = F.col(col)
    quart = df.groupBy(group).agg(
        F.count(v).alias("n"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"),
    ).select(
        group, "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        F.col(group).alias("_g"),
        (F.col("q1") - F.lit(whisker) * iqr).alias("_lo"),
        (F.col("q3") + F.lit(whisker) * iqr).alias("_hi"),
    )
    vals = df.where(v.isNotNull()).select(F.col(group).alias("_g"), v.alias("_v"))
    joined = vals.join(fences, vals["_g"].eqNullSafe(fences["_g"])).select(vals["_g"], "_v", "_lo", "_hi")
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    whiskers = joined.groupBy("_g").agg(
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        F.count_if(~inside).alias("n_outliers"),
    )
    out = quart.join(whiskers, quart[group].eqNullSafe(whiskers["_g"]), "left").drop("_g")
    w = Window.orderBy(F.col("median").asc_nulls_last(), F.col(group).asc_nulls_last())
    return out.select(
        group,
        F.row_number().over(w).cast("int").alias("position"),
        "n", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.when(F.col("n") > 0, F.coalesce(F.col("n_outliers"), F.lit(0))).cast("long").alias("n_outliers"),
    )
