"""Declarative data-quality checks compiled into aggregations.

Every row-level check is a count (rows, NULL keys, out-of-range values,
covered rows, mismatches), so all checks on one table fuse into a single
aggregation over a single scan.  A uniqueness check groups by its key first and
the other counts ride along as partial sums, so a table with a uniqueness
check is still read once and shuffled once (by its key, pre-aggregated).  A
referential check joins the table to the distinct parent keys and adds one
more count.  Only the one-row summary per table reaches the results table.

Each result row: layer, table, name, status (PASS / WARN / FAIL), detail, value.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.expressions import round_to

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
RESULT_COLUMNS = ["layer", "table", "name", "status", "detail", "value"]


def _zero_pass(v: Column) -> Column:
    return F.when(v == 0, F.lit(PASS)).otherwise(F.lit(FAIL))


class Check:
    """Base class: ``counts`` are aggregate columns that can be summed again
    across key groups; ``result`` turns the summed counts into status, detail
    and value."""

    name: str

    def counts(self, prefix: str) -> dict[str, Column]:
        return {}

    def result(self, prefix: str) -> tuple[Column, Column, Column]:
        raise NotImplementedError


@dataclass
class NotNull(Check):
    column: str

    @property
    def name(self) -> str:
        return f"nulos_em_{self.column}"

    def counts(self, p):
        return {f"{p}n": F.count_if(F.col(self.column).isNull())}

    def result(self, p):
        v = F.col(f"{p}n")
        detail = F.format_string("%d rows with NULL " + self.column, v)
        return _zero_pass(v), detail, v.cast("double")


@dataclass
class Unique(Check):
    keys: Sequence[str]

    @property
    def name(self) -> str:
        return "duplicidade_" + "+".join(self.keys)

    def result(self, p):
        v = F.col(f"{p}dup")
        detail = F.format_string("%d key groups with more than one row", v)
        return _zero_pass(v), detail, v.cast("double")


@dataclass
class InRange(Check):
    column: str
    lo: float = 0.0
    hi: float = 100.0

    @property
    def name(self) -> str:
        return f"range_{int(self.lo)}_{int(self.hi)}_{self.column}"

    def counts(self, p):
        c = F.col(self.column)
        return {f"{p}n": F.count_if(c.isNotNull() & ((c < F.lit(self.lo)) | (c > F.lit(self.hi))))}

    def result(self, p):
        v = F.col(f"{p}n")
        detail = F.format_string(f"%d values outside [{self.lo:g}, {self.hi:g}]", v)
        return _zero_pass(v), detail, v.cast("double")


@dataclass
class MinRows(Check):
    minimum: int

    name: str = "volume_minimo"

    def counts(self, p):
        return {f"{p}n": F.count(F.lit(1))}

    def result(self, p):
        v = F.col(f"{p}n")
        status = F.when(v >= F.lit(self.minimum), F.lit(PASS)).otherwise(F.lit(FAIL))
        detail = F.format_string(f"%d rows (minimum {self.minimum})", v)
        return status, detail, v.cast("double")


@dataclass
class Coverage(Check):
    """Percent of rows whose joined column is filled; PASS from ``pass_at``,
    WARN from ``warn_at``, else FAIL; judged on the unrounded percentage and an
    empty table is 0 (FAIL)."""

    column: str
    check_name: str
    pass_at: float = 95.0
    warn_at: float = 80.0

    @property
    def name(self) -> str:
        return self.check_name

    def counts(self, p):
        return {f"{p}filled": F.count(F.col(self.column)), f"{p}rows": F.count(F.lit(1))}

    def result(self, p):
        pct = F.coalesce(
            F.try_divide(F.col(f"{p}filled").cast("double"), F.col(f"{p}rows").cast("double")) * F.lit(100.0),
            F.lit(0.0),
        )
        status = (
            F.when(pct >= F.lit(self.pass_at), F.lit(PASS))
            .when(pct >= F.lit(self.warn_at), F.lit(WARN))
            .otherwise(F.lit(FAIL))
        )
        detail = F.format_string(f"%d of %d rows with {self.column}", F.col(f"{p}filled"), F.col(f"{p}rows"))
        return status, detail, round_to(pct, 2)


@dataclass
class References(Check):
    """Rows whose key is NULL or absent from the (filtered) parent table."""

    column: str
    parent: DataFrame
    check_name: str
    parent_column: str | None = None
    parent_filter: Column | None = None

    @property
    def name(self) -> str:
        return self.check_name

    def flag_column(self, p: str) -> str:
        return f"{p}matched"

    def attach(self, df: DataFrame, p: str) -> DataFrame:
        parent = self.parent if self.parent_filter is None else self.parent.where(self.parent_filter)
        keys = (
            parent.select(F.col(self.parent_column or self.column).alias(f"{p}key"))
            .where(F.col(f"{p}key").isNotNull())
            .distinct()
            .withColumn(self.flag_column(p), F.lit(True))
        )
        return df.join(keys, df[self.column] == keys[f"{p}key"], "left").drop(f"{p}key")

    def counts(self, p):
        return {f"{p}n": F.count_if(F.col(self.flag_column(p)).isNull())}

    def result(self, p):
        v = F.col(f"{p}n")
        detail = F.format_string("%d rows without a parent row", v)
        return _zero_pass(v), detail, v.cast("double")


@dataclass
class Derived(Check):
    """Rows where a stored value differs from its recomputation by more than
    ``tol``; rows with any NULL operand are skipped."""

    column: str
    expected: Column
    operands: Sequence[str]
    check_name: str
    tol: float = 0.05

    @property
    def name(self) -> str:
        return self.check_name

    def counts(self, p):
        ok = F.lit(True)
        for c in [self.column, *self.operands]:
            ok = ok & F.col(c).isNotNull()
        return {f"{p}n": F.count_if(ok & (F.abs(F.col(self.column) - self.expected) > F.lit(self.tol)))}

    def result(self, p):
        v = F.col(f"{p}n")
        detail = F.format_string(f"%d rows where {self.column} differs by more than {self.tol:g}", v)
        return _zero_pass(v), detail, v.cast("double")


@dataclass
class TableChecks:
    layer: str
    table: str
    df: DataFrame
    checks: list = field(default_factory=list)


def _result_rows(summary: DataFrame, spec: TableChecks, checks, prefixes) -> DataFrame:
    rows = []
    for c in checks:
        status, detail, value = c.result(prefixes[id(c)])
        rows.append(
            F.struct(
                F.lit(spec.layer).alias("layer"),
                F.lit(spec.table).alias("table"),
                F.lit(c.name).alias("name"),
                status.alias("status"),
                detail.alias("detail"),
                value.cast("double").alias("value"),
            )
        )
    return summary.select(F.inline(F.array(*rows)))


def table_results(spec: TableChecks) -> DataFrame:
    """All checks of one table as result rows, from one fused aggregation
    (plus one more grouping per additional uniqueness key, if any)."""
    df = spec.df
    prefixes = {id(c): f"_c{i}_" for i, c in enumerate(spec.checks)}
    for c in spec.checks:
        if isinstance(c, References):
            df = c.attach(df, prefixes[id(c)])
    uniques = [c for c in spec.checks if isinstance(c, Unique)]
    fused = [c for c in spec.checks if c not in uniques[1:]]
    row_counts: dict[str, Column] = {}
    for c in fused:
        row_counts.update(c.counts(prefixes[id(c)]))
    if uniques:
        # Group by the first uniqueness key; the other counts become partial sums.
        p0 = prefixes[id(uniques[0])]
        grouped = df.groupBy(*[F.col(k) for k in uniques[0].keys]).agg(
            F.count(F.lit(1)).alias("_group_rows"), *[v.alias(k) for k, v in row_counts.items()]
        )
        summary = grouped.agg(
            F.count_if(F.col("_group_rows") > 1).alias(f"{p0}dup"),
            *[F.coalesce(F.sum(k), F.lit(0)).cast("long").alias(k) for k in row_counts],
        )
    else:
        summary = df.agg(*[v.alias(k) for k, v in row_counts.items()])
    out = _result_rows(summary, spec, fused, prefixes)
    for extra in uniques[1:]:
        pe = prefixes[id(extra)]
        dup = df.groupBy(*extra.keys).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.count_if(F.col("_n") > 1).alias(f"{pe}dup")
        )
        out = out.unionByName(_result_rows(dup, spec, [extra], prefixes))
    return out


def audit(tables: Sequence[TableChecks]) -> DataFrame:
    """Results of every check on every table, one row per check."""
    out = None
    for spec in tables:
        part = table_results(spec)
        out = part if out is None else out.unionByName(part)
    return out


def stamp(results: DataFrame, now: datetime | None = None) -> DataFrame:
    """Results with the run time (UTC) for storage."""
    ts = F.lit(now or datetime.now(timezone.utc)).cast("timestamp")
    return results.withColumn("checked_at", ts)


def summarize(results: DataFrame) -> DataFrame:
    """One row: PASS, WARN and FAIL counts, the total and the verdict
    (``ok`` is true exactly when nothing failed; WARN does not fail)."""
    return results.agg(
        F.count_if(F.col("status") == PASS).alias("n_pass"),
        F.count_if(F.col("status") == WARN).alias("n_warn"),
        F.count_if(F.col("status") == FAIL).alias("n_fail"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("ok", F.col("n_fail") == 0)


class AuditFailed(RuntimeError):
    """Raised by ``enforce`` when the audit verdict is not ok."""


def enforce(summary: DataFrame) -> dict:
    """Signal failure to the caller: returns the one summary row as a dict, or
    raises ``AuditFailed`` when any check failed."""
    row = summary.first().asDict()
    if not row["ok"]:
        raise AuditFailed(f"{row['n_fail']} of {row['total']} checks failed")
    return row
