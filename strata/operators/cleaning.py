"""Cleaning operators: projection, typed conforming and row filters.

Each operator is a plain ``DataFrame -> DataFrame`` function (usable with
``df.transform``) built from one ``select`` or ``where``, so Catalyst can prune
columns and push the filters down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.expressions import as_double, as_long, decimal_comma, safe_int

# Conversion kinds understood by ``conform``.
KINDS = ("keep", "long", "double", "int_text", "decimal_text", "string")


@dataclass(frozen=True)
class ColumnSpec:
    """One output column: where it comes from, its name and how it is typed.

    ``source`` is a column name or a 0-based position in the input.
    ``kind``: ``keep`` copies the value; ``long``/``double`` cast leniently;
    ``int_text`` parses text as a whole number; ``decimal_text`` parses a
    spreadsheet number that may use a decimal comma; ``string`` renders as text.
    Bad values become NULL and the row stays.
    """

    source: str | int
    name: str
    kind: str = "keep"

    def expr(self, df: DataFrame) -> Column:
        src = df.columns[self.source] if isinstance(self.source, int) else self.source
        c = F.col(src)
        if self.kind == "keep":
            out = c
        elif self.kind == "long":
            out = as_long(c)
        elif self.kind == "double":
            out = as_double(c)
        elif self.kind == "int_text":
            out = safe_int(c)
        elif self.kind == "decimal_text":
            out = decimal_comma(c)
        elif self.kind == "string":
            out = c.cast("string")
        else:
            raise ValueError(f"unknown column kind {self.kind!r}; expected one of {KINDS}")
        return out.alias(self.name)


def project(df: DataFrame, mapping: Mapping[str, str] | None = None, exclude: Iterable[str] = ()) -> DataFrame:
    """Keep and rename columns (``{source: name}``), or keep all but ``exclude``."""
    if mapping is not None:
        return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    return df.drop(*exclude)


def conform(df: DataFrame, specs: Iterable[ColumnSpec]) -> DataFrame:
    """Build a typed table from raw columns, by name or position, in one ``select``."""
    return df.select(*[s.expr(df) for s in specs])


def drop_header_rows(
    df: DataFrame,
    markers: Mapping[str, Iterable[str]],
    required: Iterable[str] = (),
) -> DataFrame:
    """Drop spreadsheet title, total and blank lines by content.

    A row is dropped when a marker column is NULL or equals one of its marker
    texts, or when a required column is NULL or empty.  Text is compared
    untrimmed and case-sensitively.
    """
    cond = F.lit(True)
    for c, texts in markers.items():
        cond = cond & F.col(c).isNotNull() & ~F.col(c).isin(list(texts))
    for c in required:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != F.lit(""))
    return df.where(cond)


def require(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def segment(df: DataFrame, c: str, value) -> DataFrame:
    """Keep one network (or any segment) by exact, case-sensitive equality."""
    return df.where(F.col(c) == F.lit(value))


def eligible_condition(flag: str, count: str) -> Column:
    return (F.coalesce(F.col(flag), F.lit(0)) == 1) | (F.coalesce(F.col(count), F.lit(0)) > 0)


def eligible(df: DataFrame, flag: str, count: str) -> DataFrame:
    """Keep rows whose 0/1 flag is 1 or whose count is positive, NULL read as 0."""
    return df.where(eligible_condition(flag, count))
