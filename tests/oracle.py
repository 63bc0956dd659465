"""Runs a DuckDB oracle over the raw tables and compares it with a Spark result."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb

RAW = (
    "assessment_municipal", "assessment_state", "target_sheet_municipal",
    "target_sheet_state", "school_census", "event_messages",
)
LIBRARY = Path(__file__).resolve().parents[1] / "strata"


def oracle_text(name: str) -> str:
    matches = list(LIBRARY.rglob(f"{name}.sql"))
    assert len(matches) == 1, f"expected one oracle file for {name}"
    return matches[0].read_text()


def run_oracle(name: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(oracle_text(name))
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0 else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Counter):
        return v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, name: str, source_dir: str) -> None:
    cols, expected = run_oracle(name, source_dir)
    assert spark_df.columns == cols, f"{name}: columns {spark_df.columns} != {cols}"
    got = bag(tuple(r) for r in spark_df.collect())
    want = bag(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"{name}: missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
