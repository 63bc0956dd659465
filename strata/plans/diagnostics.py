"""Diagnostics: the rows behind the audit numbers, so a failed or warned check
can be traced to the lines that caused it.

Duplicate analyses group twice: first by the whole row (identical copies
collapse map-side, so a key repeated on a third of all lines costs one small
partial aggregate per task), then by the key over the few distinct versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.expressions import decimal_comma, safe_int
from strata.operators.cleaning import eligible, require, segment
from strata.operators.relational import first_per_key, orphans
from strata.plans.gold import NETWORK_MUNICIPAL, TARGET_LABEL_MUNICIPAL
from strata.plans.silver import (
    TARGETS_MUNICIPAL_KEY,
    TARGETS_MUNICIPAL_SPECS,
    TARGETS_STATE_KEY,
    TITLE_MARKER_STATE_KEY,
    TITLE_MARKER_YEAR,
    targets_municipal_kept,
)


def _versions(df: DataFrame) -> DataFrame:
    """Distinct rows with their line counts (NULLs compare equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_lines"))


def school_duplicate_keys(census: DataFrame) -> DataFrame:
    """School codes on more than one census line: line count, distinct
    versions over all columns, and whether the versions conflict.

    Codes are counted first from the code column alone; only the lines of
    codes that repeat (a small share of the census) are then grouped by their
    full content, so the wide rows of unique schools are never shuffled.
    """
    lines = require(census, ["CO_ENTIDADE"])
    repeated = lines.groupBy("CO_ENTIDADE").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("CO_ENTIDADE")
    versions = _versions(lines.join(repeated, "CO_ENTIDADE", "left_semi"))
    return (
        versions.groupBy(F.col("CO_ENTIDADE").alias("co_entidade"))
        .agg(F.sum("_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_lines") > 1)
        .select("co_entidade", "n_lines", "n_versions", (F.col("n_versions") > 1).alias("conflicting"))
    )


def assessment_duplicate_keys(assessment_silver: DataFrame) -> DataFrame:
    """(municipality, network) pairs with more than one Silver row: row count,
    years involved and distinct rows."""
    versions = _versions(assessment_silver)
    return (
        versions.groupBy("co_municipio", "id_tipo_rede")
        .agg(
            F.sum("_lines").alias("n_rows"),
            F.count_distinct("nu_ano_avaliacao").alias("n_years"),
            F.min("nu_ano_avaliacao").alias("min_year"),
            F.max("nu_ano_avaliacao").alias("max_year"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
        )
        .where(F.col("n_rows") > 1)
    )


def schools_without_assessment(schools_silver: DataFrame, assessment_silver: DataFrame) -> DataFrame:
    """Early-years school lines whose municipality has no municipal-network
    assessment row (or no code), counted per municipality code."""
    lines = eligible(require(schools_silver, ["co_entidade"]), "in_fund_ai", "qt_mat_fund_ai")
    lost = orphans(lines, assessment_silver, "co_municipio", F.col("id_tipo_rede") == NETWORK_MUNICIPAL)
    return lost.groupBy("co_municipio").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("co_entidade").alias("n_schools")
    )


def targets_without_assessment(targets_silver: DataFrame, assessment_silver: DataFrame) -> DataFrame:
    """Municipal target rows that match no municipal-network assessment row
    and so never reach the Gold indicator."""
    tgt = segment(targets_silver, "tp_rede", TARGET_LABEL_MUNICIPAL)
    lost = orphans(tgt, assessment_silver, "co_municipio", F.col("id_tipo_rede") == NETWORK_MUNICIPAL)
    return lost.select("co_uf", "co_municipio", "no_municipio", "pc_alfabetizado_2025", "meta_2025")


# Silver percentage columns covered by the range checks.
TARGET_PERCENT_COLS = [
    "pc_alfabetizado_2023", "pc_alfabetizado_2024", "pc_alfabetizado_2025",
    *[f"meta_{y}" for y in range(2024, 2031)], "pc_participacao",
]


def _out_of_range(df: DataFrame, table: str, cols: list[str], lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    long = df.select(
        "co_municipio",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])),
    )
    return long.where(F.col("value").isNotNull() & ((F.col("value") < lo) | (F.col("value") > hi))).select(
        F.lit(table).alias("table"), "column", "co_municipio", "value"
    )


def percent_range_violations(assessment_silver: DataFrame, targets_silver: DataFrame) -> DataFrame:
    """Every Silver percentage outside 0-100, with its table, column and municipality."""
    return _out_of_range(assessment_silver, "aeeb_municipio", ["pc_aluno_alfabetizado"]).unionByName(
        _out_of_range(targets_silver, "metas_municipios", TARGET_PERCENT_COLS)
    )


def coverage_gaps_municipality(municipal_gold: DataFrame) -> DataFrame:
    """Municipal Gold rows lacking a 2025 target-sheet result or school context."""
    miss_target = F.col("pc_alfabetizado_metas_2025").isNull()
    miss_ctx = F.col("qtd_escolas").isNull()
    return municipal_gold.where(miss_target | miss_ctx).select(
        "co_uf", "co_municipio", "no_municipio",
        miss_target.alias("missing_target_result"), miss_ctx.alias("missing_school_context"),
    )


def gap_ranking_by_state(municipal_gold: DataFrame, top: int = 10) -> DataFrame:
    """Per state, the ``top`` municipalities furthest below their 2025 target.

    Each municipality counts once (its row with the smallest gap); the per-state
    rank is a window with a group limit, so tasks keep only ``top`` rows per
    state before the final sort.
    """
    below = municipal_gold.where(
        F.col("gap_meta_2025").isNotNull() & (F.col("gap_meta_2025") < 0) & F.col("co_municipio").isNotNull()
    )
    ties = [F.col(c).asc_nulls_last() for c in ("co_uf", "no_municipio", "pc_alfabetizado_metas_2025", "meta_2025")]
    one = first_per_key(below, ["co_municipio"], [F.col("gap_meta_2025").asc(), *ties])
    w = Window.partitionBy("co_uf").orderBy(F.col("gap_meta_2025").asc(), F.col("co_municipio").asc())
    ranked = one.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "co_uf", F.col("rank").cast("int").alias("rank"), "co_municipio", "no_municipio",
        "gap_meta_2025", "pc_alfabetizado_metas_2025", "meta_2025",
    )


def _dropped(df: DataFrame, sheet: str, key: str, name: str, title_key_marker: str | None) -> DataFrame:
    f0 = F.col("string_field_0")
    title = f0 == F.lit(TITLE_MARKER_YEAR)
    if title_key_marker is not None:
        title = title | (F.col(key) == F.lit(title_key_marker))
    blank = F.col(key).isNull() | (F.col(key) == F.lit(""))
    reason = (
        F.when(f0.isNull(), F.lit("null_first_field"))
        .when(F.coalesce(title, F.lit(False)), F.lit("title"))
        .when(blank, F.lit("blank_key"))
    )
    return df.select(
        F.lit(sheet).alias("sheet"), reason.alias("reason"), f0.alias("first_field"),
        F.col(key).alias("key_field"), F.col(name).alias("name_field"),
    ).where(F.col("reason").isNotNull())


def target_sheet_dropped_lines(municipal_sheet: DataFrame, state_sheet: DataFrame) -> DataFrame:
    """Every target-sheet line cleaning drops, with the first reason that applies."""
    return _dropped(municipal_sheet, "metas_municipios", TARGETS_MUNICIPAL_KEY, "string_field_4", None).unionByName(
        _dropped(state_sheet, "metas_ufs", TARGETS_STATE_KEY, "string_field_3", TITLE_MARKER_STATE_KEY)
    )


def target_sheet_parse_rejects(municipal_sheet: DataFrame) -> DataFrame:
    """Non-blank numeric fields of kept municipal sheet lines that parse to
    NULL, counted per (raw key, Silver column, raw text)."""
    numeric = [s for s in TARGETS_MUNICIPAL_SPECS if s.kind in ("int_text", "decimal_text")]
    kept = targets_municipal_kept(municipal_sheet)
    fields = [
        F.struct(
            F.lit(s.name).alias("column"),
            F.col(s.source).alias("raw_text"),
            (safe_int(s.source).cast("double") if s.kind == "int_text" else decimal_comma(s.source)).alias("parsed"),
        )
        for s in numeric
    ]
    long = kept.select(F.col(TARGETS_MUNICIPAL_KEY).alias("raw_key"), F.inline(F.array(*fields)))
    rejects = long.where(
        F.col("raw_text").isNotNull() & (F.trim(F.col("raw_text")) != F.lit("")) & F.col("parsed").isNull()
    )
    return rejects.groupBy("raw_key", "column", "raw_text").agg(F.count(F.lit(1)).alias("n_lines"))
