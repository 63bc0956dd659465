"""Gold layer: school context, the municipal and state indicators and the
stacked targets-versus-results table.

Aggregations run before joins (school context and state attainment are one row
per key), so every join pairs a base table with lookups that have at most a
few rows per key.  Join strategy is left to adaptive execution, which
broadcasts a lookup only when its measured size is under the broadcast
threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.expressions import delta, label_like, percent, ratio, reached, safe_int
from strata.functions.measures import count_where, distinct_count, flag_share, mean, row_count, total
from strata.operators.cleaning import eligible, require, segment
from strata.operators.relational import coalesce_join, enrich, first_per_key, stack_grains

# Assessment network codes: 3 municipal schools, 5 all public schools.
NETWORK_MUNICIPAL = 3
NETWORK_PUBLIC = 5
# Census dependency codes: 2 state, 3 municipal, 4 private.  Location: 1 urban, 2 rural.
DEPENDENCY = {"qtd_escolas_municipais": 3, "qtd_escolas_estaduais": 2, "qtd_escolas_privadas": 4}
LOCATION = {"qtd_escolas_urbanas": 1, "qtd_escolas_rurais": 2}
# Network label of municipal target lines (exact, case and blanks matter).
TARGET_LABEL_MUNICIPAL = "MUNICIPAL"
# Loose pattern for public-network state target labels, applied to the upper-cased label.
PUBLIC_LABEL_PATTERN = "%P%BLICA%"

LEVEL_COLS = [f"pc_nivel_{i}" for i in range(9)]
TARGET_YEARS = [f"meta_{y}" for y in range(2024, 2031)]

CONTEXT_MUNICIPAL_COLS = [
    "qtd_escolas", "qtd_escolas_municipais", "qtd_escolas_estaduais", "qtd_escolas_privadas",
    "qtd_escolas_urbanas", "qtd_escolas_rurais", "total_mat_fund_ai", "total_mat_1_2_ano",
    "total_doc_fund_ai", "total_tur_fund_ai", "pct_escolas_com_internet", "pct_escolas_com_biblioteca",
    "pct_escolas_com_lab_info", "pct_escolas_agua_potavel", "pct_escolas_energia",
]
CONTEXT_STATE_COLS = [
    "qtd_escolas", "qtd_escolas_municipais", "total_mat_fund_ai", "total_doc_fund_ai",
    "pct_escolas_com_internet", "pct_escolas_com_biblioteca",
]
ATTAINMENT_COLS = [
    "qtd_municipios", "qtd_municipios_atingiram_meta", "pct_municipios_atingiram_meta",
    "media_pc_alfabetizado_mun", "media_gap_meta",
]


def early_years_schools(schools: DataFrame, key: str) -> DataFrame:
    """Silver census lines that offer early primary years, with a school code and ``key``."""
    return eligible(require(schools, ["co_entidade", key]), "in_fund_ai", "qt_mat_fund_ai")


def school_context_municipality(schools: DataFrame) -> DataFrame:
    """Per municipality: distinct schools, lines per network and location,
    early-years enrolment, teachers, classes and facility shares (0-1)."""
    lines = early_years_schools(schools, "co_municipio")
    return lines.groupBy("co_municipio").agg(
        distinct_count("co_entidade").alias("qtd_escolas"),
        *[count_where(F.col("tp_dependencia") == v).alias(n) for n, v in DEPENDENCY.items()],
        *[count_where(F.col("tp_localizacao") == v).alias(n) for n, v in LOCATION.items()],
        total("qt_mat_fund_ai").alias("total_mat_fund_ai"),
        total("qt_mat_fund_ai_1", "qt_mat_fund_ai_2").alias("total_mat_1_2_ano"),
        total("qt_doc_fund_ai").alias("total_doc_fund_ai"),
        total("qt_tur_fund_ai").alias("total_tur_fund_ai"),
        flag_share("in_internet").alias("pct_escolas_com_internet"),
        flag_share("in_biblioteca").alias("pct_escolas_com_biblioteca"),
        flag_share("in_lab_informatica").alias("pct_escolas_com_lab_info"),
        flag_share("in_agua_potavel").alias("pct_escolas_agua_potavel"),
        flag_share("in_energia_rede_publica").alias("pct_escolas_energia"),
    )


def school_context_state(schools: DataFrame) -> DataFrame:
    """Per state: distinct early-years schools, municipal-network lines,
    enrolment, teachers and internet / library shares (0-1)."""
    lines = early_years_schools(schools, "co_uf")
    return lines.groupBy("co_uf").agg(
        distinct_count("co_entidade").alias("qtd_escolas"),
        count_where(F.col("tp_dependencia") == DEPENDENCY["qtd_escolas_municipais"]).alias("qtd_escolas_municipais"),
        total("qt_mat_fund_ai").alias("total_mat_fund_ai"),
        total("qt_doc_fund_ai").alias("total_doc_fund_ai"),
        flag_share("in_internet").alias("pct_escolas_com_internet"),
        flag_share("in_biblioteca").alias("pct_escolas_com_biblioteca"),
    )


def gold_municipality_indicator(assessment: DataFrame, targets: DataFrame, schools: DataFrame) -> DataFrame:
    """Municipal-network results beside municipal targets and school context.

    Gap, attainment and change use the 2025 result of the target sheet; both
    that result and the assessment's are output.  Repeated matches multiply
    rows, misses give NULLs.
    """
    base = segment(assessment, "id_tipo_rede", NETWORK_MUNICIPAL).select(
        "co_uf", "sg_uf", "co_municipio", "no_municipio", "nu_ano_avaliacao",
        F.col("pc_aluno_alfabetizado").alias("pc_alfabetizado_aeeb_2025"),
        "vl_media_lp", *LEVEL_COLS,
    )
    tgt = require(segment(targets, "tp_rede", TARGET_LABEL_MUNICIPAL), ["co_municipio"]).select(
        "co_municipio", "pc_alfabetizado_2023", "pc_alfabetizado_2024",
        F.col("pc_alfabetizado_2025").alias("pc_alfabetizado_metas_2025"),
        *TARGET_YEARS, "co_nivel_alfabetizacao", "pc_participacao",
    )
    ctx = school_context_municipality(schools)
    joined = enrich(base, [tgt, ctx], "co_municipio")
    return joined.select(
        "co_uf", "sg_uf", "co_municipio", "no_municipio", "nu_ano_avaliacao",
        "pc_alfabetizado_aeeb_2025", "vl_media_lp", *LEVEL_COLS,
        "pc_alfabetizado_2023", "pc_alfabetizado_2024", "pc_alfabetizado_metas_2025",
        *TARGET_YEARS, "co_nivel_alfabetizacao", "pc_participacao",
        delta("pc_alfabetizado_metas_2025", "meta_2025").alias("gap_meta_2025"),
        reached("pc_alfabetizado_metas_2025", "meta_2025").alias("atingiu_meta_2025"),
        delta("pc_alfabetizado_metas_2025", "pc_alfabetizado_2023").alias("evolucao_2023_2025"),
        *CONTEXT_MUNICIPAL_COLS,
        ratio("total_mat_fund_ai", "total_doc_fund_ai").alias("alunos_por_docente_ai"),
    )


RESOLVED_COLS = [
    "co_uf", "no_uf", "pc_alfabetizado_2023", "pc_alfabetizado_2024", "pc_alfabetizado_2025",
    *TARGET_YEARS, "ds_nivel_alfabetizacao",
]


def state_targets_resolved(state_targets: DataFrame) -> DataFrame:
    """Each state's public-network target lines, holes filled column by column
    from the state's first line by network label (NULL label first, code-point
    order; remaining ties broken by the other columns so the pick is stable)."""
    public = state_targets.where(label_like("tp_rede", PUBLIC_LABEL_PATTERN))
    ties = [F.col(c).asc_nulls_first() for c in RESOLVED_COLS if c != "co_uf"] + [F.col("sg_uf").asc_nulls_first()]
    fallback = first_per_key(state_targets, ["co_uf"], [F.col("tp_rede").asc_nulls_first(), *ties])
    return coalesce_join(public, fallback, "co_uf", RESOLVED_COLS[1:])


def state_attainment(municipal_gold: DataFrame) -> DataFrame:
    """Per state: municipal rows, rows that reached the 2025 target, that as a
    percentage, the mean result and the mean (already rounded) gap."""
    return municipal_gold.groupBy("co_uf").agg(
        row_count().alias("qtd_municipios"),
        count_where(F.col("atingiu_meta_2025")).alias("qtd_municipios_atingiram_meta"),
        mean("pc_alfabetizado_aeeb_2025").alias("media_pc_alfabetizado_mun"),
        mean("gap_meta_2025").alias("media_gap_meta"),
    ).select(
        "co_uf", "qtd_municipios", "qtd_municipios_atingiram_meta",
        percent("qtd_municipios_atingiram_meta", "qtd_municipios").alias("pct_municipios_atingiram_meta"),
        "media_pc_alfabetizado_mun", "media_gap_meta",
    )


def gold_state_indicator(
    state_assessment: DataFrame,
    state_targets: DataFrame,
    schools: DataFrame,
    municipal_gold: DataFrame,
) -> DataFrame:
    """Public-network state results beside resolved targets, school context and
    municipal attainment; gap, attainment and change from the target sheet."""
    base = segment(state_assessment, "id_tipo_rede", NETWORK_PUBLIC).select(
        "co_uf", "sg_uf", "nu_ano_avaliacao",
        F.col("pc_aluno_alfabetizado").alias("pc_alfabetizado_aeeb_2025"),
        "vl_media_lp", *LEVEL_COLS,
    )
    resolved = state_targets_resolved(state_targets).withColumnRenamed(
        "pc_alfabetizado_2025", "pc_alfabetizado_metas_2025"
    )
    joined = enrich(base, [resolved, school_context_state(schools), state_attainment(municipal_gold)], "co_uf")
    return joined.select(
        "co_uf", "sg_uf", "no_uf", "nu_ano_avaliacao", "pc_alfabetizado_aeeb_2025", "vl_media_lp", *LEVEL_COLS,
        "pc_alfabetizado_2023", "pc_alfabetizado_2024", "pc_alfabetizado_metas_2025", *TARGET_YEARS,
        "ds_nivel_alfabetizacao",
        delta("pc_alfabetizado_metas_2025", "meta_2025").alias("gap_meta_2025"),
        reached("pc_alfabetizado_metas_2025", "meta_2025").alias("atingiu_meta_2025"),
        delta("pc_alfabetizado_metas_2025", "pc_alfabetizado_2023").alias("evolucao_2023_2025"),
        *CONTEXT_STATE_COLS, *ATTAINMENT_COLS,
    )


TARGETS_VS_RESULTS_COLS = [
    "nivel", "codigo", "nome", "sg_uf", "co_uf", "pc_alfabetizado_2023", "pc_alfabetizado_2024",
    "pc_alfabetizado_2025", "meta_2024", "meta_2025", "meta_2026", "meta_2030", "gap_meta_2025",
    "atingiu_meta_2025", "evolucao_2023_2025", "pc_participacao", "co_nivel_alfabetizacao",
]


def gold_targets_vs_results(municipal_gold: DataFrame, state_targets: DataFrame) -> DataFrame:
    """Municipalities with a 2025 target stacked on every labelled state target
    line, tagged 'municipio' or 'uf'; repeated rows kept."""
    mun = municipal_gold.where(F.col("meta_2025").isNotNull()).select(
        F.col("co_municipio").cast("string").alias("codigo"),
        F.col("no_municipio").alias("nome"),
        "sg_uf", "co_uf", "pc_alfabetizado_2023", "pc_alfabetizado_2024",
        F.col("pc_alfabetizado_metas_2025").alias("pc_alfabetizado_2025"),
        "meta_2024", "meta_2025", "meta_2026", "meta_2030", "gap_meta_2025", "atingiu_meta_2025",
        "evolucao_2023_2025", "pc_participacao", "co_nivel_alfabetizacao",
    )
    uf = state_targets.where(F.col("tp_rede").isNotNull()).select(
        F.col("co_uf").cast("string").alias("codigo"),
        F.col("no_uf").alias("nome"),
        "sg_uf", "co_uf", "pc_alfabetizado_2023", "pc_alfabetizado_2024", "pc_alfabetizado_2025",
        "meta_2024", "meta_2025", "meta_2026", "meta_2030",
        delta("pc_alfabetizado_2025", "meta_2025").alias("gap_meta_2025"),
        reached("pc_alfabetizado_2025", "meta_2025").alias("atingiu_meta_2025"),
        delta("pc_alfabetizado_2025", "pc_alfabetizado_2023").alias("evolucao_2023_2025"),
        F.lit(None).cast("double").alias("pc_participacao"),
        safe_int("ds_nivel_alfabetizacao").alias("co_nivel_alfabetizacao"),
    )
    return stack_grains({"municipio": mun, "uf": uf}, "nivel").select(*TARGETS_VS_RESULTS_COLS)


__all__ = [
    "school_context_municipality", "school_context_state", "gold_municipality_indicator",
    "state_targets_resolved", "state_attainment", "gold_state_indicator", "gold_targets_vs_results",
]
