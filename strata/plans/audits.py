"""The literacy lake's audits: fourteen Silver checks, thirteen Gold checks,
the run verdict, and the checks on the Bronze event log.

Check lists are data (``TableChecks``); ``strata.operators.quality`` compiles
each table's list into one fused aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.quality import (
    Coverage,
    Derived,
    InRange,
    MinRows,
    NotNull,
    References,
    TableChecks,
    Unique,
    audit,
)

# Minimum row counts expected of a complete load.
MIN_ROWS_ASSESSMENT = 1000
MIN_ROWS_TARGETS = 1000
MIN_ROWS_SCHOOLS = 10000
MIN_ROWS_GOLD_MUNICIPAL = 1000
MIN_ROWS_GOLD_STACKED = 1000
MIN_ROWS_GOLD_STATE = 20
# Largest accepted difference between a stored gap and its recomputation.
GAP_TOLERANCE = 0.05


def silver_checks(aeeb_municipio, metas_municipios, censo_escola, aeeb_estado, metas_ufs) -> list[TableChecks]:
    return [
        TableChecks("silver", "aeeb_municipio", aeeb_municipio, [
            MinRows(MIN_ROWS_ASSESSMENT),
            NotNull("co_municipio"),
            Unique(["co_municipio", "id_tipo_rede"]),
            InRange("pc_aluno_alfabetizado"),
        ]),
        TableChecks("silver", "metas_municipios", metas_municipios, [
            MinRows(MIN_ROWS_TARGETS),
            NotNull("co_municipio"),
            Unique(["co_municipio", "tp_rede"]),
            InRange("pc_alfabetizado_2025"),
            InRange("meta_2025"),
        ]),
        TableChecks("silver", "censo_escola", censo_escola, [
            MinRows(MIN_ROWS_SCHOOLS),
            NotNull("co_entidade"),
            Unique(["co_entidade"]),
        ]),
        TableChecks("silver", "aeeb_estado", aeeb_estado, [NotNull("co_uf")]),
        TableChecks("silver", "metas_ufs", metas_ufs, [NotNull("co_uf")]),
    ]


def audit_silver(aeeb_municipio, metas_municipios, censo_escola, aeeb_estado, metas_ufs) -> DataFrame:
    """Volume, NULL-key, uniqueness and range checks over the five Silver tables."""
    return audit(silver_checks(aeeb_municipio, metas_municipios, censo_escola, aeeb_estado, metas_ufs))


def gold_checks(indicador_municipio, metas_vs_resultados, indicador_uf, aeeb_municipio) -> list[TableChecks]:
    return [
        TableChecks("gold", "indicador_municipio", indicador_municipio, [
            MinRows(MIN_ROWS_GOLD_MUNICIPAL),
            NotNull("co_municipio"),
            Unique(["co_municipio"]),
            InRange("pc_alfabetizado_aeeb_2025"),
            InRange("pc_alfabetizado_metas_2025"),
            Coverage("pc_alfabetizado_metas_2025", "cobertura_join_metas"),
            Coverage("qtd_escolas", "cobertura_join_censo"),
            References(
                "co_municipio", aeeb_municipio, "integridade_gold_em_aeeb_silver",
                parent_filter=F.col("id_tipo_rede") == 3,
            ),
            Derived(
                "gap_meta_2025", F.col("pc_alfabetizado_metas_2025") - F.col("meta_2025"),
                ["pc_alfabetizado_metas_2025", "meta_2025"], "consistencia_calculo_gap_meta_2025", GAP_TOLERANCE,
            ),
        ]),
        TableChecks("gold", "metas_vs_resultados", metas_vs_resultados, [MinRows(MIN_ROWS_GOLD_STACKED)]),
        TableChecks("gold", "indicador_uf", indicador_uf, [
            MinRows(MIN_ROWS_GOLD_STATE),
            NotNull("co_uf"),
            Unique(["co_uf"]),
        ]),
    ]


def audit_gold(indicador_municipio, metas_vs_resultados, indicador_uf, aeeb_municipio) -> DataFrame:
    """Volume, key, range, join-coverage, referential and gap-recomputation
    checks over the three Gold tables."""
    return audit(gold_checks(indicador_municipio, metas_vs_resultados, indicador_uf, aeeb_municipio))


def event_log_checks(event_log: DataFrame) -> list[TableChecks]:
    return [
        TableChecks("bronze", "eventos_streaming", event_log, [
            NotNull("event_id"),
            Unique(["event_id"]),
            InRange("pc_alfabetizado"),
            InRange("meta_2025"),
            Derived(
                "gap_meta_2025", F.col("pc_alfabetizado") - F.col("meta_2025"),
                ["pc_alfabetizado", "meta_2025"], "consistencia_calculo_gap_meta_2025", GAP_TOLERANCE,
            ),
        ])
    ]


def audit_event_log(event_log: DataFrame) -> DataFrame:
    """Required id, duplicate ids, percentage ranges and gap recomputation on
    the Bronze event log."""
    return audit(event_log_checks(event_log))


def audit_trend(results: DataFrame) -> DataFrame:
    """How each check's status and value moved from run to run.

    ``results`` holds stored check results of many runs: ``result_id``, ``run_ts``,
    ``layer``, ``table``, ``name``, ``status`` and ``value``.  Of a check that a run
    holds repeatedly, the result stored last counts.
    """
    check = ["layer", "table", "name"]
    last = F.max_by(F.struct("status", "value"), "result_id").alias("last")
    runs = results.select("run_ts").distinct().select("run_ts", F.row_number().over(Window.orderBy("run_ts")).cast("long").alias("run_no"))
    before = Window.partitionBy(*check).orderBy("run_ts")
    rank = F.create_map(F.lit("PASS"), F.lit(2), F.lit("WARN"), F.lit(1), F.lit("FAIL"), F.lit(0))
    step = F.try_element_at(rank, F.col("status")) - F.try_element_at(rank, F.col("previous_status"))
    return (
        results.groupBy(*check, "run_ts").agg(last).select(*check, "run_ts", "last.status", "last.value")
        .withColumn("previous_status", F.lag("status").over(before))
        .withColumn("value_change", F.col("value") - F.lag("value").over(before))
        .withColumn("change", F.when(step > 0, "better").when(step < 0, "worse").when(step == 0, "same"))
        .join(runs, "run_ts")
        .select(*check, "run_no", "run_ts", "status", "value", "previous_status", "value_change", "change")
    )
