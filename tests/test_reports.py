"""Reports that weigh results by pupils, and the live indicator, on rows made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.plans.event_reports import live_indicator
from strata.plans.refresh import landing_sources, require_ok, scheduled_refresh
from strata.operators.quality import AuditFailed
from strata.plans.reports import results_from_pupils, state_result_reconciliation, target_risk_projection
from strata.sources.lake import Lake

RESULTS = "co_uf long, nu_ano_avaliacao long, co_municipio long, id_tipo_rede long, pc_aluno_alfabetizado double"


def test_state_result_from_its_municipalities(spark):
    state = spark.createDataFrame(
        [(11, 2025, 5, 70.0), (11, 2025, 3, 10.0), (12, 2025, 5, None), (13, 2025, 5, 50.0)],
        "co_uf long, nu_ano_avaliacao long, id_tipo_rede long, pc_aluno_alfabetizado double",
    )
    municipal = spark.createDataFrame(
        [
            (11, 2025, 1, 5, 60.0), (11, 2025, 1, 5, 60.0), (11, 2025, 1, 5, 80.0), (11, 2025, 2, 5, 50.0), (11, 2025, 2, 3, 0.0),
            (11, 2025, 3, 5, 700.0), (11, 2025, 4, 5, 90.0), (11, 2024, 2, 5, 1.0), (12, 2025, 5, 5, 40.0),
        ],
        RESULTS,
    )
    schools = spark.createDataFrame(
        [(1, 101, 3, 10), (1, 101, 3, 30), (1, 102, 2, None), (2, 201, 1, 10), (2, 202, 4, 500), (3, 301, 3, 9), (4, 401, 3, 0), (5, 501, 3, 8)],
        "co_municipio long, co_entidade long, tp_dependencia long, qt_mat_fund_ai_2 long",
    )
    found = {r["co_uf"]: tuple(r)[2:] for r in state_result_reconciliation(state, municipal, schools).collect()}
    assert found == {11: (70.0, 65.0, -5.0, 2, 40), 12: (None, 40.0, None, 1, 8), 13: (50.0, None, None, 0, 0)}


def test_live_indicator_takes_updates_and_keeps_the_rest(spark):
    gold = spark.createDataFrame(
        [(11, 1, "A", 50.0, 55.0, 60.0, False), (11, 2, "B", 50.0, 70.0, 60.0, True), (11, 2, "B", 50.0, 70.0, 60.0, True)],
        "co_uf long, co_municipio long, no_municipio string, pc_alfabetizado_aeeb_2025 double, pc_alfabetizado_metas_2025 double,"
        " meta_2025 double, atingiu_meta_2025 boolean",
    )
    day = lambda n: datetime(2025, 10, n)
    latest = spark.createDataFrame(
        [
            (1, "atualizacao_indicador", day(3), 51.0, 99.0), (1, "atualizacao_meta", day(2), 65.5, None),
            (1, "other", day(9), 1.0, 1.0), (3, "atualizacao_meta", day(2), 1.0, 1.0),
        ],
        "co_municipio long, event_type string, event_ts timestamp, pc_alfabetizado double, meta_2025 double",
    )
    found = sorted((tuple(r) for r in live_indicator(latest, gold).collect()), key=lambda r: r[1])
    assert found == [
        (11, 1, "A", 51.0, 65.5, 60.0, 5.5, True, False, day(3)),
        *[(11, 2, "B", 50.0, 70.0, 60.0, 10.0, True, True, None)] * 2,
    ]


def test_refresh_without_its_sources_is_not_ok(spark, scratch):
    sources = landing_sources(f"{scratch}/landing")
    verdict = scheduled_refresh(spark, Lake(spark, f"{scratch}/lake"), sources)
    assert tuple(verdict.first()) == (10, 0, 0, None, None, None, False)
    with pytest.raises(AuditFailed):
        require_ok(verdict)


def test_results_from_pupils_count_each_once(spark):
    """Pupils made up for the test: one delivered twice, one absent, and a federal school."""
    rows = [(1, 2, 10, 1, 743), (1, 2, 10, 1, 743), (1, 2, 10, 2, None), (1, 3, 11, 1, 600), (1, 1, 12, 1, 800), (2, 3, 13, 1, None)]
    pupils = spark.createDataFrame(rows, "co_municipio long, tp_dependencia long, co_entidade long, nu_aluno long, vl_proficiencia long")
    assert sorted(map(tuple, results_from_pupils(pupils).collect())) == [
        (1, 2, 2, 1, 100.0, 743.0), (1, 3, 1, 1, 0.0, 600.0), (1, 5, 4, 3, 100.0 * 2 / 3, 2143 / 3), (2, 3, 1, 0, None, None), (2, 5, 1, 0, None, None),
    ]


def test_trend_of_lines_with_few_results(spark):
    results = [(1, None, None, None), (2, 50.0, None, None), (3, 50.0, None, 60.0), (4, 50.0, 55.0, 60.0)]
    schema = "co_municipio long, pc_alfabetizado_2023 double, pc_alfabetizado_2024 double, pc_alfabetizado_2025 double"
    lines = spark.createDataFrame(results * 2, schema).withColumns({"tp_rede": F.lit("MUNICIPAL"), "meta_2030": F.lit(90.0)})
    found = {r[0]: tuple(r)[1:] for r in target_risk_projection(lines).collect()}
    assert found == {1: (0, None, None, 90.0, None), 2: (1, None, None, 90.0, None), 3: (2, 5.0, 85.0, 90.0, True), 4: (3, 5.0, 85.0, 90.0, True)}
