"""Worked examples of the indicator semantics on tiny Silver tables built here."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from strata.plans import gold as G

AEEB = ("nu_ano_avaliacao long, co_uf long, sg_uf string, co_municipio long, no_municipio string, tp_serie long, "
        "id_tipo_rede long, pc_aluno_alfabetizado double, vl_media_lp double, "
        + ", ".join(f"pc_nivel_{i} double" for i in range(9)))
METAS = ("co_uf long, sg_uf string, co_municipio long, no_municipio string, tp_rede string, pc_alfabetizado_2023 double, "
         "pc_alfabetizado_2024 double, pc_alfabetizado_2025 double, "
         + ", ".join(f"meta_{y} double" for y in range(2024, 2031)) + ", co_nivel_alfabetizacao long, pc_participacao double")
SCHOOL_COLS = ["nu_ano_censo", "no_regiao", "co_regiao", "no_uf", "sg_uf", "co_uf", "no_municipio", "co_municipio",
               "no_entidade", "co_entidade", "tp_dependencia", "tp_localizacao", "tp_localizacao_diferenciada",
               "tp_situacao_funcionamento", "qt_mat_bas", "qt_mat_fund", "qt_mat_fund_ai", "qt_mat_fund_ai_1",
               "qt_mat_fund_ai_2", "qt_mat_fund_ai_3", "qt_mat_fund_ai_4", "qt_mat_fund_ai_5", "qt_tur_bas",
               "qt_tur_fund_ai", "qt_doc_bas", "qt_doc_fund_ai", "in_agua_potavel", "in_energia_rede_publica",
               "in_esgoto_rede_publica", "in_banheiro", "in_biblioteca", "in_lab_informatica", "in_internet",
               "in_alimentacao", "in_acessibilidade_inexistente", "in_infantil", "in_fund_ai", "in_regular", "in_eja"]
TEXT = {"no_regiao", "no_uf", "sg_uf", "no_municipio", "no_entidade"}
SCHOOLS = ", ".join(f"{c} {'string' if c in TEXT else 'long'}" for c in SCHOOL_COLS)


def _aeeb(spark, rows):
    return spark.createDataFrame([(2025, 11, "AA", m, f"M{m}", 2, net, pc, 700.0, *[1.0] * 9) for m, net, pc in rows], AEEB)


def _metas(spark, rows):
    return spark.createDataFrame(
        [(11, "AA", m, f"M{m}", rede, p23, 70.0, p25, 70.0, meta25, 72.0, 74.0, 76.0, 78.0, 80.0, 2, 90.0) for m, rede, p23, p25, meta25 in rows],
        METAS)


def _school(m, code, dep, loc, mat_ai, doc_ai, internet, fund_ai=1):
    row = dict.fromkeys(SCHOOL_COLS)
    row.update(nu_ano_censo=2024, no_regiao="N", co_regiao=1, no_uf="A", sg_uf="AA", co_uf=11, no_municipio=f"M{m}",
               co_municipio=m, no_entidade="E", co_entidade=code, tp_dependencia=dep, tp_localizacao=loc,
               tp_situacao_funcionamento=1, qt_mat_fund_ai=mat_ai, qt_doc_fund_ai=doc_ai, in_internet=internet, in_fund_ai=fund_ai)
    return tuple(row[c] for c in SCHOOL_COLS)


@pytest.fixture()
def gold(spark):
    aeeb = _aeeb(spark, [(1, 3, 65.0), (2, 3, 80.0), (3, 3, 50.0), (3, 5, 51.0)])
    metas = _metas(spark, [
        (1, "MUNICIPAL", 60.0, 70.004, 70.0),   # gap rounds to 0.0, target reached (unrounded)
        (2, "MUNICIPAL", None, 69.996, 70.0),   # gap rounds to 0.0, target missed; change NULL
        (2, "Municipal", 1.0, 1.0, 1.0),        # other label spelling: not a municipal target line
        (3, "MUNICIPAL", 40.0, None, 60.0),     # no 2025 result: gap and flag NULL
    ])
    schools = spark.createDataFrame([
        _school(1, 100, 3, 1, 30, 3, 1), _school(1, 100, 3, 1, 30, 3, 1),   # a verbatim repeat: lines count twice
        _school(1, 101, 2, 2, 10, None, None), _school(1, 102, 4, 1, 0, 0, 1, fund_ai=0),  # last one not eligible
        _school(2, 200, 3, 1, None, None, 0, fund_ai=0),                      # municipality 2: no eligible school
    ], SCHOOLS)
    return {r["co_municipio"]: r for r in G.gold_municipality_indicator(aeeb, metas, schools).collect()}


def test_gap_flag_and_change_use_the_target_sheet(gold):
    assert (gold[1]["gap_meta_2025"], gold[1]["atingiu_meta_2025"], gold[1]["evolucao_2023_2025"]) == (0.0, True, 10.0)
    assert (gold[2]["gap_meta_2025"], gold[2]["atingiu_meta_2025"], gold[2]["evolucao_2023_2025"]) == (0.0, False, None)
    assert (gold[3]["gap_meta_2025"], gold[3]["atingiu_meta_2025"]) == (None, None)
    assert gold[1]["pc_alfabetizado_aeeb_2025"] == 65.0 and gold[1]["pc_alfabetizado_metas_2025"] == 70.004


def test_school_context_counts(gold):
    m1 = gold[1]
    assert (m1["qtd_escolas"], m1["qtd_escolas_municipais"], m1["qtd_escolas_estaduais"], m1["qtd_escolas_privadas"]) == (2, 2, 1, 0)
    assert (m1["qtd_escolas_urbanas"], m1["qtd_escolas_rurais"]) == (2, 1)
    assert (m1["total_mat_fund_ai"], m1["total_doc_fund_ai"], m1["alunos_por_docente_ai"]) == (70, 6, 11.67)
    assert m1["pct_escolas_com_internet"] == 0.6667
    assert gold[2]["qtd_escolas"] is None and gold[2]["total_mat_fund_ai"] is None


def test_state_attainment_counts_unknown_flags(spark, gold):
    df = spark.createDataFrame([Row(**r.asDict()) for r in gold.values()])
    r = G.state_attainment(df).first()
    assert (r["qtd_municipios"], r["qtd_municipios_atingiram_meta"], r["pct_municipios_atingiram_meta"]) == (3, 1, 33.33)
    assert r["media_pc_alfabetizado_mun"] == 65.0 and r["media_gap_meta"] == 0.0


def test_resolved_targets_fill_per_column_from_first_label(spark):
    schema = ("co_uf long, sg_uf string, no_uf string, tp_rede string, pc_alfabetizado_2023 double, pc_alfabetizado_2024 double, "
              "pc_alfabetizado_2025 double, " + ", ".join(f"meta_{y} double" for y in range(2024, 2031)) + ", ds_nivel_alfabetizacao string")
    t = spark.createDataFrame([
        (11, "AA", "A", "PÚBLICA", 50.0, 55.0, 60.0, 61.0, None, 63.0, 64.0, 65.0, 66.0, 67.0, None),
        (11, "AA", "A", "ESTADUAL", 1.0, 1.0, 1.0, 1.0, 99.0, 1.0, 1.0, 1.0, 1.0, 1.0, "Nível 2"),
        (11, "AA", "A", "MUNICIPAL", 2.0, 2.0, 2.0, 2.0, 98.0, 2.0, 2.0, 2.0, 2.0, 2.0, "Nível 3"),
        (12, "BB", "B", "NÃO PÚBLICA", 70.0, 71.0, 72.0, 73.0, 74.0, 75.0, 76.0, 77.0, 78.0, 79.0, "x"),
        (13, "CC", "C", "ESTADUAL", 30.0, 31.0, 32.0, 33.0, 34.0, 35.0, 36.0, 37.0, 38.0, 39.0, "y"),
    ], schema)
    out = {r["co_uf"]: r for r in G.state_targets_resolved(t).collect()}
    assert out[11]["meta_2025"] == 99.0 and out[11]["pc_alfabetizado_2025"] == 60.0 and out[11]["ds_nivel_alfabetizacao"] == "Nível 2"
    assert out[12]["pc_alfabetizado_2025"] == 72.0          # 'NÃO PÚBLICA' matches the loose public pattern
    assert out[13]["pc_alfabetizado_2025"] == 32.0          # no public line: the fallback line alone
    assert len(out) == 3
