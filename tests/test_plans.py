"""Plan properties: no Python evaluation in the table jobs, pushdown and
pruning reach the scans, and the fused audit reads each Silver table once."""

from __future__ import annotations

import re

import pytest

from strata.plans import audits as A
from strata.plans import gold as G
from strata.plans.workspace import Workspace
from strata.streaming import events as EV

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def ws(spark, root):
    return Workspace(spark, f"{root}/sf0.01")


def test_no_python_in_table_jobs(ws):
    frames = [
        G.gold_municipality_indicator(ws.silver("aeeb_municipio"), ws.silver("metas_municipios"), ws.silver("censo_escola")),
        G.gold_state_indicator(ws.silver("aeeb_estado"), ws.silver("metas_ufs"), ws.silver("censo_escola"), ws.gold("indicador_municipio")),
        EV.decode(ws.raw("event_messages")),
        A.audit_silver(*[ws.silver(n) for n in ("aeeb_municipio", "metas_municipios", "censo_escola", "aeeb_estado", "metas_ufs")]),
    ]
    for df in frames:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan[:500]


def test_census_silver_reads_only_needed_columns(ws):
    from strata.plans.silver import silver_schools

    plan = _plan(silver_schools(ws.raw("school_census")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "DS_ENDERECO" not in schema and "QT_SALAS_UTILIZADAS" not in schema
    assert "IsNotNull(CO_ENTIDADE)" in plan


def test_fused_audit_scans_each_silver_table_once(ws):
    tables = [ws.silver(n) for n in ("aeeb_municipio", "metas_municipios", "censo_escola", "aeeb_estado", "metas_ufs")]
    plan = _plan(A.audit_silver(*tables))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 5
