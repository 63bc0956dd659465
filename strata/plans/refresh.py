"""Full refresh: landing files -> Bronze -> Silver -> Gold -> audits.

Bronze loads every source (a failure is reported per source); if a source the
Silver layer needs failed, the refresh stops before Silver so no table is
built from a stale or partial input.  Silver tables come next, then the
municipal Gold table, then the two Gold tables that read it as written, then
the Silver and Gold audits, whose results are stored, also beside those of
earlier runs, and never block the refresh.  Every write replaces its table only after the new version is
complete, so a failed write leaves the previous table in place, and a rerun on
unchanged input writes the same tables again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.operators.quality import AuditFailed, stamp, summarize
from strata.plans import audits as A
from strata.plans.workspace import Workspace
from strata.sources.files import Source, ingest
from strata.sources.lake import Lake

log = logging.getLogger(__name__)

# Encoding and delimiter of the landing file behind each Bronze table; all have one leading line.
LANDING_FORMATS = {
    "metas_municipios": ("UTF-8", ","),
    "metas_municipios_variaveis": ("UTF-8", ","),
    "metas_ufs": ("UTF-8", ","),
    "metas_ufs_variaveis": ("UTF-8", ","),
    "aeeb_ts_aluno": ("ISO-8859-1", ";"),
    "aeeb_ts_estado": ("ISO-8859-1", ";"),
    "aeeb_ts_item": ("ISO-8859-1", ";"),
    "aeeb_ts_municipio": ("ISO-8859-1", ";"),
    "censo_escola": ("ISO-8859-1", ";"),
    "censo_suplemento_tecnico": ("ISO-8859-1", ";"),
}
# Bronze table name of each raw input the Silver layer reads.
BRONZE_NAMES = {
    "assessment_municipal": "aeeb_ts_municipio",
    "assessment_state": "aeeb_ts_estado",
    "target_sheet_municipal": "metas_municipios",
    "target_sheet_state": "metas_ufs",
    "school_census": "censo_escola",
}
SILVER_ORDER = ["aeeb_municipio", "aeeb_estado", "metas_municipios", "metas_ufs", "censo_escola"]
GOLD_ORDER = ["indicador_municipio", "metas_vs_resultados", "indicador_uf"]


class RefreshStopped(RuntimeError):
    """A source needed by the Silver layer failed to load."""


def landing_sources(
    landing: str, paths: dict[str, str] | None = None, schemas: dict[str, StructType | str | None] | None = None
) -> list[Source]:
    """The ten known landing sources.  A source lies at ``paths[name]``, or else in
    ``landing`` under its own name; types are inferred unless ``schemas`` has them.
    The target sheets are read by position.  Quoted fields may span lines."""
    paths, schemas = paths or {}, schemas or {}
    return [
        Source(
            name, paths.get(name, f"{landing.rstrip('/')}/{name}"), encoding, delimiter,
            positional=name.startswith("metas_"), schema=schemas.get(name),
        )
        for name, (encoding, delimiter) in LANDING_FORMATS.items()
    ]


def _load(spark: SparkSession, lake: Lake, sources: list[Source]) -> dict[str, dict]:
    return {r["source"]: r.asDict() for r in ingest(spark, lake, sources).collect()}


def _missing(status: dict[str, dict]) -> dict[str, str]:
    """The sources that Silver needs but that did not load, with the reason."""
    return {
        b: status.get(b, {}).get("error") or "not listed"
        for b in BRONZE_NAMES.values() if status.get(b, {}).get("status") != "ok"
    }


def refresh(spark: SparkSession, lake: Lake, sources: list[Source]) -> DataFrame:
    """Rebuild every layer from the landing files; returns (layer, table, rows)
    for each table written, in build order."""
    status = _load(spark, lake, sources)
    if missing := _missing(status):
        errors = "; ".join(f"{name}: {reason}" for name, reason in missing.items())
        raise RefreshStopped(f"stopped before Silver, sources not loaded: {errors}")
    return spark.createDataFrame(_rebuild(spark, lake, status), "layer string, table string, rows bigint")


def scheduled_refresh(spark: SparkSession, lake: Lake, sources: list[Source]) -> DataFrame:
    """A refresh that ends in one row: sources listed and loaded, tables written,
    audit results by status, and ``ok``, true if every needed source loaded and no
    check failed.  Sources that did not load are logged with the reason.  If a needed
    one is among them, Silver and Gold stay as they were and the audit counts are
    NULL.  ``require_ok`` turns a bad verdict into an error."""
    status = _load(spark, lake, sources)
    loaded = [name for name, s in status.items() if s["status"] == "ok"]
    for name, s in status.items():
        if s["status"] != "ok":
            log.warning("source %s did not load: %s", name, s["error"])
    tables, counts = len(loaded), (None, None, None)
    if not _missing(status):
        tables += sum(layer != "bronze" for layer, _, _ in _rebuild(spark, lake, status))
        results = lake.read("audit", "resultados_silver").unionByName(lake.read("audit", "resultados_gold"))
        counts = tuple(summarize(results).first()[:3])
    return spark.createDataFrame(
        [(len(sources), len(loaded), tables, *counts, counts[2] == 0)],
        "n_sources bigint, n_loaded bigint, n_tables bigint, n_pass bigint, n_warn bigint, n_fail bigint, ok boolean",
    )


def require_ok(verdict: DataFrame) -> dict:
    """The verdict's row; raises ``AuditFailed`` if it is not ok."""
    row = verdict.first().asDict()
    if not row["ok"]:
        raise AuditFailed(f"refresh failed: {row}")
    return row


def _rebuild(spark: SparkSession, lake: Lake, status: dict[str, dict]) -> list[tuple[str, str, int]]:
    """Build and audit Silver and Gold from the loaded Bronze tables."""
    bronze = {raw: lake.read("bronze", name) for raw, name in BRONZE_NAMES.items()}
    ws = Workspace(spark, lake=lake, bronze=bronze)
    for name in SILVER_ORDER:
        ws.silver(name)
    for name in GOLD_ORDER:
        ws.gold(name)
    silver_results = A.audit_silver(*[ws.silver(n) for n in ("aeeb_municipio", "metas_municipios", "censo_escola", "aeeb_estado", "metas_ufs")])
    gold_results = A.audit_gold(ws.gold("indicador_municipio"), ws.gold("metas_vs_resultados"), ws.gold("indicador_uf"), ws.silver("aeeb_municipio"))
    for results, name in ((silver_results, "resultados_silver"), (gold_results, "resultados_gold")):
        lake.replace(stamp(results), "audit", name)
        stored = lake.read("audit", name)
        lake.append(stored, "audit", "resultados_anteriores", stored.schema)
    written = [("bronze", name, status[name]["rows"]) for name in BRONZE_NAMES.values()]
    written += [(layer, name, rows) for (layer, name), rows in ws.rows.items()]
    return written
