"""Builds the literacy lake's tables on demand, each once per run.

A ``Workspace`` knows where the raw (Bronze) inputs are and which lake to
write to.  Asking for a Silver or Gold table builds its inputs first, writes
it with ``Lake.replace`` (reporting the row count), and hands back the table as
written, so later steps read stored results instead of recomputing lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold as G
from strata.plans.silver import SILVER_TABLES
from strata.sources.lake import Lake
from strata.session import configure
from strata.streaming.events import decode_events

log = logging.getLogger(__name__)

RAW_TABLES = (
    "assessment_municipal", "assessment_state", "target_sheet_municipal",
    "target_sheet_state", "school_census", "event_messages",
)


class Workspace:
    """The tables of one run.  With ``stored``, Silver and Gold tables are written
    when first used; without it they are only planned, so that a report reads no
    more of the raw tables than it needs."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None, lake: Lake | None = None, bronze: dict | None = None, stored: bool = True):
        self.spark = configure(spark)
        self.source_dir = source_dir.rstrip("/") if source_dir else None
        self.lake = lake or Lake.for_run(spark)
        self._bronze = dict(bronze or {})
        self.rows: dict[tuple[str, str], int] = {}
        self.stored = stored

    def raw(self, name: str) -> DataFrame:
        """A raw input table: an explicitly supplied Bronze DataFrame, else
        ``<source_dir>/<name>.parquet``."""
        if name in self._bronze:
            return self._bronze[name]
        if self.source_dir is None:
            raise ValueError(f"no source for raw table {name!r}")
        return self.spark.read.parquet(f"{self.source_dir}/{name}.parquet")

    def _write(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        if not self.stored:
            return df
        n = self.lake.replace(df, layer, name)
        self.rows[(layer, name)] = n
        log.info("wrote %s.%s: %d rows", layer, name, n)
        return self.lake.read(layer, name)

    def table(self, layer: str, name: str) -> DataFrame:
        if (layer, name) in self.rows:
            return self.lake.read(layer, name)
        if layer == "silver":
            raw_name, build = SILVER_TABLES[name]
            return self._write(layer, name, build(self.raw(raw_name)))
        if layer == "gold":
            return self._write(layer, name, self._build_gold(name))
        raise KeyError(f"unknown table {layer}.{name}")

    def event_log(self) -> DataFrame:
        """The Bronze event log: every accepted delivery of the raw messages,
        decoded once and stored, as the event stream would have appended it."""
        if ("bronze", "eventos_streaming") in self.rows:
            return self.lake.read("bronze", "eventos_streaming")
        return self._write("bronze", "eventos_streaming", decode_events(self.raw("event_messages")))

    def silver(self, name: str) -> DataFrame:
        return self.table("silver", name)

    def gold(self, name: str) -> DataFrame:
        return self.table("gold", name)

    def _build_gold(self, name: str) -> DataFrame:
        if name == "indicador_municipio":
            return G.gold_municipality_indicator(
                self.silver("aeeb_municipio"), self.silver("metas_municipios"), self.silver("censo_escola")
            )
        if name == "metas_vs_resultados":
            return G.gold_targets_vs_results(self.gold("indicador_municipio"), self.silver("metas_ufs"))
        if name == "indicador_uf":
            return G.gold_state_indicator(
                self.silver("aeeb_estado"), self.silver("metas_ufs"), self.silver("censo_escola"),
                self.gold("indicador_municipio"),
            )
        raise KeyError(f"unknown Gold table {name}")
