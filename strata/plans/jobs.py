"""Job entry points: each takes a Spark session and the folder holding the raw
input tables (``<name>.parquet``) and returns the job's result DataFrame.

Jobs that produce a lake table write it (replacing the previous version,
reporting its row count) and return the table as written.  Every job works in
a lake folder of its own inside the shared checkpoint folder, so concurrent
runs never touch each other's tables.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.quality import RESULT_COLUMNS, stamp, summarize
from strata.operators import profiling as P
from strata.operators.relational import preview, sample_n
from strata.plans import audits as A
from strata.plans import diagnostics as D
from strata.plans import event_reports as E
from strata.plans import gold as G
from strata.plans import reports as R
from strata.plans.workspace import RAW_TABLES, Workspace
from strata.streaming import events as EV

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- Silver


def build_silver_assessment_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver ``aeeb_municipio``: typed municipal assessment results."""
    return Workspace(spark, source_dir).silver("aeeb_municipio")


def build_silver_assessment_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver ``aeeb_estado``: typed state assessment results."""
    return Workspace(spark, source_dir).silver("aeeb_estado")


def build_silver_targets_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver ``metas_municipios``: typed municipal targets."""
    return Workspace(spark, source_dir).silver("metas_municipios")


def build_silver_targets_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver ``metas_ufs``: typed state targets."""
    return Workspace(spark, source_dir).silver("metas_ufs")


def build_silver_schools(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver ``censo_escola``: the 39 census columns the indicators use."""
    return Workspace(spark, source_dir).silver("censo_escola")


# ---------------------------------------------------------------- Gold


def school_context_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Early-years school context per municipality."""
    return G.school_context_municipality(Workspace(spark, source_dir, stored=False).silver("censo_escola"))


def school_context_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Early-years school context per state."""
    return G.school_context_state(Workspace(spark, source_dir, stored=False).silver("censo_escola"))


def build_gold_municipality_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold ``indicador_municipio``, built from the Silver tables."""
    return Workspace(spark, source_dir).gold("indicador_municipio")


def build_gold_targets_vs_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold ``metas_vs_resultados``, reading the municipal Gold table as written."""
    return Workspace(spark, source_dir).gold("metas_vs_resultados")


def build_gold_state_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold ``indicador_uf``, reading the municipal Gold table as written."""
    return Workspace(spark, source_dir).gold("indicador_uf")


def resolve_state_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Public-network state targets with holes filled from each state's first line."""
    return G.state_targets_resolved(Workspace(spark, source_dir, stored=False).silver("metas_ufs"))


def attainment_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal target attainment per state, from the municipal Gold table."""
    return G.state_attainment(Workspace(spark, source_dir, stored=False).gold("indicador_municipio"))


# ---------------------------------------------------------------- audits


def _silver_results(ws: Workspace) -> DataFrame:
    return A.audit_silver(
        ws.silver("aeeb_municipio"), ws.silver("metas_municipios"), ws.silver("censo_escola"),
        ws.silver("aeeb_estado"), ws.silver("metas_ufs"),
    )


def _gold_results(ws: Workspace) -> DataFrame:
    return A.audit_gold(
        ws.gold("indicador_municipio"), ws.gold("metas_vs_resultados"), ws.gold("indicador_uf"),
        ws.silver("aeeb_municipio"),
    )


def store_results(ws: Workspace, results: DataFrame, name: str) -> DataFrame:
    """Store check results with the run time (UTC); return them as stored."""
    ws.lake.replace(stamp(results), "audit", name)
    return ws.lake.read("audit", name).select(*RESULT_COLUMNS)


def run_audit_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fourteen Silver checks, stored with the run time."""
    ws = Workspace(spark, source_dir)
    return store_results(ws, _silver_results(ws), "resultados_silver")


def run_audit_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The thirteen Gold checks, run after Gold is written, stored with the run time."""
    ws = Workspace(spark, source_dir)
    return store_results(ws, _gold_results(ws), "resultados_gold")


def run_audit_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """PASS / WARN / FAIL counts over all 27 Silver and Gold checks and the
    run verdict.  Callers that must fail on a bad verdict pass the result to
    ``strata.operators.quality.enforce``."""
    ws = Workspace(spark, source_dir)
    silver = store_results(ws, _silver_results(ws), "resultados_silver")
    gold = store_results(ws, _gold_results(ws), "resultados_gold")
    return summarize(silver.unionByName(gold))


def trace_audit_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the lake, add the results to those of all earlier runs, and compare each run with the one before."""
    started = datetime.now(timezone.utc)
    ws = Workspace(spark, source_dir)
    earlier = ws.raw("audit_results")
    results = _silver_results(ws).unionByName(_gold_results(ws))
    last_id = F.coalesce(F.lit(earlier.agg(F.max("result_id")).first()[0]), F.lit(0))
    number = F.row_number().over(Window.orderBy("layer", "table", "name"))
    new = results.select(
        (last_id + number).cast("long").alias("result_id"),
        F.lit(started).cast("timestamp").alias("run_ts"),
        *(F.col(c) for c in earlier.columns if c not in ("result_id", "run_ts")),
    )
    ws.lake.append(earlier, "audit", "historico", earlier.schema)
    ws.lake.append(new, "audit", "historico", earlier.schema)
    return A.audit_trend(ws.lake.read("audit", "historico"))


# ---------------------------------------------------------------- diagnostics


def list_school_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """School codes on several census lines: verbatim repeats vs conflicting versions."""
    return D.school_duplicate_keys(Workspace(spark, source_dir).raw("school_census"))


def list_assessment_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """(municipality, network) pairs with several Silver assessment rows."""
    return D.assessment_duplicate_keys(Workspace(spark, source_dir, stored=False).silver("aeeb_municipio"))


def count_schools_without_assessment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Early-years schools whose municipality has no municipal-network result."""
    ws = Workspace(spark, source_dir, stored=False)
    return D.schools_without_assessment(ws.silver("censo_escola"), ws.silver("aeeb_municipio"))


def list_targets_without_assessment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal target rows that never reach the Gold indicator."""
    ws = Workspace(spark, source_dir, stored=False)
    return D.targets_without_assessment(ws.silver("metas_municipios"), ws.silver("aeeb_municipio"))


def list_percent_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every Silver percentage outside 0-100."""
    ws = Workspace(spark, source_dir, stored=False)
    return D.percent_range_violations(ws.silver("aeeb_municipio"), ws.silver("metas_municipios"))


def list_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal Gold rows without a 2025 target-sheet result or school context."""
    return D.coverage_gaps_municipality(Workspace(spark, source_dir, stored=False).gold("indicador_municipio"))


def rank_gaps_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state, the ten municipalities furthest below their 2025 target."""
    return D.gap_ranking_by_state(Workspace(spark, source_dir, stored=False).gold("indicador_municipio"))


def list_dropped_sheet_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target-sheet lines removed by cleaning, with the reason."""
    ws = Workspace(spark, source_dir)
    return D.target_sheet_dropped_lines(ws.raw("target_sheet_municipal"), ws.raw("target_sheet_state"))


def report_sheet_parse_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unparsable numbers of the municipal target sheet, stored beside the Silver table."""
    ws = Workspace(spark, source_dir)
    ws.lake.replace(D.target_sheet_parse_rejects(ws.raw("target_sheet_municipal")), "silver", "metas_municipios_rejeitos")
    return ws.lake.read("silver", "metas_municipios_rejeitos")


# ---------------------------------------------------------------- reports


def reshape_target_trajectories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal target lines as one row per year and kind."""
    return R.target_trajectory_long(Workspace(spark, source_dir, stored=False).silver("metas_municipios"))


def project_target_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """2023-2025 trend projected to 2030 against the 2030 target."""
    return R.target_risk_projection(Workspace(spark, source_dir, stored=False).silver("metas_municipios"))


def project_state_target_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """2023-2025 trend of each state's public-network result projected to 2030."""
    return R.state_target_risk_projection(G.state_targets_resolved(Workspace(spark, source_dir, stored=False).silver("metas_ufs")))


def pivot_state_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """State, municipal and public network results side by side per state."""
    return R.state_network_results_pivot(Workspace(spark, source_dir, stored=False).silver("aeeb_estado"))


def pivot_municipal_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """State, municipal and public network results side by side per municipality."""
    return R.municipal_network_results_pivot(Workspace(spark, source_dir, stored=False).silver("aeeb_municipio"))


def summarize_school_facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility shares per state and urban/rural location."""
    return R.school_facilities_by_state_location(Workspace(spark, source_dir, stored=False).silver("censo_escola"))


def summarize_school_resources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Early-years enrolment, teachers and classes per state and school network."""
    return R.school_resources_by_state_network(Workspace(spark, source_dir, stored=False).silver("censo_escola"))


def benchmark_school_staffing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pupils per class and per teacher of every school beside comparable schools."""
    return R.school_staffing_benchmark(Workspace(spark, source_dir, stored=False).silver("censo_escola"))


def rank_pupils_short_of_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities by how many more pupils must become literate to reach the 2025 target."""
    ws = Workspace(spark, source_dir, stored=False)
    return R.pupils_short_of_target(ws.silver("metas_municipios"), ws.silver("censo_escola"))


def reconcile_state_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published state results beside those rebuilt from the municipalities."""
    ws = Workspace(spark, source_dir, stored=False)
    return R.state_result_reconciliation(ws.silver("aeeb_estado"), ws.silver("aeeb_municipio"), ws.silver("censo_escola"))


def estimate_schools_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched distinct schools and exact lines per municipality."""
    return R.approx_distinct_schools_by_municipality(Workspace(spark, source_dir).raw("school_census"))


def estimate_literacy_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched quartiles of the municipal result per state."""
    return R.approx_literacy_quantiles_by_state(Workspace(spark, source_dir, stored=False).gold("indicador_municipio"))


# ---------------------------------------------------------------- profiles


def _raw_sources(ws: Workspace) -> dict:
    return {name: ws.raw(name) for name in RAW_TABLES}


def profile_source_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns and column names of every raw source."""
    return P.shape(_raw_sources(Workspace(spark, source_dir)))


def profile_source_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every raw source's columns that have any."""
    return P.null_counts(_raw_sources(Workspace(spark, source_dir)))


def preview_assessment_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` municipal assessment rows by municipality, network and year."""
    raw = Workspace(spark, source_dir).raw("assessment_municipal")
    order = [
        F.col("CO_MUNICIPIO").asc_nulls_last(), F.col("ID_TIPO_REDE").asc_nulls_last(),
        F.col("NU_ANO_AVALIACAO").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in raw.columns if c not in ("CO_MUNICIPIO", "ID_TIPO_REDE", "NU_ANO_AVALIACAO")],
    ]
    return preview(raw, n, order, position_col="position").withColumn("position", F.col("position").cast("int"))


def _literacy_2025(ws: Workspace) -> DataFrame:
    return ws.silver("metas_municipios")


def profile_literacy_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, exact median and sample standard deviation of the 2025 literacy percentage."""
    return P.summary(_literacy_2025(Workspace(spark, source_dir, stored=False)), "pc_alfabetizado_2025")


def profile_literacy_histogram(spark: SparkSession, source_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the 2025 literacy percentage."""
    return P.histogram(_literacy_2025(Workspace(spark, source_dir, stored=False)), "pc_alfabetizado_2025", bins)


def profile_literacy_density(spark: SparkSession, source_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the 2025 literacy percentage."""
    return P.density(_literacy_2025(Workspace(spark, source_dir, stored=False)), "pc_alfabetizado_2025", points)


def profile_literacy_boxplot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of the 2025 literacy percentage per state, by median."""
    return P.box_stats(_literacy_2025(Workspace(spark, source_dir, stored=False)), "sg_uf", "pc_alfabetizado_2025")


def order_states_by_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """States ordered by the median 2025 literacy percentage of their municipalities."""
    return P.order_by_median(_literacy_2025(Workspace(spark, source_dir, stored=False)), "sg_uf", "pc_alfabetizado_2025").select(
        "sg_uf", "median", "position"
    )


# ---------------------------------------------------------------- event log (batch)


def _deliveries(ws: Workspace) -> DataFrame:
    """Accepted deliveries of all messages, with their publish time."""
    return EV.accepted(EV.decode(ws.raw("event_messages")), keep=("publish_time",))


def event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 13-column event log the stream produces, decoded in one batch and stored."""
    return Workspace(spark, source_dir).event_log()


def find_event_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event ids logged more than once: redeliveries vs republished events."""
    return E.event_duplicate_ids(event_log(spark, source_dir))


def find_event_gap_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged events whose gap disagrees with result minus target."""
    return E.event_gap_mismatches(event_log(spark, source_dir))


def measure_event_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries per event type and delay band."""
    return E.event_late_arrivals(_deliveries(Workspace(spark, source_dir)))


def run_audit_event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event-log checks, stored with the run time."""
    ws = Workspace(spark, source_dir)
    return store_results(ws, A.audit_event_log(ws.event_log()), "resultados_eventos")


def compare_stream_with_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest streamed indicator result per municipality against the Gold result."""
    ws = Workspace(spark, source_dir, stored=False)
    return E.event_gold_drift(E.latest_per_key(_deliveries(ws)), ws.gold("indicador_municipio"))


def refresh_indicator_live(spark: SparkSession, source_dir: str) -> DataFrame:
    """The municipal Gold indicator brought up to date with the latest streamed updates."""
    ws = Workspace(spark, source_dir, stored=False)
    return E.live_indicator(E.latest_per_key(_deliveries(ws)), ws.gold("indicador_municipio"))


def trace_update_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each municipality's streamed results and targets with the period each held."""
    return E.update_history(_deliveries(Workspace(spark, source_dir, stored=False)))


# ---------------------------------------------------------------- publishing


def publish_indicator_events(spark: SparkSession, source_dir: str, n: int = 15, seed: int = 0) -> DataFrame:
    """Draw ``n`` municipalities with a result from the Gold indicator, turn
    them into update events of alternating type and write them as broker
    messages into the lake's landing folder, where the event stream reads them.
    Returns the messages as written (their count is logged)."""
    ws = Workspace(spark, source_dir)
    eligible = ws.gold("indicador_municipio").where(F.col("pc_alfabetizado_aeeb_2025").isNotNull())
    drawn = sample_n(eligible, n, seed=seed, draw_col="_draw")
    messages = EV.as_messages(EV.encode(EV.to_events(drawn, "_draw")))
    written = ws.lake.append(messages, "landing", "mensagens", EV.MESSAGE_SCHEMA)
    log.info("published %d messages", written)
    stored = ws.lake.read("landing", "mensagens")
    return stored.select(
        F.col("message_id").alias("event_id"),
        F.col("attributes.event_type").alias("event_type"),
        F.decode(F.col("data"), "UTF-8").alias("data"),
        F.col("attributes.event_type").alias("attr_event_type"),
        F.col("attributes.sg_uf").alias("attr_sg_uf"),
        F.col("attributes.fonte").alias("attr_fonte"),
    )


# ---------------------------------------------------------------- models


def fit_literacy_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of the municipal result on school context."""
    from strata.plans.models import literacy_regression

    return literacy_regression(Workspace(spark, source_dir).gold("indicador_municipio"))


def score_target_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each municipal row reaches its 2025 target."""
    from strata.plans.models import attainment_classifier

    return attainment_classifier(Workspace(spark, source_dir).gold("indicador_municipio"))


def profile_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """K-means profiles of municipalities by result and school context."""
    from strata.plans.models import municipality_clusters

    return municipality_clusters(Workspace(spark, source_dir).gold("indicador_municipio"))
