"""Analyses of the Bronze event log and of decoded deliveries.

The log keeps at-least-once duplicates on purpose; these reports tell broker
redeliveries from republished events, flag inconsistent gaps, measure how late
events arrive, keep the latest update per municipality, and compare the
stream with the batch Gold table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.expressions import delta, reached
from strata.operators.relational import first_per_key
from strata.plans.audits import GAP_TOLERANCE
from strata.streaming.events import EVENT_INDICATOR, EVENT_TARGET

# Delay bands (seconds) between event time and publish time, lower bound inclusive.
DELAY_BANDS = [("under_1m", 0, 60), ("1m_1h", 60, 3600), ("1h_1d", 3600, 86400), ("over_1d", 86400, None)]

LATEST_COLUMNS = [
    "co_municipio", "event_type", "event_id", "event_ts", "sg_uf", "no_municipio",
    "pc_alfabetizado", "meta_2025", "gap_meta_2025", "fonte", "message_id",
]


def event_duplicate_ids(log: DataFrame) -> DataFrame:
    """Event ids on more than one log row, with distinct deliveries and payloads.

    Ids are counted from the id column alone first; distinct message ids and
    payload texts are then computed only over the rows of ids that repeat, so
    the payloads of the (vast majority of) single events are never shuffled.
    """
    repeated = log.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("event_id")
    return log.join(repeated, "event_id", "left_semi").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("message_id").alias("n_messages"),
        F.count_distinct("payload_json").alias("n_payloads"),
    )


def event_gap_mismatches(log: DataFrame, tol: float = GAP_TOLERANCE) -> DataFrame:
    """Logged events whose gap differs from result minus target by more than ``tol``."""
    pc, meta, gap = F.col("pc_alfabetizado"), F.col("meta_2025"), F.col("gap_meta_2025")
    bad = pc.isNotNull() & meta.isNotNull() & gap.isNotNull() & (F.abs(gap - (pc - meta)) > F.lit(tol))
    return log.where(bad).select(
        "event_id", "message_id", "co_municipio", "pc_alfabetizado", "meta_2025", "gap_meta_2025",
        delta("pc_alfabetizado", "meta_2025").alias("expected_gap"),
    )


def event_late_arrivals(deliveries: DataFrame) -> DataFrame:
    """Per event type and delay band: deliveries and the largest delay (s).

    ``deliveries`` are accepted events with the ``publish_time`` of their delivery.
    """
    d = deliveries.where(F.col("event_ts").isNotNull())
    delay = (F.unix_micros("publish_time") - F.unix_micros("event_ts")).cast("double") / F.lit(1e6)
    band = F.when(F.col("_delay") < 0, F.lit("ahead"))
    for name, lo, hi in DELAY_BANDS:
        cond = F.col("_delay") >= lo if hi is None else (F.col("_delay") >= lo) & (F.col("_delay") < hi)
        band = band.when(cond, F.lit(name))
    return (
        d.withColumn("_delay", delay)
        .groupBy("event_type", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("n_events"), F.max("_delay").alias("max_delay_s"))
    )


def latest_per_key(deliveries: DataFrame) -> DataFrame:
    """The latest accepted update per (municipality, event type): latest event
    time (NULL earliest), then later publish time, then greater message id.
    The order is total, so the result does not depend on arrival order."""
    keyed = deliveries.where(F.col("co_municipio").isNotNull() & F.col("event_type").isNotNull())
    order = [
        F.col("event_ts").desc_nulls_last(), F.col("publish_time").desc_nulls_last(),
        F.col("message_id").desc_nulls_last(), F.col("event_id").desc_nulls_last(),
        F.col("payload_json").desc_nulls_last(),
    ]
    return first_per_key(keyed, ["co_municipio", "event_type"], order)


def update_history(deliveries: DataFrame) -> DataFrame:
    """The periods in which each municipality's streamed result and target held.

    Of several updates with one event time the last published counts.  Neighbouring
    updates with equal values make one period; the next one ends it.  Copies
    collapse before the shuffle, so redeliveries cost nothing further on."""
    keys = ["co_municipio", "event_type"]
    counting = (
        deliveries.dropna(subset=[*keys, "event_ts"])
        .groupBy(*keys, "event_ts")
        .agg(F.max(F.struct("publish_time", "message_id", "pc_alfabetizado", "meta_2025")).alias("last"))
        .select(*keys, "event_ts", F.struct("last.pc_alfabetizado", "last.meta_2025").alias("held"))
    )
    by_time = Window.partitionBy(*keys).orderBy("event_ts")
    return (
        counting.withColumn("place", F.row_number().over(by_time))
        .withColumn("updates", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        .withColumn("opens", ~F.col("held").eqNullSafe(F.lag("held").over(by_time)))
        .where("opens")
        .select(
            *keys,
            F.col("event_ts").alias("valid_from"),
            F.lead("event_ts").over(by_time).alias("valid_to"),
            "held.pc_alfabetizado",
            "held.meta_2025",
            (F.coalesce(F.lead("place").over(by_time), F.col("updates") + 1) - F.col("place")).cast("bigint").alias("n_updates"),
        )
    )


def mark_crossings(updates: DataFrame) -> DataFrame:
    """Counting updates of each municipality, with ``crossed`` where one changes whether its target is reached.

    Of several updates with one event time the last published counts, then the one with the
    greater message id.  The first update of a municipality crosses nothing."""
    keys = ["co_municipio", "event_ts"]
    last = F.max(F.struct("publish_time", "message_id", "event_id", "pc_alfabetizado", "meta_2025")).alias("last")
    reached_now = F.col("pc_alfabetizado") >= F.col("meta_2025")
    before = F.lag("reached").over(Window.partitionBy("co_municipio").orderBy("event_ts"))
    return (
        updates.groupBy(*keys).agg(last).select(*keys, "last.*")
        .withColumn("reached", reached_now)
        .withColumn("crossed", F.coalesce(F.col("reached") != before, F.lit(False)))
    )


def live_indicator(latest: DataFrame, municipal_gold: DataFrame) -> DataFrame:
    """The municipal Gold indicator with the latest streamed results and targets.

    ``latest`` has one update per municipality and event type.  Gold's value stays
    where an update or its value is missing; gap and attainment follow anew."""
    kind = F.col("event_type")
    of = lambda event_type, value: F.max(F.when(kind == event_type, F.col(value)))
    updates = latest.where(kind.isin(EVENT_INDICATOR, EVENT_TARGET)).groupBy("co_municipio").agg(
        of(EVENT_INDICATOR, "pc_alfabetizado").alias("_result"),
        of(EVENT_TARGET, "pc_alfabetizado").alias("_sheet_result"),
        of(EVENT_TARGET, "meta_2025").alias("_target"),
        F.max("event_ts").alias("last_event_ts"),
    )
    result, target = "pc_alfabetizado_metas_2025", "meta_2025"
    return (
        municipal_gold.withColumnRenamed("atingiu_meta_2025", "atingiu_antes")
        .join(updates, "co_municipio", "left")
        .withColumn("pc_alfabetizado_aeeb_2025", F.coalesce("_result", "pc_alfabetizado_aeeb_2025"))
        .withColumn(result, F.coalesce("_sheet_result", result))
        .withColumn(target, F.coalesce("_target", target))
        .select(
            "co_uf", "co_municipio", "no_municipio", "pc_alfabetizado_aeeb_2025", result, target,
            delta(result, target).alias("gap_meta_2025"), reached(result, target).alias("atingiu_meta_2025"),
            "atingiu_antes", "last_event_ts",
        )
    )


def event_gold_drift(latest: DataFrame, municipal_gold: DataFrame) -> DataFrame:
    """Latest streamed indicator result beside the Gold assessment result."""
    ev = latest.where(F.col("event_type") == F.lit(EVENT_INDICATOR)).select(
        "co_municipio", "event_id", F.col("pc_alfabetizado").alias("event_pc")
    )
    gold = municipal_gold.select("co_municipio", F.col("pc_alfabetizado_aeeb_2025").alias("gold_pc"))
    return ev.join(gold, "co_municipio", "inner").select(
        "co_municipio", "event_id", "event_pc", "gold_pc", (F.col("event_pc") - F.col("gold_pc")).alias("diff")
    )
