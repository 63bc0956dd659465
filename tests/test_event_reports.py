"""Event reports against plain Python, on deliveries made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

from strata.plans.event_reports import (
    event_gap_mismatches,
    event_gold_drift,
    event_late_arrivals,
    latest_per_key,
    update_history,
)

SCHEMA = """co_municipio long, event_type string, event_ts timestamp, publish_time timestamp, message_id string,
    pc_alfabetizado double, meta_2025 double"""


def expected_history(rows):
    chosen = {}
    for town, kind, at, *rest in rows:
        if None not in (town, kind, at):
            key = (town, kind, at)
            if key not in chosen or chosen[key][:2] < tuple(rest[:2]):
                chosen[key] = tuple(rest)
    periods = []
    for pair, updates in groupby(sorted(chosen), key=lambda k: k[:2]):
        runs = [list(run) for _, run in groupby(updates, key=lambda k: chosen[k][2:])]
        ends = [run[0][2] for run in runs[1:]] + [None]
        periods += [(*pair, run[0][2], end, *chosen[run[0]][2:], len(run)) for run, end in zip(runs, ends)]
    return periods


def test_update_history_matches_plain_python(spark):
    rng, start = random.Random(7), datetime(2025, 10, 1)
    rows = [
        (
            rng.choice([1, 1, 1, 2, None]), rng.choice(["a", "b", None]),
            rng.choice([None] + [start + timedelta(hours=h) for h in range(40)]),
            start + timedelta(minutes=rng.randint(0, 5)), f"{i:04d}", rng.choice([None, 50.0, 60.5]), rng.choice([None, 70.0]),
        )
        for i in range(400)
    ]
    rows += rows[:50]
    found = [tuple(r) for r in update_history(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=lambda r: r[:3]) == expected_history(rows)
    assert update_history(spark.createDataFrame([], SCHEMA)).count() == 0


def test_gap_mismatches(spark):
    rows = [
        ("agrees", "m1", 1, 70.0, 60.0, 10.0), ("within", "m2", 1, 70.0, 60.0, 10.04), ("beyond", "m3", 1, 70.0, 60.0, 10.06),
        ("beyond", "m3", 1, 70.0, 60.0, 10.06), ("below", "m4", None, 50.0, 60.25, 3.0), ("no gap", "m5", 1, 70.0, 60.0, None),
        ("no target", "m6", 1, 70.0, None, 1.0),
    ]
    log = spark.createDataFrame(
        rows, "event_id string, message_id string, co_municipio long, pc_alfabetizado double, meta_2025 double, gap_meta_2025 double"
    )
    found = sorted(tuple(r) for r in event_gap_mismatches(log).collect())
    assert found == sorted([(*rows[4], -10.25), (*rows[2], 10.0), (*rows[3], 10.0)])


def test_late_arrivals_fall_into_bands(spark):
    at = datetime(2025, 10, 5, 12)
    delays = [-1, 0, 59.5, 60, 3599, 3600, 86399, 86400, 200000.25]
    rows = [("a", at, at + timedelta(seconds=s)) for s in delays] + [(None, at, at), ("a", None, at)]
    found = event_late_arrivals(spark.createDataFrame(rows, "event_type string, event_ts timestamp, publish_time timestamp"))
    assert {tuple(r) for r in found.collect()} == {
        ("a", "ahead", 1, -1.0), ("a", "under_1m", 2, 59.5), ("a", "1m_1h", 2, 3599.0), ("a", "1h_1d", 2, 86399.0),
        ("a", "over_1d", 2, 200000.25), (None, "under_1m", 1, 0.0),
    }


def test_latest_update_and_its_drift_from_gold(spark):
    day = lambda n: datetime(2025, 10, n)
    kind = "atualizacao_indicador"
    rows = [
        ("old", kind, day(2), day(9), "m9", 1, 50.0, "{}"),
        ("earlier message", kind, day(3), day(3), "m1", 1, 51.0, "{}"),
        ("latest", kind, day(3), day(3), "m2", 1, 52.5, "{}"),
        ("no time", kind, None, day(9), "m8", 1, 53.0, "{}"),
        ("other type", "atualizacao_meta", day(8), day(8), "m3", 1, 54.0, "{}"),
        ("only", kind, None, day(4), "m4", 2, 40.0, "{}"),
        ("no town", kind, day(5), day(5), "m5", None, 41.0, "{}"),
    ]
    latest = latest_per_key(
        spark.createDataFrame(
            rows,
            "event_id string, event_type string, event_ts timestamp, publish_time timestamp, message_id string,"
            " co_municipio long, pc_alfabetizado double, payload_json string",
        )
    )
    assert {r["event_id"] for r in latest.collect()} == {"latest", "other type", "only"}
    gold = spark.createDataFrame([(1, 50.0), (2, None), (3, 9.0)], "co_municipio long, pc_alfabetizado_aeeb_2025 double")
    assert {tuple(r) for r in event_gold_drift(latest, gold).collect()} == {(1, "latest", 52.5, 50.0, 2.5), (2, "only", 40.0, None, None)}
