"""Keyed tables: merges write changed buckets only, and a stop or a repeated step changes nothing."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from strata.plans.event_reports import mark_crossings
from strata.sources import keyed
from strata.sources.keyed import KeyedTable, replace_rows
from strata.sources.lake import ChangeConflict, Lake

SCHEMA = "k long, v string"


@pytest.fixture()
def table(spark, scratch):
    return KeyedTable(Lake(spark, scratch), ("gold", "t"), SCHEMA, ["k"], F.floor(F.col("k") / 10))


def rows(table):
    return Counter(tuple(r) for r in table.read().collect())


def test_untouched_buckets_keep_their_files(spark, table):
    assert rows(table) == Counter()
    start = [(k, "old") for k in range(50)] + [(None, "old")]
    table.merge(spark.createDataFrame(start, SCHEMA), replace_rows(["k"]))
    before, early = table.folders(), table.read()
    assert table.merge(spark.createDataFrame([(12, "new"), (13, None), (None, "new")], SCHEMA), replace_rows(["k"])) == 2
    after = table.folders()
    assert {b for b in before if before[b] != after[b]} == {"1", "-1"}
    expected = {k: "old" for k in range(50)} | {12: "new", 13: None, None: "new"}
    assert rows(table) == Counter(expected.items())
    # A reader that began before the merge still finds its files.
    assert Counter(tuple(r) for r in early.collect()) == Counter(start)


def test_a_stop_before_the_version_counts_changes_nothing(spark, table, monkeypatch):
    add = lambda held, new: held.unionByName(new)
    table.merge(spark.createDataFrame([(1, "a")], SCHEMA), add, "s", 0)
    with monkeypatch.context() as stopped:
        stopped.setattr(keyed, "create_whole", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            table.merge(spark.createDataFrame([(2, "b")], SCHEMA), add, "s", 1)
    assert rows(table) == Counter([(1, "a")])
    for _ in range(2):  # the step is repeated, then repeated again after it counted
        table.merge(spark.createDataFrame([(2, "b")], SCHEMA), add, "s", 1)
    assert rows(table) == Counter([(1, "a"), (2, "b")])


def test_of_two_merges_at_once_one_fails(spark, table):
    add = lambda held, new: held.unionByName(new)

    def meanwhile(held, new):
        table.merge(spark.createDataFrame([(1, "first")], SCHEMA), add)
        return add(held, new)

    with pytest.raises(ChangeConflict):
        table.merge(spark.createDataFrame([(1, "second")], SCHEMA), meanwhile)
    assert rows(table) == Counter([(1, "first")])


def test_crossings_in_any_order_of_arrival(spark, scratch):
    """Updates made up for the test, merged in random portions, against a plain walk along each municipality."""
    rng = random.Random(3)
    day = datetime(2025, 10, 1)
    updates = [
        (rng.randint(1, 4), day + timedelta(hours=rng.randint(0, 30)), day + timedelta(hours=rng.randint(0, 90)), f"m{i}", f"e{i}", float(rng.randint(68, 72)), 70.0)
        for i in range(120)
    ]
    schema = "co_municipio long, event_ts timestamp, publish_time timestamp, message_id string, event_id string, pc_alfabetizado double, meta_2025 double"
    counting = {}
    for u in sorted(updates, key=lambda u: (u[2], u[3])):
        counting[u[:2]] = u
    expected, last = set(), {}
    for (town, at), u in sorted(counting.items()):
        if last.get(town, u[5] >= 70) != (u[5] >= 70):
            expected.add((town, u[4], u[5] >= 70))
        last[town] = u[5] >= 70
    assert len(expected) > 10
    history = KeyedTable(Lake(spark, scratch), ("gold", "h"), schema + ", reached boolean, crossed boolean", ["co_municipio"])
    for i in range(0, 120, 40):
        portion = mark_crossings(spark.createDataFrame(updates[i : i + 40], schema))
        history.merge(portion, lambda held, new: mark_crossings(held.unionByName(new)))
    found = history.read().where("crossed").select("co_municipio", "event_id", "reached").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
