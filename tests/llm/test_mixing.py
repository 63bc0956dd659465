"""The mix of sources against a plain Python version of its schedule."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.mixing import BLOCKS, mix_sources, mixed_documents

WEIGHT = {"a": 5, "b": 2, "c": 1, None: 5}


def expected_targets(size_of):
    """Raise one level for all sources until their targets add up to all words."""
    low, high = 0.0, 3.0 * sum(size_of.values())
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(3 * n, level * WEIGHT[s]) for s, n in size_of.items()) < sum(size_of.values()):
            low = level
        else:
            high = level
    return {s: min(3 * n, level * WEIGHT[s]) for s, n in size_of.items()}


def expected_slots(blocks):
    """Walk along the sequence; each point takes the next block of the source that owns its cell."""
    owners = [s for s in sorted(blocks, key=lambda s: (s is None, s)) for _ in range(blocks[s])]
    digits = len(owners).bit_length()
    slots = defaultdict(list)
    for n in range(1 << digits):
        cell = sum(1 << (digits - 1 - k) for k in range(digits) if n >> k & 1)
        if cell < len(owners):
            slots[owners[cell]].append(n)
    return slots


@pytest.fixture(scope="module")
def sized(spark):
    rows = [(i, "ab"[i % 2] if i % 5 else None, 400 * (i % 11)) for i in range(300)] + [(900 + i, "c", 50) for i in range(9)]
    rows += [(7, "b", 2800)] * 3 + [(None, "a", None)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_slots_decide_what_is_taken(sized):
    found = mix_sources(sized, "size").select("doc_id", "source", "size", "mix.*").collect()
    size_of = defaultdict(int)
    for r in sized.collect():
        size_of[r["source"]] += r["size"] or 0
    block = -(-sum(size_of.values()) // BLOCKS)
    assert block > 1
    targets = expected_targets(size_of)
    slots = expected_slots({s: -(-int(t + 1e-6) // block) for s, t in targets.items()})
    streams = defaultdict(list)
    for r in found:
        assert r["target"] == pytest.approx(targets[r["source"]])
        if r["taken"]:
            streams[r["source"]].append(r)
        else:
            assert r["slot"] is None
    for source, taken in streams.items():
        at = 0
        for r in sorted(taken, key=lambda r: (r["round"], r["document"])):
            assert r["slot"] == slots[source][at // block]
            at += r["taken"]
        assert at == int(targets[source] + 1e-6)


def test_equal_rows_are_taken_apart(sized):
    found = mix_sources(sized.filter("doc_id = 7"), "size").groupBy("doc_id", "mix.document").agg(F.sum("mix.taken").alias("taken"))
    assert sorted(r["taken"] for r in found.collect()) == [2800] * 4


def test_mix_is_written_in_slot_order(spark, scratch):
    rows = [(i, f"w{i} " * 30, "ab"[i % 2], "kept") for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, mix string")
    mixed_documents(documents).write.parquet(f"{scratch}/mix")
    written = spark.read.parquet(f"{scratch}/mix").withColumn("file", F.input_file_name()).withColumn("row", F.monotonically_increasing_id())
    order = [r["source"] for r in written.orderBy("file", "row").collect()]
    assert len(order) >= 200 and {r["mix"] for r in written.collect()} == {"kept"}
    # Two thirds or so of any stretch come from the heavier source.
    shares = [order[i : i + 40].count("a") / 40 for i in range(0, 200, 40)]
    assert max(shares) - min(shares) < 0.2
