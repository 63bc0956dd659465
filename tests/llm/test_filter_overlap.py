"""The overlap of text filters against a count in plain Python.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from strata.llm import filter_overlap
from strata.llm.filter_overlap import audit_filters
from strata.sources.lake import hadoop_path

SCHEMA = "doc_id long, text string, source string, mask int"
FAILS = {
    "A": lambda t, w: len(w) < 50,
    "B": lambda t, w: 100 * len(set(w)) < 65 * len(w),
    "C": lambda t, w: 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
    "D": lambda t, w: bool(re.search(r"[#$%&*|]", t)),
}


def expected(rows, labels):
    failed = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {f for f, test in FAILS.items() if test(text, words)}
        earlier = (r[0] is not None and (doc_id is None or r[0] < doc_id) for r in rows if (r[1] or "") == text)
        failed.append(fails | ({"E"} if any(earlier) else set()))
    found = Counter()
    removed = Counter()
    for order in map("".join, permutations("ABCDE")):
        for (doc_id, _, source, _), fails in zip(rows, failed):
            part, gone = source or "", False
            for step, letter in enumerate(order, 1):
                at = (part, order, step)
                here = letter in fails and not gone
                found[at, "redundant"] += letter in fails and gone
                gone |= here
                found[at, "kept"] += not gone
                found[at, "removed"] += here
                found[at, "unique_fails"] += fails == {letter}
                found[at, "good_lost"] += here and labels.get(doc_id, (0, 0))[0] == 1
                found[at, "toxic_lost"] += here and labels.get(doc_id, (0, 0))[1] == 1
                removed[part, letter] += here
    return found, removed


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    common = [f"word{i}" for i in range(90)]
    texts = [" ".join(rng.choices(common[: rng.choice([20, 90])], k=rng.choice([30, 60, 70]))) for _ in range(30)]
    texts += [t.upper() for t in texts[:4]] + [t + " # $5" for t in texts[4:8]] + [None, "", " \n", "long " * 200_000]
    made = [(i, rng.choice(texts), rng.choice(["a", "b", None]), 0) for i in rng.sample(range(500), 150)]
    return made + made[:3] + [(None, texts[0], "a", 0), (None, None, "", 0), (made[0][0], made[0][1], "c", 0)]


@pytest.mark.parametrize("batch_bytes", [1, 1 << 40])
def test_results_do_not_depend_on_the_order_of_files(spark, scratch, rows, batch_bytes):
    labels = {i: (i % 2, i % 3 % 2) for i in range(0, 500, 2)} | {i: (None, 1) for i in range(1, 500, 10)}
    # One file after another, the greater ids first: each file makes earlier rows copies.
    for i, part in enumerate((sorted(rows, key=lambda r: -(r[0] or 0))[k::3] for k in range(3))):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/documents")
    table = spark.createDataFrame([(i, *q) for i, q in labels.items()], "doc_id long, quality int, toxic int")
    found = audit_filters(f"{scratch}/documents", table, batch_bytes).collect()
    counts, removed = expected(rows, labels)
    assert len(found) == 600 * 4 and {r["part"] for r in found} == {"a", "b", "c", ""}
    for row in found:
        at = row["part"], row["filter_order"], row["step"]
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert row[name] == counts[at, name], (at, name)
        assert row["shapley"] == removed[row["part"], row["filter_order"][row["step"] - 1]]


def test_files_are_counted_one_after_another_by_default(spark, scratch, monkeypatch):
    for i in range(4):
        rows = [(i * 10 + k, "same text" if k else None, "a", 0) for k in range(3)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/documents")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    folders = []
    count = filter_overlap.count_masks
    monkeypatch.setattr(filter_overlap, "count_masks", lambda *given: (folders.append(given[2]), count(*given))[1])
    copies = audit_filters(f"{scratch}/documents", labels).filter("filter_order = 'EABCD' AND step = 1").first()
    assert (copies["kept"], copies["removed"]) == (2, 10)
    fs, folder = hadoop_path(spark, folders[0])
    assert len(fs.listStatus(folder)) > 1


def test_few_parts_for_a_small_input(spark, scratch, monkeypatch):
    """Each part takes memory in every micro-batch, so the session's number is only an upper limit."""
    spark.createDataFrame([(1, "a text", "a", 0), (2, "a text", "a", 0)], SCHEMA).write.parquet(f"{scratch}/documents")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    checkpoints = []
    count = filter_overlap.count_masks
    monkeypatch.setattr(filter_overlap, "count_masks", lambda *given: (checkpoints.append(given[3]), count(*given))[1])
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "50")
    try:
        assert audit_filters(f"{scratch}/documents", labels).count() == 600
        assert spark.conf.get(key) == "50"
    finally:
        spark.conf.set(key, before)
    fs, folder = hadoop_path(spark, f"{checkpoints[0]}/state/0")
    parts = [f for f in fs.listStatus(folder) if f.getPath().getName().isdigit()]
    assert len(parts) == filter_overlap.LEAST_PARTS


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(f"{scratch}/documents", labels).count() == 0
