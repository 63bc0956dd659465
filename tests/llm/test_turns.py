"""Conversation repair against a search through all edits.  All turns are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

import pytest
from pyspark.sql import functions as F

from strata.llm.turns import audit_conversations, plan_repairs, repair_turns

SPACE = " \t\n\x0b\x0c\r"
SOUND = re.compile("(s?(ua)+)?")
TEXTS = ["Hello there.", "Why?", "Yes!", "it breaks off", "", " \n", "Done. \t"]
ROLES = ["user", "assistant", "system", "tool", None]


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        body = text.strip(SPACE)
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def best_repair(rows):
    """The cheapest edits, least text first, by uniform-cost search over the roles made so far."""
    bad = faults(rows)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, initials, made = heappop(heap)
        if at == len(rows) and SOUND.fullmatch(initials):
            return cost, audit, "\n".join(made)
        # What has been made so far matters by its last role only.
        if (state := (at, initials[-1:])) in done:
            continue
        done.add(state)
        for role in ("user", "assistant"):
            if SOUND.fullmatch(initials + role[0]) or SOUND.fullmatch(initials + role[0] + "a"):
                heappush(heap, (cost + 5, audit + "I", at, initials + role[0], (*made, f"{role}:")))
        if at == len(rows):
            continue
        role, text = rows[at]
        heappush(heap, (cost + 2, audit + "D", at + 1, initials, made))
        if bad[at] in ("blank", "duplicate"):
            continue
        extra = 5 * (bad[at] == "truncated")
        for new, letter, price in ((role or "", "K", 0), ("user", "R", 1), ("assistant", "R", 1)):
            ahead = initials + new[:1]
            if new and any(SOUND.fullmatch(ahead + rest) for rest in ("", "a", "ua")):
                heappush(heap, (cost + price + extra, audit + letter, at + 1, ahead, (*made, f"{new}:{text}")))


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    made = {i: [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 9))] for i in range(150)}
    made[2**60 + 1] = [(rng.choice(ROLES[:3]), f"{rng.choice(TEXTS[:4])}{i}.") for i in range(60)]
    return made


def test_repairs_equal_those_of_a_full_search(spark, conversations):
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    found = {r["conv_id"]: r for r in audit_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")).collect()}
    assert set(found) == set(conversations)
    for conv_id, turns in conversations.items():
        cost, audit, text = best_repair(turns)
        row = found[conv_id]
        assert (row["cost"], row["audit"]) == (cost, audit), turns
        assert row["repaired_sha256"] == sha256(text.encode()).hexdigest()
        bad = faults(turns)
        assert [row[k] for k in ("blank", "duplicate", "truncated")] == [bad.count(k) for k in ("blank", "duplicate", "truncated")]
        initials = [(role or " ")[0] for role, _ in turns]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_repaired_turns_alternate_and_keep_their_texts(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Are you there?"), (1, 2, "assistant", "Yes."), (2, 0, "tool", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = repair_turns(turns, plan_repairs(turns)).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in found] == [(1, 0, "user", "Are you there?", "K"), (1, 1, "assistant", "Yes.", "K")]


def test_odd_rows(spark):
    long = "a word " * 200_000 + "."
    rows = [
        (None, None, None, None), (None, 3, "user", "One."), (None, 3, "user", "One."), (None, 9, "assistant", "Two."),
        (5, 1, "user", long), (5, 1, "assistant", long), (5, None, "system", "Be brief."), (6, 2, "", ""),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("tags", F.create_map(F.lit("a"), F.lit(1)))
    found = {r["conv_id"]: r for r in audit_conversations(turns).collect()}
    assert (found[None]["gaps"], found[None]["blank"], found[None]["duplicate"], found[None]["audit"]) == (5, 1, 1, "DKDK")
    # Within turn 1 the order is that of the roles, so the assistant comes first.
    assert (found[5]["gaps"], found[5]["audit"], found[5]["cost"]) == (0, "KRR", 2)
    assert (found[6]["audit"], found[6]["blank"]) == ("D", 1)
    assert audit_conversations(turns.limit(0)).count() == 0


def test_work_grows_with_the_length_of_a_conversation(spark):
    rows = [(1, i, ("user", "user", "assistant", "tool")[i % 4], f"Turn {i}.") for i in range(30_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = plan_repairs(turns).first()
    user, assistant = 5, 0  # least cost so far if a user, or an assistant, spoke last
    for _, _, role, _ in rows:
        to_user = assistant + (role != "user"), user + 2
        to_assistant = user + (role != "assistant"), assistant + 2
        user, assistant = min(to_user), min(to_assistant)
        user, assistant = min(user, assistant + 5), min(assistant, user + 5)
    assert row["cost"] == assistant
