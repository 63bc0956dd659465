"""Repair of conversations whose turns don't alternate as they should.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Rows can be kept, given another role, deleted, and turns
without text inserted, each at a whole-number cost.  The cheapest repair is a shortest
path through a lattice of places in the conversation and states of that pattern.

An auction finds it: every node has a price, at most the cost from there to the end.
A path grows along arcs that its end node's price pays for in full.  Where no arc is
paid for, the price rises to the cheapest offer and the path shrinks by a node.  When
the path arrives, the prices on it are exact.  Arcs that such prices pay for in full
make up all cheapest repairs, and following the first letter among them gives the
least one.

Rows reach a task in order and pass through it.  It holds a byte a row of one
conversation and a few prices, never the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.shared import SPACES

#: Costs of the edits, and of a row that stays although its text breaks off.
DELETE, INSERT, KEEP, REROLE, BROKEN_OFF = 2, 5, 0, 1, 5
#: Faults of a row, the first that it has.
NONE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: States are named for the last role: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: The role that each state needs next.
NEXT = (USER, USER, ASSISTANT, USER)
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
#: Rows that the auction adds to the exact part of the lattice at once.
BLOCK = 8
#: Bytes of results, about, that a task hands over at once.
BATCH_SIZE = 4_000_000


class Lattice:
    """Prices of one conversation's lattice.  ``rows`` has a number per row: its role plus 4 times its fault.

    Node 4 * place + state stands before the row at that place.
    """

    def __init__(self, rows: bytes):
        self.rows = rows
        end = 4 * len(rows)
        self.price = [0] * (end + 4)
        self.exact = bytearray(end + 4)
        self.exact[end + START] = self.exact[end + ASSISTANT] = 1
        for state in (SYSTEM, USER):
            self.settle(end + state)
        behind = len(rows)
        while behind:
            place = max(0, behind - BLOCK)
            # Costs aren't negative, so no node before these can cost less than the cheapest of them.
            least = min(self.price[4 * behind : 4 * behind + 4])
            self.price[4 * place : 4 * behind] = [least] * (4 * (behind - place))
            for state in range(4):
                self.settle(4 * place + state)
            behind = place

    def arcs(self, node: int) -> Iterator[tuple[str, int, int]]:
        """Edits that are possible at a node, in order of their letters: letter, cost and next node."""
        place, state = divmod(node, 4)
        wanted, last = NEXT[state], place == len(self.rows)
        if not last:
            yield "D", DELETE, node + 4
        yield "I", INSERT, 4 * place + wanted
        if not last:
            fault, role = divmod(self.rows[place], 4)
            if fault not in (BLANK, DUPLICATE):
                extra = BROKEN_OFF if fault == TRUNCATED else 0
                if role == wanted or (state == START and role == SYSTEM):
                    yield "K", KEEP + extra, 4 * place + 4 + role
                yield "R", REROLE + extra, 4 * place + 4 + wanted

    def settle(self, node: int) -> None:
        """Make the price of ``node`` exact."""
        path = [node]
        while not self.exact[path[-1]]:
            node = path[-1]
            offer, onward = min((cost + self.price[to], to) for _, cost, to in self.arcs(node))
            if self.price[node] == offer:
                path.append(onward)
            else:
                self.price[node] = offer
                if len(path) > 1:
                    path.pop()
        for node in path:
            self.exact[node] = 1

    def cheapest(self) -> tuple[int, str]:
        """The least cost, and the edits' initials; of several such texts the least one."""
        node, edits = 0, []
        while node // 4 < len(self.rows) or node % 4 in (SYSTEM, USER):
            for letter, cost, to in self.arcs(node):
                if self.price[node] == cost + self.price[to]:
                    self.settle(to)
                    if self.price[node] == cost + self.price[to]:
                        edits.append(letter)
                        node = to
                        break
        return self.price[0], "".join(edits)


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows in one partition, by turn; the order of rows of one turn is fixed."""
    by = ["conv_id", *first, F.asc_nulls_first("turn"), "role", "text_hash", "text_hash_2", "copy"]
    # As text, a number that may be NULL reaches Python unchanged.
    named = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    return turns.repartition("conv_id").sortWithinPartitions(*by).withColumn("conv_id", named)


def _prepared(turns: DataFrame) -> DataFrame:
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return turns.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"), text.alias("text"),
        F.xxhash64(text).alias("text_hash"), F.xxhash64(F.lit(1), text).alias("text_hash_2"),
        F.lit(1).alias("copy"),
    )


def _row_code(repeated: Column) -> Column:
    """Role plus 4 times fault, for a row of the prepared turns."""
    ending = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = (
        F.when(ending == "", BLANK).when(repeated, DUPLICATE).when(~ending.isin(".", "!", "?"), TRUNCATED).otherwise(NONE)
    )
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    return role + 4 * fault


PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows count by ``turn``, those without one first.  Each row's first fault counts:
    ``blank``, ``duplicate`` of an earlier row's role and text, or ``truncated``, if the
    last character isn't a full stop, exclamation or question mark.  ``gaps`` are numbers
    missing between the first and the last turn, ``illegal`` neighbours whose roles can't
    follow each other.  ``audit`` holds the initials of the edits: Delete, Insert, Keep,
    Rerole.  Blank and duplicate rows must go.

    NULL and empty roles are neither system, user nor assistant; NULL text is blank.  Rows
    without conv_id are one conversation, and an empty table gives an empty result.
    """
    same = Window.partitionBy("conv_id", "role", "text_hash", "text_hash_2").orderBy(F.asc_nulls_first("turn"))
    coded = _prepared(turns).select(
        "conv_id", "turn", "role", "text_hash", "text_hash_2",
        F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1).alias("text"),
    )
    coded = coded.withColumn("copy", F.row_number().over(same)).withColumn("code", _row_code(F.col("copy") > 1))
    ordered = _in_order(coded).select("conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("numbered"), "code")

    def plan(conv_id: str, rows: Iterator[tuple]) -> Iterator[tuple]:
        codes, numbers, first, last = bytearray(), 0, None, None
        for _, turn, numbered, code in rows:
            codes.append(code)
            if numbered:
                first = turn if first is None else first
                numbers += turn != last
                last = turn
        faults = Counter(code // 4 for code in codes)
        illegal = sum((a % 4, b % 4) not in LEGAL for a, b in pairwise(codes))
        gaps = 0 if first is None else last - first + 1 - numbers
        yield conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, *Lattice(codes).cheapest()

    return _per_conversation(ordered, plan, PLAN)


def _per_conversation(ordered: DataFrame, use: Callable[[str, Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``use`` makes of each conversation's rows, which it reads one by one."""
    names = [column.split()[0] for column in schema.split(", ")]

    def table(rows: list[tuple]) -> pd.DataFrame:
        made = pd.DataFrame(rows, columns=names)
        return made.assign(conv_id=pd.array([int(i) if i else None for i in made["conv_id"]], "Int64"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(batch.itertuples(index=False, name=None) for batch in batches)
        made, size = [], 0
        for conv_id, part in groupby(rows, itemgetter(0)):
            for row in use(conv_id, part):
                made.append(row)
                size += 100 + sum(len(value) for value in row if isinstance(value, str))
                if size > BATCH_SIZE:
                    yield table(made)
                    made, size = [], 0
        yield table(made)

    return ordered.mapInPandas(run, schema)


REPAIRED = "conv_id long, place long, role string, text string, edit string"


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's audit, followed by its rows in order."""
    heads = plans.select("conv_id", F.lit(0).alias("part"), "audit")
    both = _prepared(turns).withColumn("part", F.lit(1)).unionByName(heads, allowMissingColumns=True)
    return _in_order(both, "part").select("conv_id", "role", "text", "audit")


def _repair(conv_id: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    audit = next(rows)[3]
    place, state = 0, START
    for edit in audit:
        role, text = next(rows)[1:3] if edit != "I" else ("", "")
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and role[0] == "s" else NEXT[state]
        yield conv_id, place, role if edit == "K" else ROLES[state], text, edit
        place += 1


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, a row per turn: ``conv_id``, ``place`` from 0, ``role``, ``text`` and ``edit``.

    ``plans`` is the result of ``plan_repairs`` for the same rows.
    """
    return _per_conversation(_with_plans(turns, plans), _repair, REPAIRED)


def conversation_hashes(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation, its turns written ``role:text`` and joined by line feeds."""

    def digest(conv_id: str, rows: Iterator[tuple]) -> Iterator[tuple]:
        total, between = sha256(), ""
        for _, _, role, text, _ in _repair(conv_id, rows):
            total.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
            between = "\n"
        yield conv_id, total.hexdigest()

    return _per_conversation(_with_plans(turns, plans), digest, "conv_id long, sha256 string")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """The plans of all conversations with ``repaired_sha256``, the hash of what the repair gives."""
    plans = plan_repairs(turns)
    hashes = conversation_hashes(turns, plans).withColumnRenamed("conv_id", "of")
    return plans.join(hashes, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        *plans.columns, F.col("sha256").alias("repaired_sha256")
    )
