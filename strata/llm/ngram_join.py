"""Similarity join of documents on their word n-grams (shingles).

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  A partner must then share at least the threshold's part of a
document's own shingles, which leaves little to search:

1. Equal sets become one.  Every shingle goes to the task that counts it, packed
   into one array per task.  Shingles of a single set return no answer.
2. A set with too few shared shingles has no partner and goes.  For most
   documents the search ends here.
3. Two partners also share one of their rarest shingles.  Sets that do are
   gathered into groups.
4. In each group, the T-occurrence search DivideSkip finds the sets that share
   enough: it merges the short inverted lists with a heap and looks its hits up
   in the long ones by binary search.

Groups beyond ``BLOCK`` sets are cut into blocks that meet pairwise, so no task
holds more than two blocks.  Sets that are linked already, in however many steps,
aren't compared again: a thousand near copies take about a thousand searches.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from heapq import merge
from itertools import groupby
from math import log, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.shared import broadcast_below, saved

N = 5
#: Least similarity in percent.
PERCENT = 75
#: Shingles that one task counts, about, and that are packed at once.
COUNTED_AT_ONCE = 2_000_000
#: Sets that a task searches at once; of a larger group it gets two blocks of this size.
BLOCK = 4000
#: How a step of the heap compares in cost with a step of a binary search.
MERGE_COST = 0.0005
#: Sizes in one band of the index differ by this factor at most.
BAND = 1.06

_RNG = np.random.default_rng(20)
_CODES = _RNG.integers(0, 2**64, 256, dtype="uint64")
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_TURNS = _RNG.integers(0, 2**63, N + 1, dtype="uint64") * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, "uint64"), np.ones(1, "uint64")]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64, for ``n`` places at least."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(2 * n, base, "uint64")
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's distinct runs of ``N`` words, in ascending order.

    Words are runs of characters other than ASCII white space, with A to Z in lower
    case.  Fewer words make one shingle; no words make none.
    """
    letters = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), "uint8")
    edges = np.flatnonzero(np.diff(_SPACE[letters], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, "uint64")
    up, down = _power_tables(len(letters) + 1)
    sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(_CODES[letters] * up[: len(letters)])])
    words = _mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype("uint64"))
    if len(words) < N:
        return _mixed((words * _TURNS[: len(words)]).sum(keepdims=True) + _TURNS[N] * np.uint64(len(words)))
    count = len(words) - N + 1
    return np.unique(_mixed(sum(words[i : i + count] * _TURNS[i] for i in range(N))))


def set_key(found: np.ndarray) -> int:
    return int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def least_shared(n, percent: int = PERCENT):
    """Shingles that a set of ``n`` shares with any partner, at least."""
    return -(-n * percent // 100)


def shingle_sets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``set_key``, equal for equal sets; NULL for an empty one."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "n_shingles": [len(s) for s in sets],
                    "set_key": pd.array([set_key(s) if len(s) else None for s in sets], "Int64"),
                }
            )

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col(text).alias("text"))
    return rows.mapInPandas(count, "doc_id long, n_shingles long, set_key long")


# Packed rows: for the task ``to``, ``sets`` (key, size and number of items for each set) and the sets' ``items``.
PACKED = "to int, sets binary, items binary"
_SET = np.dtype([("key", "<i8"), ("size", "<i4"), ("items", "<i4")])


def _pack(to: np.ndarray, of: np.ndarray, keys: np.ndarray, sizes: np.ndarray, items: np.ndarray) -> pd.DataFrame:
    """Pack items of sets (``of``: ascending places in ``keys`` and ``sizes``) by the task they go to."""
    order = np.argsort(to, kind="stable")
    to, of, items = to[order], of[order], items[order]
    cuts = np.flatnonzero(np.diff(to, prepend=-1))
    rows = []
    for a, b in zip(cuts, [*cuts[1:], len(to)]):
        runs = np.flatnonzero(np.diff(of[a:b], prepend=-1))
        sets = np.zeros(len(runs), _SET)
        sets["key"], sets["size"] = keys[of[a:b][runs]], sizes[of[a:b][runs]]
        sets["items"] = np.diff(runs, append=b - a)
        rows.append((int(to[a]), sets.tobytes(), items[a:b].tobytes()))
    return pd.DataFrame(rows, columns=["to", "sets", "items"])


def _unpack(packed: pd.DataFrame, item: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(packed["sets"]), _SET), np.frombuffer(b"".join(packed["items"]), item)


def _shared_shingles(documents: DataFrame, tasks: int, percent: int, text: str) -> DataFrame:
    """Sets that may have a partner: ``set_key``, ``size``, and ``shared``, the shingles that others have too.

    ``shared`` holds 64-bit numbers, those in the fewest sets first.
    """
    answer = np.dtype([("shingle", "<i8"), ("sets", "<i4")])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, keys, sets, held = set(), [], [], 0

        def flush() -> pd.DataFrame:
            found, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
            to = ((found >> np.uint64(32)) * np.uint64(tasks)) >> np.uint64(32)
            return _pack(to.astype("int32"), np.repeat(np.arange(len(sets)), sizes), np.array(keys), sizes, found.astype("<u4"))

        for batch in batches:
            for body in batch["text"]:
                found = shingles(body)
                if len(found) and (key := set_key(found)) not in seen:
                    seen.add(key)
                    keys.append(key)
                    sets.append(found)
                    held += len(found)
                if held >= COUNTED_AT_ONCE:
                    yield flush()
                    keys, sets, held = [], [], 0
        if sets:
            yield flush()

    def count(packed: pd.DataFrame) -> pd.DataFrame:
        to = int(packed["to"].iloc[0])
        sets, codes = _unpack(packed, np.dtype("<u4"))
        # Other tasks may have sent the same set.
        keys, first, place = np.unique(sets["key"], return_index=True, return_inverse=True)
        once = np.zeros(len(sets), bool)
        once[first] = True
        of = np.repeat(place, sets["items"])[kept := np.repeat(once, sets["items"])]
        codes = codes[kept]
        _, back, counts = np.unique(codes, return_inverse=True, return_counts=True)
        counts = counts[back]
        order = np.flatnonzero(counts > 1)
        order = order[np.argsort(of[order], kind="stable")]
        items = np.zeros(len(order), answer)
        items["shingle"], items["sets"] = codes[order].astype("int64") | (to << 32), counts[order]
        return _pack((keys % tasks).astype("int32")[of[order]], of[order], keys, sets["size"][first], items)

    def gather(packed: pd.DataFrame) -> pd.DataFrame:
        sets, items = _unpack(packed, answer)
        keys, first, place = np.unique(sets["key"], return_index=True, return_inverse=True)
        of = np.repeat(place, sets["items"])
        shared = np.bincount(of, minlength=len(keys))
        sizes = sets["size"][first].astype("int64")
        hopeful = shared >= least_shared(sizes, percent)
        items, of = items[hopeful[of]], of[hopeful[of]]
        order = np.lexsort((items["shingle"], items["sets"], of))
        parts = np.split(items["shingle"][order], np.cumsum(shared[hopeful])[:-1]) if hopeful.any() else []
        return pd.DataFrame({"set_key": keys[hopeful], "size": sizes[hopeful], "shared": [p.tobytes() for p in parts]})

    return (
        documents.select(F.col(text).alias("text")).mapInPandas(send, PACKED)
        .groupBy("to").applyInPandas(count, PACKED)
        .groupBy("to").applyInPandas(gather, "set_key long, size long, shared binary")
    )


def _candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component``: sets that may be linked, in however many steps, are in one component.

    Of its shared shingles, a set's rarest ones that leave just under the required
    number include one of every partner's.  Among the sets with such a shingle,
    ordered by size, neighbours are tied together if their sizes allow a link.
    """

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            heads = [
                np.frombuffer(shared, "<i8")[: len(shared) // 8 - least_shared(size, percent) + 1]
                for size, shared in zip(batch["size"], batch["shared"])
            ]
            lengths = [len(h) for h in heads]
            yield pd.DataFrame(
                {
                    "shingle": np.concatenate([*heads, np.zeros(0, "int64")]),
                    "set_key": np.repeat(batch["set_key"].to_numpy(), lengths),
                    "size": np.repeat(batch["size"].to_numpy(), lengths),
                }
            )

    order = Window.partitionBy("shingle").orderBy("size", "set_key")
    ties = (
        sets.mapInPandas(rarest, "shingle long, set_key long, size long")
        .select(F.col("set_key").alias("a"), F.lag("set_key").over(order).alias("b"), "size", F.lag("size").over(order).alias("smaller"))
        .filter(100 * F.col("smaller") >= percent * F.col("size"))
    )
    return connected_components(ties.select("a", "b"))


class Links:
    """Linked sets as trees; two sets are linked if their trees have one root."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = x = self.up[self.up[x]]
        return x

    def join(self, x: int, y: int) -> None:
        self.up[self.root(x)] = self.root(y)


def divide_skip(lists: list[list[int]], needed: int) -> Iterator[tuple[int, int]]:
    """Members of at least ``needed`` of the sorted ``lists``, each with the number of lists it is in.

    The longest lists are set aside, fewer than ``needed``.  A member must be found
    often enough in the others, which a heap merges, and is then looked up in these.
    """
    lists = sorted(lists, key=len)
    if len(lists) < needed:
        return
    aside = min(needed - 1, int(needed / (MERGE_COST * log2(len(lists[-1]) + 1) + 1)))
    short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
    for member, copies in groupby(merge(*short)):
        found = sum(1 for _ in copies)
        if found < needed - aside:
            continue
        for i, other in enumerate(long):
            at = bisect_left(other, member)
            found += at < len(other) and other[at] == member
            if found + len(long) - i - 1 < needed:
                break
        if found >= needed:
            yield member, found


class Index:
    """Inverted lists of sets that are added by ascending number, kept apart by size.

    The closer in size two sets are, the more they must share.  With sizes in narrow
    bands, the search asks for nearly as much as a link needs, and finds little else.
    """

    def __init__(self, sizes: list[int], shared: list[list[int]], percent: int):
        self.sizes, self.shared, self.percent = sizes, shared, percent
        self.bands: dict[int, tuple[list[int], defaultdict[int, list[int]]]] = {}

    def add(self, x: int) -> None:
        least, lists = self.bands.setdefault(int(log(self.sizes[x], BAND)), ([self.sizes[x]], defaultdict(list)))
        least[0] = min(least[0], self.sizes[x])
        for s in self.shared[x]:
            lists[s].append(x)

    def partners(self, x: int) -> Iterator[int]:
        size, percent = self.sizes[x], self.percent
        smallest = least_shared(size, percent)
        for band in range(int(log(smallest, BAND)), int(log(100 * size / percent, BAND)) + 1):
            if band in self.bands:
                (least,), lists = self.bands[band]
                needed = -(-percent * (size + max(least, smallest)) // (100 + percent))
                for y, both in divide_skip([lists[s] for s in self.shared[x] if s in lists], needed):
                    if x != y and 100 * both >= percent * (size + self.sizes[y] - both):
                        yield y


def link_sets(sizes: list[int], shared: list[list[int]], percent: int = PERCENT) -> Links:
    """All links between sets, by their full ``sizes`` and the shingles that each shares with others."""
    links = Links(len(sizes))
    # Each set is first compared with those that had no link when their turn came, the leaders.
    leaders, leading = Index(sizes, shared, percent), []
    for x in range(len(sizes)):
        for y in leaders.partners(x):
            links.join(x, y)
        leading.append(links.root(x) == x)
        if leading[x]:
            leaders.add(x)
    # What is still apart: of two such sets, one at least lies outside the largest tree.
    # Two leaders have met already.
    roots = [links.root(x) for x in range(len(sizes))]
    largest = Counter(roots).most_common(1)[0][0]
    outside = {led: Index(sizes, shared, percent) for led in (True, False)}
    for x, root in enumerate(roots):
        if root != largest:
            outside[leading[x]].add(x)
    for x in range(len(sizes)):
        for led in (False,) if leading[x] else (False, True):
            for y in outside[led].partners(x):
                links.join(x, y)
    return links


def _links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` between set keys that connect all linked sets."""
    counts = groups.groupBy(F.col("component").alias("of")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = groups.join(counts, F.col("component") == F.col("of")).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks"))
    )
    others = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    met = placed.select(
        "node",
        "component",
        F.explode(F.transform(others, lambda o: F.struct(F.least("block", o).alias("i"), F.greatest("block", o).alias("j")))).alias("cell"),
    )
    tasks = max(1, groups.count() // BLOCK, int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = met.join(sets, F.col("node") == F.col("set_key")).select("component", "cell.i", "cell.j", "set_key", "size", "shared")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches):
            shared = [np.frombuffer(s, "<i8").tolist() for s in group["shared"]]
            links = link_sets(group["size"].tolist(), shared, percent)
            keys = group["set_key"].to_numpy()
            yield pd.DataFrame({"a": keys, "b": keys[[links.root(x) for x in range(len(keys))]]})

    return (
        rows.repartition(tasks, "component", "i", "j")
        .sortWithinPartitions("component", "i", "j", "size", "set_key")
        .mapInPandas(search, "a long, b long")
        .filter("a <> b")
    )


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one component and cell at a time, from sorted batches."""
    by, held = ["component", "i", "j"], None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(batch):
            parts = [part for _, part in batch.groupby(by, sort=False)]
            yield from parts[:-1]
            held = parts[-1]
    if held is not None:
        yield held


def link_near_duplicates(documents: DataFrame, percent: int = PERCENT, text: str = "text") -> DataFrame:
    """Each document's ``doc_id``, ``n_shingles`` and ``component_id``.

    The component is the least doc_id that links lead to, the document's own
    included.  Documents without words are linked with nothing.  Repeated rows stay,
    and an empty table gives an empty result.
    """
    counted = saved(shingle_sets(documents, text))
    total = counted.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(int(total // COUNTED_AT_ONCE) + 1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sets = saved(_shared_shingles(documents, tasks, percent, text))
    linked = connected_components(_links(sets, saved(_candidate_groups(sets, percent)), percent))
    roots = broadcast_below(saved(linked.withColumnRenamed("component", "root")))
    rooted = counted.join(roots, F.col("set_key") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_key").alias("root")
    )
    # A document alone in its group needs no look-up; most are.
    groups = rooted.filter("root is not null").groupBy(F.col("root").alias("of")).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("members")
    )
    firsts = broadcast_below(saved(groups.filter("members > 1").drop("members")))
    return rooted.join(firsts, F.col("root") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )
