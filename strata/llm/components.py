"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import saved

#: Edges that a task contracts at once.
EDGES_AT_ONCE = 1_000_000


def _contracted(edges: DataFrame) -> DataFrame:
    """Fewer edges with the same components: each task ties every node that it meets to the least one it leads to."""

    def stars(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
        up: dict[int, int] = {}

        def root(x: int) -> int:
            while (above := up.setdefault(x, x)) != x:
                up[x] = x = up[above]
            return x

        for x, y in zip(a.tolist(), b.tolist()):
            x, y = root(x), root(y)
            if x != y:
                up[max(x, y)] = min(x, y)
        return pd.DataFrame([(x, root(x)) for x, above in up.items() if x != above], columns=["a", "b"], dtype="int64")

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= EDGES_AT_ONCE:
                yield stars(*pd.concat(held).to_numpy().T)
                held, size = [], 0
        if held:
            yield stars(*pd.concat(held).to_numpy().T)

    return edges.mapInPandas(contract, "a long, b long")


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (``a``, ``b``) with ``low``, the least node that ``a`` meets, itself included."""
    lowest = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
    return edges.join(lowest, F.col("a") == F.col("of")).withColumn("low", F.least("a", "low")).drop("of")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node that meets another: ``node`` and ``component``, its least node.

    ``edges`` has two columns of numbers, ``a`` and ``b``.  Tasks first contract the
    edges that they have, which leaves less than one edge a node and task.  What then
    fits into one task is finished there.  Larger graphs go through rounds of two steps,
    which hang every node's larger and then its smaller neighbours onto the least one,
    until only stars are left.  Each round is saved, so a lost executor repeats one round.
    """
    pairs = saved(_contracted(edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).dropna()))
    if pairs.count() <= EDGES_AT_ONCE:
        return _with_roots(saved(_contracted(pairs.coalesce(1))))
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        larger = _least_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = _least_neighbour(larger)
        pairs = saved(
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smaller.select("a", F.col("low").alias("b")))
            .filter("a <> b")
            .distinct()
        )
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return _with_roots(pairs)
        state = now


def _with_roots(stars: DataFrame) -> DataFrame:
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
