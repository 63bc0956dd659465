"""How text filters overlap, counted while files arrive.

Every document fails some of the filters: a mask with a bit for each.  Whether it repeats the text of a
smaller doc_id can change with each new file.  So a stream keeps, by text, the least
doc_id seen and where it came from.  When a smaller one arrives, the old one's mask is
taken out of the counters and put back with the bit for repeats.  The counters then
hold what a count over all files would give, whatever order they came in.

From the counters, which are few, follow the results of every order of the filters.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from io import BytesIO
from itertools import permutations
from uuid import uuid4

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from strata.llm.shared import shared_folder, words

#: Short texts, few distinct words, capitals, symbols, and copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 50, 65, 5
CAPITALS, SYMBOLS = "[A-Z]", r"[#$%&*|]"
#: Micro-batches that the input is counted in, about.  Each one reads and writes the state of its
#: buckets, so their number stays the same while the input grows.
BATCHES = 6
#: Bytes of input for which a bucket keeps the texts, and for which the stream has a part, but LEAST_PARTS at least.
#: All that it shuffles of a text is some numbers, and every part costs each micro-batch several tasks with memory of their own.
BUCKET_BYTES, PART_BYTES, LEAST_PARTS = 64 << 20, 256 << 20, 12
PARTS = "spark.sql.shuffle.partitions"

COUNTED = ["part", "mask", "good", "toxic"]
#: A text, where its rows come from, and whether a smaller doc_id is known.
ROW = ["a", "b", *COUNTED, "later", "doc_id"]
CHANGES = "part string, mask int, good boolean, toxic boolean, rows long"
#: Stands for a doc_id that is NULL, and comes after all others.
NO_ID = 2**63 - 1


def failed_filters(text: Column) -> Column:
    """The mask of the filters A to D that a text fails."""
    body = F.coalesce(text, F.lit(""))
    found = words(text)
    failures = [
        F.size(found) < LEAST_WORDS,
        100 * F.size(F.array_distinct(found)) < LEAST_DISTINCT * F.size(found),
        100 * F.regexp_count(body, F.lit(CAPITALS)) > MOST_CAPITALS * F.char_length(body),
        body.rlike(SYMBOLS),
    ]
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)), F.lit(0))


def _gathered(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    return rows.groupby(by, sort=False, as_index=False)["rows"].sum()


def _is_first(rows: pd.DataFrame) -> pd.Series:
    """Which rows have the least doc_id of their text; rows that are known to come later don't count."""
    ids = rows["doc_id"].where(~rows["later"], NO_ID)
    return (ids == ids.groupby([rows["a"], rows["b"]], sort=False).transform("min")) & ~rows["later"]


def _condense(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Few rows per text before the shuffle: those with the least doc_id, and the others' numbers by part."""
    for batch in batches:
        batch = batch.assign(later=False)
        first = _is_first(batch)
        yield _gathered(batch.assign(later=~first, doc_id=batch["doc_id"].where(first, NO_ID)), ROW)


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters that new rows bring, by the texts seen before."""
    new = pd.concat([batch.drop(columns="bucket") for batch in batches], ignore_index=True)
    held = pd.read_feather(BytesIO(state.get[0])) if state.exists else new.iloc[:0]
    rows = pd.concat([held.assign(held=True), new.assign(held=False)], ignore_index=True)
    first = _is_first(rows)
    # What was counted as the first of its text and now turns out to be a copy is taken out and put back as one.
    replaced = rows[rows["held"] & ~first]
    arrived = rows[~rows["held"]]
    changes = pd.concat(
        [
            replaced.assign(rows=-replaced["rows"]),
            replaced.assign(mask=replaced["mask"] | COPY),
            arrived.assign(mask=arrived["mask"] | (~first[arrived.index] * COPY)),
        ]
    )
    _gathered(rows[first], ROW).to_feather(kept := BytesIO())
    state.update((kept.getvalue(),))
    yield _gathered(changes, COUNTED)[[*COUNTED, "rows"]]


def count_masks(
    documents: DataFrame, labels: DataFrame, batch_folder: str, checkpoint: str, buckets: int, parts: int
) -> DataFrame:
    """Documents by ``part``, ``mask``, ``good`` and ``toxic``; runs the stream until its input is used up.

    ``documents`` is a stream with ``doc_id``, ``text`` and ``source``; a part is a source, NULL being ''.
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  The state of the texts is kept
    in ``buckets``, whose number stays the same for a checkpoint, and shuffled in ``parts``.  The changes of each micro-batch
    go to a folder of their own in ``batch_folder``, which a repeated micro-batch
    overwrites, so a restart with the same folders counts nothing twice.
    """
    spark = documents.sparkSession
    marked = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    body = F.coalesce("text", F.lit(""))
    described = documents.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        failed_filters(F.col("text")).alias("mask"),
        F.xxhash64(body).alias("a"),
        F.xxhash64(F.lit(1), body).alias("b"),
    )
    rows = described.join(marked, F.col("doc_id") == F.col("labelled"), "left").select(
        "a", "b", "mask", "part",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.lit(1).cast("bigint").alias("rows"),
    )
    condensed = "a long, b long, part string, mask int, good boolean, toxic boolean, later boolean, doc_id long, rows long"
    changes = (
        rows.mapInPandas(_condense, condensed)
        .withColumn("bucket", F.pmod("a", F.lit(buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(_update, CHANGES, "texts binary", "append", "NoTimeout")
    )

    def store(batch: DataFrame, number: int) -> None:
        batch.groupBy(*COUNTED).agg(F.sum("rows").alias("rows")).write.mode("overwrite").parquet(f"{batch_folder}/{number}")

    writer = changes.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    before = spark.conf.get(PARTS)
    spark.conf.set(PARTS, str(parts))  # a stream takes the session's settings when it starts
    try:
        query = writer.foreachBatch(store).start()
    finally:
        spark.conf.set(PARTS, before)
    query.awaitTermination()
    stored = spark.read.schema(CHANGES).option("recursiveFileLookup", True).parquet(batch_folder)
    return stored.groupBy(*COUNTED).agg(F.sum("rows").alias("rows")).filter("rows <> 0")


def compare_orders(counts: DataFrame) -> DataFrame:
    """What each filter removes from each part, in every order of the filters.

    ``counts`` is the result of ``count_masks``.  Columns: ``part``, ``filter_order``, ``step`` from 1, and
    numbers of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but
    gone before), ``unique_fails`` (failing no other), ``good_lost`` and ``toxic_lost``; ``shapley`` is what the filter removes over all orders.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    bit = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    steps = [
        {"filter_order": order, "step": i + 1, "own": bit[letter], "before": sum(bit[b] for b in order[:i])}
        for order in orders for i, letter in enumerate(order)
    ]
    # One constant: 600 steps as single columns take the planner longer than the whole count.
    plan = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, before: int>>")
    has = lambda bits: F.col("mask").bitwiseAND(F.col(bits)) != 0
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("rows"))), F.lit(0)).cast("bigint")
    removed = has("own") & ~has("before")
    per_step = (
        counts.select("*", F.inline(plan))
        .groupBy("part", "filter_order", "step", "own")
        .agg(
            total(~has("own") & ~has("before")).alias("kept"),
            total(removed).alias("removed"),
            total(has("own") & has("before")).alias("redundant"),
            total(F.col("mask") == F.col("own")).alias("unique_fails"),
            total(removed & F.col("good")).alias("good_lost"),
            total(removed & F.col("toxic")).alias("toxic_lost"),
        )
    )
    shares = per_step.groupBy(F.col("part").alias("of"), F.col("own").alias("by")).agg(F.sum("removed").alias("shapley"))
    return per_step.join(shares, (F.col("part") == F.col("of")) & (F.col("own") == F.col("by"))).drop("of", "by", "own")


def audit_filters(documents_path: str, labels: DataFrame, batch_bytes: int | None = None) -> DataFrame:
    """``compare_orders`` for all Parquet files at a path, read as a stream in micro-batches of about ``batch_bytes``.

    By default a micro-batch takes one part in ``BATCHES`` of the files, at least one file.

    NULL text is empty.  A row without doc_id counts as later than all others, and
    rows that share the least doc_id of their text are no copies.  An empty table gives an empty result.
    """
    spark = labels.sparkSession
    schema = spark.read.parquet(documents_path).select("doc_id", "text", "source").schema
    # Streams take a folder or a pattern.  This pattern matches the path alone, be it a file or a folder.
    path = documents_path.rstrip("/")
    size = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0] or 0
    batch_bytes = batch_bytes or max(1, -(-size // BATCHES))
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(f"{path[:-1]}[{path[-1]}]")
    parts = min(int(spark.conf.get(PARTS)), max(LEAST_PARTS, size // PART_BYTES))
    buckets = max(4 * parts, size // BUCKET_BYTES)
    folder = f"{shared_folder(spark)}/filters-{uuid4().hex}"
    return compare_orders(count_masks(stream, labels, f"{folder}/counts", f"{folder}/checkpoint", buckets, parts))
