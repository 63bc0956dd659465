"""Mixing the sources of a corpus to target weights.

Each source is a shuffled stream of documents that starts over when it ends.  The
streams are laid out in blocks of equally many words, as many as the source's target
fills.  A van der Corput sequence, which fills the unit interval evenly at every
length, runs through the cumulative numbers of blocks: its n-th point names the source
whose next block goes to slot n.  The mix holds the documents of the blocks that have a
slot, and any stretch of it holds the sources close to their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.shared import SPACES, broadcast_below, saved, unused_name

#: Weights that the sources take in turn, by code point order of their names, NULL last.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: The words of all documents make at most so many blocks; each source may add one that isn't full.
BLOCKS = 1 << 16
#: A source's stream is cut by its leading hash bits into stretches, which are summed side by side.
STRETCH_BITS = 10


def count_words(text: Column) -> Column:
    """The number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: columns ``mix_source``, ``source_size``, ``target``.

    ``sizes`` has one row per source.  A target is ``level`` times the weight, but at
    most ``max_repeats`` times the size; the level is the one at which all targets
    add up to all words.  With the sources ordered by size over weight, supposing
    that just the first k hit their limit gives a level too low, unless it is true;
    so the level is the largest of these.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("mix_source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("mix_source")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    sum_before = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - max_repeats * sum_before("source_size")) / (
        F.sum("weight").over(everything) - sum_before("weight")
    )
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "mix_source",
            "source_size",
            F.least(F.col("source_size") * F.lit(float(max_repeats)), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def slot_schedule(targets: DataFrame, block: int) -> DataFrame:
    """``slot`` number for the ``slot_rank``-th block of each ``slot_source``, and its ``point``.

    The unit interval is cut into cells, 2^d in all, and each source owns as many
    neighbouring ones as it has blocks.  Point n of the sequence is n with its d binary
    digits mirrored, so mirroring a cell's number gives the slot whose point falls into it.
    Cells without an owner leave their slot numbers unused.
    """
    upto = Window.orderBy(F.col("mix_source").asc_nulls_last())
    parts = saved(
        targets.withColumn("blocks", F.ceil(F.floor("target") / block))
        .filter("blocks > 0")
        .select("mix_source", "blocks", F.sum("blocks").over(upto).alias("upper"))
    )
    digits = max(1, (parts.agg(F.max("upper")).first()[0] or 1).bit_length())
    mirrored = F.conv(F.reverse(F.lpad(F.bin("cell"), digits, "0")), 2, 10).cast("bigint")
    cells = parts.select(
        F.col("mix_source").alias("slot_source"), F.explode(F.sequence(F.col("upper") - F.col("blocks"), F.col("upper") - 1)).alias("cell")
    ).withColumn("slot", mirrored)
    rank = F.row_number().over(Window.partitionBy("slot_source").orderBy("slot")) - 1
    return cells.select("slot_source", "slot", (F.col("slot") / (1 << digits)).alias("point"), rank.cast("bigint").alias("slot_rank"))


def mix_sources(documents: DataFrame, size: str, source: str = "source", seed: int = 17, into: str = "mix") -> DataFrame:
    """One row for each time that the mix takes a document, whole or in part.

    ``size`` names a column with each document's words, NULL counting as 0.  Adds the struct ``into``:
    ``source_size``, ``target`` (words to take from the source), ``document`` (the row's
    number in its source's stream), ``round`` (0 for the first walk along the stream),
    ``taken`` (words taken from the document's start in this round), ``slot`` (where its
    block stands in the mix) and ``point`` (the same from 0 to 1).  A document that the mix
    leaves out, or without words, has one row with ``taken`` 0 and no slot.

    The stream's order comes from hashes, so runs agree; rows equal in id and size
    are interchangeable, and each counts.  NULL is a source of its own.  An empty table
    stays empty.
    """
    key, stretch, place = (unused_name(documents, n) for n in ("mix_key", "mix_stretch", "mix_place"))
    held = unused_name(documents, "mix_row")
    rows = documents.select(
        F.struct("*").alias(held), F.col(source).alias("mix_source"), F.coalesce(F.col(size).cast("bigint"), F.lit(0)).alias("mix_size")
    ).withColumn(key, F.xxhash64(F.lit(seed), f"{held}.doc_id", "mix_size"))
    rows = rows.withColumn(stretch, F.shiftright(key, 64 - STRETCH_BITS))

    stretches = saved(rows.groupBy("mix_source", stretch).agg(F.sum("mix_size").alias("words")))
    targets = saved(source_targets(stretches.groupBy("mix_source").agg(F.sum("words").alias("source_size"))))
    block = max(1, -(-(targets.agg(F.sum("source_size")).first()[0] or 0) // BLOCKS))
    slots = saved(slot_schedule(targets, block))

    ordered = Window.partitionBy("mix_source", stretch).orderBy(key, f"{held}.doc_id", "mix_size")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    before = stretches.select(
        F.col("mix_source").alias("at_source"),
        F.col(stretch).alias("at_stretch"),
        F.coalesce(
            F.sum("words").over(
                Window.partitionBy("mix_source").orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("start"),
    )
    starts = before.join(
        targets.withColumnRenamed("mix_source", "of_source"), F.col("at_source").eqNullSafe(F.col("of_source"))
    ).drop("of_source")
    placed = (
        rows.withColumn(place, F.coalesce(F.sum("mix_size").over(earlier), F.lit(0)))
        .withColumn("document", (F.col(stretch) + (1 << STRETCH_BITS)) * (1 << 40) + F.row_number().over(ordered))
        .join(
            broadcast_below(saved(starts)),
            F.col("mix_source").eqNullSafe(F.col("at_source")) & (F.col(stretch) == F.col("at_stretch")),
        )
        .withColumn(place, F.col(place) + F.col("start"))
    )

    end = F.floor("target")
    last_round = F.ceil((end - F.col(place)) / F.nullif(F.col("source_size"), F.lit(0))) - 1
    position = F.col("round") * F.col("source_size") + F.col(place)
    in_slot = F.col("mix_source").eqNullSafe(F.col("slot_source")) & (F.col("block") == F.col("slot_rank"))
    taken = F.when(F.col("slot").isNotNull(), F.greatest(F.lit(0), F.least(end - F.col("position"), F.col("mix_size"))))
    used = lambda name: F.when(F.col("taken") > 0, F.col(name)).alias(name)
    return (
        placed.withColumn("round", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.coalesce(last_round, F.lit(0))).cast("int"))))
        .withColumn("position", position)
        .withColumn("block", F.floor(F.col("position") / block))
        .join(broadcast_below(slots), in_slot, "left")
        .withColumn("taken", F.coalesce(taken, F.lit(0)).cast("bigint"))
        .filter("round = 0 OR taken > 0")
        .select(
            *(F.col(held)[c].alias(c) for c in documents.columns if c.lower() != into.lower()),
            F.struct("source_size", "target", "document", "round", "taken", used("slot"), used("point")).alias(into),
        )
    )


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word, its white space as it was."""
    pieces = F.split(F.ltrim(text, F.lit(SPACES)), "(?<=[ \\t-\\r])(?=[^ \\t-\\r])")
    return F.rtrim(F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), ""), F.lit(SPACES))


def mixed_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """The mix as documents, with the columns of ``documents``.

    A document comes once for each time it is taken, and the rows stand in the order of
    the mix, from file to file when written.  Where a target ends inside a document, its
    text ends there too, and a column ``n_chars`` is counted anew.
    """
    size, mix = (unused_name(documents, n) for n in ("size", "mix"))
    mixed = mix_sources(documents.withColumn(size, count_words(F.col(text))), size, into=mix).filter(F.col(mix)["taken"] > 0)
    taken = F.col(mix)["taken"]
    cut = taken < F.col(size)
    whole = mixed.withColumn(text, F.when(cut, first_words(F.col(text), taken)).otherwise(F.col(text)))
    if "n_chars" in documents.columns:
        whole = whole.withColumn("n_chars", F.when(cut, F.char_length(text).cast("bigint")).otherwise(F.col("n_chars")))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = whole.repartitionById(parts, F.floor(F.col(mix)["point"] * parts).cast("int")).sortWithinPartitions(F.col(mix)["slot"])
    return in_order.select(documents.columns)
