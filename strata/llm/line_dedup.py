"""Removal of boilerplate lines that many sites repeat.

A line counts as boilerplate when it stands on at least ``min_sites`` distinct
sites.  One HyperLogLog sketch per line estimates that spread; sketches merge, so
a line found in a third of all documents is summed up where the documents lie.
Lines whose estimate is too near the limit to trust get an exact distinct count.

Copies of one document repeat all its lines on many sites too, and removing those
would leave nothing of the document.  So every group of copies or near copies
around a line counts once, whatever its size.  A group is known by one of its other
lines.  Where widespread lines make up a good part of the document apart from the
tested line, it is one of many copies, and the line in most documents names the
group: edited lines differ from copy to copy, this one hardly does.  Otherwise the
longest line that isn't widespread names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import SPACES, broadcast_below, row_hash, saved, unused_name

#: Standard error of a sketch with 2**LG_K registers is below 1.04 / sqrt(2**LG_K).
LG_K = 10
NEAR = 4 * 1.04 / 2 ** (LG_K / 2)
#: A document is no copy if its own lines are more than so many times as long as the widespread ones around the
#: tested line and, where these are several, more than so many times their number: small edits reach most long lines.
OWN = 2
SEVERAL = 3


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(SPACES)))


def _lines(documents: DataFrame, text: str, site: str) -> DataFrame:
    """Each distinct non-blank line of each document: ``document``, ``site``, ``line``, ``length``."""
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    sized = F.transform(
        lines, lambda x: F.struct(line_hash(x).alias("line"), F.char_length(F.btrim(x, F.lit(SPACES))).alias("length"))
    )
    return documents.select(
        row_hash(documents).alias("document"),
        F.coalesce(F.col(site), F.lit("")).alias("site"),
        F.explode(F.array_distinct(sized)).alias("found"),
    ).select("document", "site", "found.*")


def _widespread(lines: DataFrame, min_sites: int) -> DataFrame:
    """The lines on at least ``min_sites`` sites, copies included."""
    spread = saved(
        lines.groupBy("line")
        .agg(F.count("*").alias("documents"), F.hll_sketch_agg("site", F.lit(LG_K)).alias("sketch"))
        .filter(F.col("documents") >= min_sites)
        .select("line", "documents", F.hll_sketch_estimate("sketch").alias("sites"))
        .filter(F.col("sites") >= min_sites * (1 - NEAR) - 1)
    )
    near = F.abs(F.col("sites") - min_sites) <= min_sites * NEAR + 1
    exact = (
        lines.join(broadcast_below(spread.filter(near).select("line")), "line", "left_semi")
        .groupBy("line", "site")
        .agg(F.count("*").alias("documents"))
        .groupBy("line")
        .agg(F.sum("documents").alias("documents"), F.count("*").alias("sites"))
    )
    return saved(spread.filter(~near).unionByName(exact).filter(F.col("sites") >= min_sites))


def _groups(lines: DataFrame, widespread: DataFrame) -> DataFrame:
    """Each widespread line of each document (``line``, ``site``) with the ``group`` of copies around it."""
    wide = F.col("documents").isNotNull()
    marked = lines.join(broadcast_below(widespread.select("line", "documents")), "line", "left")
    held = (
        marked.groupBy("document", "site")
        .agg(
            F.max(F.when(~wide, F.struct("length", "line"))).alias("own"),
            F.count(F.when(~wide, 1)).alias("own_lines"),
            F.coalesce(F.sum(F.when(~wide, F.col("length"))), F.lit(0)).alias("own_length"),
            F.sum(F.when(wide, F.col("length"))).alias("wide_length"),
            F.collect_list(F.when(wide, F.struct("documents", "length", "line"))).alias("shared"),
        )
        .filter(F.size("shared") > 0)
        .withColumn("first", F.array_max("shared"))
        .withColumn("second", F.array_max(F.array_remove("shared", F.col("first"))))
        .withColumn("tested", F.explode("shared"))
    )
    others = F.size("shared") - 1
    copy = (F.col("own_length") <= OWN * (F.col("wide_length") - F.col("tested.length"))) | (
        (others >= SEVERAL) & (F.col("own_lines") <= OWN * others)
    )
    other = F.when(F.col("tested") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return held.select(F.col("tested.line").alias("line"), "site", F.when(copy, other["line"]).otherwise(F.col("own.line")).alias("group"))


def boilerplate_lines(documents: DataFrame, min_sites: int = 8, text: str = "text", site: str = "source") -> DataFrame:
    """Hashes of the boilerplate lines (``line``) with the number of ``places`` where they stand.

    A place is a site, or a group of copies that is spread over several sites.  NULL
    sites count as one site.
    """
    lines = _lines(documents, text, site)
    widespread = _widespread(lines, min_sites)
    return (
        _groups(lines, widespread)
        .groupBy("line", "group")
        .agg(F.min("site").alias("site"), F.max("site").alias("last"))
        .groupBy("line", F.when(F.col("site") == F.col("last"), F.col("site")).alias("site"))
        .agg(F.count("*").alias("groups"))
        .groupBy("line")
        .agg(F.sum(F.when(F.col("site").isNull(), F.col("groups")).otherwise(1)).alias("places"))
        .filter(F.col("places") >= min_sites)
    )


def remove_boilerplate(documents: DataFrame, min_sites: int = 8, text: str = "text", site: str = "source") -> DataFrame:
    """The documents with their boilerplate lines cut out and counted in ``removed_lines``.

    Line breaks around a removed line close up; all other lines stay as they are.
    NULL texts stay NULL and blank lines stay.  A column already called
    ``removed_lines`` is replaced.
    """
    found = saved(boilerplate_lines(documents, min_sites, text=text, site=site))
    held, line, drop = (unused_name(documents, n) for n in ("held_id", "held_line", "held_drop"))
    hits = broadcast_below(found.select(F.col("line").alias(line)))
    # Rows are told apart by all their columns, so that many copies of one text don't meet in one task.
    # Should two rows have one hash, both still lose boilerplate lines only.
    hashes = F.array_distinct(F.transform(F.split(F.col(text), "\n"), lambda x: line_hash(x)))
    keyed = row_hash(documents)
    drops = (
        documents.select(keyed.alias(held), F.explode(hashes).alias(line))
        .join(hits, line)
        .groupBy(held)
        .agg(F.collect_set(line).alias(drop))
    )
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains(F.col(drop), line_hash(x)))
    return (
        documents.drop("removed_lines")
        .withColumn(held, keyed)
        .join(drops, held, "left")
        .withColumn("removed_lines", F.when(F.col(drop).isNull(), 0).otherwise(F.size(lines) - F.size(kept)).cast("bigint"))
        .withColumn(text, F.when(F.col(drop).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
        .drop(held, drop)
    )
