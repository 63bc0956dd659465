"""What several corpus operators need: words, local names and saved results."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = "[ \\t-\\r]+"


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a text that is NULL or blank."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE_RUN)
    )


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which ``spark.checkpoint.dir`` names.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="strata-checkpoints-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_below(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    For saved tables of a few numbers a row: counting them reads no input again.
    """
    return F.broadcast(df) if df.count() <= rows else df


def in_lowest_share(hashed: Column, share: Column) -> Column:
    """Whether a 64-bit hash lies in the lowest ``share`` (0 to 1) of all values."""
    return hashed.cast("double") <= (2 * share - 1) * float(1 << 63)


def row_hash(df: DataFrame) -> Column:
    """A hash of the whole row, but for columns that hold maps, which have no hash."""
    return F.xxhash64(*(f.name for f in df.schema.fields if "map<" not in f.dataType.simpleString()))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
