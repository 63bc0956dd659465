"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; the pieces that don't fill a sequence
go through bounded-space online best-fit.  Each task keeps a fixed number of open
sequences in lists by their free space, and a bitset marks the spaces that occur:
the lowest set bit at or above a piece's length is the tightest fit.  When too
many sequences are open, the fullest closes.  Memory therefore doesn't depend on
the number of documents, and a lost task starts over with the same result.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.shared import unused_name

RANKS = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
END = 2
CAPACITY = 1024
OPEN_SEQUENCES = 1 << 16

#: How the vocabulary cuts a text into words before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts in which no white space follows white space; without looking ahead it runs a third faster.
SINGLE_SPACED = PATTERN.replace(r"\s+(?!\S)|", "")
DOUBLE_SPACE = re.compile(r"\s\s")


@lru_cache(maxsize=2)
def _encoders(folder: str):
    import tiktoken

    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tuple(
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=SPECIAL)
        for name, pattern in (("any", PATTERN), ("single-spaced", SINGLE_SPACED))
    )


def token_ids(text: str, folder: str) -> np.ndarray:
    """The ids of a text, as unsigned 32-bit little-endian numbers, with the end id behind."""
    any_text, single_spaced = _encoders(folder)
    encoder = any_text if DOUBLE_SPACE.search(text) else single_spaced
    return np.append(encoder.encode_to_numpy(text, allowed_special="all"), END).astype("<u4")


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of ``n`` ids; only the first may be shorter than ``capacity``."""
    first = n % capacity
    return [(0, first)] * (first > 0) + [(start, capacity) for start in range(first, n, capacity)]


def tokenize_documents(documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds the piece's token ids as unsigned 32-bit little-endian numbers.  A
    NULL or empty text has the end id alone.  ``tokenizer_dir`` holds the
    vocabulary on every machine and defaults to the variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(text or "", folder)
                rows += [
                    (doc_id, i, start, length, ids[start : start + length].tobytes())
                    for i, (start, length) in enumerate(cut(len(ids), capacity))
                ]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        pieces, "doc_id long, piece int, start long, length long, ids binary"
    )


class OpenSequences:
    """The open sequences of one task, by free space."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.by_space: defaultdict[int, list[int]] = defaultdict(list)
        self.spaces = 0
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence that takes a piece, and the piece's offset there."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.made
            self.made += 1
        if left := space - length:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.capacity - space


def pack_best_fit(
    pieces: DataFrame, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES, partitions: int | None = None
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (column ``length``).

    Pieces are dealt by hash into ``partitions`` tasks, each of which fills
    sequences of its own, long pieces first.  Columns already called
    ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    parts = partitions or int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = unused_name(pieces, "piece_key")
    dealt = (
        pieces.withColumn(key, F.xxhash64(*pieces.columns))
        .repartition(parts, key)
        .sortWithinPartitions(F.desc("length"), key)
        .drop(key)
    )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column(batch.schema.names.index("length")).to_pylist()
            placed = np.array([bins.place(length) for length in lengths], dtype="int64").reshape(-1, 2)
            added = [pa.array(first + placed[:, 0]), pa.array(placed[:, 1])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "sequence_id", "offset"])

    added = [T.StructField(name, T.LongType()) for name in ("sequence_id", "offset")]
    return dealt.mapInArrow(fill, T.StructType([*dealt.schema.fields, *added]))
