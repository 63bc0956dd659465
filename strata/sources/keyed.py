"""Tables with a key, kept in buckets so that a merge writes only what it changes.

Each row lies in the bucket that an expression over its key names.  A merge reads and
writes only the buckets of the new rows; the others keep their files.  A version of the
table is one small file that lists the folder of every bucket.  It comes into being
whole or not at all, so a merge that stops at any point leaves the table as it was.

The version also holds the number of the last step of each stream that was merged.  A
stream that repeats a micro-batch after a restart therefore changes nothing, even where
merging the same rows twice would.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.lake import Lake, create_whole, hadoop_path

BUCKETS = 32
BUCKET = "_bucket"


def replace_rows(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which new rows take the place of those with an equal key, NULL equalling NULL."""

    def merged(current: DataFrame, new: DataFrame) -> DataFrame:
        hits = new.select(F.struct(*keys).alias("_key"))
        return current.join(hits, F.struct(*keys).eqNullSafe(F.col("_key")), "left_anti").unionByName(new)

    return merged


class KeyedTable:
    """A bucketed table of a lake, addressed like its other tables by (layer, name).

    ``bucket`` is a whole number computed from the key, by default a hash of it.  Give
    another one where changes lie close together, such as the day of a time."""

    def __init__(self, lake: Lake, table: tuple[str, str], schema: StructType | str, keys: Sequence[str], bucket: Column | None = None):
        self.spark, self.schema = lake.spark, schema
        self.folder = lake.folder(*table)
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)) if bucket is None else F.coalesce(bucket, F.lit(-1))
        self._mine: set[str] = set()
        self._replaced: list[list[str]] = []

    def _names(self, path: str) -> list[str]:
        fs, folder = hadoop_path(self.spark, f"{self.folder}/{path}")
        return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []

    def _version(self) -> tuple[int, dict[str, str], dict[str, int]]:
        """Number of the newest version, the folder of each bucket, and the last step of each stream."""
        numbers = [name for name in self._names("_versions") if name.endswith(".json")]
        if not numbers:
            return 0, {}, {}
        held = json.loads(self.spark.read.text(f"{self.folder}/_versions/{numbers[-1]}").first()["value"])
        return int(numbers[-1].removesuffix(".json")), held["buckets"], held["steps"]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.folder}/{f}" for f in folders))

    def folders(self) -> dict[str, str]:
        """The folder that holds each bucket now."""
        return self._version()[1]

    def read(self) -> DataFrame:
        """All rows of the newest version."""
        return self._read(sorted(self.folders().values()))

    def merge(self, new: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], stream: str = "", step: int | None = None) -> int:
        """Merge new rows, and return how many buckets that changed.

        ``combine(current, new)`` gets the rows that the new ones' buckets hold now and
        returns what they shall hold; it must leave rows in their buckets.  A ``step`` of a
        ``stream`` that was merged before is left out."""
        number, held, steps = self._version()
        if step is not None and steps.get(stream, -1) >= step:
            return 0
        new = new.persist()
        try:
            changed = [str(r[0]) for r in new.select(self.bucket).distinct().collect()]
            if not changed:
                return 0
            current = self._read([held[b] for b in changed if b in held])
            data = f"data-{uuid.uuid4().hex}"
            rows = combine(current, new).withColumn(BUCKET, self.bucket)
            rows.repartition(len(changed), BUCKET).write.partitionBy(BUCKET).parquet(f"{self.folder}/{data}")
        finally:
            new.unpersist()
        written = {name.removeprefix(f"{BUCKET}="): f"{data}/{name}" for name in self._names(data) if name.startswith(BUCKET)}
        buckets = {b: f for b, f in held.items() if b not in changed} | written
        version = f"_versions/{number + 1:010d}.json"
        content = {"buckets": buckets, "steps": steps | ({} if step is None else {stream: step})}
        create_whole(self.spark, f"{self.folder}/{version}", json.dumps(content))
        self._mine |= {version, *written.values()}
        self._remove([f"_versions/{number:010d}.json", *(held[b] for b in changed if b in held)])
        return len(changed)

    def _remove(self, replaced: list[str]) -> None:
        """Delete what the merge before this one replaced, if this object wrote it; readers may still be at the rest."""
        self._replaced.append(replaced)
        while len(self._replaced) > 1:
            for path in self._mine.intersection(self._replaced.pop(0)):
                fs, file = hadoop_path(self.spark, f"{self.folder}/{path}")
                fs.delete(file, True)
                self._mine.discard(path)
