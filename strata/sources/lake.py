"""Layered table store: Bronze / Silver / Gold tables kept as Parquet folders.

Every ``Lake.replace`` writes a new numbered version of the table into a folder
of its own.  Spark adds the file ``_SUCCESS`` there as the last act of a write,
and readers take the highest version that has it.  So one atomic step switches
versions, and a run that stops at any point leaves the old or the new table whole.

``keep`` sets how many replaced versions stay readable.  Only versions that the
same ``Lake`` wrote are ever removed; those of earlier runs are left alone.
The row count is taken with an ``Observation`` during the write itself, so
reporting it costs no second pass.

Where the lake lives: an explicit root, else a folder inside the shared folder
the cluster names in ``spark.checkpoint.dir``.  A local session with no such
setting gets a fresh temporary folder (tests, single-machine runs); a cluster
session without it is refused, since machine-local folders are not shared.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, setting a local one only when unset."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if d:
            sc.setCheckpointDir(d)
            d = sc.getCheckpointDir() or d
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
        d = sc.getCheckpointDir()
    return d


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds a path, local or not, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


class ChangeConflict(RuntimeError):
    """Another job has changed the same tables in the meantime."""


def create_whole(spark: SparkSession, path: str, content: str) -> None:
    """Create a small file that readers see whole or not at all; raise ``ChangeConflict`` if it exists."""
    fs, target = hadoop_path(spark, path)
    _, draft = hadoop_path(spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(content.encode())
    out.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(fs.makeQualified(draft), fs.makeQualified(target), options)
    except Exception as exc:
        raise ChangeConflict(f"{path} was made by another job") from exc


def _delete(spark: SparkSession, path: str) -> None:
    fs, p = hadoop_path(spark, path)
    fs.delete(p, True)


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    fs, p = hadoop_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


class Lake:
    """Tables addressed by (layer, name) under one root folder."""

    def __init__(self, spark: SparkSession, root: str, keep: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._written: dict[tuple[str, str], list[str]] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """A lake in a new folder of its own (one per job run), under ``root``
        or under the shared checkpoint folder."""
        base = (root or shared_dir(spark)).rstrip("/")
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return cls(spark, f"{base}/lake-{stamp}-{uuid.uuid4().hex[:8]}")

    def folder(self, layer: str, name: str) -> str:
        """The folder that holds all versions of a table."""
        return f"{self.root}/{layer}/{name}"

    def _versions(self, layer: str, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        folder = self.folder(layer, name)
        named = sorted(v for v in _children(self.spark, folder) if v.startswith("v-"))
        return [v for v in named if path_exists(self.spark, f"{folder}/{v}/_SUCCESS")]

    def path(self, layer: str, name: str) -> str:
        """The current version of a table; where its first one will be, if it has none."""
        return f"{self.folder(layer, name)}/{(self._versions(layer, name) or ['v-0000000000'])[-1]}"

    def exists(self, layer: str, name: str) -> bool:
        return bool(self._versions(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def replace(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> int:
        """Replace a table with ``df``; returns the number of rows written."""
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        latest = (self._versions(layer, name) or ["v-0000000000"])[-1]
        version = f"v-{int(latest.split('-')[1]) + 1:010d}-{uuid.uuid4().hex[:8]}"
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.folder(layer, name)}/{version}")
        mine = self._written.setdefault((layer, name), [])
        mine.append(version)
        while len(mine) > self.keep + 1:
            _delete(self.spark, f"{self.folder(layer, name)}/{mine.pop(0)}")
        return int(obs.get["rows"])

    def append(self, df: DataFrame, layer: str, name: str, schema: StructType) -> int:
        """Append rows under a declared schema, creating the table when absent
        and keeping existing rows; returns the number of rows appended."""
        obs = Observation(f"append_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        typed = df.to(schema)
        typed.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(self.path(layer, name))
        return int(obs.get["rows"])
