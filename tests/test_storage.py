"""Lake writes, CSV reading and file listing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from strata.sources.lake import Lake


def test_replace_keeps_previous_table_when_write_fails(spark, scratch):
    lake = Lake(spark, scratch)
    assert lake.replace(spark.range(3), "silver", "t") == 3
    bad = spark.range(2).select(F.assert_true(F.col("id") < 0).alias("x"))
    with pytest.raises(Exception):
        lake.replace(bad, "silver", "t")
    assert lake.read("silver", "t").count() == 3
    assert lake.replace(spark.range(5), "silver", "t") == 5
    assert lake.read("silver", "t").count() == 5


def test_append_creates_and_keeps_rows(spark, scratch):
    lake = Lake(spark, scratch)
    schema = "id bigint, name string"
    assert lake.append(spark.createDataFrame([(1, "a")], schema), "bronze", "log", spark.createDataFrame([], schema).schema) == 1
    assert lake.append(spark.createDataFrame([(2, None)], schema), "bronze", "log", spark.createDataFrame([], schema).schema) == 1
    assert sorted(tuple(r) for r in lake.read("bronze", "log").collect()) == [(1, "a"), (2, None)]


def test_replace_removes_only_versions_written_in_this_run(spark, scratch):
    first = Lake(spark, scratch)
    first.replace(spark.range(1), "gold", "t")
    second = Lake(spark, scratch)
    for n in range(2, 6):
        second.replace(spark.range(n), "gold", "t")
    assert len(os.listdir(os.path.join(scratch, "gold", "t"))) == 3  # one of the first, two of the second
    assert second.read("gold", "t").count() == first.read("gold", "t").count() == 5


def test_unfinished_version_is_not_read(spark, scratch):
    lake = Lake(spark, scratch)
    lake.replace(spark.range(3), "gold", "t")
    # What a run leaves that stops before its write is complete.
    spark.range(9).write.parquet(os.path.join(scratch, "gold", "t", "v-0000000002-stopped"))
    os.remove(os.path.join(scratch, "gold", "t", "v-0000000002-stopped", "_SUCCESS"))
    restarted = Lake(spark, scratch)
    assert restarted.read("gold", "t").count() == 3
    restarted.replace(spark.range(4), "gold", "t")
    assert restarted.read("gold", "t").count() == 4
