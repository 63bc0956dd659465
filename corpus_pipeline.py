"""From raw documents to packed training sequences.

``STAGES`` are applied in order; each result is written before the next stage
reads it, so a lost executor or a stopped run repeats one stage at most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.line_dedup import remove_boilerplate
from strata.llm.mixing import mixed_documents
from strata.llm.ngram_join import link_near_duplicates
from strata.llm.packing import pack_best_fit, tokenize_documents
from strata.llm.quality_rules import keep_good_documents
from strata.llm.shared import SPACES, broadcast_below, row_hash, saved, shared_folder, unused_name


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules of their language and source."""
    return keep_good_documents(docs)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sources repeat; documents of which nothing is left go."""
    cut = remove_boilerplate(docs)
    changed = F.col("removed_lines") > 0
    return (
        cut.filter(~changed | (F.btrim("text", F.lit(SPACES)) != ""))
        .withColumn("n_chars", F.when(changed, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars")))
        .select(docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of several equal rows.

    Rows are told apart by a hash of the whole row, so it does no harm if doc_id is NULL
    or repeated: different texts both stay.
    """
    row = unused_name(docs, "row_hash")
    marked = docs.withColumn(row, row_hash(docs))
    links = saved(link_near_duplicates(marked.select(F.col(row).alias("doc_id"), "text")))
    copies = links.filter("component_id <> doc_id").select(F.col("doc_id").alias(row)).distinct()
    repeated = saved(
        links.filter("component_id = doc_id").groupBy(F.col("doc_id").alias(row)).count().filter("count > 1").select(row)
    )
    kept = marked.join(broadcast_below(saved(copies)), row, "left_anti")
    if not repeated.isEmpty():
        repeated = broadcast_below(repeated)
        kept = kept.join(repeated, row, "left_anti").unionByName(kept.join(repeated, row, "left_semi").dropDuplicates([row, "text"]))
    return kept.select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that the sources reach their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 tokens."""
    return pack_best_fit(tokenize_documents(docs))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", cut_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; the last result is returned as written."""
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
