"""The corpus operators, each applied to its whole table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.filter_overlap import audit_filters
from strata.llm.language_id import identify_language, train_from
from strata.llm.licenses import TEMPLATES, license_words, scan_licenses
from strata.llm.line_dedup import remove_boilerplate
from strata.llm.main_text import extract_main_text
from strata.llm.mixing import count_words, mix_sources
from strata.llm.ngram_join import link_near_duplicates
from strata.llm.packing import pack_best_fit, tokenize_documents
from strata.llm.quality_model import describe, fit, score
from strata.llm.quality_rules import quality_verdicts
from strata.llm.secrets import find_secrets, train_on
from strata.llm.shared import saved

#: Phrases whose places are counted by themselves.
COUNTED_PHRASES = ("mit license", "apache license", "general public license")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether it passes the rules of its language and source."""
    verdicts = quality_verdicts(read_table(spark, folder, "documents"))
    return verdicts.select(
        "doc_id",
        *(F.col("measures")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed",
        "kept",
    )


def mix_by_source_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    sized = read_table(spark, folder, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    mixed = mix_sources(sized, "size")
    return (
        mixed.groupBy("doc_id", "size", "source", "mix.document", "mix.source_size", "mix.target")
        .agg(F.sum("mix.taken").alias("taken"), F.min("mix.slot").alias("first_slot"))
        .select("doc_id", "size", "source_size", "target", "taken", "first_slot")
    )


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines that many sources share."""
    return remove_boilerplate(read_table(spark, folder, "documents"))


def _remainder(of: int) -> Column:
    """The checksum of doc_id as text, modulo ``of``, by which rows are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    return (
        read_table(spark, folder, "pages")
        .select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("bigint"))
    )


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", F.coalesce(_remainder(4) == 2, F.lit(False)))
    model = train_from(documents.filter(~F.col("held_out")))
    return identify_language(documents.select("doc_id", "held_out", "text"), model).drop("text")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from two thirds of the labels."""
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    described = saved(describe(read_table(spark, folder, "documents").select("doc_id", "text")).withColumn("held_out", held_out))
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    classes = fit(described.filter(~F.col("held_out")).join(labels, "doc_id"), "quality")
    return described.select("doc_id", "held_out", score(F.col("statistics"), classes).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 1,024 tokens."""
    packed = pack_best_fit(tokenize_documents(read_table(spark, folder, "documents")))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_secrets(documents, train_on(documents)).select("doc_id", "secrets.*")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return link_near_duplicates(read_table(spark, folder, "documents"))


def label_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or grants, and where three common names stand."""
    scanned = scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    counted = [i for i, (_, wording) in enumerate(TEMPLATES) if wording in COUNTED_PHRASES]
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")
    found = F.filter("licenses", lambda s: s["template"].isin(counted))
    return scanned.withColumn("base", found).select(
        "doc_id",
        F.size(license_words(F.col("text"))).cast("bigint").alias("n_words"),
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min(F.col("base")["start"]).alias("first_word"),
        F.array_max(F.col("base")["start"]).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.col("licenses")["likeness"]), F.lit(0.0)).alias("score"),
    )


def audit_document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return audit_filters(f"{folder}/documents.parquet", read_table(spark, folder, "labels"))
