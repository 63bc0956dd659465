"""Every corpus operator and pipeline stage on rows that real tables hold now and then.

All texts and names here are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm.fingerprints import signature
from strata.llm.language_id import identify_language, train_from
from strata.llm.line_dedup import remove_boilerplate
from strata.llm.main_text import extract_main_text
from strata.llm.mixing import mix_sources
from strata.llm.ngram_join import link_near_duplicates
from strata.llm.packing import pack_best_fit, tokenize_documents
from strata.llm.quality_model import describe, fit, score
from strata.llm.quality_rules import quality_verdicts
from strata.llm.secrets import find_secrets, train_on

SCHEMA = """doc_id bigint, text string, lang string, source string, n_chars bigint, line string, Site string, hashes int,
    measures string, kept string, mix string, size int, held_id int, row_hash int, secrets string, score string, statistics int,
    sequence_id string, node string, tags map<string, int>"""
EXTRA = ("x", "y", 1, "m", "k", "mix", 3, 4, 5, "s", "0", 6, "q", "n", {"a": 1})
LONG = " ".join(f"the word{i} of many" for i in range(60_000))


@pytest.fixture(scope="module")
def odd(spark):
    none = (None,) * len(EXTRA)
    rows = [
        (1, "The same words stand here twice and they are few.", "en", "a", 49, *EXTRA),
        (1, "The same words stand here twice and they are few.", "en", "a", 49, *EXTRA),
        (2, "", "en", "a", 0, *none),
        (3, None, None, None, None, *none),
        (None, None, None, None, None, *none),
        (None, "A row without a number, 東京 \U0001f600 and more.\r\n\n\t", None, "b", 50, *EXTRA),
        (4, " \n\t ", "de", "b", 4, *EXTRA),
        (5, LONG, "en", "c", len(LONG), *none),
        (6, "x" * 300_000, "en", "c", 300_000, *none),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def learned_scores(documents):
    described = describe(documents.withColumn("good", (F.col("doc_id") % 2).cast("int")))
    return described.withColumn("chance", score(F.col("statistics"), fit(described, "good")))


OPERATORS = {
    "main text": lambda d: d.withColumn("article", extract_main_text(F.col("text"))),
    "mix": lambda d: mix_sources(d, "n_chars"),
    "lines": lambda d: remove_boilerplate(d, min_sites=2),
    "similar": link_near_duplicates,
    "language": lambda d: identify_language(d, train_from(d)),
    "rules": quality_verdicts,
    "packing": lambda d: pack_best_fit(tokenize_documents(d)),
    "secrets": lambda d: find_secrets(d, train_on(d)),
    "fingerprints": lambda d: d.withColumn("mark", signature(F.col("text"))),
    "quality": learned_scores,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_keeps_every_odd_row(odd, name):
    found = OPERATORS[name](odd).select("doc_id").collect()
    ids = [r["doc_id"] for r in found]
    if name in ("mix", "packing"):  # these may return several rows for a document
        assert set(ids) == {1, 2, 3, 4, 5, 6, None} and ids.count(1) >= 2
    else:
        assert sorted(ids, key=str) == sorted([1, 1, 2, 3, 4, 5, 6, None, None], key=str)
    assert OPERATORS[name](odd.limit(0)).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_rows(spark, odd, name, stage):
    found = stage(spark, odd, "")
    if name != corpus_pipeline.STAGES[-1][0]:
        assert found.columns == odd.columns
    assert found.count() > 0
    assert stage(spark, odd.limit(0), "").count() == 0
