"""Search for license statements by diagonal voting.

Every run of words in a text is joined, by its hash, to the places where a known
wording has the same run.  Place in the text minus place in the wording is the
diagonal of such a hit.  Hits of one statement share a diagonal; where the text has
a few words more or less, they move to a neighbouring one.  So hits are counted by
diagonal, neighbouring diagonals are merged, and what has enough votes is compared
with the wording, letter by letter.

Hits are keyed by the text itself.  Copies of a text thus vote once, before anything
is shuffled, and a diagonal never holds more places than its wording has.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.license_texts import NOTICES, PHRASES
from strata.llm.shared import bind, broadcast_below, saved, unused_name

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Wordings of up to so many words must stand word for word.
PHRASE_WORDS = 4
#: Longer ones are searched by runs of so many words, phrases by pairs.
RUN = 4
#: Least part of a wording's runs that must be hit, and least likeness of the letters.
VOTES, LIKENESS = 0.4, 0.75
#: Diagonals up to this part of a wording's length apart belong together.
DRIFT = 0.1
TEMPLATES = PHRASES + NOTICES


def license_words(text: Column) -> Column:
    """The words of a text with A to Z in lower case; none if it is NULL."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _runs(table: DataFrame, words: str) -> DataFrame:
    """A row per place in an array of words: ``place`` and hashes of the ``pair`` and of the ``run`` that begin there."""
    shifted = [F.slice(words, k + 1, F.greatest(F.size(words), F.lit(1))).alias(f"word{k}") for k in range(RUN)]
    places = F.sequence(F.lit(0), F.size(words)).alias("place")
    kept = [c for c in table.columns if c != words]
    return table.select(*kept, F.inline(F.arrays_zip(places, *shifted))).toDF(*kept, "place", *(names := [f"word{k}" for k in range(RUN)])).select(
        *kept, "place", F.xxhash64(*names[:2]).alias("pair"), F.xxhash64(*names).alias("run")
    )


def _template_table(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """The runs of all templates, with the figures by which votes for them are judged."""
    rows = [(i, label, text) for i, (label, text) in enumerate(templates)]
    table = spark.createDataFrame(rows, "template int, label string, wording string").withColumn(
        "template_words", license_words(F.col("wording"))
    )
    length = F.size("template_words")
    phrase = length <= PHRASE_WORDS
    judged = table.select(
        "template",
        length.alias("length"),
        phrase.alias("phrase"),
        F.floor(length * DRIFT).cast("int").alias("drift"),
        F.when(phrase, length - 1).otherwise(F.ceil((length - RUN + 1) * VOTES)).cast("int").alias("needed"),
        "template_words",
    )
    return (
        _runs(judged, "template_words")
        .filter(F.col("place") <= F.col("length") - F.when(F.col("phrase"), 2).otherwise(RUN))
        .withColumnsRenamed({"place": "template_place", "pair": "template_pair", "run": "template_run"})
    )


def _candidates(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Per text key: ``found``, the places (``start``, ``end``, ``template``) that got enough votes."""
    hits = _runs(texts, "words").join(
        broadcast_below(templates),
        (F.col("pair") == F.col("template_pair")) & (F.col("phrase") | (F.col("run") == F.col("template_run"))),
    )
    judged = ["template", "length", "phrase", "drift", "needed"]
    diagonals = hits.groupBy("key", *judged, (F.col("place") - F.col("template_place")).alias("diagonal")).agg(
        F.collect_set("template_place").alias("places")
    )
    order = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.col("drift"), F.lit(True))
    return (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("statement", F.sum("apart").over(order))
        .groupBy("key", *judged, "statement")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"),
            F.min_by("diagonal", F.array_min("places")).alias("start"),
            F.max_by("diagonal", F.array_max("places")).alias("last"),
        )
        .filter(F.col("votes") >= F.col("needed"))
        .groupBy("key")
        .agg(
            F.collect_list(
                F.struct(F.greatest("start", F.lit(0)).alias("start"), (F.col("last") + F.col("length")).alias("end"), "template")
            ).alias("found")
        )
    )


def scan_licenses(documents: DataFrame, text: str = "text", templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Add ``licenses``: each statement's ``start`` and ``end`` (words from 0, end exclusive), ``template``
    (place in ``templates``), ``label`` and ``likeness`` (0 to 1; 1 for phrases).

    Texts that are NULL, empty or without a license get an empty array.  Repeated rows
    stay, an empty table gives an empty result, and a column that is already called
    ``licenses`` is replaced.  Templates need two words at least.
    """
    if any(len(wording.split()) < 2 for _, wording in templates):
        raise ValueError("a template needs two words at least")
    plain = [(label, re.sub(BETWEEN_WORDS, " ", wording.lower()).strip()) for label, wording in templates]
    body = F.coalesce(F.col(text), F.lit(""))
    # Two hashes with different seeds: equal for equal texts only.
    key = F.struct(F.xxhash64(body).alias("a"), F.xxhash64(F.lit(1), body).alias("b"))
    texts = documents.select(key.alias("key"), license_words(F.col(text)).alias("words"))
    found = saved(_candidates(texts, _template_table(documents.sparkSession, plain)))
    found = found.withColumnsRenamed({"key": (at := unused_name(documents, "text_key")), "found": (seen := unused_name(documents, "seen"))})

    labels = F.array(*(F.lit(label) for label, _ in templates))
    wordings = F.array(*(F.lit(wording) for _, wording in plain))

    def compared(place: Column, words: Column) -> Column:
        there = F.array_join(F.slice(words, place["start"] + 1, place["end"] - place["start"]), " ")
        wanted = F.get(wordings, place["template"])
        longer = F.greatest(F.char_length(there), F.char_length(wanted))
        return F.struct(
            place["start"].cast("long").alias("start"),
            place["end"].cast("long").alias("end"),
            place["template"].alias("template"),
            F.get(labels, place["template"]).alias("label"),
            (1 - F.levenshtein(there, wanted) / longer).alias("likeness"),
        )

    short = [i for i, (_, wording) in enumerate(plain) if len(wording.split()) <= PHRASE_WORDS]
    least = lambda place: F.when(place["template"].isin(short), 1.0).otherwise(LIKENESS)
    # Words are split once per text, not once per place.
    likely = bind(license_words(F.col(text)), lambda words: F.transform(F.col(seen), lambda place: compared(place, words)))
    checked = F.filter(likely, lambda place: place["likeness"] >= least(place))
    none = F.array().cast("array<struct<start: bigint, end: bigint, template: int, label: string, likeness: double>>")
    joined = documents.join(broadcast_below(found), key == F.col(at), "left")
    return joined.withColumn("licenses", F.when(F.col(seen).isNull(), none).otherwise(F.array_sort(checked))).drop(at, seen)
