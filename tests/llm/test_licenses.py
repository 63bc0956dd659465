"""The license scan on texts made up for the test around well-known wordings."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from strata.llm.licenses import TEMPLATES, license_words, scan_licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
NOTICES = {label: text for label, text in TEMPLATES if len(text.split()) > 20}


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def places(text, phrase):
    words, wanted = WORD.findall(lowered(text)), phrase.split()
    return [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]


def test_phrases_are_found_wherever_they_stand(spark):
    rng = random.Random(5)
    bits = "mit MIT license License, apache general public GNU lesser été cc by nc 4.0 \n . - the of".split(" ")
    texts = [" ".join(rng.choices(bits, k=rng.randint(0, 60))) for _ in range(200)]
    texts += texts[:20] + [None, "", "mit", "license", "mit license " * 30_000, "MİT license", "mit-license\x00apache\tlicense"]
    rows = [(i % 190, t, "x") for i, t in enumerate(texts)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses string"))
    assert found.count() == len(rows)
    phrases = [(i, text) for i, (_, text) in enumerate(TEMPLATES) if len(text.split()) <= 4]
    for row in found.select("text", "licenses", license_words(F.col("text")).alias("words")).collect():
        assert row["words"] == WORD.findall(lowered(row["text"]))
        for number, phrase in phrases:
            assert sorted(s["start"] for s in row["licenses"] if s["template"] == number) == places(row["text"], phrase), phrase


def test_adapted_notices_are_found_and_others_left_alone(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choices("the software is provided for use by any person and copies of this notice".split(), k=n))
    rows, wanted = [], {}
    for i, (label, text) in enumerate(NOTICES.items()):
        words = text.split()
        del words[5]
        words[12:12] = ["or", "its", "parts"]
        rows.append((i, f"{prose(40)}\n{' '.join(words)}\n{prose(30)}"))
        wanted[i] = label
        rows.append((100 + i, f"{prose(40)} {' '.join(text.split()[:8])} {prose(90)}"))
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row in found:
        spans = [s for s in row["licenses"] if len(TEMPLATES[s["template"]][1].split()) > 4]
        assert [s["label"] for s in spans] == ([wanted[row["doc_id"]]] if row["doc_id"] < 100 else [])
        if spans:
            assert 0.75 <= spans[0]["likeness"] < 1 and abs(spans[0]["start"] - 40) <= 3


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
