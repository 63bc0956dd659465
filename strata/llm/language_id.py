"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its character two- and three-grams,
hashed into a fixed table, and a linear softmax layer turns the average into
language scores.  Both are trained by stochastic gradient descent.  Since the
layer is linear, table and layer multiply into one score per gram and language
before any text is read, and scoring a text is a lookup and a mean.

The scores are calibrated on texts held back from training: a temperature makes
them match the share of right answers, and texts that score below what nearly all
right answers reach are marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.shared import in_lowest_share, saved

BUCKETS = 1 << 16
DIMENSIONS = 16
LETTER = re.compile(r"[^\W\d_]")
UNDETERMINED = "und"
#: Texts of each language that a model learns from, and the most languages it tells apart.
TEXTS_PER_LANGUAGE = 400
LANGUAGES = 200
#: Share of right answers that rejection must let pass.
PASSED = 0.99


def grams(text: str) -> np.ndarray:
    """Buckets of the text's two- and three-grams; letters count in lower case, edges as spaces."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    return np.concatenate([pairs, triples]) >> np.uint32(16)


@dataclass
class LanguageModel:
    """Scores per gram and language, with the calibration."""

    languages: list[str]
    scores: np.ndarray
    temperature: float = 1.0
    floor: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        found = grams(text)
        if len(found) > BUCKETS:
            return np.bincount(found, minlength=BUCKETS) @ self.scores / len(found)
        return self.scores[found].mean(axis=0)

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        raised = np.exp((logits - logits.max(axis=-1, keepdims=True)) / self.temperature)
        return raised / raised.sum(axis=-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether it is rejected; ``und`` for a text without letters."""
        if not self.languages or not text or not LETTER.search(text):
            return UNDETERMINED, 0.0, True
        chances = self.probabilities(self.logits(text))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] < self.floor)


def train(texts: list[str], labels: list[str], epochs: int = 12, rate: float = 8.0, seed: int = 5) -> LanguageModel:
    """Fit a model; every fifth text is held back to calibrate it."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), "float32"))
    rng = np.random.default_rng(seed)
    counted = [np.unique(grams(t), return_counts=True) for t in texts]
    y = np.searchsorted(languages, labels)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype("float32")
    layer = np.zeros((DIMENSIONS, len(languages)), "float32")
    layer += rng.normal(0, 0.1, layer.shape)
    order = np.array([i for i in range(len(texts)) if i % 5 or len(texts) < 10])
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(order), max(1, len(order) // 16)):
            size = [len(counted[i][0]) for i in batch]
            found = np.concatenate([counted[i][0] for i in batch])
            weight = np.concatenate([counted[i][1] / counted[i][1].sum() for i in batch]).astype("float32")[:, None]
            means = np.add.reduceat(table[found] * weight, np.cumsum([0, *size[:-1]]), axis=0)
            scores = means @ layer
            error = np.exp(scores - scores.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(batch)), y[batch]] -= 1
            back = error @ layer.T / len(batch)
            layer -= step * means.T @ error / len(batch)
            np.add.at(table, found, -step * len(batch) * np.repeat(back, size, axis=0) * weight)
    model = LanguageModel(languages, (table @ layer).astype("float32"))
    held = [i for i in range(0, len(texts), 5)]
    logits, truth = np.array([model.logits(texts[i]) for i in held]), y[held]

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(np.maximum(model.probabilities(logits)[np.arange(len(held)), truth], 1e-12)).mean()

    model.temperature = min(np.geomspace(0.02, 20, 40), key=loss)
    chances = model.probabilities(logits)
    right = chances.max(1)[chances.argmax(1) == truth]
    model.floor = float(np.quantile(right, 1 - PASSED)) if len(right) else 0.0
    return model


def train_from(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` different texts of each language, drawn by a hash of the text.

    Of more than ``LANGUAGES`` languages the most frequent are learned.  Rows without text
    or language are left out.  Texts are counted first, so that only about twice as many as
    needed leave their tasks, however large the table is.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna().withColumn("draw", F.xxhash64("text"))
    counts = usable.groupBy("language").agg(F.approx_count_distinct("draw").alias("texts"))
    frequent = saved(counts.orderBy(F.desc("texts"), "language").limit(LANGUAGES))
    few = usable.join(F.broadcast(frequent), "language").filter(in_lowest_share(F.col("draw"), F.least(F.lit(1.0), 2 * per_language / F.col("texts"))))
    order = Window.partitionBy("language").orderBy("draw", "text")
    drawn = (
        few.select("language", "draw", "text").distinct()
        .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
        .orderBy("draw", "language").toPandas()
    )
    return train(drawn["text"].tolist(), drawn["language"].tolist())


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected``; only the text is looked at.

    A text that is NULL or has no letter is ``und``, scores 0 and is rejected.  Columns already called so are replaced.
    """

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang_pred", "score", "rejected"])

    found = F.pandas_udf(label, "lang_pred string, score double, rejected boolean")
    rest = documents.drop("lang_pred", "score", "rejected", "identified")
    return rest.withColumn("identified", found(F.col(text))).select(*(c for c in rest.columns), "identified.*")
