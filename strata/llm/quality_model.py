"""Quality scores from a regularised quadratic discriminant.

Each document is a point of transformed text statistics.  Good and bad documents
are two Gaussian classes with their own means and covariances, shrunk towards
their diagonals so that few or constant statistics can't make them singular.  The
score is the logistic function of the difference of the two log densities.

Only sums per class leave the tasks, so the fit uses every labelled row at any
size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = re.compile(r"[A-Z]+")
MARKS = re.compile(r"[^\w\s]+|_+")
STATISTICS = (
    "word length", "marks", "capitals", "distinct words", "commonest word", "repeated neighbours",
    "repeated lines", "line length",
)


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of a text, in the order of ``STATISTICS``.

    Each is the logarithm of a ratio whose parts start from constants instead of 0,
    so that a text of a few words lies near the middle and not at the edge.
    """
    text = text or ""
    words = text.split()
    n, chars = len(words), len(text)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    length = lambda runs: sum(map(len, runs))
    ratios = (
        (length(words) + 100, n + 20),
        (length(MARKS.findall(text)) + 4, chars + 150),
        (length(CAPITALS.findall(text)) + 4, chars + 150),
        (len(counts) + 40, n + 50),
        (max(counts.values(), default=0) + 4, n + 50),
        (sum(a == b for a, b in zip(words, words[1:])) + 2, n + 50),
        (len(lines) - len(set(lines)) + 1, len(lines) + 8),
        (chars + 600, len(lines) + 3),
    )
    return [log(part / whole) for part, whole in ratios]


def describe(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``statistics``, an array of numbers, in place of the text."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([statistics(t) for t in batch], dtype=object)

    found = F.pandas_udf(compute, "array<double>")(F.col(text))
    return documents.drop("statistics").withColumn("statistics", found).drop(text)


@dataclass
class GaussianClass:
    """Mean, covariance and log prior of a class."""

    mean: np.ndarray
    covariance: np.ndarray
    log_prior: float

    @cached_property
    def factor(self) -> tuple[np.ndarray, float]:
        """Inverse Cholesky factor of the covariance and half its log determinant."""
        lower = np.linalg.cholesky(self.covariance)
        return np.linalg.inv(lower), float(np.log(np.diag(lower)).sum())

    def log_density(self, points: np.ndarray) -> np.ndarray:
        inverse, half_log_det = self.factor
        return self.log_prior - half_log_det - 0.5 * (((points - self.mean) @ inverse.T) ** 2).sum(axis=1)


def fit(described: DataFrame, label: str, shrinkage: float = 0.1) -> list[GaussianClass] | None:
    """The classes of label 0 and 1 from described rows; None unless both occur.

    ``shrinkage`` is the weight of the covariance's diagonal.  Rows with a NULL
    label are left out.
    """
    d = len(STATISTICS)
    value = lambda i: F.lit(1.0) if i == d else F.get("statistics", F.lit(i))
    sums = [F.sum(value(i) * value(j)).alias(f"s{i}_{j}") for i in range(d + 1) for j in range(i, d + 1)]
    rows = {r["of"]: r for r in described.filter(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("of")).agg(*sums).collect()}
    if set(rows) != {0, 1}:
        return None
    classes, total = [], sum(r[f"s{d}_{d}"] for r in rows.values())
    for of in (0, 1):
        upper = np.zeros((d + 1, d + 1))
        for i in range(d + 1):
            for j in range(i, d + 1):
                upper[i, j] = upper[j, i] = rows[of][f"s{i}_{j}"]
        n = upper[d, d]
        mean = upper[:d, d] / n
        covariance = upper[:d, :d] / n - np.outer(mean, mean)
        spread = np.diag(np.maximum(np.diag(covariance), 1e-4)) + 1e-4 * np.eye(d)
        weight = min(1.0, shrinkage + d / n)
        classes.append(GaussianClass(mean, (1 - weight) * covariance + weight * spread, float(np.log(n / total))))
    return classes


def score(statistics: Column, classes: list[GaussianClass] | None) -> Column:
    """The chance, 0 to 1, that a described document is of class 1; 0.5 without classes."""

    def chances(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            if classes is None or not len(batch):
                yield pd.Series(np.full(len(batch), 0.5))
                continue
            points = np.stack(batch.to_numpy())
            apart = classes[1].log_density(points) - classes[0].log_density(points)
            yield pd.Series(1 / (1 + np.exp(-np.clip(apart, -500, 500))))

    return F.pandas_udf(chances, "double")(statistics)
