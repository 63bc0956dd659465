"""Search for credentials in texts: fixed rules, and a network for what they miss.

Three rules find assignments to credential names, cloud access keys and long
hexadecimal strings.  Every other long run of key characters is a candidate for a
small convolutional network, which reads the candidate together with the text
around it.  The network learns from all findings of the rules against all remaining
candidates; its threshold is the highest that still lets the required share of
held-back findings pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import saved

Span = tuple[int, int, int]
KINDS = ("assign", "access", "hex", "model")
#: Pattern, group that is measured and least length of each rule.
RULES = (
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    (re.compile(r"[0-9a-f]+"), 0, 24),
)
#: Longer runs first: a rule's pattern needs no look at texts without such a run.
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
#: Characters before a candidate, of the candidate and behind it that the network reads at once.
BEFORE, INSIDE, AFTER = 24, 56, 16
WIDTH, FILTERS = 4, 24
#: Windows of either kind that one task fits, about, until there are ``MOST_TASKS`` of them.
TASK_WINDOWS, MOST_TASKS = 4000, 256
#: How often tasks start anew from the mean of their networks.
ROUNDS = 3
RECALL = 0.98


def rule_spans(text: str) -> list[Span]:
    """(start, kind, end) of what the rules find, leftmost and non-overlapping per kind, in order."""
    found = []
    for kind, (pattern, group, least) in enumerate(RULES):
        if kind == 2 and not HEX_RUN.search(text):
            continue
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def candidates(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """Runs of key characters that no rule has found."""
    runs = [m.span() for m in CANDIDATE.finditer(text)]
    return [(a, b) for a, b in runs if not any(start < b and a < end for start, _, end in taken)] if taken else runs


def windows(text: str, start: int, end: int) -> list[bytes]:
    """What the network reads of a candidate: one window for each ``INSIDE`` characters.

    A window has a symbol per character: its code below 128, plus 128 inside the
    candidate; 1 for others and 0 beyond the text's ends.
    """
    rows = []
    for at in range(start, end, INSIDE):
        row = []
        for i in range(at - BEFORE, at + INSIDE + AFTER):
            code = ord(text[i]) if 0 <= i < len(text) else 0
            row.append((code if code < 128 else 1) + 128 * (start <= i < end))
        rows.append(bytes(row))
    return rows


@dataclass
class CharacterNetwork:
    """Convolution over symbols, the maximum of each filter, and a linear layer."""

    filters: np.ndarray
    offset: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    threshold: float = 1.0

    def _activations(self, symbols: np.ndarray) -> np.ndarray:
        steps = symbols.shape[1] - WIDTH + 1
        return sum(self.filters[k][symbols[:, k : k + steps]] for k in range(WIDTH)) + self.offset

    def scores(self, found: list[bytes]) -> np.ndarray:
        """The chance of each window that it shows a credential."""
        out = [np.zeros(0)]
        for at in range(0, len(found), 1024):
            symbols = np.frombuffer(b"".join(found[at : at + 1024]), "uint8").reshape(-1, BEFORE + INSIDE + AFTER)
            pooled = np.maximum(self._activations(symbols).max(axis=1), 0)
            out.append(1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -60, 60))))
        return np.concatenate(out)

    def packed(self) -> bytes:
        """The parameters that are fitted."""
        return np.concatenate([self.filters.ravel(), self.offset, self.weights, [self.bias]]).tobytes()

    @classmethod
    def unpacked(cls, values: np.ndarray) -> CharacterNetwork:
        filters, offset, weights, bias = np.split(values, np.cumsum([WIDTH * 256 * FILTERS, FILTERS, FILTERS]))
        return cls(filters.reshape(WIDTH, 256, FILTERS), offset, weights, float(bias[0]))

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharacterNetwork:
        return cls(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS))

    def fit(self, symbols: np.ndarray, labels: np.ndarray, epochs: int, rate: float, rng: np.random.Generator) -> None:
        balance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum())) * len(labels)
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
                x = symbols[batch]
                active = self._activations(x)
                at = active.argmax(axis=1)
                pooled = np.maximum(np.take_along_axis(active, at[:, None, :], 1)[:, 0], 0)
                chance = 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -60, 60)))
                error = np.clip((chance - labels[batch]) * balance[batch], -4, 4) / len(batch)
                back = error[:, None] * self.weights * (pooled > 0)
                self.weights -= step * pooled.T @ error
                self.bias -= step * error.sum()
                self.offset -= step * back.sum(axis=0)
                one = np.arange(FILTERS)
                for k in range(WIDTH):
                    np.add.at(self.filters[k], (np.take_along_axis(x, at + k, 1), one), -step * back)


def _redrawn(seen: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Windows whose credentials have new letters and digits."""
    alphabet = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "uint8") + 128
    return np.where(seen >= 128, rng.choice(alphabet, seen.shape), seen).astype("uint8")


def _learn(
    network: CharacterNetwork, findings: list[bytes], others: list[bytes], epochs: int, rate: float, rng: np.random.Generator
) -> None:
    """Fit on windows of credentials and of other candidates.

    Each window also occurs with its surroundings blanked, so that a credential is
    known by itself, and each finding also with other random characters, so that no
    one alphabet is learned.
    """
    seen = np.frombuffer(b"".join(findings + others), "uint8").reshape(-1, BEFORE + INSIDE + AFTER)
    labels = np.repeat([1.0, 0.0, 1.0], [len(findings), len(others), len(findings)])
    seen = np.concatenate([seen, _redrawn(seen[: len(findings)], rng)])
    bare = np.where(seen >= 128, seen, 0).astype("uint8")
    network.fit(np.concatenate([seen, bare]), np.tile(labels, 2), epochs, rate, rng)


def train(findings: list[bytes], others: list[bytes], epochs: int = 15, rate: float = 0.5, seed: int = 3) -> CharacterNetwork | None:
    """A network for windows of credentials and of other candidates; None without findings.

    Every fifth finding is held back to set the threshold.
    """
    if len(findings) < 5:
        return None
    rng = np.random.default_rng(seed)
    held, learned = findings[::5], [w for i, w in enumerate(findings) if i % 5]
    network = CharacterNetwork.untrained(rng)
    _learn(network, learned, others, epochs, rate, rng)
    network.threshold = float(np.quantile(network.scores(held), 1 - RECALL, method="lower"))
    return network


def _train_in_tasks(
    rows: DataFrame, findings: int, others: int, epochs: int = 15, rate: float = 0.5, seed: int = 3
) -> CharacterNetwork | None:
    """``train`` for any number of windows, which many tasks share.

    In each round all tasks start from the same network, fit it to their windows, and
    the mean of the results goes on.  Findings that are few go to several tasks, so that each
    one has some to tell from other candidates.
    """
    tasks = min(MOST_TASKS, -(-max(findings, others) // TASK_WINDOWS))
    copies = max(1, min(tasks, tasks * TASK_WINDOWS // max(1, findings)))
    fold = F.pmod(F.xxhash64("seen"), F.lit(5))
    folds = rows.filter("label = 1").groupBy(fold.alias("fold")).count().orderBy(F.desc("count"), "fold").collect()
    if findings < 5 or len(folds) < 2:
        return None
    held = (F.col("label") == 1) & (fold == folds[0]["fold"])
    place = F.pmod(F.xxhash64(F.lit(1), "seen"), F.lit(tasks))
    sent = F.sequence(F.lit(0), F.when(F.col("label") == 1, copies - 1).otherwise(0))
    dealt = rows.filter(~held).select("seen", "label", place.alias("place"), F.explode(sent).alias("copy"))
    dealt = dealt.select("seen", "label", ((F.col("place") + F.col("copy")) % tasks).alias("task"))
    network = CharacterNetwork.untrained(np.random.default_rng(seed))

    for turn in range(ROUNDS):
        start, step = network.packed(), rate * (1 - turn / ROUNDS)

        def fit(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values(["label", "seen"])
            windows_of = lambda label: [bytes(w) for w in part["seen"][part["label"] == label]]
            own = CharacterNetwork.unpacked(np.frombuffer(start).copy())
            _learn(own, windows_of(1), windows_of(0), epochs // ROUNDS, step, np.random.default_rng([seed, turn, key[0]]))
            return pd.DataFrame({"task": [key[0]], "windows": [len(part)], "network": [own.packed()]})

        fitted = dealt.groupBy("task").applyInPandas(fit, "task long, windows long, network binary").toPandas().sort_values("task")
        values = np.stack([np.frombuffer(packed) for packed in fitted["network"]])
        network = CharacterNetwork.unpacked(np.average(values, axis=0, weights=fitted["windows"]))

    def rate_held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"score": network.scores([bytes(w) for w in batch["seen"]])})

    lowest = F.expr(f"percentile_disc({1 - RECALL:.6f}) WITHIN GROUP (ORDER BY score)")
    network.threshold = float(rows.filter(held).select("seen").mapInPandas(rate_held, "score double").agg(lowest).first()[0])
    return network


def train_on(documents: DataFrame, text: str = "text") -> CharacterNetwork | None:
    """Fit on all that the rules find in the documents, and on all other candidates.

    Equal windows count once.  Few windows are fitted at once, more of them in many tasks.
    """

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for body in batch["text"]:
                found = rule_spans(body)
                rows += [(w, 1) for start, _, end in found for w in windows(body, *_key(body, start, end))]
                rows += [(w, 0) for span in candidates(body, found) for w in windows(body, *span)]
            yield pd.DataFrame(rows, columns=["seen", "label"])

    texts = documents.select(F.col(text).alias("text")).dropna()
    rows = saved(texts.mapInPandas(label, "seen binary, label int").distinct())
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if max(counts.values(), default=0) > TASK_WINDOWS:
        return _train_in_tasks(rows, counts.get(1, 0), counts.get(0, 0))
    few = rows.orderBy(F.xxhash64("seen"), "seen").toPandas()
    return train(*([bytes(w) for w in few["seen"][few["label"] == label]] for label in (1, 0)))


def _key(text: str, start: int, end: int) -> tuple[int, int]:
    """The key within a finding: its last run of key characters."""
    runs = [m.span() for m in re.finditer(r"[A-Za-z0-9+/_.-]+", text[start:end])]
    return start + runs[-1][0], start + runs[-1][1]


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(documents: DataFrame, network: CharacterNetwork | None, text: str = "text") -> DataFrame:
    """Add ``secrets``: counts per rule, ``base_sha256`` of the rules' spans, and all ``spans``.

    Spans are ``kind:start:end`` in code points, the end exclusive, ordered by start
    and kind.  A NULL text counts as empty.  A column already called ``secrets`` is
    replaced.
    """

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rules, places, seen = [], [], []
            for i, body in enumerate(batch):
                rules.append(rule_spans(body))
                for start, end in candidates(body, rules[-1]) if network else ():
                    parts = windows(body, start, end)
                    seen += parts
                    places += [(i, start, end)] * len(parts)
            every = [set(spans) for spans in rules]
            if seen:
                for k in np.flatnonzero(network.scores(seen) >= network.threshold):
                    i, start, end = places[k]
                    every[i].add((start, 3, end))
            rows = []
            for spans, all_spans in zip(rules, every):
                kinds = [kind for _, kind, _ in spans]
                base = sha256(written(spans).encode()).hexdigest()
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2), base, written(sorted(all_spans))))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    found = F.pandas_udf(search, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    return documents.withColumn("secrets", found(F.coalesce(F.col(text), F.lit(""))))
