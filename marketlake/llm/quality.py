"""Text quality by an additive model with pairwise interactions, scored by adding looked-up numbers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from marketlake.llm.common import texts
from marketlake.llm.labelled import labelled_sample

FEATURES = (
    "log_bytes", "log_words", "word_length", "distinct_words", "upper", "digits", "commas_and_stops", "marks", "symbols", "bars",
    "not_ascii", "line_length", "repeated_lines", "repeated_pairs", "longest_word", "top_byte",
)
BINS, PAIR_BINS, PAIRS = 32, 8, 12
ROUNDS, RATE, LEAVES = 150, 0.1, 3
_GROUPS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "commas_and_stops": b",.;:", "marks": b"!?", "symbols": b"#$%&*@^~_=+<>\\", "bars": b"|/[]{}()-"}


def features(text: str) -> list[float]:
    """The measures named in ``FEATURES``; an empty text gives zeros."""
    raw = text.encode("utf-8", "replace")
    if not raw:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    words, size = raw.lower().split(), len(raw)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    pairs = list(zip(words, words[1:]))
    share = {name: counts[list(group)].sum() / size for name, group in _GROUPS.items()}
    return [
        np.log1p(size), np.log1p(len(words)), size / (len(words) + 1), len(set(words)) / (len(words) + 1), *share.values(),
        counts[128:].sum() / size, np.log1p(size / (len(lines) + 1)), 1 - len(set(lines)) / max(1, len(lines)),
        1 - len(set(pairs)) / max(1, len(pairs)), np.log1p(max(map(len, words), default=0)), np.delete(counts, 32).max() / size,
    ]


def _split_steps(which: np.ndarray, residual: np.ndarray, weight: np.ndarray, bins: int) -> np.ndarray:
    """A shallow tree over one binned feature: constant steps between the best cuts, one value per bin."""
    g, h = np.bincount(which, residual, bins), np.bincount(which, weight, bins)
    parts = [(0, bins)]
    while len(parts) < LEAVES:
        best = (1e-9, None, None)
        for at, (a, b) in enumerate(parts):
            if b - a > 1:
                left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
                all_g, all_h = g[a:b].sum(), h[a:b].sum()
                gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
                if gain.max() > best[0]:
                    best = (gain.max(), at, a + 1 + int(gain.argmax()))
        if best[1] is None:
            break
        a, b = parts[best[1]]
        parts[best[1] : best[1] + 1] = [(a, best[2]), (best[2], b)]
    out = np.zeros(bins)
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return out


class AdditiveModel:
    """Logistic sum of one lookup table per feature and one per chosen feature pair.

    Boosting goes round the features in turn and fits a shallow tree to what is left over each time; the
    trees of a feature add up to its table. Pairs are ranked by how much a table over both lowers the rest
    that single features leave, and the best are boosted in the same way. A row counts ``weight`` times.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray):
        levels = np.linspace(0, 1, BINS + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(column, levels)) for column in x.T] if len(x) else [np.empty(0)] * len(FEATURES)
        self.coarse = [c[:: max(1, -(-len(c) // (PAIR_BINS - 1)))] for c in self.cuts]
        share = ((weight * y).sum() + 0.5) / (weight.sum() + 1)
        self.start = float(np.log(share / (1 - share)))
        self.tables, self.pairs, self.pair_tables = np.zeros((len(FEATURES), BINS)), [], np.zeros((0, PAIR_BINS**2))
        if not len(x):
            return
        fine, coarse = self._bins(x)
        total = np.full(len(y), self.start)
        for _ in range(ROUNDS):
            for f in range(len(FEATURES)):
                p = 1 / (1 + np.exp(-total))
                step = RATE * _split_steps(fine[f], weight * (y - p), weight * p * (1 - p), BINS)
                self.tables[f] += step
                total += step[fine[f]]
        p = 1 / (1 + np.exp(-total))
        gains = []
        for a, b in combinations(range(len(FEATURES)), 2):
            cell = coarse[a] * PAIR_BINS + coarse[b]
            g, h = np.bincount(cell, weight * (y - p), PAIR_BINS**2), np.bincount(cell, weight * p * (1 - p), PAIR_BINS**2)
            gains.append((float((g**2 / (h + 1)).sum()), a, b))
        self.pairs = [(a, b) for _, a, b in sorted(gains, reverse=True)[:PAIRS]]
        self.pair_tables = np.zeros((len(self.pairs), PAIR_BINS**2))
        for _ in range(ROUNDS // 3):
            for k, (a, b) in enumerate(self.pairs):
                cell = coarse[a] * PAIR_BINS + coarse[b]
                p = 1 / (1 + np.exp(-total))
                step = RATE * np.bincount(cell, weight * (y - p), PAIR_BINS**2) / (np.bincount(cell, weight * p * (1 - p), PAIR_BINS**2) + 5)
                self.pair_tables[k] += step
                total += step[cell]

    def _bins(self, x: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        return [np.searchsorted(c, v, "right") for c, v in zip(self.cuts, x.T)], [np.searchsorted(c, v, "right") for c, v in zip(self.coarse, x.T)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        fine, coarse = self._bins(x)
        total = np.full(len(x), self.start)
        for table, which in zip(self.tables, fine):
            total += table[which]
        for table, (a, b) in zip(self.pair_tables, self.pairs):
            total += table[coarse[a] * PAIR_BINS + coarse[b]]
        return 1 / (1 + np.exp(-total))


def _feature_rows(column: pd.Series) -> np.ndarray:
    return np.array([features(t) for t in column], dtype=float).reshape(-1, len(FEATURES))


def fit_quality(documents: DataFrame, labels: DataFrame, usable: Column, most: int = 20_000) -> AdditiveModel:
    """Fit on at most about ``most`` labelled documents of each class; tasks measure them, only measures come here."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "weight": batch["weight"], "x": list(_feature_rows(batch["text"]))})

    sample = labelled_sample(documents, labels, "quality", usable, most).mapInPandas(run, "doc_id long, label int, weight double, x array<double>")
    rows = sample.orderBy("doc_id").collect()
    return AdditiveModel(np.array([r["x"] for r in rows]).reshape(-1, len(FEATURES)), *(np.array([float(r[c]) for r in rows]) for c in ("label", "weight")))


def quality_scores(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and a ``score`` from 0 to 1 per document, higher for better text; null and empty texts are scored too."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": sent.value.score(_feature_rows(batch["text"]))})

    return texts(documents).mapInPandas(run, "doc_id long, score double")
