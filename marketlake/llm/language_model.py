"""A small log-bilinear language model over word classes, trained in the tasks with noise-contrastive estimation.

A word's probability is that of its class after the two words before it, times its share of the class.
Frequent words are classes of their own; all others go by length, ending and script. Word counts cover
the whole training text, and every training text is used to fit the class model.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import saved, texts

CLASSES, WIDTH, NOISE = 256, 24, 64
#: Classes of words that have none of their own: 4 lengths, 4 endings, ASCII or not, and words that start with a mark.
GROUPS = 33
#: Words whose counts every task holds; the counts of all others are joined.
SHARED_WORDS = 30_000
BATCH, RATE, ROUNDS = 4096, 0.15, 2
END = b""
_ENDINGS = {ord("."): 1, ord(","): 2, **dict.fromkeys(b";:!?)\"'|-", 3)}


def words_of(text: str) -> list[bytes]:
    """Words at ASCII white space with A-Z lower-cased, then the end token."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


class WordClasses(dict):
    """Class number by word; words met before are remembered up to a bound."""

    def __init__(self, frequent: list[bytes]):
        super().__init__({word: GROUPS + n for n, word in enumerate([END, *frequent][: CLASSES - GROUPS])})

    def __missing__(self, word: bytes) -> int:
        if word.isascii() and not word[:1].isalpha():
            group = GROUPS - 1
        else:
            group = min(3, (len(word) - 1) // 4) * 8 + _ENDINGS.get(word[-1], 0) * 2 + word.isascii()
        if len(self) < 300_000:
            self[word] = group
        return group

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))


class ClassModel:
    """Scores of the next class: the weighted vectors of the two classes before it, times its own vector, plus a bias."""

    def __init__(self, shares: np.ndarray, flat: np.ndarray | None = None):
        self.log_noise = np.log(shares * NOISE)
        self.noise = np.cumsum(shares)
        if flat is None:
            rng = np.random.default_rng(7)
            flat = np.concatenate([rng.normal(0, 0.3, 3 * CLASSES * WIDTH), np.log(shares)])
        self.flat = flat.astype(np.float32)
        size = CLASSES * WIDTH
        self.before, self.target, self.bias = self.flat[: 2 * size].reshape(2, CLASSES, WIDTH), self.flat[2 * size : 3 * size].reshape(CLASSES, WIDTH), self.flat[3 * size :]
        self.moved = np.full_like(self.flat, 0.1)

    def _step(self, gradient: np.ndarray) -> None:
        self.moved += gradient * gradient
        self.flat += RATE * gradient / np.sqrt(self.moved)

    def learn(self, first: np.ndarray, second: np.ndarray, following: np.ndarray, rng: np.random.Generator) -> None:
        """One step: tell the classes that follow from classes drawn as noise."""
        n = len(following)
        context = self.before[0][first] + self.before[1][second]
        drawn = np.minimum(np.searchsorted(self.noise, rng.random(NOISE)), CLASSES - 1)
        true = np.einsum("ij,ij->i", context, self.target[following]) + self.bias[following] - self.log_noise[following]
        false = context @ self.target[drawn].T + self.bias[drawn] - self.log_noise[drawn]
        up, down = 1 / (1 + np.exp(true)), -1 / (1 + np.exp(-false))
        to_context = up[:, None] * self.target[following] + down @ self.target[drawn]
        gradient = np.zeros_like(self.flat)
        size = CLASSES * WIDTH
        parts = gradient[: 3 * size].reshape(3, CLASSES, WIDTH)
        _add(parts[0], first, to_context)
        _add(parts[1], second, to_context)
        _add(parts[2], following, up[:, None] * context)
        np.add.at(parts[2], drawn, down.T @ context)
        gradient[3 * size :] = np.bincount(following, up, CLASSES) + np.bincount(drawn, down.sum(0), CLASSES)
        self._step(gradient / math.sqrt(n))

    def log_gains(self) -> np.ndarray:
        """log10 of a class's normalised probability after two classes over its plain share: ``[first, second, next]``."""
        plain = self.log_noise - math.log(NOISE)
        out = np.empty((CLASSES, CLASSES, CLASSES), dtype=np.float32)
        for first in range(CLASSES):
            scores = (self.before[0][first] + self.before[1]) @ self.target.T + self.bias
            top = scores.max(axis=1, keepdims=True)
            scores -= top + np.log(np.exp(scores - top).sum(axis=1, keepdims=True))
            out[first] = (scores - plain) / math.log(10)
        return out


def _add(to: np.ndarray, which: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the place ``which`` names, summing repeats first."""
    order = np.argsort(which, kind="stable")
    ordered = which[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    to[ordered[starts]] += np.add.reduceat(rows[order], starts)


def word_counts(training: DataFrame) -> DataFrame:
    """``word`` (binary, empty for the end token) and its count ``c`` over all texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words_of(text))
            if len(held) > 400_000:
                yield pd.DataFrame({"word": list(held), "c": list(held.values())})
                held = Counter()
        yield pd.DataFrame({"word": list(held), "c": list(held.values())})

    return training.select("text").mapInPandas(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _class_shares(counts: DataFrame, frequent: list[bytes]) -> np.ndarray:
    """Share of each class in the training text, with half a count for what was not seen."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = WordClasses(frequent)
        total = np.full(CLASSES, 0.0)
        for batch in batches:
            total += np.bincount(classes.numbers(list(map(bytes, batch["word"]))), batch["c"] + 0.5, CLASSES)
        yield pd.DataFrame({"class": np.arange(CLASSES), "n": total})

    total = np.full(CLASSES, 0.5)
    for row in counts.mapInPandas(run, "class int, n double").groupBy("class").agg(F.sum("n").alias("n")).collect():
        total[row["class"]] += row["n"]
    return total / total.sum()


def fit_classes(training: DataFrame, frequent: list[bytes], shares: np.ndarray) -> np.ndarray:
    """Parameters of the class model.

    In each round every task learns from its own part of the texts and the results are averaged, weighted by words;
    the rounds take different texts, and together all of them.
    """
    flat = ClassModel(shares).flat
    for turn in range(ROUNDS):
        sent = training.sparkSession.sparkContext.broadcast(flat)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            classes, model, rng = WordClasses(frequent), ClassModel(shares, sent.value.copy()), np.random.default_rng(turn)
            seen, held, size = 0, [], 0
            for batch in batches:
                for text in batch["text"]:
                    numbers = classes.numbers(words_of(text))
                    held.append(np.concatenate([[GROUPS, GROUPS], numbers]))
                    size += len(numbers)
                    if size >= 16 * BATCH:
                        seen += _learn(model, held, rng)
                        held, size = [], 0
            if held:
                seen += _learn(model, held, rng)
            yield pd.DataFrame({"n": [float(seen)], "flat": [(model.flat.astype(float) * seen).tobytes()]})

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            n, total = 0.0, np.zeros(len(flat))
            for batch in batches:
                n += batch["n"].sum()
                for part in batch["flat"]:
                    total += np.frombuffer(part)
            yield pd.DataFrame({"n": [n], "flat": [total.tobytes()]})

        part = training.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        learnt = saved(part.mapInPandas(run, "n double, flat binary"), "class-model")
        sums = learnt.repartition(1 + math.isqrt(learnt.count())).mapInPandas(add, "n double, flat binary").collect()
        n = sum(r["n"] for r in sums)
        if n:
            flat = (sum(np.frombuffer(bytes(r["flat"])) for r in sums) / n).astype(np.float32)
    return flat


def _learn(model: ClassModel, held: list[np.ndarray], rng: np.random.Generator) -> int:
    """Learn from the held texts in mixed order; returns the number of words."""
    first, second, following = (np.concatenate([x[k : len(x) - 2 + k] for x in held]) for k in range(3))
    order = rng.permutation(len(following))
    for at in range(0, len(order), BATCH):
        part = order[at : at + BATCH]
        model.learn(first[part], second[part], following[part], rng)
    return len(order)


SCORED = "doc_id long, n_tokens long, n_known long, base double, gain double, rare array<struct<word: binary, n: int>>"


def text_scores(documents: DataFrame, learns: Column) -> DataFrame:
    """Score every text with a model learnt from the rows for which ``learns`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: words with the end token, those of them
    met in training, all training tokens, and log10 probabilities by word shares alone and by the model. An empty or
    null text is its end token; with no training text all words are equally unknown.
    """
    docs = texts(documents)
    training = docs.where(learns)
    counts = saved(word_counts(training), "words")
    size = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total = size["n"] + 0.5 * (size["v"] + 1)
    top = {bytes(r["word"]): r["c"] for r in counts.orderBy(F.desc("c"), "word").limit(SHARED_WORDS).collect()}
    least = min(top.values()) if len(top) == SHARED_WORDS else 0
    frequent = [w for w in top if w != END]
    shares = _class_shares(counts, frequent[:CLASSES])
    flat = fit_classes(training, frequent[:CLASSES], shares)
    sent = docs.sparkSession.sparkContext.broadcast((top, frequent[:CLASSES], shares, flat))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared, own, plain, learnt = sent.value
        classes, gains = WordClasses(own), ClassModel(plain, learnt).log_gains()
        logs = {w: math.log10((c + 0.5) / total) for w, c in shared.items()}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = words_of(text)
                numbers = np.concatenate([[GROUPS, GROUPS], classes.numbers(words)])
                gain = float(gains[numbers[:-2], numbers[1:-1], numbers[2:]].sum(dtype=float))
                base, known, rare = 0.0, 0, []
                for word, n in Counter(words).items():
                    log = logs.get(word)
                    if log is None:
                        rare.append((word, n))
                    else:
                        base += n * log
                        known += n
                rows.append((doc_id, len(words), known, base, gain, rare))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "n_known", "base", "gain", "rare"])

    scored = docs.mapInPandas(run, SCORED).withColumn("row", F.monotonically_increasing_id())
    scored = saved(scored, "scored")
    rare = scored.select("row", F.explode("rare").alias("w")).select("row", "w.word", "w.n")
    met = rare.join(counts.where(F.col("c") <= least) if least else counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("n") * F.log10((F.coalesce("c", F.lit(0)) + 0.5) / total)).alias("rare_base"), F.sum(F.when(F.col("c") > 0, F.col("n"))).alias("rare_known")
    )
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    return scored.drop("rare").join(met, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(size["n"]).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("gain")).alias("score"),
    )
