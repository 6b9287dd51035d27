"""Toxicity by nearest labelled examples: exact cosine over weighted words, found in an index with block maxima."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.blockmax import NearestVectors
from marketlake.llm.common import saved, texts
from marketlake.llm.labelled import labelled_sample

_MARKS = string.punctuation + "¡¿«»“”„’–—…"
#: Words in fewer examples say nothing about a class yet.
LEAST_EXAMPLES = 4
NEIGHBOURS = 15
#: Weight of the share of toxic examples among all, which stands in for missing neighbours.
PRIOR_WEIGHT = 0.2
#: Spellings of words that a task remembers before it starts anew.
MOST_SPELLINGS = 300_000
SCORE = "doc_id long, score double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>"


def _words(text: str) -> Counter:
    """Lower-cased words without the marks around them."""
    counts = Counter(w.strip(_MARKS) for w in text.lower().split())
    counts.pop("", None)
    return counts


class Vocabulary:
    """Turns texts into unit vectors over the words of the examples.

    A word weighs as much as it is rare among all examples and as unevenly as it is spread over the two classes.
    """

    def __init__(self, weights: dict[str, float]):
        self.ids = {word: i for i, word in enumerate(weights)}
        self.weights = np.array(list(weights.values()), dtype=np.float32)
        self.spellings: dict[str, int] = {}

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        if len(self.spellings) > MOST_SPELLINGS:
            self.spellings = {}
        counts: dict[int, int] = {}
        for word, n in Counter(text.lower().split()).items():
            term = self.spellings.get(word)
            if term is None:
                term = self.spellings[word] = self.ids.get(word.strip(_MARKS), -1)
            counts[term] = counts.get(term, 0) + n
        counts.pop(-1, None)
        terms = np.fromiter(counts, dtype=np.int32, count=len(counts))
        weights = (1 + np.log(np.fromiter(counts.values(), dtype=np.float32, count=len(counts)))) * self.weights[terms]
        return terms, weights / max(float(np.sqrt(weights @ weights)), 1e-12)


class Examples:
    """Labelled documents to search; ``prior`` is the share of toxic ones among them."""

    def __init__(self, ids: list[int], toxic: list[int], vectors: list[tuple], vocabulary: Vocabulary, prior: float):
        self.ids, self.toxic, self.vocabulary, self.prior = ids, toxic, vocabulary, prior
        self.is_toxic = np.array([t > 0 for t in toxic], dtype=bool)
        self.index = NearestVectors(vectors, len(vocabulary.ids))

    def score(self, text: str) -> tuple[float, np.ndarray, np.ndarray]:
        """Share of toxic examples among the nearest, weighted by similarity; then these examples and similarities."""
        terms, weights = self.vocabulary.vector(text)
        if not len(terms):
            return self.prior, terms, weights
        near, similar = self.index.top(terms, weights, NEIGHBOURS)
        score = (similar @ self.is_toxic[near] + PRIOR_WEIGHT * self.prior) / (similar.sum() + PRIOR_WEIGHT)
        return float(score), near, similar


def labelled_examples(documents: DataFrame, labels: DataFrame, usable: Column, most: int = 4_000) -> Examples:
    """Examples to compare texts with, from at most about ``most`` labelled documents.

    The bounded sample, each text once, is counted in tasks; a second pass turns it into vectors. Both classes are
    thinned out at one rate, so votes mean the same at every size. Examples without any word that ``LEAST_EXAMPLES`` of them share are left out; without examples every text scores 0.5.
    """
    sample = saved(labelled_sample(documents, labels, "toxic", usable, most, one_rate=True).dropDuplicates(["text"]), "examples")
    sizes = {False: 0, True: 0} | {r["toxic"]: r["count"] for r in sample.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {False: Counter(), True: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                held[label > 0].update(_words(text).keys())
        yield pd.DataFrame([(t, held[False][t], held[True][t]) for t in held[False] | held[True]], columns=["term", "clean", "toxic"])

    counts = sample.mapInPandas(count, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    everyone = sum(sizes.values())
    weights = {}
    for term, clean, toxic in counts.where(F.col("clean") + F.col("toxic") >= LEAST_EXAMPLES).orderBy("term").collect():
        ratio = (toxic + 0.5) / (sizes[True] + 1) / ((clean + 0.5) / (sizes[False] + 1))
        weights[term] = math.log((1 + everyone) / (clean + toxic)) * abs(math.log(ratio))
    vocabulary = Vocabulary(weights)
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sent.value.vector(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "terms": [t.tobytes() for t, _ in found], "weights": [w.astype(np.float32).tobytes() for _, w in found]})

    rows = sample.mapInPandas(vectors, "doc_id long, label int, terms binary, weights binary").where(F.length("terms") > 0).orderBy("doc_id").collect()
    unpacked = [(np.frombuffer(r["terms"], dtype=np.int32), np.frombuffer(r["weights"], dtype=np.float32)) for r in rows]
    prior = (sizes[True] + 0.5) / (everyone + 1)
    return Examples([r["doc_id"] for r in rows], [r["label"] for r in rows], unpacked, vocabulary, prior)


def toxicity_scores(documents: DataFrame, examples: Examples) -> DataFrame:
    """``doc_id``, a ``score`` from 0 to 1 and the labelled neighbours behind it, one row per document.

    The score is the similarity-weighted share of toxic examples among the nearest ones. An empty or null text and
    one without any word of the examples get the share of toxic ones among all examples. Repeated rows score alike.
    """
    sent = documents.sparkSession.sparkContext.broadcast(examples)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = sent.value
        for batch in batches:
            scored = [known.score(text) for text in batch["text"]]
            evidence = [[{"doc_id": known.ids[i], "toxic": known.toxic[i], "similarity": s} for i, s in zip(near.tolist(), similar.tolist())] for _, near, similar in scored]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [s for s, _, _ in scored], "evidence": evidence})

    return texts(documents).mapInPandas(run, SCORE)


def without_toxic(documents: DataFrame, examples: Examples, least: float = 0.7) -> DataFrame:
    """The documents that score under ``least``, all columns kept; texts are scored where they lie, without a shuffle.

    Null and empty texts score as in ``toxicity_scores``, so they stay unless most examples are toxic.
    """
    sent = documents.sparkSession.sparkContext.broadcast(examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            yield batch.filter(pa.array([known.score(text or "")[0] < least for text in batch["text"].to_pylist()], type=pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
