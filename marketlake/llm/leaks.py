"""Benchmark items that leaked into training documents: BM25 search of every passage, then an overlap check."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.blockmax import BlockMaxIndex
from marketlake.llm.common import texts

K1, B = 1.2, 0.75
#: Share of an item's own BM25 score that a passage must reach to be checked.
LEAST_SCORE = 0.4
#: Share of an item's five-word shingles that a leak repeats; a separate question and answer must each repeat half of theirs.
LEAST_OVERLAP, LEAST_PART = 0.75, 0.5
#: Items in one index; a larger benchmark is searched index by index.
INDEX_ITEMS, BLOCK_ITEMS = 2_000, 8
LEAK = "doc_id long, item_id long, passage_start long, passage_words long, score double, overlap double, question_overlap double, answer_overlap double"


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split()


def _shingles(words: list[bytes], size: int) -> set[tuple]:
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def _whole(words: list[bytes]) -> tuple[int, set[tuple]]:
    """Shingles of an item and their size: five words, or all words of a shorter item."""
    size = min(5, len(words))
    return size, _shingles(words, size)


def _part(words: list[bytes]) -> tuple[int, set[tuple]]:
    """Shingles of a question or an answer, so short that one changed word leaves half of them."""
    size = max(1, min(5, (len(words) + 1) // 3))
    return size, _shingles(words, size)


class ItemIndex:
    """BM25 weights of test items, scaled so that an item scores 1 against itself, and their shingles.

    An item has the shingles of its whole text and, if it has a separate answer, those of question and answer.
    """

    def __init__(self, items: list[tuple[int, str, str | None]]):
        self.ids, self.parts, counts = [], [], []
        for item_id, question, answer in items:
            words = _words(question)
            said = _words(answer or "")
            if words or said:
                self.ids.append(item_id)
                self.parts.append((_whole(words + said), *((_part(words), _part(said)) if words and said else ())))
                counts.append(Counter(words + said))
        frequency = Counter(w for c in counts for w in c)
        sizes = [sum(c.values()) for c in counts]
        mean = sum(sizes) / max(1, len(sizes))
        vectors = []
        for c, size in zip(counts, sizes):
            weight = {w: math.log(1 + (len(counts) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * size / mean)) for w, n in c.items()}
            total = sum(weight.values())
            vectors.append({w: x / total for w, x in weight.items()})
        self.index = BlockMaxIndex(vectors, BLOCK_ITEMS)
        self.telling = self._telling(vectors, frequency)
        self.tells = self.telling.any(axis=1)
        self.stride = max([32, *sizes])

    def _telling(self, vectors: list[dict], frequency: Counter) -> np.ndarray:
        """Block maxima of the rarer terms, and 0 for the common ones.

        The common terms make up at most half of ``LEAST_SCORE`` in any item, so a passage that reaches the score has
        the other half from rarer terms.
        """
        held, table, where = [0.0] * len(vectors), self.index.maxima_table(), {}
        for item, vector in enumerate(vectors):
            for word in vector:
                where.setdefault(word, []).append(item)
        for word, _ in frequency.most_common():
            if all(held[i] + vectors[i][word] <= LEAST_SCORE / 2 for i in where[word]):
                for i in where[word]:
                    held[i] += vectors[i][word]
                table[self.index.term_ids[word]] = 0.0
        return table

    def leaks(self, text: str) -> Iterator[tuple]:
        """Leaks of one text: for each item the passage that holds most of it.

        Passages are twice as long as the longest item and half overlap, so each item lies whole in one.
        """
        words = _words(text)
        get = self.index.term_ids.get
        terms = np.array([get(w, -1) for w in words], dtype=np.int64)
        starts = np.arange(0, max(1, len(words) - self.stride), self.stride)
        ends = np.minimum(starts + 2 * self.stride, len(words))
        places = np.flatnonzero(self.tells[terms])
        sums = np.zeros((len(places) + 1, self.telling.shape[1]))
        np.cumsum(self.telling[terms[places]], axis=0, out=sums[1:])
        bounds = sums[np.searchsorted(places, ends)] - sums[np.searchsorted(places, starts)]
        best: dict[int, tuple] = {}
        for at in np.flatnonzero((bounds >= LEAST_SCORE / 2).any(axis=1)):
            start, end = int(starts[at]), int(ends[at])
            query = [(t, 1.0) for t in set(terms[start:end].tolist()) if t >= 0]
            found = [x for block in np.flatnonzero(bounds[at] >= LEAST_SCORE / 2) for x in self.index.scores(query, block).items() if x[1] >= LEAST_SCORE]
            if found:
                said = {size: _shingles(words[start:end], size) for size in {size for item, _ in found for size, _ in self.parts[item]}}
                for item, score in found:
                    whole, *parts = (len(p & said[size]) / len(p) for size, p in self.parts[item])
                    if whole >= LEAST_OVERLAP and min(parts, default=1.0) >= LEAST_PART and (item not in best or whole > best[item][4]):
                        best[item] = (self.ids[item], start, end - start, score, whole, *(parts or (None, None)))
        yield from best.values()


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a document and a test item that it repeats, with the passage and the overlaps.

    ``benchmark`` has ``item_id`` and either ``text`` or ``question`` and ``answer``. All passages of all
    documents are queries against the items, so no document is shuffled. Rows of ``documents`` that repeat a
    leak repeat its pairs; empty and null texts and items match nothing. An item of under five words is repeated
    wherever they stand together. Overlaps of question and answer are null for an item without both.
    """
    split = {"question", "answer"} <= set(benchmark.columns)
    wanted = benchmark.select(F.col("item_id").cast("long"), *([F.coalesce("question", F.lit("")), F.coalesce("answer", F.lit(""))] if split else [F.coalesce("text", F.lit("")), F.lit(None).cast("string")]))
    parts = 1 + wanted.count() // INDEX_ITEMS
    docs, found = texts(documents), None
    for part in range(parts):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toDF("item_id", "question", "answer").orderBy("item_id").collect()
        index = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])
        leaks = docs.mapInPandas(_search(index), LEAK)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _search(items):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = ItemIndex(items.value)
        for batch in batches:
            rows = [(doc_id, *leak) for doc_id, text in zip(batch["doc_id"], batch["text"]) for leak in index.leaks(text)] if index.ids else []
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in LEAK.split(", ")])

    return run


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no test item, all columns kept. A row without an id is kept."""
    return documents.join(benchmark_leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)
