"""An inverted index with block maxima: exact weighted-overlap search that skips blocks which cannot matter."""

from __future__ import annotations

import numpy as np


class BlockMaxIndex:
    """Weights of terms in items, kept by term, with the highest weight of each term in each block of items.

    ``vectors`` holds one ``{term: weight}`` per item. A score is the sum over terms of query weight times
    item weight. The sum of query weight times block maximum bounds every score of a block.
    """

    def __init__(self, vectors: list[dict], block: int = 64):
        self.block = block
        self.term_ids = {term: i for i, term in enumerate(dict.fromkeys(t for v in vectors for t in v))}
        self.postings: list[dict[int, list[tuple[int, float]]]] = [{} for _ in range(0, len(vectors), block)]
        for item, vector in enumerate(vectors):
            held = self.postings[item // block]
            for term, weight in vector.items():
                held.setdefault(self.term_ids[term], []).append((item, weight))
        tops = [[] for _ in self.term_ids]
        for number, held in enumerate(self.postings):
            for term, found in held.items():
                tops[term].append((number, max(w for _, w in found)))
        self.maxima = [(np.array([n for n, _ in top]), np.array([w for _, w in top])) for top in tops]

    def maxima_table(self) -> np.ndarray:
        """Highest weight by term and block, with a last row of zeros for unknown terms."""
        table = np.zeros((len(self.maxima) + 1, len(self.postings)))
        for term, (blocks, weights) in enumerate(self.maxima):
            table[term, blocks] = weights
        return table

    def scores(self, query: list[tuple[int, float]], block: int) -> dict[int, float]:
        """Scores above 0 of a block's items."""
        held, out = self.postings[block], {}
        for term, weight in query:
            for item, own in held.get(term, ()):
                out[item] = out.get(item, 0.0) + weight * own
        return out


def _places(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all members of the runs given by start and size, and where each run begins among them."""
    begins = np.cumsum(sizes) - sizes
    return np.repeat(starts - begins, sizes) + np.arange(sizes.sum()), begins


class NearestVectors:
    """Exact search for the sparse vectors with the highest inner product; weights must not be negative.

    The strong terms of a query are summed over their postings. Its weak terms, which together add little, are
    read only for the items that could still be among the best: block maxima bound what they add to an item.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int, block: int = 64, weak: float = 0.02):
        self.block, self.weak, self.n = block, weak, len(vectors)
        self.sizes = np.array([len(t) for t, _ in vectors], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms = np.concatenate([t for t, _ in vectors] or [[]]).astype(np.int32)
        self.weights = np.concatenate([w for _, w in vectors] or [[]]).astype(np.float32)
        items = np.repeat(np.arange(self.n, dtype=np.int32), self.sizes)
        self.maxima = np.zeros((n_terms, -(-self.n // block)), dtype=np.float32)
        np.maximum.at(self.maxima, (self.terms, items // block), self.weights)
        self.highest = self.maxima.max(axis=1, initial=0)
        order = np.argsort(self.terms, kind="stable")
        self.posted, self.posted_weights = items[order], self.weights[order]
        self.firsts = np.searchsorted(self.terms[order], np.arange(n_terms + 1))
        self.query = np.zeros(n_terms, dtype=np.float32)

    def top(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` items with the highest products above 0 and these products, ties to smaller items."""
        most = weights * self.highest[terms]
        order = np.argsort(most, kind="stable")
        terms, weights = terms[order], weights[order]
        cut = np.searchsorted(np.cumsum(most[order]), self.weak)
        first = self.firsts[terms[cut:]]
        sizes = self.firsts[terms[cut:] + 1] - first
        at, _ = _places(first, sizes)
        sums = np.bincount(self.posted[at], self.posted_weights[at] * np.repeat(weights[cut:], sizes), self.n)
        bounds = sums + np.repeat(weights[:cut] @ self.maxima[terms[:cut]], self.block)[: self.n]
        least = np.partition(sums, self.n - k)[self.n - k] if self.n > k else 0.0
        items = np.flatnonzero((bounds >= least - 1e-6) & (bounds > 0))
        if cut and len(items):
            self.query[terms[:cut]] = weights[:cut]
            at, begins = _places(self.starts[items], self.sizes[items])
            found = sums[items] + np.add.reduceat(self.query[self.terms[at]] * self.weights[at], begins)
            self.query[terms[:cut]] = 0
        else:
            found = sums[items]
        best = np.lexsort((items, -found))[:k]
        best = best[found[best] > 0]
        return items[best], found[best]
