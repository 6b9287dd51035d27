"""Subword ids of a SentencePiece BPE model, and texts from ids, in array operations over many words at once.

A word's symbols are merged pair by pair: always the pair whose joint piece has the best score, the leftmost of
several. Words don't influence each other, so one round makes that merge in every distinct word of a batch.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from marketlake.llm.common import texts

SPACE = "▁"
#: A space mark and what follows, up to the next one.
WORD = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
#: Symbols from which a word is merged by a queue: a round per merge would take time by the square of its length.
LONG = 1000
#: Characters whose words are merged at once; a longer text is handled alone.
AT_ONCE = 500_000
NONE = np.iinfo(np.int32).max

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``starts[i], starts[i] + 1, ...``, ``sizes[i]`` each."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


class Subwords:
    """Encoder and decoder of one model file; it must be a BPE model without user-defined symbols."""

    def __init__(self, path: str):
        model, kinds = sentencepiece_model_pb2.ModelProto(), sentencepiece_model_pb2.ModelProto.SentencePiece
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        present = {piece.type for piece in model.pieces}
        if model.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE or present & {kinds.USER_DEFINED, kinds.UNUSED}:
            raise ValueError(f"{path} is not a BPE model of plain pieces")
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.normalize, self.begin, self.end, self.unknown = library.normalize, library.bos_id(), library.eos_id(), library.unk_id()
        self.size = len(model.pieces)
        self.plain = {piece.piece: i for i, piece in enumerate(model.pieces) if piece.type == kinds.NORMAL}
        self.piece_scores = np.array([piece.score for piece in model.pieces])
        self.bytes_at = np.full(256, self.unknown, dtype=np.int64)
        surface, self.control = [], np.zeros(self.size, dtype=bool)
        for i, piece in enumerate(model.pieces):
            if piece.type == kinds.BYTE:
                self.bytes_at[int(piece.piece[1:-1], 16)] = i
                surface.append(bytes([int(piece.piece[1:-1], 16)]))
            elif piece.type == kinds.CONTROL:
                self.control[i] = True
                surface.append(b"")
            else:
                surface.append((model.trainer_spec.unk_surface if piece.type == kinds.UNKNOWN else piece.piece.replace(SPACE, " ")).encode())
        self.surface, self.lengths = np.frombuffer(b"".join(surface), dtype=np.uint8), np.array([len(s) for s in surface])
        self.at = np.cumsum(self.lengths) - self.lengths
        self.marked = np.array([piece.piece.startswith(SPACE) for piece in model.pieces])
        self.drops_first_space = model.normalizer_spec.add_dummy_prefix or model.normalizer_spec.remove_extra_whitespaces
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.plain)
        self.words = re.compile("(?s:.+)" if crossing else WORD).findall

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of symbols that join to a piece: their keys in order, the place of the piece's score, and its id."""
        _, place = np.unique(-self.piece_scores, return_inverse=True)
        keys, joined = [], []
        for piece, i in self.plain.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    joined.append(i)
        order = np.argsort(keys)
        joined = np.array(joined, dtype=np.int64)[order]
        return np.array(keys, dtype=np.int64)[order], place[joined], joined

    @cached_property
    def joins(self) -> dict[int, tuple[int, int]]:
        """The same pairs for single lookups."""
        return {key: (score, i) for key, score, i in zip(*(column.tolist() for column in self.pairs))}

    def _symbol(self, text: str) -> int | None:
        """A piece's id; a character that is no piece counts from the vocabulary's end."""
        found = self.plain.get(text)
        return found if found is not None or len(text) > 1 else self.size + ord(text)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key, (keys, scores, joined) = left << 32 | right, self.pairs
        place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where(keys[place] == key, scores[place], NONE), joined[place]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words (``word`` ascends) until no pair is left; both arrays are returned, words in order."""
        done = []
        score, joined = np.full(len(symbols), NONE, dtype=np.int64), np.zeros(len(symbols), dtype=np.int64)
        inner = np.flatnonzero(word[:-1] == word[1:])
        score[inner], joined[inner] = self._look_up(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.repeat(np.minimum.reduceat(score, starts), sizes)
            active = best < NONE
            if not active.all():
                done.append((symbols[~active], word[~active]))
                symbols, word, score, joined, best = (a[active] for a in (symbols, word, score, joined, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(score == best)
            at = at[np.diff(word[at], prepend=-1) != 0]
            symbols[at] = joined[at]
            kept = np.ones(len(symbols), dtype=bool)
            kept[at + 1] = False
            at -= np.arange(len(at))
            symbols, word, score, joined = (a[kept] for a in (symbols, word, score, joined))
            changed = np.concatenate([at, at[at > 0] - 1])
            score[changed] = NONE
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            score[changed], joined[changed] = self._look_up(symbols[changed], symbols[changed + 1])
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges in one long word, by a queue of its pairs."""
        n, pairs, queue = len(symbols), self.joins, []
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def offer(left: int, right: int) -> None:
            found = pairs.get(symbols[left] << 32 | symbols[right]) if left >= 0 and right < n else None
            if found:
                heapq.heappush(queue, (found[0], left, right, symbols[left], symbols[right], found[1]))

        for left in range(n - 1):
            offer(left, left + 1)
        while queue:
            _, left, right, one, other, joint = heapq.heappop(queue)
            if symbols[left] != one or symbols[right] != other or after[left] != right:
                continue
            symbols[left], symbols[right], after[left] = joint, -1, after[right]
            if after[right] < n:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for s in symbols if s >= 0]

    def _pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one word after the other, and how many each has."""
        sizes = np.array([len(w) for w in words])
        points = np.frombuffer("".join(words).encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
        distinct, which = np.unique(points, return_inverse=True)
        symbols = np.array([self._symbol(chr(p)) for p in distinct.tolist()], dtype=np.int64)[which]
        word = np.repeat(np.arange(len(words)), sizes)
        short = np.repeat(sizes < LONG, sizes)
        parts = [self.merge(symbols[short], word[short])]
        for number in np.flatnonzero(sizes >= LONG).tolist():
            merged = np.array(self.merge_long(symbols[word == number].tolist()), dtype=np.int64)
            parts.append((merged, np.full(len(merged), number)))
        symbols, word = (np.concatenate(a) for a in zip(*parts))
        if len(parts) > 1:
            order = np.argsort(word, kind="stable")
            symbols, word = symbols[order], word[order]
        strange = symbols >= self.size
        if strange.any():
            raw = [chr(p - self.size).encode() for p in symbols[strange].tolist()]
            repeats = np.ones(len(symbols), dtype=np.int64)
            repeats[strange] = [len(r) for r in raw]
            symbols, word, strange = (np.repeat(a, repeats) for a in (symbols, word, strange))
            symbols[strange] = self.bytes_at[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        return symbols, np.bincount(word, minlength=len(words))

    def encode(self, said: list[str]) -> list[bytes]:
        """Begin id, ids and end id of every text, as little-endian unsigned 32-bit numbers."""
        split = [self.words(self.normalize(text)) for text in said]
        counts = np.array([len(words) for words in split])
        known: dict[str, int] = {}
        codes = np.array([known.setdefault(word, len(known)) for words in split for word in words], dtype=np.int64)
        if not known:
            return [np.array([self.begin, self.end], dtype="<u4").tobytes()] * len(said)
        ids, sizes = self._pieces(list(known))
        flat = ids[_ranges((np.cumsum(sizes) - sizes)[codes], sizes[codes])].astype("<u4")
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])[np.cumsum(counts)].tolist()
        begin, end = (np.array([i], dtype="<u4").tobytes() for i in (self.begin, self.end))
        return [begin + flat[a:b].tobytes() + end for a, b in zip([0, *ends], ends)]

    def decode(self, encoded: list[bytes]) -> list[str]:
        """The text of every row of ids. Byte pieces that are no UTF-8 give one replacement character each."""
        ids = np.frombuffer(b"".join(encoded), dtype="<u4").astype(np.int64)
        row = np.repeat(np.arange(len(encoded)), [len(e) // 4 for e in encoded])
        shown = ~self.control[ids]
        ids, row = ids[shown], row[shown]
        starts, sizes = self.at[ids], self.lengths[ids]
        if self.drops_first_space:
            first = (np.diff(row, prepend=-1) != 0) & self.marked[ids]
            starts, sizes = starts + first, sizes - first
        raw = self.surface[_ranges(starts, sizes)].tobytes()
        ends = np.cumsum(np.bincount(row, weights=sizes, minlength=len(encoded)).astype(np.int64)).tolist()
        return [raw[a:b].decode("utf-8", "each_byte") for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def subwords(path: str) -> Subwords:
    return Subwords(path)


def _slices(sizes: list[int]) -> Iterator[slice]:
    start = total = 0
    for stop, size in enumerate(sizes):
        if total and total + size > AT_ONCE:
            yield slice(start, stop)
            start, total = stop, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def encode_texts(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids`` of every text: little-endian unsigned 32-bit ids between the begin and the end id.

    A null or empty text has those two alone. Repeated rows are encoded each.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _slices(batch["text"].str.len().tolist()):
                rows = batch.iloc[part]
                yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "ids": subwords(model).encode(rows["text"].tolist())})

    return texts(documents).mapInPandas(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for; null ids give an empty text."""
    schema = StructType([*encoded.schema, StructField("text", StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [i or b"" for i in batch["ids"]]
            for part in _slices([len(i) // 4 for i in ids]):
                yield batch.iloc[part].assign(text=subwords(model).decode(ids[part]))

    return encoded.mapInPandas(run, schema)
