"""Packing documents into training sequences in rounds.

Each task packs its pieces by best fit. Sequences that are nearly full are done; the others go on as items of their own,
and fewer tasks put them together in the next round, until one task has held all that are left or nothing fits any more.
"""

from __future__ import annotations

import base64
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import saved, texts

#: The split of text into words that the vocabulary was made with.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS, ADDED = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
PIECE = "doc_id long, piece int, start long, length long, ids binary"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
#: Pieces that a task packs together, about. Tasks differ in their mix of lengths by about the root of it.
PACKED_AT_ONCE = 50_000
#: Share of a sequence from which it is done.
NEARLY_FULL = 0.99


class Encoder:
    """Token ids of texts, with the ids of words met before kept at hand."""

    def __init__(self, folder: str, remembered: int = 400_000):
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        with open(os.path.join(folder, ADDED), encoding="utf-8") as file:
            self.added = {token["content"]: array("I", [token["id"]]).tobytes() for token in json.load(file)["added_tokens"]}
        self.whole = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.known: dict[str, bytes] = {}
        self.remembered, self.split, self.encode_word = remembered, regex.compile(WORDS).findall, encoding.encode_ordinary

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers. The vocabulary's added tokens are found in the text first."""
        return b"".join(self.added.get(part) or self._encode(part) for part in self.whole.split(text))

    def _encode(self, text: str) -> bytes:
        known, out = self.known, []
        for word in self.split(text):
            ids = known.get(word)
            if ids is None:
                ids = array("I", self.encode_word(word)).tobytes()
                if len(known) < self.remembered and len(word) < 64:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=1)
def encoder(folder: str) -> Encoder:
    return Encoder(folder)


def token_pieces(documents: DataFrame, tokenizer_dir: str, most: int = 1024, end_id: int = 2) -> DataFrame:
    """Each document's token ids and ``end_id``, cut from the end into pieces of ``most`` ids; the first may be shorter.

    An empty or null text is its end token alone. ``start`` counts the document's ids before the piece.
    """
    last = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_dir).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + last
                size = len(ids) // 4
                cuts = [0, *range(size % most or most, size + 1, most)]
                rows += [(doc_id, n, a, b - a, ids[4 * a : 4 * b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return texts(documents).mapInPandas(run, PIECE)


def best_fit(sizes: list[int], room: int) -> list[list[int]]:
    """Places of ``sizes`` grouped into bins of ``room``: largest first, each to the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_space: list[list[int]] = [[] for _ in range(room + 1)]
    spaces = 0
    for place in np.argsort(-np.asarray(sizes, dtype=np.int64), kind="stable").tolist():
        size = sizes[place]
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, number = room, len(bins)
            bins.append([])
        bins[number].append(place)
        left = space - size
        if left:
            if not by_space[left]:
                spaces |= 1 << left
            by_space[left].append(number)
    return bins


def _packed(room: int):
    """Packs all pieces of a task; they are sorted first, so that a repeated task gives the same sequences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        pieces = pa.Table.from_batches(held).sort_by([(name, "ascending") for name in ("length", "doc_id", "piece", "ids_crc32")])
        bins = best_fit(pieces["length"].to_pylist(), room)
        pieces = pieces.take(pa.array([place for b in bins for place in b], type=pa.int64()))
        sizes, lengths = np.array([len(b) for b in bins], dtype=np.int64), pieces["length"].to_numpy()
        before = np.cumsum(lengths) - lengths
        sequence = (TaskContext.get().partitionId() << 32) + np.repeat(np.arange(len(bins)), sizes)
        offset = before - np.repeat(before[np.cumsum(sizes) - sizes], sizes)
        yield from pieces.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches(max_chunksize=10_000)

    return run


def _merged(room: int):
    """Packs the sequences of a task as items: each with the one it moves to and where it starts there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        items = pa.Table.from_batches(held).sort_by([("length", "ascending"), ("sequence_id", "ascending")])
        names, lengths = items["sequence_id"].to_numpy(), items["length"].to_numpy()
        for at in best_fit(lengths.tolist(), room):
            own = lengths[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[at]), pa.array(np.full(len(at), names[at[0]])), pa.array(np.cumsum(own) - own), pa.array(own)], ["sequence_id", "target", "shift", "length"])

    return run


def _moves(fills: DataFrame, room: int) -> DataFrame | None:
    """Where the sequences that are not nearly full end up: ``sequence_id, target, shift``."""
    moves, left = None, saved(fills.where(F.col("length") < NEARLY_FULL * room), "underfull")
    count = left.count()
    while count > 1:
        tasks = 1 + count // PACKED_AT_ONCE
        merged = saved(left.repartition(tasks).mapInArrow(_merged(room), "sequence_id long, target long, shift long, length long"), "merged")
        step = merged.select(F.col("sequence_id").alias("target"), F.col("target").alias("next"), F.col("shift").alias("further"))
        moves = merged.drop("length") if moves is None else saved(moves.join(step, "target", "left").select(
            "sequence_id", F.coalesce("next", "target").alias("target"), (F.col("shift") + F.coalesce("further", F.lit(0))).alias("shift")), "moves")
        left = saved(merged.groupBy(F.col("target").alias("sequence_id")).agg(F.sum("length").alias("length")).where(F.col("length") < NEARLY_FULL * room), "underfull")
        before, count = count, left.count()
        if tasks == 1 or count > 0.99 * before:
            break
    return moves


def pack(pieces: DataFrame, room: int = 1024) -> DataFrame:
    """Place pieces (``doc_id, piece, start, length, ids_crc32``) into as few sequences of ``room`` tokens as it can.

    Pieces are dealt evenly over tasks, whatever source they come from, so lengths that fill a sequence together meet,
    and no task holds more than a bounded number of pieces or sequences. Returns the pieces with ``sequence_id`` and
    ``offset``. Repeated rows are placed each; ties in length go by id, piece and checksum. No pieces give no rows.
    """
    pieces = saved(pieces.select("doc_id", "piece", "start", "length", "ids_crc32"), "pieces")
    placed = saved(pieces.repartition(1 + pieces.count() // PACKED_AT_ONCE).mapInArrow(_packed(room), PLACED), "placed")
    moves = _moves(placed.groupBy("sequence_id").agg(F.sum("length").alias("length")), room)
    if moves is None:
        return placed
    moved = placed.join(moves, "sequence_id", "left").withColumns({
        "sequence_id": F.coalesce("target", "sequence_id"), "offset": F.col("offset") + F.coalesce("shift", F.lit(0))})
    return moved.select(*placed.columns)
