"""Byte strings that documents repeat, found by ranking positions on ever longer strings.

A full suffix array would move every byte position several times. Here the first ranking covers only anchors: of
all 24-byte strings inside a 100-byte window the one with the smallest hash, so equal windows have equal anchors.
Positions whose anchor is unique are settled and drop out. The rest are ranked again on longer strings
around their anchors, for eight and then for single window starts, until each is unique or known to repeat.
Names are 64-bit hashes: positions with the same name hold the same string, and the first of them comes earliest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import prefix_hash, saved, slice_hash, texts

LENGTH, GRAM = 100, 24
#: Anchors that a window can have; window starts that share one form a range of at most this size.
SPAN = LENGTH - GRAM + 1
#: Window starts that are ranked together in the later rounds.
STEPS = (8, 1)
#: A range in one number: text tie-break, first window start, window count, anchor distance, and whether its anchor recurs in it.
_TIE, _START, _COUNT, _ANCHOR = 46, 15, 8, 1
NAMED = "name long, whole long, doc long, place long"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _anchored_ranges(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges of window starts with one anchor: anchor hash, hash of all their bytes, start, count, anchor distance, recurrence."""
    prefix = prefix_hash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = slice_hash(prefix, at, at + GRAM)
    least = _sliding_min(grams, SPAN)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(starts, append=len(least))
    if counts.max() > SPAN:
        pieces = -(-counts // SPAN)
        order = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + order * SPAN
        counts = np.diff(starts, append=len(least))
    distance, recurs = np.empty(len(starts), dtype=np.int64), np.empty(len(starts), dtype=bool)
    inside = np.arange(2 * SPAN - 1)
    for k in range(0, len(starts), 4096):
        first, count = starts[k : k + 4096, None], counts[k : k + 4096, None]
        same = (grams[np.minimum(first + inside, len(grams) - 1)] == least[first]) & (inside < count + SPAN - 1)
        distance[k : k + 4096], recurs[k : k + 4096] = same.argmax(axis=1), same.sum(axis=1) > 1
    return least[starts], slice_hash(prefix, starts, starts + counts - 1 + LENGTH), starts, counts, distance, recurs


def _first_names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out, size = [], 0
        for doc, tie, text in zip(batch["doc"], batch["tie"], batch["text"]):
            data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
            if len(data) < LENGTH:
                continue
            name, whole, start, count, distance, recurs = _anchored_ranges(data)
            place = (np.int64(tie) << _TIE) | (start << _START) | (count << _COUNT) | (distance << _ANCHOR) | recurs
            out.append((name.view(np.int64), whole.view(np.int64), np.full(len(name), doc), place))
            size += len(name)
            if size > 200_000:
                yield _rows(out)
                out, size = [], 0
        if out:
            yield _rows(out)


def _rows(parts: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame({c: np.concatenate([p[i] for p in parts]) for i, c in enumerate(("name", "whole", "doc", "place"))})


def _next_names(step: int):
    """Names of ``step`` window starts at a time, cut at fixed distances from the anchor so that equal strings are cut alike."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, tie, text, places in zip(batch["doc"], batch["tie"], batch["text"], batch["places"]):
                prefix = prefix_hash(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8))
                places = np.unique(np.asarray(places, dtype=np.int64))
                first, count = places >> _START & (1 << _TIE - _START) - 1, places >> _COUNT & 127
                anchor = first + (places >> _ANCHOR & 127)
                nearest, farthest = (anchor - first - count + 1) // step, (anchor - first) // step
                blocks = farthest - nearest + 1
                which = np.repeat(np.arange(len(places)), blocks)
                block = np.arange(len(which)) - np.repeat(np.cumsum(blocks) - blocks, blocks) + nearest[which]
                high = anchor[which] - block * step
                low = high - step + 1
                start, end = np.maximum(low, first[which]), np.minimum(high, (first + count - 1)[which])
                name, whole = slice_hash(prefix, high, low + LENGTH), slice_hash(prefix, start, end + LENGTH)
                place = (np.int64(tie) << _TIE) | (start << _START) | (end - start + 1 << _COUNT) | (np.maximum(anchor[which] - start, 0) << _ANCHOR)
                yield _rows([(name.view(np.int64), whole.view(np.int64), np.full(len(name), doc), place)])

    return run


def _ranked(named: DataFrame) -> DataFrame:
    """Ranges that repeat an earlier one in whole (``repeats``), and those of which a part still may.

    A range whose name no other string has is settled: nothing in it occurs elsewhere.
    """
    rows = named.repartition("name")
    by_name = Window.partitionBy("name")
    place = F.struct("doc", "place")
    ranked = rows.withColumn("earliest", F.first(place).over(Window.partitionBy("name", "whole").orderBy("doc", "place")))
    ranked = ranked.withColumn("mixed", (F.min("whole").over(by_name) != F.max("whole").over(by_name)) | (F.max(F.col("place").bitwiseAND(1)).over(by_name) == 1))
    return ranked.withColumn("repeats", F.col("earliest") != place).where("repeats or mixed").select(
        "doc", F.shiftright("place", _TIE).alias("tie"), "place", "repeats", (F.max(F.col("place").bitwiseAND(1)).over(by_name) == 1).alias("recurs"))


REMOVED = "doc long, tie long, n_removed long, n_spans long, starts array<long>, ends array<long>, kept_sha256 string, kept binary"


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, tie, text, places in zip(batch["doc"], batch["tie"], batch["text"], batch["places"]):
            raw, places = text.encode("utf-8", "replace"), np.asarray(places, dtype=np.int64)
            first = places >> _START & (1 << _TIE - _START) - 1
            edge = np.zeros(len(raw) + 1, dtype=np.int64)
            np.add.at(edge, first, 1)
            np.add.at(edge, first + (places >> _COUNT & 127) - 1 + LENGTH, -1)
            gone = np.cumsum(edge[:-1]) > 0
            turns = np.diff(gone.astype(np.int8), prepend=0, append=0)
            starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
            kept = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()
            rows.append((doc, tie, int(gone.sum()), len(starts), starts, ends, hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in REMOVED.split(", ")])


def repeated_bytes(documents: DataFrame) -> DataFrame:
    """What to cut from each document: every byte inside a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one; documents that share an id go by a hash
    of their text, rows equal in both are one document, and a missing id comes first. Returns ``doc_id, n_bytes,
    n_removed, n_spans, starts, ends, kept_sha256``; spans are byte offsets and ``kept`` holds the bytes left where any
    were cut (null otherwise). Texts under 100 bytes, empty and null ones lose nothing.
    """
    lowest = F.lit(-(1 << 63)).cast("long")
    docs = texts(documents).select("doc_id", F.coalesce("doc_id", lowest).alias("doc"), F.pmod(F.xxhash64("text"), F.lit(1 << 16)).alias("tie"), "text")
    ranked = saved(_ranked(docs.select("doc", "tie", "text").mapInPandas(_first_names, NAMED)), "anchors")
    places = F.collect_list("place").alias("places")
    touched = ranked.select("doc", "tie").distinct()
    held = saved(docs.select("doc", "tie", "text").join(touched, ["doc", "tie"]).dropDuplicates(["doc", "tie"]), "touched-texts")
    repeats = [ranked.where("repeats")]
    waiting, recurring = ranked.where("not repeats and not recurs"), ranked.where("not repeats and recurs")
    for step in STEPS:
        if step == STEPS[-1]:
            waiting = waiting.unionByName(recurring)
        longer = held.join(waiting.groupBy("doc", "tie").agg(places), ["doc", "tie"]).select("doc", "tie", "text", "places").mapInPandas(_next_names(step), NAMED)
        ranked = saved(_ranked(longer), f"names-{step}")
        repeats.append(ranked.where("repeats"))
        waiting = ranked.where("not repeats")
    found = reduce(DataFrame.unionByName, repeats).groupBy("doc", "tie").agg(places)
    cut = held.join(found, ["doc", "tie"]).select("doc", "tie", "text", "places").mapInPandas(_cut, REMOVED)
    plain = docs.select("doc_id", "doc", "tie", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole_sha256"))
    none = F.array().cast("array<long>")
    return plain.join(cut, ["doc", "tie"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("starts", none).alias("starts"), F.coalesce("ends", none).alias("ends"), F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"), "kept",
    )
