"""Inputs, intermediate tables and text hashing that the corpus operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import prepare, run_folder
from marketlake.sources.store import remove_own


def texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, with a null text as the empty one; other columns are left out."""
    prepare(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


#: Removes a query's shuffle files as soon as the query has ended, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    spark = prepare(df.sparkSession)
    path, before = run_folder(spark, f"llm-{name}"), spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path), path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared run folder and read it back.

    The written table cuts the lineage: a lost executor repeats one step at most,
    and rows that depend on task order stay as they were first written.
    """
    return _written(df, name)[0]


class Scratch:
    """Saves the intermediate tables of one run; a table saved under a name replaces the one that had it before.

    So a table must not be read any more once another has its name.
    """

    def __init__(self):
        self.paths: dict[str, str] = {}

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        table, path = _written(df, name)
        self.drop(df.sparkSession, name)
        self.paths[name] = path
        return table

    def drop(self, spark: SparkSession, *names: str) -> None:
        for name in names:
            if name in self.paths:
                remove_own(spark, self.paths.pop(name))


def held_out(remainder: int, modulus: int):
    """True for documents set aside from learning: crc32 of the id as text, modulo ``modulus``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_250_101).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


class _Powers:
    """Growing tables of powers of the hash base and of its inverse, modulo 2**64."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, _INVERSE, dtype=np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self.up, self.down


_powers = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a byte array; see ``slice_hash``."""
    up, _ = _powers.upto(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=out[1:])
    return out


def slice_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte string ``[start, end)``, equal wherever the string stands."""
    _, down = _powers.upto(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word: A-Z lower-cased, split at ASCII white space."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.diff(inside)
    return slice_hash(prefix_hash(data), np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))


def shingles(text: str, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles; a shorter text counts as one shingle, an empty one as none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return np.unique(mix(total))
