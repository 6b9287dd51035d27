"""Exact nearest vectors by inner product: tiles of queries against shards of all vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one side of a tile; a tile's products fill QUERY_ROWS x SHARD_ROWS doubles.
QUERY_ROWS, SHARD_ROWS = 512, 8192
#: Query blocks whose merged lists a task holds at once.
OPEN_LISTS = 64
HIT = "query_id long, vec_id long, score double"


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack vectors into rows of at most ``rows`` vectors: ids and one matrix, both as bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, rest = [], []
        for batch in batches:
            ids += batch["vec_id"].tolist()
            rest += list(batch["vector"])
            while len(ids) >= rows:
                yield _pack(ids[:rows], rest[:rows])
                ids, rest = ids[rows:], rest[rows:]
        if ids:
            yield _pack(ids, rest)

    return vectors.mapInPandas(run, "dims int, ids binary, matrix binary")


def _pack(ids: list, vectors: list) -> pd.DataFrame:
    groups: dict[int, list[int]] = {}
    for i, v in enumerate(vectors):
        groups.setdefault(len(v), []).append(i)
    return pd.DataFrame({
        "dims": list(groups),
        "ids": [np.array([ids[i] for i in g], dtype=np.int64).tobytes() for g in groups.values()],
        "matrix": [np.array([vectors[i] for i in g], dtype=np.float64).tobytes() for g in groups.values()],
    })


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of a row, ties to smaller ids."""
    if len(scores) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        keep = np.flatnonzero(scores >= floor)
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]


def top_matches(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each query vector the ``k`` other vectors with the highest inner product, with ``rank`` from 1.

    ``vectors`` has ``vec_id`` and ``vector`` (array of double). Vectors that are null, or hold a null or
    non-finite value, take no part; vectors of different lengths never meet. Of rows that repeat an id the
    smallest vector counts. Every tile keeps its best ``k`` per query, a task merges the lists of its
    tiles, and a last merge ranks what the tasks kept.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    columns = 1 + vectors.count() // SHARD_ROWS
    shards = _blocks(usable, SHARD_ROWS).withColumn("column", F.pmod(F.xxhash64("ids"), F.lit(columns)))
    queries = _blocks(usable.where(is_query), QUERY_ROWS).select(
        "dims", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(columns - 1).cast("long"))).alias("column")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[bytes, tuple] = {}
        for batch in batches:
            for dims, q_ids, q, c_ids, c in zip(batch["dims"], batch["query_ids"], batch["queries"], batch["ids"], batch["matrix"]):
                asked, there = np.frombuffer(q_ids, dtype=np.int64), np.frombuffer(c_ids, dtype=np.int64)
                scores = np.frombuffer(q).reshape(len(asked), dims) @ np.frombuffer(c).reshape(len(there), dims).T
                lists = found.pop(q_ids, None) or [(np.empty(0, np.int64), np.empty(0))] * len(asked)
                merged = []
                for me, row, (old_ids, old) in zip(asked, scores, lists):
                    mine = np.flatnonzero(there == me)
                    if len(mine):
                        row = np.delete(row, mine)
                    own = np.delete(there, mine) if len(mine) else there
                    top = _best(row, own, k)
                    ids, values = np.concatenate([old_ids, own[top]]), np.concatenate([old, row[top]])
                    best = _best(values, ids, k)
                    merged.append((ids[best], values[best]))
                found[q_ids] = merged
                if len(found) > OPEN_LISTS:
                    oldest = next(iter(found))
                    yield _hits((oldest, found.pop(oldest)))
        for item in found.items():
            yield _hits(item)

    tiles = queries.join(shards, ["dims", "column"])
    lists = tiles.mapInPandas(run, HIT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _hits(item: tuple) -> pd.DataFrame:
    asked, lists = np.frombuffer(item[0], dtype=np.int64), item[1]
    return pd.DataFrame({
        "query_id": np.repeat(asked, [len(x) for x, _ in lists]),
        "vec_id": np.concatenate([x for x, _ in lists]),
        "score": np.concatenate([x for _, x in lists]),
    })
