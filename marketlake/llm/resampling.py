"""Drawing documents whose words are distributed like those of a target collection.

Word runs are hashed into a bounded number of buckets. How much more often a bucket occurs in the target than in the
corpus is its gain; a document's weight is the sum over its runs, and a hashed Gumbel term turns the highest scores
into a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.common import saved, texts
from marketlake.session import prepare

#: What stands between words: all of ASCII but digits and small letters, once A-Z are lower-cased.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Text handled at once, in bytes; a longer document is handled alone.
AT_ONCE = 4 << 20


def _slices(column: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about ``AT_ONCE`` bytes."""
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + AT_ONCE, "right")))
        yield column.slice(start, stop - start)
        start = stop


def word_runs(column: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; and, for every run of 1 to ``longest`` words, the place of its text and the CRC of the run.

    A run's words are joined by a space. Equal runs are hashed once: a run is a pair of the run before its last word
    and that word, and a CRC goes on from where the shorter run's ended.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(column), BETWEEN)
    words, place = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(real).dictionary_encode()
    place, last = place.filter(real).to_numpy(), coded.indices.to_numpy().astype(np.int64)
    said = [word.encode() for word in coded.dictionary.to_pylist()]
    crc = np.array([zlib.crc32(word) for word in said], dtype=np.int64)
    places, crcs, run = [place], [crc[last]], last
    for width in range(1, longest):
        inside = place[width:] == place[: len(place) - width]
        pairs, run_of = np.unique((run[:-1] * max(1, len(said)) + last[width:])[inside], return_inverse=True)
        crc = np.array([zlib.crc32(b" " + said[word], before) for before, word in zip(crc[pairs // max(1, len(said))].tolist(), (pairs % max(1, len(said))).tolist())], dtype=np.int64)
        run = np.zeros(len(inside), dtype=np.int64)
        run[inside] = run_of
        places.append(place[width:][inside])
        crcs.append(crc[run_of])
    return np.bincount(place, minlength=len(column)), np.concatenate(places), np.concatenate(crcs)


def bucket_counts(documents: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many runs of up to ``longest`` words of all texts fall in each bucket. The result is bounded by ``buckets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in _slices(batch["text"]):
                counts += np.bincount(word_runs(part, longest)[2] % buckets, minlength=buckets)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    prepare(documents.sparkSession)
    said = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    for bucket, n in said.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed share in the target and in the corpus, rounded down."""
    own, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * own / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weights(documents: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every text: the summed gains of its word runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in _slices(batch["text"]):
                n_words, place, crc = word_runs(part, longest)
                order = np.argsort(place, kind="stable") if longest > 1 else slice(None)
                n_features = np.bincount(place, minlength=len(part))
                total = np.concatenate([[0], np.cumsum(gains[crc[order] % len(gains)])])
                ends = np.cumsum(n_features)
                columns = [batch["doc_id"].slice(start, len(part)), *map(pa.array, (n_words, n_features, total[ends] - total[ends - n_features]))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])
                start += len(part)

    return texts(documents).mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def numbered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in the whole order, without bringing them together in one task.

    Rows are dealt out by ranges of the order and sorted within; a row's number is its place in its range after all
    rows of the ranges before.
    """
    placed = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("part", part).join(before, "part").withColumn("rank", F.col("before") + inside + 1).select(*rows.columns, "rank")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null unless it is drawn.

    Drawn are ``percent`` of the documents with at least ``least_words`` words, by highest score and then smallest id.
    The random part of a score is a hash of ``seed`` and the id, so a repeated id has one random part; repeated rows are
    drawn each. Null and empty texts have no words and weight 0; a null id counts as empty text and comes first in ties.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scores = saved(weights(documents, gains, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "weights")
    long_enough = F.col("n_words") >= least_words
    drawn = scores.where(long_enough).count() * percent // 100
    ranked = numbered(scores.where(long_enough), F.desc("score"), F.asc("doc_id"))
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(scores.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))
