"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import texts


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, most: int, one_rate: bool = False) -> DataFrame:
    """About ``most`` labelled documents at the most of each class: ``doc_id, text, label, weight``.

    With ``one_rate`` they are about ``most`` of all classes together, which keep their shares.

    A class over that size is thinned out, which changes the shares of the classes. ``weight`` makes up for it: how many
    labelled documents a row stands for, in units of the class that is thinned out least.
    Rows are picked by a hash of their id, so a rerun picks the same. Null and conflicting labels are left
    out. The picked ids are few by construction, so the join sends them to the documents, not the reverse.
    """
    known = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & usable)
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other").select("doc_id", F.col("label").cast("int").alias("label"))
    )
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    shares = {value: most / max(most, sum(counts.values()) if one_rate else n) for value, n in counts.items()}
    share, fullest = F.lit(0.0), max(shares.values(), default=1.0)
    for value, part in shares.items():
        share = F.when(F.col("label") == value, part).otherwise(share)
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).withColumn("weight", F.try_divide(F.lit(fullest), share))
    return texts(documents).join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"])
