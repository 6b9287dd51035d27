"""Streaming vendor cleaning: check each new file whole and write accepted rows under cleaned/."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import daily
from marketlake.streaming.sources import run_to_end


def clean_batch(batch: DataFrame, batch_id: int, out_folder: str) -> None:
    """One micro-batch: every file in it arrived whole, so check it on all of its rows.

    Outputs are written per batch id with overwrite, so a replayed batch
    replaces its own output (the sink is idempotent).
    """
    accepted_files = daily.file_acceptance(batch)
    normalized = daily.normalize_vendor(batch)
    keyed = normalized.join(accepted_files.where("accepted").select("source_key", "cleaned_key"), "source_key")
    (keyed.write.mode("overwrite").partitionBy("cleaned_key")
     .parquet(f"{out_folder}/cleaned/batch={batch_id}"))
    accepted_files.write.mode("overwrite").parquet(f"{out_folder}/accepted_files/batch={batch_id}")


def run_vendor_stream(spark: SparkSession, stream: DataFrame, out_folder: str, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(lambda df, bid: clean_batch(df, bid, out_folder))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)


def cleaned_rows(spark: SparkSession, out_folder: str) -> DataFrame:
    """All normalized rows written so far, in the normalize_vendor layout."""
    df = spark.read.option("basePath", f"{out_folder}/cleaned").parquet(f"{out_folder}/cleaned/batch=*")
    return df.select("source_key", "ticker", "fetched_at", "timestamp", "open", "high", "low", "price", "volume")
