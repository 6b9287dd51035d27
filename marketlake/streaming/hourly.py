"""Streaming hourly lane: each micro-batch of bronze deliveries is cleaned, gated, upserted into
silver, and gold is refreshed for the tickers it touched.

Row windows cannot run on a streaming DataFrame, so the work happens in
``foreachBatch`` over static reads of the stored tables. Deliveries are stored
first, by day of the bar, and each micro-batch looks at all of the lookback
again. So a batch that fails the checks loses nothing: its bars wait for the
correction, and an older delivery never replaces a newer one. Every write is
keyed by the batch, so replaying a micro-batch (at-least-once delivery)
leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import AS_OF, schemas
from marketlake.functions import as_of_literal
from marketlake.operators import bars, indicators, quality, signals
from marketlake.sources import store
from marketlake.streaming.sources import run_to_end


def delivered(spark: SparkSession, folder: str, as_of: str = AS_OF, hours: int = 48) -> DataFrame:
    """All deliveries stored so far of the bars of the last ``hours``; folders of earlier days are skipped."""
    stored = spark.read.schema(T.StructType([*schemas.BRONZE, T.StructField("bar_day", T.DateType())])).parquet(f"{folder}/deliveries")
    first_day = F.to_date(as_of_literal(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours)))
    recent = bars.filter_lookback(stored.where(F.col("bar_day") >= first_day), as_of, hours=hours)
    return recent.select(*schemas.BRONZE.fieldNames())


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, as_of: str = AS_OF,
                  lookback_hours: int = 48, gold_days: int = 90, fresh_hours: int = 48) -> None:
    """One micro-batch: lookback, dedup, quality gate, silver upsert, gold refresh, snapshot."""
    silver_path, gold_path = f"{folder}/silver", f"{folder}/gold"
    batch.withColumn("bar_day", F.to_date("timestamp")).write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("bar_day").parquet(f"{folder}/deliveries/batch={batch_id}")
    recent = delivered(spark, folder, as_of, lookback_hours)
    deduped = bars.dedup_latest(recent).persist()
    try:
        report = quality.dq_report(deduped)
        rows = report.collect()  # one row per check
        report_df = spark.createDataFrame(rows, report.schema).withColumn("batch_id", F.lit(batch_id))
        report_df.write.mode("overwrite").parquet(f"{folder}/checks/batch={batch_id}")
        if not all(r["passed"] for r in rows) or deduped.isEmpty():
            return
        staged = f"{folder}/staged/batch={batch_id}"
        bars.silver_columns(deduped, as_of).write.mode("overwrite").parquet(staged)
        batch_silver = spark.read.schema(schemas.SILVER).parquet(staged)
        store.upsert(spark, batch_silver, silver_path, schemas.SILVER)
    finally:
        deduped.unpersist()
    since = as_of_literal(as_of) - F.make_dt_interval(F.lit(gold_days))
    loaded = store.read_table(spark, silver_path, schemas.SILVER, since=since).join(batch_silver.select("ticker").distinct(), "ticker", "left_semi")
    fresh = bars.filter_lookback(indicators.gold_features(loaded, as_of), as_of, hours=fresh_hours)
    fresh_path = f"{folder}/fresh/batch={batch_id}"
    fresh.write.mode("overwrite").parquet(fresh_path)
    kept = spark.read.schema(schemas.GOLD).parquet(fresh_path)
    store.upsert(spark, kept, gold_path, schemas.GOLD)
    if store.exists(spark, gold_path):
        since = as_of_literal(as_of) - F.make_dt_interval(F.lit(0), F.lit(fresh_hours))
        latest = signals.latest_per_ticker(store.read_table(spark, gold_path, schemas.GOLD, since=since, columns=schemas.SNAPSHOT_COLUMNS))
        store.publish_snapshot(latest, f"{folder}/snapshot")


def run_hourly_stream(spark: SparkSession, bronze_stream: DataFrame, folder: str, checkpoint: str,
                      as_of: str = AS_OF) -> None:
    """Drain the bronze stream through ``refresh_batch``; state lives in the tables and the checkpoint."""
    query = (bronze_stream.writeStream
             .foreachBatch(lambda df, bid: refresh_batch(spark, df, bid, folder, as_of))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
