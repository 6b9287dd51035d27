"""Hourly table jobs: silver and gold backfills and refreshes, upserts, compaction and the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import AS_OF, schemas
from marketlake.functions import as_of_literal
from marketlake.operators import bars, indicators, quality, reports, signals
from marketlake.plans.common import block_rows_for, bronze, silver
from marketlake.plans.hourly import (BAD_BAR_ROWS_SQL, CLEAN_BARS_SQL, GOLD_FEATURES_SQL, SNAPSHOT_COLUMNS_SQL,
                                     dq_report_sql, gold_sql)
from marketlake.session import run_folder
from marketlake.sources import store

SCAN_TICKERS = " qvx, zz9 "
SUMMARY_COLUMNS = ["ticker", "timestamp", "close", "volume"]


def scan_bronze(spark: SparkSession, data_dir: str, tickers: str = SCAN_TICKERS) -> DataFrame:
    """Raw bronze rows of the listed tickers with the fixed schema; unknown tickers add nothing."""
    return bronze(spark, data_dir, tickers)


def write_partitioned(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write clean bars as the partitioned silver table, replacing it, and read it back."""
    path = path or f"{run_folder(spark, 'silver')}/silver"
    store.write_partitioned(silver(spark, data_dir), path)
    return store.read_table(spark, path, schemas.SILVER)


def compact_table(spark: SparkSession, data_dir: str, tickers: str = "") -> DataFrame:
    """Write the silver table, then compact it to one time-sorted file per partition."""
    path = f"{run_folder(spark, 'silver')}/silver"
    store.write_partitioned(silver(spark, data_dir), path)
    return store.compact(spark, path, schemas.SILVER, tickers)


def silver_backfill_job(spark: SparkSession, bronze_df: DataFrame, silver_path: str, quarantine_path: str,
                        as_of: str = AS_OF) -> DataFrame:
    """Rebuild silver from all bronze history; failing bars go to quarantine with their check names.

    Both tables are overwritten whole, so a rerun (also after a stop midway)
    leaves the same tables. Returns the per-ticker accounting.
    """
    deduped = bars.dedup_latest(bronze_df)
    good, bad = bars.split_clean_and_quarantine(deduped, as_of)
    store.write_partitioned(good, silver_path)
    # Quarantined bars are few; one folder per ticker keeps them in a handful of files.
    store.write_partitioned(bad, quarantine_path, ["ticker"])
    silver_back = store.read_table(spark, silver_path, schemas.SILVER, columns=["ticker", "timestamp"])
    quarantined = spark.read.parquet(quarantine_path)
    counts = quality.duplicate_count(bronze_df)
    per_silver = silver_back.groupBy("ticker").agg(F.count(F.lit(1)).alias("silver_rows"),
                                                   F.min("timestamp").alias("earliest"),
                                                   F.max("timestamp").alias("latest"))
    per_bad = quarantined.groupBy("ticker").agg(F.count(F.lit(1)).alias("quarantined"))
    return (counts.join(per_bad, "ticker", "left").join(per_silver, "ticker", "left")
            .select("ticker", F.col("rows").alias("bronze_rows"), F.col("duplicates").alias("duplicates_removed"),
                    F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
                    F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
                    "earliest", "latest"))


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and quarantine from all bronze history; per-ticker accounting."""
    folder = run_folder(spark, "silver_backfill")
    return silver_backfill_job(spark, bronze(spark, data_dir), f"{folder}/silver", f"{folder}/quarantine")


def silver_refresh_job(spark: SparkSession, bronze_df: DataFrame, silver_path: str, as_of: str = AS_OF,
                       lookback_hours: int = 48) -> tuple[DataFrame, bool]:
    """Hourly silver job: 48-hour lookback, dedup, quality gate, upsert, compaction of touched partitions.

    Returns the check report and whether the batch was written; a failing
    check blocks the whole write.
    """
    recent = bars.filter_lookback(bronze_df, as_of, hours=lookback_hours)
    deduped = bars.dedup_latest(recent).persist()
    try:
        report = quality.dq_report(deduped)
        rows = report.collect()  # one row per check
        passed = all(r["passed"] for r in rows)
        if passed:
            batch = bars.silver_columns(deduped, as_of)
            store.upsert(spark, batch, silver_path, schemas.SILVER)
            touched = batch.select(*store.PARTITION_COLUMNS).distinct()
            store.compact(spark, silver_path, schemas.SILVER, only=touched)
            reports.ticker_summary(store.read_table(spark, silver_path, schemas.SILVER, columns=SUMMARY_COLUMNS)) \
                .write.mode("overwrite").parquet(f"{silver_path}_summary")
    finally:
        deduped.unpersist()
    return spark.createDataFrame(rows, report.schema), passed


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly silver job over the last 48 hours of bronze; returns the check report."""
    path = f"{run_folder(spark, 'silver_refresh')}/silver"
    report, _ = silver_refresh_job(spark, bronze(spark, data_dir), path)
    return report


def gold_rows(spark: SparkSession, silver_df: DataFrame, as_of: str = AS_OF, lookback_days: int = 90,
              fresh_hours: int = 48, sizing: DataFrame | None = None) -> DataFrame:
    """Gold over the last ``lookback_days`` of silver, trimmed to the last ``fresh_hours`` after the windows.

    ``sizing`` is a cheap superset of the rows per ticker (such as the raw
    scan) used to decide whether hot tickers need blocked windows.
    """
    loaded = bars.filter_lookback(silver_df, as_of, days=lookback_days)
    gold = indicators.gold_features(loaded, as_of, block_rows_for(spark, loaded if sizing is None else sizing))
    return bars.filter_lookback(gold, as_of, hours=fresh_hours)


def gold_refresh_job(spark: SparkSession, silver_df: DataFrame, gold_path: str, snapshot_path: str,
                     as_of: str = AS_OF, sizing: DataFrame | None = None) -> DataFrame:
    """Hourly gold job: recompute, upsert the fresh rows, republish the snapshot; returns the fresh rows."""
    fresh = gold_rows(spark, silver_df, as_of, sizing=sizing)
    staged = f"{gold_path}_fresh"
    fresh.write.mode("overwrite").parquet(staged)
    kept = spark.read.schema(schemas.GOLD).parquet(staged)
    store.upsert(spark, kept, gold_path, schemas.GOLD)
    store.publish_snapshot(signals.latest_per_ticker(kept), snapshot_path)
    signals.signal_distribution(store.read_table(spark, gold_path, schemas.GOLD, columns=["ticker", "signal_composite"])) \
        .write.mode("overwrite").parquet(f"{gold_path}_distribution")
    return kept


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly gold job over 90 days of silver; returns the fresh 48-hour rows."""
    folder = run_folder(spark, "gold_refresh")
    raw = bronze(spark, data_dir)
    return gold_refresh_job(spark, bars.clean_bars(raw), f"{folder}/gold", f"{folder}/snapshot", sizing=raw)


def publish_signal_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the newest fresh gold row per ticker as one file and return it as read back."""
    folder = run_folder(spark, "snapshot")
    raw = bronze(spark, data_dir)
    fresh = gold_rows(spark, bars.clean_bars(raw), sizing=raw)
    store.publish_snapshot(signals.latest_per_ticker(fresh), f"{folder}/snapshot")
    return store.read_snapshot(spark, f"{folder}/snapshot")


def gold_backfill_job(spark: SparkSession, silver_df: DataFrame, gold_path: str, as_of: str = AS_OF,
                      sizing: DataFrame | None = None) -> DataFrame:
    """Rebuild gold over the whole clean history (overwrite) and report signal counts per ticker."""
    gold = indicators.gold_features(silver_df, as_of, block_rows_for(spark, silver_df if sizing is None else sizing))
    store.write_partitioned(gold, gold_path)
    return signals.signal_counts(store.read_table(spark, gold_path, schemas.GOLD, columns=["ticker", "timestamp", "signal_composite"]))


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold over the whole clean history; signal counts per ticker."""
    raw = bronze(spark, data_dir)
    return gold_backfill_job(spark, bars.clean_bars(raw), f"{run_folder(spark, 'gold')}/gold", sizing=raw)


def scan_table(spark: SparkSession, data_dir: str, tickers: str = "qvx", lookback_days: int = 90,
               as_of: str = AS_OF) -> DataFrame:
    """Write the gold table, then read it back for a ticker list and a lookback, pruning partitions."""
    path = f"{run_folder(spark, 'gold')}/gold"
    raw = bronze(spark, data_dir)
    gold = indicators.gold_features(bars.clean_bars(raw, as_of), as_of, block_rows_for(spark, raw))
    store.write_partitioned(gold, path)
    since = as_of_literal(as_of) - F.make_dt_interval(F.lit(lookback_days))
    return store.read_table(spark, path, schemas.GOLD, tickers, since)


def hourly_refresh(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """End-to-end hourly lane: silver backfill, gold refresh over stored silver, the snapshot."""
    folder = run_folder(spark, "hourly")
    silver_path = f"{folder}/silver"
    raw = bronze(spark, data_dir)
    silver_backfill_job(spark, raw, silver_path, f"{folder}/quarantine", as_of)
    since = as_of_literal(as_of) - F.make_dt_interval(F.lit(90))
    stored = store.read_table(spark, silver_path, schemas.SILVER, since=since)
    reports.ticker_summary(store.read_table(spark, silver_path, schemas.SILVER, since=since, columns=SUMMARY_COLUMNS)) \
        .write.mode("overwrite").parquet(f"{folder}/silver_summary")
    gold_refresh_job(spark, stored, f"{folder}/gold", f"{folder}/snapshot", as_of, sizing=raw)
    return store.read_snapshot(spark, f"{folder}/snapshot")


def row_counts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Row counts of one hourly run, as a single aggregate over tagged counts."""
    raw = bronze(spark, data_dir)
    clean = bars.clean_bars(raw, as_of)
    fresh = gold_rows(spark, clean, as_of, sizing=raw)
    parts = [
        bars.filter_lookback(raw, as_of, hours=48).select(F.lit("bronze_rows_48h").alias("k"), F.lit(1).alias("v")),
        bars.filter_lookback(clean, as_of, days=90).select(F.lit("silver_rows_90d").alias("k"), F.lit(1).alias("v")),
        fresh.select(F.lit("gold_rows_48h").alias("k"), F.lit(1).alias("v")),
        fresh.where(F.col("signal_composite").isin("BUY", "SELL"))
             .select(F.lit("actionable_48h").alias("k"), F.lit(1).alias("v")),
    ]
    tagged = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    names = ["bronze_rows_48h", "silver_rows_90d", "gold_rows_48h", "actionable_48h"]
    return tagged.agg(*[F.count_if(F.col("k") == n).alias(n) for n in names])


# Expected-result SQL (DuckDB, raw tables registered as views under their names), used by the tests.

SCAN_BRONZE_SQL = "SELECT * FROM bronze_bars WHERE ticker IN ('QVX', 'ZZ9')"

WRITE_PARTITIONED_SQL = CLEAN_BARS_SQL

_RECENT_SILVER_SQL = f"""SELECT * FROM ({CLEAN_BARS_SQL})
WHERE "timestamp" >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY"""

GOLD_REFRESH_SQL = f"""
SELECT * FROM ({gold_sql(f"SELECT * FROM ({CLEAN_BARS_SQL}) WHERE \"timestamp\" >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY")})
WHERE "timestamp" >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 48 HOUR
"""

PUBLISH_SIGNAL_SNAPSHOT_SQL = f"""
SELECT {SNAPSHOT_COLUMNS_SQL} FROM ({GOLD_REFRESH_SQL})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY "timestamp" DESC) = 1
"""

HOURLY_REFRESH_SQL = PUBLISH_SIGNAL_SNAPSHOT_SQL

SCAN_TABLE_SQL = f"""
SELECT * FROM ({GOLD_FEATURES_SQL})
WHERE ticker = 'QVX' AND "timestamp" >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY
"""

GOLD_BACKFILL_SQL = f"""
SELECT ticker, count(*) AS rows, count(*) FILTER (WHERE signal_composite = 'BUY') AS buy_rows,
       count(*) FILTER (WHERE signal_composite = 'SELL') AS sell_rows,
       count(*) FILTER (WHERE signal_composite = 'HOLD') AS hold_rows,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM ({GOLD_FEATURES_SQL}) GROUP BY ticker
"""

ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM bronze_bars
        WHERE "timestamp" >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 48 HOUR) AS bronze_rows_48h,
       (SELECT count(*) FROM ({CLEAN_BARS_SQL})
        WHERE "timestamp" >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY) AS silver_rows_90d,
       (SELECT count(*) FROM ({GOLD_REFRESH_SQL})) AS gold_rows_48h,
       (SELECT count(*) FROM ({GOLD_REFRESH_SQL}) WHERE signal_composite IN ('BUY', 'SELL')) AS actionable_48h
"""

COMPACT_TABLE_SQL = f"""
SELECT ticker, year, month, day, count(*) AS rows, CAST(1 AS INTEGER) AS files
FROM ({CLEAN_BARS_SQL}) GROUP BY ALL
"""

SILVER_BACKFILL_SQL = f"""
WITH b AS (SELECT ticker, count(*) AS bronze_rows, count(*) - count(DISTINCT "timestamp") AS duplicates_removed
           FROM bronze_bars GROUP BY ticker),
q AS (SELECT ticker, count(*) AS quarantined FROM ({BAD_BAR_ROWS_SQL}) GROUP BY ticker),
s AS (SELECT ticker, count(*) AS silver_rows, min("timestamp") AS earliest, max("timestamp") AS latest
      FROM ({CLEAN_BARS_SQL}) GROUP BY ticker)
SELECT b.ticker, b.bronze_rows, b.duplicates_removed, coalesce(q.quarantined, 0) AS quarantined,
       coalesce(s.silver_rows, 0) AS silver_rows, s.earliest, s.latest
FROM b LEFT JOIN q USING (ticker) LEFT JOIN s USING (ticker)
"""

SILVER_REFRESH_SQL = dq_report_sql(
    """SELECT * FROM bronze_bars WHERE "timestamp" >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 48 HOUR""")
