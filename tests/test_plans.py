"""Physical plans: predicates and column pruning reach the Parquet scan; top-k plans a group limit."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import as_of_literal
from marketlake.operators import bars, portfolio
from marketlake.sources import store, tables


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_ticker_filter_is_pushed(spark, sf001):
    plan = plan_of(tables.read_bronze(spark, f"{sf001}/bronze_bars.parquet", " qvx, zz9 "))
    assert "PushedFilters: [In(ticker, [QVX,ZZ9])]" in plan


def test_stored_table_prunes_partitions_and_columns(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "silver")
    store.write_partitioned(bars.clean_bars(spark.read.parquet(f"{sf001}/bronze_bars.parquet")), path)
    since = as_of_literal("2026-01-01 00:00:00") - F.make_dt_interval(F.lit(90))
    df = store.read_table(spark, path, schemas.SILVER, "qvx", since).select("ticker", "timestamp", "close")
    plan = plan_of(df)
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PartitionFilters: [" in scan and "ticker" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "make_date" in scan.split("PartitionFilters: [")[1]
    assert "GreaterThanOrEqual(timestamp" in scan
    assert "ReadSchema: struct<timestamp:timestamp,close:double>" in scan


def test_recent_trades_limits_each_account_before_the_shuffle(spark, sf001):
    plan = plan_of(portfolio.recent_trades(spark.read.parquet(f"{sf001}/trade_log.parquet")))
    assert "WindowGroupLimit" in plan


def test_dedup_keeps_one_row_per_bar_before_the_shuffle(spark, sf001):
    plan = plan_of(bars.dedup_latest(spark.read.parquet(f"{sf001}/bronze_bars.parquet")))
    before_exchange = plan.split("Exchange")[1]
    assert "WindowGroupLimit" in before_exchange and "Partial" in before_exchange
