"""Partitioned tables: full replace, partition-scoped upsert, compaction and the snapshot file."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import bars
from marketlake.sources import store, tables


def silver_rows(spark, specs):
    # Made-up bars for the test.
    rows = [(dt.datetime(2025, 3, d, h), 10.0, 11.0, 9.0, c, 1.0, t, f"2025-03-{d:02d}T{h:02d}:30:00Z")
            for t, d, h, c in specs]
    df = spark.createDataFrame(rows, "timestamp timestamp, open double, high double, low double, close double, "
                                     "volume double, ticker string, processed_at string")
    return bars.clean_bars(df)


def test_upsert_touches_only_batch_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "silver")
    base = silver_rows(spark, [("AAA", 1, 1, 10.0), ("AAA", 2, 1, 10.5), ("BBB", 1, 1, 20.0)])
    store.write_partitioned(base, path)
    untouched = sorted(os.listdir(os.path.join(path, "ticker=BBB", "year=2025", "month=3", "day=1")))
    batch = silver_rows(spark, [("AAA", 2, 1, 10.7), ("AAA", 2, 2, 10.8)])
    store.upsert(spark, batch, path, schemas.SILVER)
    store.upsert(spark, batch, path, schemas.SILVER)
    got = {(r.ticker, r.timestamp): r.close for r in store.read_table(spark, path, schemas.SILVER).collect()}
    assert got == {("AAA", dt.datetime(2025, 3, 1, 1)): 10.0, ("AAA", dt.datetime(2025, 3, 2, 1)): 10.7,
                   ("AAA", dt.datetime(2025, 3, 2, 2)): 10.8, ("BBB", dt.datetime(2025, 3, 1, 1)): 20.0}
    assert sorted(os.listdir(os.path.join(path, "ticker=BBB", "year=2025", "month=3", "day=1"))) == untouched


def test_only_named_columns_are_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "silver")
    store.write_partitioned(silver_rows(spark, [("AAA", 1, 1, 10.0), ("BBB", 2, 1, 20.0)]), path)
    since = F.lit(dt.datetime(2025, 3, 2))
    assert store.read_table(spark, path, schemas.SILVER, since=since, columns=["close", "ticker"]).collect() == [(20.0, "BBB")]
    assert store.read_table(spark, path, schemas.SILVER, "aaa", columns=["close"]).collect() == [(10.0,)]
    assert store.read_table(spark, path, schemas.SILVER, "zzz", columns=["close"]).columns == ["close"]


def test_upsert_on_missing_table_writes_batch(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "silver")
    store.upsert(spark, silver_rows(spark, [("AAA", 1, 1, 10.0)]), path, schemas.SILVER)
    assert store.read_table(spark, path, schemas.SILVER).count() == 1


def test_write_replaces_and_compaction_keeps_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "silver")
    store.write_partitioned(silver_rows(spark, [("OLD", 1, 1, 1.0)]), path)
    df = silver_rows(spark, [("AAA", 1, h, 10.0 + h) for h in range(5)] + [("BBB", 2, 3, 5.0)])
    store.write_partitioned(df.repartition(3), path)
    before = store.read_table(spark, path, schemas.SILVER)
    assert before.where(F.col("ticker") == "OLD").count() == 0
    assert dict(before.dtypes)["year"] == "smallint" and dict(before.dtypes)["month"] == "tinyint"
    rows_before = sorted(before.collect())
    parts = store.compact(spark, path, schemas.SILVER, "aaa").collect()
    assert [(p.ticker, p.rows, p.files) for p in parts] == [("AAA", 5, 1)]
    after = store.read_table(spark, path, schemas.SILVER)
    assert sorted(after.collect()) == rows_before
    times = [r.timestamp for r in after.where(F.col("ticker") == "AAA").collect()]
    assert times == sorted(times)


def test_snapshot_missing_reads_empty(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "snapshot")
    empty = store.read_snapshot(spark, folder)
    assert empty.count() == 0 and empty.columns == schemas.SNAPSHOT_COLUMNS


def test_a_change_whose_last_write_failed_is_finished_by_the_next(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "silver")
    store.write_partitioned(silver_rows(spark, [("AAA", 1, 1, 10.0), ("AAA", 1, 2, 10.1), ("BBB", 1, 1, 20.0)]), path)

    def broken(*args, **kwargs):
        raise OSError("disk gone")

    monkeypatch.setattr(store, "_put_in_place", broken)
    with pytest.raises(OSError):
        store.upsert(spark, silver_rows(spark, [("AAA", 1, 2, 10.5), ("AAA", 1, 3, 10.6)]), path, schemas.SILVER)
    monkeypatch.undo()
    store.upsert(spark, silver_rows(spark, [("BBB", 1, 1, 21.0)]), path, schemas.SILVER)
    got = {(r.ticker, r.timestamp.hour): r.close for r in store.read_table(spark, path, schemas.SILVER).collect()}
    assert got == {("AAA", 1): 10.0, ("AAA", 2): 10.5, ("AAA", 3): 10.6, ("BBB", 1): 21.0}
    assert store.recover(spark, path, schemas.SILVER) == 0


def test_upsert_removes_rows_and_empties_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "silver")
    base = silver_rows(spark, [("AAA", 1, 1, 10.0), ("AAA", 2, 1, 10.5), ("AAA", 2, 2, 10.6)])
    store.write_partitioned(base, path)
    gone = base.where("close in (10.0, 10.5)")
    store.upsert(spark, silver_rows(spark, [("CCC", 1, 1, 1.0)]), path, schemas.SILVER, removed=gone)
    assert {r.close for r in store.read_table(spark, path, schemas.SILVER).collect()} == {10.6, 1.0}


def test_emptied_partitions_are_sought_among_removed_rows_only(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "silver")
    base = silver_rows(spark, [("AAA", d, 1, 10.0 + d) for d in range(1, 9)] + [("BBB", 1, h, 5.0) for h in (1, 2)])
    store.write_partitioned(base, path)
    reads, read = [], store.read_table
    monkeypatch.setattr(store, "read_table", lambda *args, **named: reads.append(named) or read(*args, **named))
    store.upsert(spark, silver_rows(spark, [("BBB", 1, 3, 6.0)]), path, schemas.SILVER, removed=base.limit(0))
    assert len(reads) == 1
    store.upsert(spark, silver_rows(spark, [("BBB", 1, 4, 7.0)]), path, schemas.SILVER, removed=base.where("ticker = 'AAA' and day < 8 or close = 5.0"))
    assert sorted(r.close for r in read(spark, path, schemas.SILVER).collect()) == [6.0, 7.0, 18.0]
    assert store.partition_files(spark, path, schemas.SILVER).count() == 2


def test_bronze_folders_are_pruned_by_ticker_and_day(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "bronze")
    # Made-up bars for the test; two tickers look like a number and a date.
    bars_in = [(dt.datetime(2025, 12, d, h), 1.0, 2.0, 0.5, 1.5, None, t, "x") for t in ("007", "2025-01-01", "AAA") for d in (28, 30) for h in (0, 23)]
    df = spark.createDataFrame(bars_in, schemas.BRONZE)
    store.write_partitioned(df.withColumns({"year": F.year("timestamp"), "month": F.month("timestamp"), "day": F.dayofmonth("timestamp")}), root)
    # Unreadable files in folders that must be skipped.
    for folder in ("ticker=AAA/year=2025/month=12/day=30", "ticker=007/year=2025/month=12/day=28"):
        with open(os.path.join(root, folder, "broken.parquet"), "w") as file:
            file.write("not parquet")
    since = F.to_timestamp(F.lit("2025-12-30 00:00:00"))
    got = tables.read_bronze_folders(spark, root, " 007, 2025-01-01, none", since)
    assert got.schema.fieldNames() == schemas.BRONZE.fieldNames()
    assert sorted((r.ticker, r.timestamp.hour) for r in got.collect()) == [("007", 0), ("007", 23), ("2025-01-01", 0), ("2025-01-01", 23)]
    assert tables.read_bronze_folders(spark, root, "none").count() == 0


def test_bronze_folders_with_other_columns_are_refused(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "bronze")
    spark.range(3).selectExpr("timestamp'2025-12-30' as timestamp", "id as open", "'A' as ticker", "2025 as year", "12 as month", "30 as day") \
        .write.partitionBy(*store.PARTITION_COLUMNS).parquet(root)
    with pytest.raises(tables.SchemaMismatch):
        tables.read_bronze_folders(spark, root)


def test_whole_tables_are_read_folder_by_folder(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    # Made-up rows for the test: names that folders escape, a null one, and a file that lacks a column.
    df = spark.createDataFrame([(t, d, d * 10, None) for t in ("A/B", "007", None) for d in (1, 2)], "ticker string, day tinyint, n int, note string")
    store.write_partitioned(df.drop("note"), path, ["ticker", "day"])
    got = store.read_table(spark, path, df.schema)
    # Spark's scan resolves all partitions in one place, in quadratic time.
    assert "FileScan" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.schema == df.schema and sorted(map(str, got.collect())) == sorted(map(str, df.collect()))
    only = df.where("ticker = 'A/B' and day = 2").select("ticker", "day")
    assert [tuple(r) for r in store.read_table(spark, path, df.schema, only=only).collect()] == [("A/B", 2, 20, None)]
    assert {(r.ticker, r.n) for r in store.read_table(spark, path, df.schema, [f"T{i}" for i in range(20)] + ["007"]).collect()} == {("007", 10), ("007", 20)}


def test_all_tickers_bronze_folders_are_read_folder_by_folder(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "bronze")
    # Made-up bars for the test; one ticker looks like a number.
    rows = [(dt.datetime(2025, 12, d, 5), 1.0, 2.0, 0.5, 1.5, None, t, "x") for t in ("007", "AAA") for d in (28, 30, 30)]
    df = spark.createDataFrame(rows, schemas.BRONZE)
    store.write_partitioned(df.withColumns({"year": F.year("timestamp"), "month": F.month("timestamp"), "day": F.dayofmonth("timestamp")}), root)
    with open(os.path.join(root, "ticker=AAA/year=2025/month=12/day=28/broken.parquet"), "w") as file:
        file.write("not parquet")
    got = tables.read_bronze_folders(spark, root, since=F.to_timestamp(F.lit("2025-12-30 00:00:00")))
    assert "FileScan" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, got.collect())) == sorted(map(str, df.where("day(timestamp) = 30").collect()))
