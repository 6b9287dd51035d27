"""Streams equal their batch queries over several micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import daily, logs
from marketlake.streaming import alerts, stateful, vendor
from marketlake.streaming.sources import table_stream


def write_parts(parts, folder, start=0):
    for i, part in enumerate(parts, start):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{i:03d}"))


def stream_of(spark, folder, schema, per_batch=1):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", per_batch)
            .option("recursiveFileLookup", "true").parquet(folder))


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_alert_stream_equals_batch_with_late_rows_and_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    src, sink, ckpt = (os.path.join(root, x) for x in ("src", "sink", "ckpt"))
    logs_df = spark.read.parquet(f"{sf001}/service_logs.parquet")
    q = logs_df.select(F.percentile_approx("ts", [0.25, 0.5, 0.75])).collect()[0][0]
    bounds = [None, *q, None]
    chunks = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ts") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("ts") < F.lit(hi))
        chunks.append(logs_df.where(cond))
    # Rows of the last 90 minutes of a chunk arrive with the next chunk (late, out of order).
    late = []
    for i, hi in enumerate(q):
        late.append(chunks[i].where(F.col("ts") >= F.lit(hi) - F.expr("INTERVAL 90 MINUTES")))
        chunks[i] = chunks[i].where(F.col("ts") < F.lit(hi) - F.expr("INTERVAL 90 MINUTES"))
    delivered = [chunks[0]] + [chunks[i + 1].unionByName(late[i]) for i in range(3)]
    write_parts(delivered[:2], src)
    alerts.run_alert_stream(spark, stream_of(spark, src, schemas.SERVICE_LOG), sink, ckpt)
    write_parts(delivered[2:], src, start=2)
    mark = alerts.run_alert_stream(spark, stream_of(spark, src, schemas.SERVICE_LOG), sink, ckpt)
    got = alerts.final_alerts(spark, sink, logs_df, mark)
    cols = ["function_name", "window_start", "window_end", "rate_limit_hits", "errors", "alarm"]
    assert rows_of(got, cols) == rows_of(logs.ingest_alerts(logs_df), cols)


def test_vendor_stream_equals_batch_and_skips_done_files(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    src, out, ckpt = (os.path.join(root, x) for x in ("src", "out", "ckpt"))
    raw = spark.read.parquet(f"{sf0001}/vendor_files.parquet")
    keys = sorted(r[0] for r in raw.select("source_key").distinct().collect())
    half = len(keys) // 2
    write_parts([raw.where(F.col("source_key") == k) for k in keys[:half]], src)
    vendor.run_vendor_stream(spark, stream_of(spark, src, schemas.VENDOR_FILE, 3), out, ckpt)
    write_parts([raw.where(F.col("source_key") == k) for k in keys[half:]], src, start=half)
    vendor.run_vendor_stream(spark, stream_of(spark, src, schemas.VENDOR_FILE, 3), out, ckpt)
    cols = ["source_key", "ticker", "fetched_at", "timestamp", "open", "high", "low", "price", "volume"]
    assert rows_of(vendor.cleaned_rows(spark, out), cols) == rows_of(daily.normalize_vendor(raw), cols)


def test_regime_stream_equals_batch_after_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    src, sink, ckpt = (os.path.join(root, x) for x in ("src", "sink", "ckpt"))
    prices = daily.daily_prices(daily.normalize_vendor(spark.read.parquet(f"{sf001}/vendor_files.parquet")))
    trend = daily.trend_regime(daily.daily_features(prices))
    months = [trend.where(F.month("date") == m) for m in range(1, 13)]
    schema = "ticker string, date timestamp, price double, sma_7 double, regime string, action string"
    write_parts(months[:5], src)
    stateful.run_regime_stream(spark, stream_of(spark, src, schema, 2), sink, ckpt)
    write_parts(months[5:] + [months[2]], src, start=5)  # a replayed old month changes nothing
    stateful.run_regime_stream(spark, stream_of(spark, src, schema, 2), sink, ckpt)
    cols = ["ticker", "date", "price", "sma_7", "from_regime", "to_regime"]
    assert rows_of(spark.read.parquet(sink), cols) == rows_of(daily.regime_flips(trend), cols)


def test_raw_table_stream_reads_one_file_table(spark, sf0001):
    from marketlake.streaming.sources import raw_table_stream
    stream = raw_table_stream(spark, sf0001, "service_logs", schemas.SERVICE_LOG)
    assert stream.isStreaming
    assert table_stream(spark, sf0001, schemas.SERVICE_LOG, glob="service_logs.parquet").isStreaming


def test_hourly_stream_upserts_silver_and_refreshes_gold(spark):
    import datetime as dt

    from marketlake.operators import bars as bar_ops
    from marketlake.sources import store
    from marketlake.streaming import hourly

    root = tempfile.mkdtemp(prefix="run-")
    src, out, ckpt = (os.path.join(root, x) for x in ("src", "out", "ckpt"))
    t0 = dt.datetime(2025, 12, 30, 6, 0)

    # Made-up deliveries for the test: a first batch of bars, then a batch revising one bar.
    def rows(hours, close, stamp):
        return spark.createDataFrame(
            [(t0 + dt.timedelta(hours=h), 10.0, 12.0, 9.0, close + h / 100, 5.0, "AAA", stamp) for h in hours],
            schemas.BRONZE)

    write_parts([rows(range(30), 10.0, "2025-12-31T08:00:00Z")], src)
    hourly.run_hourly_stream(spark, stream_of(spark, src, schemas.BRONZE), out, ckpt)
    write_parts([rows([29], 11.5, "2025-12-31T09:00:00Z")], src, start=1)
    hourly.run_hourly_stream(spark, stream_of(spark, src, schemas.BRONZE), out, ckpt)
    silver = {r.timestamp: r.close for r in store.read_table(spark, f"{out}/silver", schemas.SILVER).collect()}
    assert len(silver) == 30 and silver[t0 + dt.timedelta(hours=29)] == 11.79
    snap = store.read_snapshot(spark, f"{out}/snapshot").collect()
    assert [(r.ticker, r.timestamp, r.close) for r in snap] == [("AAA", t0 + dt.timedelta(hours=29), 11.79)]
    expected = bar_ops.clean_bars(rows(range(29), 10.0, "2025-12-31T08:00:00Z").unionByName(
        rows([29], 11.5, "2025-12-31T09:00:00Z")))
    gold = store.read_table(spark, f"{out}/gold", schemas.GOLD)
    assert gold.count() == 30 and expected.count() == 30


def test_hourly_stream_holds_a_bad_bar_until_it_is_corrected(spark):
    import datetime as dt

    from marketlake.sources import store
    from marketlake.streaming import hourly

    root = tempfile.mkdtemp(prefix="run-")
    src, out, ckpt = (os.path.join(root, x) for x in ("src", "out", "ckpt"))
    t0 = dt.datetime(2025, 12, 31, 6, 0)

    # Made-up deliveries for the test: a batch with a bad bar, its correction, then an older copy of a good bar.
    def batch(*bars):
        return spark.createDataFrame([(t0 + dt.timedelta(hours=h), 10.0, high, 9.0, close, 5.0, "AAA", f"2025-12-31T{stamp}:00:00Z")
                                      for h, high, close, stamp in bars], schemas.BRONZE)

    def silver():
        return {(r.timestamp - t0).seconds // 3600: r.close for r in store.read_table(spark, f"{out}/silver", schemas.SILVER).collect()}

    write_parts([batch((0, 12.0, 10.0, "10"), (1, 12.0, 10.1, "10"), (2, 1.0, 10.2, "10"))], src)
    hourly.run_hourly_stream(spark, stream_of(spark, src, schemas.BRONZE), out, ckpt)
    assert not store.exists(spark, f"{out}/silver")
    write_parts([batch((2, 12.0, 10.3, "11"))], src, start=1)
    hourly.run_hourly_stream(spark, stream_of(spark, src, schemas.BRONZE), out, ckpt)
    assert silver() == {0: 10.0, 1: 10.1, 2: 10.3}
    write_parts([batch((1, 12.0, 99.0, "08"), (3, 12.0, 10.4, "12"))], src, start=2)
    hourly.run_hourly_stream(spark, stream_of(spark, src, schemas.BRONZE), out, ckpt)
    assert silver() == {0: 10.0, 1: 10.1, 2: 10.3, 3: 10.4}


def test_hourly_stream_snapshot_equals_batch_lane_when_gate_passes(spark, sf001):
    from marketlake.plans import streams, tables
    cols = ["ticker", "timestamp", "close", "rsi_14", "macd_line", "macd_signal", "bb_pct_b", "signal_composite"]
    got = rows_of(streams.stream_hourly_refresh(spark, sf001), cols)
    assert got and got == rows_of(tables.hourly_refresh(spark, sf001), cols)
