"""Deduplication and the quality checks (worked examples with made-up bars)."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.operators import bars, quality

SCHEMA = ("timestamp timestamp, open double, high double, low double, close double, volume double, "
          "ticker string, processed_at string")
T = dt.datetime(2025, 3, 4, 2, 0)


def frame(spark, rows):
    # Bars built by each test are made up for the test.
    return spark.createDataFrame(rows, SCHEMA)


def report(df):
    return {r["check"]: r["violations"] for r in quality.dq_report(bars.dedup_latest(df)).collect()}


def test_latest_delivery_wins_and_duplicates_counted(spark):
    df = frame(spark, [(T, 1.0, 2.0, 0.5, 1.5, 10.0, "AAA", "2025-03-04T10:00:00Z"),
                       (T, 1.0, 2.0, 0.5, 1.7, 10.0, "AAA", "2025-03-04T11:00:00.5+00:00"),
                       (T, 1.0, 2.0, 0.5, 1.9, 10.0, "AAA", None)])
    kept = bars.dedup_latest(df).collect()
    assert len(kept) == 1 and kept[0].close == 1.7
    counts = quality.duplicate_count(df).collect()[0]
    assert (counts.rows, counts.distinct_bars, counts.duplicates) == (3, 1, 2)


def test_dedup_is_idempotent_and_order_free(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/bronze_bars.parquet")
    once = bars.dedup_latest(raw)
    twice = bars.dedup_latest(once)
    shuffled = bars.dedup_latest(raw.repartition(7).orderBy("close"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(shuffled).count() == 0


def test_empty_input_fails_the_gate(spark):
    with pytest.raises(quality.QualityGateError) as err:
        quality.gate(quality.dq_report(bars.dedup_latest(frame(spark, []))))
    assert "non_empty" in str(err.value)


@pytest.mark.parametrize("row, check", [
    ((T, 1.0, 2.0, 0.5, None, 1.0, "AAA", "2025-03-04T03:00:00Z"), "null_close"),
    ((T, 1.0, 9.0, 10.0, 9.5, 1.0, "AAA", "2025-03-04T03:00:00Z"), "high_below_low"),
    ((T, 0.0, 2.0, 0.5, 1.0, 1.0, "AAA", "2025-03-04T03:00:00Z"), "non_positive_price"),
    ((T, 1.0, 2.0, 0.5, 1.0, -1.0, "AAA", "2025-03-04T03:00:00Z"), "negative_volume"),
    ((T, 1.0, 2.0, 0.5, float("nan"), 1.0, "AAA", "2025-03-04T03:00:00Z"), "null_close"),
])
def test_each_bad_bar_trips_its_check(spark, row, check):
    got = report(frame(spark, [row]))
    assert got[check] == 1
    assert sum(v for k, v in got.items() if k != check) == 0
    failing = bars.bad_bar_rows(frame(spark, [row])).collect()
    assert failing[0].failed_checks == [check]
    assert bars.clean_bars(frame(spark, [row])).count() == 0


def test_zero_or_null_volume_and_close_above_high_pass(spark):
    rows = [(T, 1.0, 2.0, 0.5, 1.0, 0.0, "AAA", "2025-03-04T03:00:00Z"),
            (T + dt.timedelta(hours=1), 1.0, 2.0, 0.5, 1.0, None, "AAA", "2025-03-04T04:00:00Z"),
            (T + dt.timedelta(hours=2), 1.0, 2.0, 0.5, 3.0, 5.0, "AAA", "2025-03-04T05:00:00Z")]
    assert all(v == 0 for v in report(frame(spark, rows)).values())
    assert bars.clean_bars(frame(spark, rows)).count() == 3


def test_bad_bar_replaced_by_later_good_one_passes(spark):
    rows = [(T, 0.0, 2.0, 0.5, 1.0, 1.0, "AAA", "2025-03-04T03:00:00Z"),
            (T, 1.0, 2.0, 0.5, 1.0, 1.0, "AAA", "2025-03-05T03:00:00Z")]
    assert all(v == 0 for v in report(frame(spark, rows)).values())


def test_silver_columns(spark):
    rows = [(T, 10.0, 11.0, 9.0, 10.5, 3.0, "AAA", "2025-03-04T02:28:32.123456+00:00")]
    s = bars.clean_bars(frame(spark, rows)).collect()[0]
    assert (s.bar_range, s.mid_price, s.close_pct_change) == (2.0, 10.0, 5.0)
    assert (s.year, s.month, s.day) == (2025, 3, 4)
    assert s.processed_at == dt.datetime(2025, 3, 4, 2, 28, 32, 123456)


def test_mid_price_ties_round_half_up(spark):
    rows = [(T, 0.33, 0.33399667, 0.32786858, 0.33, 1.0, "AAA", "2025-03-04T03:00:00Z"),
            (T + dt.timedelta(hours=1), 0.32, 0.32839855, 0.32081644, 0.32, 1.0, "AAA", "2025-03-04T04:00:00Z")]
    mids = sorted(r.mid_price for r in bars.clean_bars(frame(spark, rows)).collect())
    assert mids == [0.3246075, 0.33093263]


def test_vendor_folder_reader_keeps_keys_and_renames(spark, tmp_path):
    import pandas as pd

    from marketlake.operators import daily
    from marketlake.sources import tables
    # Made-up vendor files for the test, with the vendor's dotted column names.
    folder = tmp_path / "bucket" / "raw" / "crypto_prices"
    folder.mkdir(parents=True)
    pd.DataFrame({"timestamp": ["2025-03-03", "2025-03-04"], "4. close": ["10.5", " 11 "],
                  "5. volume": ["100", None]}).to_parquet(folder / "BTC_20250304_022832.parquet")
    pd.DataFrame({"timestamp": ["2025-03-04"], "4. close": ["1,234.50"], "5. volume": ["1"]}).to_parquet(
        folder / "ETH_20250304_022900.parquet")
    raw = tables.read_vendor_dir(spark, str(tmp_path / "bucket"))
    keys = sorted(r.source_key for r in raw.select("source_key").distinct().collect())
    assert keys == ["raw/crypto_prices/BTC_20250304_022832.parquet", "raw/crypto_prices/ETH_20250304_022900.parquet"]
    got = {(r.ticker, r.accepted) for r in daily.file_acceptance(raw).collect()}
    assert got == {("BTC", True), ("ETH", False)}
    prices = sorted(r.price for r in daily.normalize_vendor(raw).collect())
    assert prices == [10.5, 11.0]
