"""Indicator chain: the six-bar worked example, flat series, warm-up rules and the blocked plan."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.operators import bars, indicators
from marketlake.plans import hourly

T0 = dt.datetime(2025, 3, 1, 0, 0)


def bronze_rows(spark, closes, opens=None, volumes=None, ticker="AAA"):
    # Made-up hourly bars for the test.
    opens = opens or closes
    volumes = volumes or [100.0] * len(closes)
    rows = []
    for i, (o, c, v) in enumerate(zip(opens, closes, volumes)):
        rows.append((T0 + dt.timedelta(hours=i), float(o), float(max(o, c)), float(min(o, c)), float(c),
                     None if v is None else float(v), ticker, f"2025-03-01T{i:02d}:30:00Z"))
    return spark.createDataFrame(rows, "timestamp timestamp, open double, high double, low double, close double, "
                                       "volume double, ticker string, processed_at string")


def gold_of(spark, df, block_rows=None):
    silver = bars.clean_bars(df)
    return indicators.gold_features(silver, block_rows=block_rows).orderBy("ticker", "timestamp").collect()


def test_six_bar_example(spark):
    df = bronze_rows(spark, [10, 11, 12, 11, 10, 13], opens=[10, 10, 11, 12, 11, 10],
                     volumes=[100, 200, 100, 0, 300, 100])
    rows = gold_of(spark, df)
    expect = [
        # sma_5, sma_20, rsi_14, bb_upper, bb_pct_b, volatility_20, vwap, volume_z_20, cross, rsi vote
        (10, 10, 100, None, None, None, 10, 0, 0, -1),
        (10.5, 10.5, 100, 11.91421356, 0.6768, 7.071068, 10.66666667, 0.7071, 0, -1),
        (11, 11, 100, 13, 0.75, 5.529782, 11, -0.5774, 0, -1),
        (11, 11, 66.6667, 12.63299316, 0.5, 8.62471, 11, -1.2247, 0, 0),
        (10.8, 10.8, 50, 12.47332005, 0.261, 9.140258, 10.57142857, 1.4033, 0, 0),
        (11.4, 11.16666667, 71.4286, 13.50475706, 0.8921, 14.612343, 10.875, -0.3227, 1, -1),
    ]
    for r, e in zip(rows, expect):
        got = (r.sma_5, r.sma_20, r.rsi_14, r.bb_upper, r.bb_pct_b, r.volatility_20, r.vwap, r.volume_z_20,
               r.signal_golden_cross, r.signal_rsi)
        for g, x in zip(got, e):
            assert (g is None and x is None) or g == pytest.approx(x, abs=1e-9), (got, e)
        assert r.macd_line == 0 and r.macd_signal == 0 and r.macd_hist == 0
        assert r.signal_composite == "HOLD"


def test_mean_closes_are_exact_at_any_price(spark):
    closes = [0.00000001, 123456789.12345678, 0.1, 99999.995, 2e9, 1.005, 33.333333333333, 7.0]
    rows = gold_of(spark, bronze_rows(spark, closes))
    for i, row in enumerate(rows):
        last = [Decimal(repr(c)).quantize(Decimal("1e-12")) for c in closes[max(0, i - 4) : i + 1]]
        assert row.sma_5 == int((sum(last) / len(last) * 10**8).to_integral_value(ROUND_HALF_UP)) / 1e8


def test_generated_code_is_short_enough_for_the_jvm_to_compile(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    bronze_rows(spark, [10, 11, 12]).write.parquet(f"{folder}/bronze_bars.parquet")
    assert hourly.gold_features(spark, folder).count() == 3
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_flat_series_and_zero_first_volume(spark):
    df = bronze_rows(spark, [5] * 8, volumes=[0, 0, 10, 10, 10, 10, 10, 10])
    rows = gold_of(spark, df)
    assert all(r.rsi_14 == 100.0 and r.signal_rsi == -1 for r in rows)
    assert all(r.bb_width == 0.0 and r.bb_pct_b is None for r in rows[1:])
    assert rows[0].vwap is None and rows[1].vwap is None and rows[2].vwap == 5.0


def test_laws_on_real_bars(spark, sf001):
    silver = bars.clean_bars(spark.read.parquet(f"{sf001}/bronze_bars.parquet"))
    ind = indicators.indicators(silver)
    bad = ind.where((F.col("rsi_14") < 0) | (F.col("rsi_14") > 100)
                    | (F.col("bb_lower") > F.col("sma_20") + 1e-8) | (F.col("sma_20") > F.col("bb_upper") + 1e-8))
    assert bad.count() == 0


def test_blocked_plan_matches_single_partition_plan(spark, sf001):
    silver = bars.clean_bars(spark.read.parquet(f"{sf001}/bronze_bars.parquet"))
    plain = {(r.ticker, r.timestamp): r for r in indicators.gold_features(silver).collect()}
    blocked = indicators.gold_features(silver, block_rows=97).collect()
    assert len(blocked) == len(plain)
    for r in blocked:
        p = plain[(r.ticker, r.timestamp)]
        for name in r.__fields__:
            a, b = r[name], p[name]
            if isinstance(a, float) and b is not None:
                assert a == pytest.approx(b, rel=1e-9, abs=1e-8), (name, r.ticker, r.timestamp, a, b)
            else:
                assert a == b, (name, r.ticker, r.timestamp, a, b)


def test_indicator_chain_shuffles_once(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/bronze_bars.parquet").select(
        "ticker", "timestamp", "open", "high", "low", "close", "volume",
        (F.col("close") * 0).alias("close_pct_change"), F.current_timestamp().alias("silver_loaded_at"),
        F.lit(2025).cast("smallint").alias("year"), F.lit(1).cast("tinyint").alias("month"),
        F.lit(1).cast("tinyint").alias("day"))
    plan = indicators.gold_features(silver)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_blocked_neighbours_match_windows(spark, sf001):
    from marketlake.operators import signals
    silver = bars.clean_bars(spark.read.parquet(f"{sf001}/bronze_bars.parquet"))
    gold = indicators.gold_features(silver).persist()
    for plain, blocked in [(signals.signal_changes(gold), signals.signal_changes(gold, 53)),
                           (signals.asof_signal_snapshots(gold), signals.asof_signal_snapshots(gold, block_rows=53))]:
        assert plain.count() == blocked.count()
        assert plain.exceptAll(blocked).count() == 0
    gold.unpersist()
