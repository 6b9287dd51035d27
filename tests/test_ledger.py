"""Ledger replay: the three-run worked example and laws on the real signal feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import ledger

R1, R2, R3 = (dt.datetime(2025, 12, 1, h, 30) for h in (1, 2, 3))


def fixture(spark):
    # Made-up signals and one account, for the test only.
    signals = spark.createDataFrame([
        (1, "acct", R1, "btc", "BUY", 50000.0), (2, "acct", R1, "ETH ", "buy", 2500.0),
        (3, "acct", R1, "NVDA", "SELL", 120.0), (4, "acct", R2, "BTC", "BUY", 55000.0),
        (5, "acct", R2, "ETH", " Sell", 2650.0), (6, "acct", R2, "NVDA", "hold ", 121.0),
        (7, "acct", R3, "NVDA", "BUY", 0.0), (7, "acct", R3, "NVDA", "BUY", 0.0),
        (8, "ghost", R1, "BTC", "BUY", 1.0),
    ], "signal_id bigint, session_id string, run_at timestamp, ticker string, signal string, close double")
    accounts = spark.createDataFrame([("acct", 100000.0, 0.10, None, R1)],
                                     "session_id string, initial_cash double, position_size_pct double, "
                                     "tickers string, created_at timestamp")
    portfolios = spark.createDataFrame([], "session_id string, cash double, "
                                           "positions array<struct<ticker:string,qty:double,avg_cost:double>>, "
                                           "total_trades bigint, created_at timestamp, updated_at timestamp")
    folded = ledger.foldable_signals(signals, accounts)
    return folded, ledger.starting_state(accounts, portfolios)


def test_three_run_example(spark):
    folded, state = fixture(spark)
    d = {r.signal_id: r for r in ledger.trade_ledger(folded, state).collect()}
    assert sorted(d) == [1, 2, 3, 4, 5, 6, 7]
    assert (d[1].outcome, d[1].quantity, d[1].notional, d[1].cash_after) == ("bought", 0.2, 10000.0, 90000.0)
    assert (d[2].outcome, d[2].quantity, d[2].notional, d[2].cash_after) == ("bought", 3.6, 9000.0, 81000.0)
    assert d[3].outcome == "no_position_to_sell"
    assert d[4].outcome == "already_holding"
    assert (d[5].outcome, d[5].notional, d[5].pnl) == ("sold", 9540.0, 540.0)
    assert d[5].cash_after == pytest.approx(90540.0)
    assert d[6].outcome == "signal_is_hold" and d[7].outcome == "invalid_price_or_ticker"
    runs = [r.total_value for r in ledger.equity_curve(folded, state).orderBy("run_at").collect()]
    assert runs == [100000.0, 101540.0, 100540.0]
    closing = ledger.closing_state(folded, state).collect()[0]
    assert closing.total_trades == 3 and [p.ticker for p in closing.positions] == ["BTC"]


def test_fills_get_stable_unique_ids(spark):
    folded, state = fixture(spark)
    log1 = ledger.fills_to_trade_log(ledger.trade_ledger(folded, state)).collect()
    log2 = ledger.fills_to_trade_log(ledger.trade_ledger(folded, state)).collect()
    assert sorted(r.trade_id for r in log1) == sorted(r.trade_id for r in log2)
    assert len({r.trade_id for r in log1}) == len(log1) == 3


def test_cash_never_negative_and_fills_count(spark, sf001):
    acc = spark.read.parquet(f"{sf001}/accounts.parquet")
    folded = ledger.foldable_signals(spark.read.parquet(f"{sf001}/trade_signals.parquet"), acc)
    state = ledger.starting_state(acc, spark.read.parquet(f"{sf001}/portfolios.parquet"))
    decisions = ledger.trade_ledger(folded, state)
    assert decisions.where(F.col("cash_after") < 0).count() == 0
    closing = {r.session_id: r for r in ledger.closing_state(folded, state).collect()}
    fills = {r.session_id: r["n"] for r in decisions.where(F.col("outcome").isin("bought", "sold"))
             .groupBy("session_id").agg(F.count("*").alias("n")).collect()}
    start = {r.session_id: r.total_trades for r in state.collect()}
    assert set(closing) == set(start)
    for sid, row in closing.items():
        assert row.total_trades == start[sid] + fills.get(sid, 0)


def test_ticker_filter_expansion(spark):
    # Made-up account lists with the messy forms the feed carries.
    acc = spark.createDataFrame([("a", " qvx, btc ,QVX,", ), ("b", None), ("c", " , ")], "session_id string, tickers string")
    got = sorted((r.session_id, r.ticker, r.all_tickers) for r in ledger.filter_tickers(acc).collect())
    assert got == [("a", "BTC", False), ("a", "QVX", False), ("b", None, True), ("c", None, True)]


def test_trading_job_agrees_with_closing_state(spark, sf001):
    import os
    import tempfile

    from marketlake.plans import trading
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "job")
    report = {r.session_id: r for r in trading.paper_trading_run(spark, sf001, folder).collect()}
    closing = {r.session_id: r for r in trading.ledger_closing_state(spark, sf001).collect()}
    assert set(report) == set(closing)
    for sid, row in closing.items():
        assert report[sid].total_trades == row.total_trades
        assert report[sid].open_positions == len(row.positions)
        assert report[sid].cash == round(row.cash, 2)
    fills = spark.read.parquet(f"{folder}/trade_log").count()
    decided = trading.trade_ledger(spark, sf001).where(F.col("outcome").isin("bought", "sold")).count()
    assert fills == decided
    saved = spark.read.parquet(f"{folder}/portfolios")
    assert saved.count() == len(closing) and saved.select("session_id").distinct().count() == len(closing)
