"""The resuming trading job: a hand-worked feed, split feeds, restarts and streams in any order."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import ledger
from marketlake.plans import paper_trading, trading
from marketlake.streaming.sources import table_stream

R1, R2, R3 = (dt.datetime(2025, 12, 1, h, 30) for h in (1, 2, 3))
FILL = ["session_id", "ticker", "action", "quantity", "price", "notional", "signal", "pnl", "timestamp"]


def rows(df, columns=None):
    return Counter(map(str, (df.select(*columns) if columns else df).collect()))


@pytest.fixture(scope="module")
def folder():
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture(scope="module")
def made_up(spark):
    """Signals and accounts made up for the test: a repeated signal, a rebuy within a run, an unknown account."""
    signals = spark.createDataFrame([
        (1, "acct", R1, "btc", "BUY", 50000.0), (1, "acct", R1, "btc", "BUY", 50000.0), (2, "acct", R1, "ETH ", "buy", 2500.0),
        (3, "acct", R2, "BTC", "SELL", 55000.0), (4, "acct", R2, "BTC", "BUY", 55000.0), (5, "acct", R2, "BTC", "SELL", 44000.0),
        (6, "acct", R3, "ETH", "hold", 1.0), (7, "acct", R3, "", "BUY", 1.0), (8, "acct", R3, "ETH", "BUY", 2600.0),
        (9, "ghost", R1, "BTC", "BUY", 1.0),
    ], schemas.TRADE_SIGNAL)
    accounts = spark.createDataFrame([("acct", 100000.0, 0.10, None, R1), ("idle", 5.0, 0.5, "BTC", R1)],
                                     "session_id string, initial_cash double, position_size_pct double, tickers string, created_at timestamp")
    return signals, accounts, spark.createDataFrame([], schemas.PORTFOLIO)


def test_sales_and_skips_of_a_hand_worked_feed(made_up):
    signals, accounts, portfolios = made_up
    folded, state = ledger.foldable_signals(signals, accounts), ledger.starting_state(accounts, portfolios)
    sales = {r.signal_id: r for r in ledger.sale_results(folded, state).collect()}
    assert sorted(sales) == [3, 5]
    assert (sales[3].quantity, sales[3].price, sales[3].avg_cost) == (0.2, 55000.0, 50000.0)
    assert (sales[3].proceeds, sales[3].pnl, sales[3].pnl_pct) == (11000.0, 1000.0, 10.0)
    assert sales[5].pnl_pct == -20.0
    skips = {r.signal_id: (r.action, r.reason) for r in ledger.skipped_signals(ledger.trade_ledger(folded, state)).collect()}
    assert skips == {6: ("HOLD", "signal_is_hold"), 7: (None, "invalid_price_or_ticker"), 8: ("SKIP", "already_holding")}


def test_a_job_run_goes_on_from_the_saved_state(spark, made_up):
    signals, accounts, portfolios = made_up
    job = tempfile.mkdtemp(prefix="run-")
    first = paper_trading.trading_job(spark, signals.where(F.col("run_at") < F.lit(R2)), accounts, portfolios, job).collect()
    assert [(r.session_id, r.last_run_at, r.trades_executed, r.skipped, r.cash, r.total_value) for r in first] == [("acct", R1, 2, 0, 81000.0, 100000.0)]
    second = paper_trading.trading_job(spark, signals, accounts, portfolios, job).collect()
    assert [(r.last_run_at, r.trades_executed, r.skipped, r.open_positions, r.total_trades) for r in second] == [(R3, 3, 3, 1, 5)]
    log, state = (lambda: rows(spark.read.parquet(f"{job}/trade_log"))), (lambda: rows(paper_trading.saved_portfolios(spark, job)))
    before = log(), state()
    assert sum(before[0].values()) == 5 and len(before[0]) == 5
    assert paper_trading.trading_job(spark, signals, accounts, portfolios, job).isEmpty()
    assert (log(), state()) == before
    idle = paper_trading.saved_portfolios(spark, job).where("session_id = 'idle'").first()
    assert (idle.cash, idle.positions, idle.total_trades, idle.updated_at, idle.created_at) == (5.0, [], 0, None, R1)


def test_two_half_feeds_equal_one_full_feed(spark, sf001):
    load = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    feed, accounts, portfolios = load("trade_signals"), load("accounts"), load("portfolios")
    halves, whole = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    paper_trading.trading_job(spark, feed.where("run_at < '2025-12-01'"), accounts, portfolios, halves)
    paper_trading.trading_job(spark, feed, accounts, portfolios, halves)
    paper_trading.trading_job(spark, feed, accounts, portfolios, whole)
    one, other = (spark.read.parquet(f"{job}/trade_log") for job in (halves, whole))
    assert rows(one, schemas.TRADE_LOG.fieldNames()) == rows(other, schemas.TRADE_LOG.fieldNames())
    assert rows(paper_trading.saved_portfolios(spark, halves)) == rows(paper_trading.saved_portfolios(spark, whole))
    assert rows(paper_trading.all_decisions(spark, halves)) == rows(trading.trade_ledger(spark, sf001))


def test_a_run_stopped_before_its_state_was_saved_is_repeated(spark, made_up, monkeypatch):
    signals, accounts, portfolios = made_up
    job, broken = tempfile.mkdtemp(prefix="run-"), RuntimeError("stopped")
    append = paper_trading.append_trade_log

    def stop(*args):
        append(*args)
        raise broken

    monkeypatch.setattr(paper_trading, "append_trade_log", stop)
    with pytest.raises(RuntimeError):
        paper_trading.trading_job(spark, signals, accounts, portfolios, job)
    monkeypatch.setattr(paper_trading, "append_trade_log", append)
    assert paper_trading.trading_job(spark, signals, accounts, portfolios, job).first().trades_executed == 5
    assert spark.read.parquet(f"{job}/trade_log").count() == 5


def test_streamed_trades_do_not_depend_on_order_batches_or_restarts(spark, sf001):
    load = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    accounts, portfolios = load("accounts"), load("portfolios")
    root = tempfile.mkdtemp(prefix="run-")
    shuffled = load("trade_signals").select(*schemas.TRADE_SIGNAL.fieldNames()).withColumn("part", F.pmod(F.xxhash64("signal_id", F.lit(3)), F.lit(4)))
    stream = lambda: table_stream(spark, f"{root}/in", schemas.TRADE_SIGNAL, files_per_batch=1)
    for half in ([0, 1], [2, 3, 0]):
        for part in half:
            shuffled.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{root}/in")
        paper_trading.trade_stream(spark, stream(), accounts, portfolios, f"{root}/job", hold_back="90 days", complete=len(half) == 3)
    fills = ledger.fills_to_trade_log(trading.trade_ledger(spark, sf001))
    got = spark.read.parquet(f"{root}/job/trade_log")
    assert rows(got, FILL) == rows(fills, FILL)
    assert got.select("trade_id").distinct().count() == got.count()


def test_stream_trade_log_keeps_the_stored_log(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/trade_log.parquet")
    job = os.path.join(tempfile.mkdtemp(prefix="run-"), "job")
    first = rows(paper_trading.stream_trade_log(spark, sf0001, job))
    again = rows(paper_trading.stream_trade_log(spark, sf0001, job))
    assert first == again
    assert not rows(stored.select(*schemas.TRADE_LOG.fieldNames())) - first
    assert sum(first.values()) == stored.count() + ledger.fills_to_trade_log(trading.trade_ledger(spark, sf0001)).count()
