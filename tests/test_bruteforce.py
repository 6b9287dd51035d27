"""Queries without an exact SQL statement, checked by brute force, round trips or stated bounds."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from marketlake.operators import bars, ledger, reports
from marketlake.plans import hourly, trading


def test_return_quantiles_within_rank_error(spark, sf001):
    silver = bars.clean_bars(spark.read.parquet(f"{sf001}/bronze_bars.parquet"))
    exact = {}
    for r in silver.select("ticker", "close_pct_change").collect():
        exact.setdefault(r.ticker, []).append(r.close_pct_change)
    for row in reports.return_quantiles(silver).collect():
        values = sorted(exact[row.ticker])
        n = len(values)
        assert row.n == n
        for q, name in [(0.01, "q01"), (0.05, "q05"), (0.5, "q50"), (0.95, "q95"), (0.99, "q99")]:
            x = row[name]
            below = sum(v < x for v in values)
            at_or_below = sum(v <= x for v in values)
            assert x in values and below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (row.ticker, name)


def test_active_tickers_within_five_percent(spark, sf001):
    silver = bars.clean_bars(spark.read.parquet(f"{sf001}/bronze_bars.parquet"))
    exact = {r.day: (r.bars, r.tickers) for r in silver.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("bars"), F.countDistinct("ticker").alias("tickers")).collect()}
    got = reports.active_tickers_per_day(silver).collect()
    assert len(got) == len(exact)
    for r in got:
        bars_n, tickers_n = exact[r.day]
        assert r.bars == bars_n and abs(r.active_tickers - tickers_n) <= 0.05 * tickers_n


def test_export_json_round_trip(spark, sf001, tmp_path):
    exported = {r.ticker: json.loads(r.json) for r in hourly.export_json(spark, sf001, str(tmp_path / "j")).collect()}
    latest = hourly.latest_signals(spark, sf001).collect()
    assert len(exported) == len(latest)
    for row in latest:
        doc = exported[row.ticker]
        assert doc["timestamp"] == row.timestamp.strftime("%Y-%m-%dT%H:%M:%S") + (
            f".{row.timestamp.microsecond:06d}" if row.timestamp.microsecond else "") + "+00:00"
        for k, v in row.asDict().items():
            if k != "timestamp":
                assert doc[k] == v, (row.ticker, k)


def replay_by_hand(signals, accounts, portfolios):
    """Plain-Python statement of the ledger rules, used only to check the Spark replay."""
    def clean(v):
        return None if v is None else v.strip().upper()

    seen, rows = set(), []
    for s in signals:
        if s.signal_id in seen:
            continue
        seen.add(s.signal_id)
        t, sig, c = clean(s.ticker), clean(s.signal), s.close
        bad = not t or c is None or (isinstance(c, float) and math.isnan(c)) or c <= 0
        status = "invalid_price_or_ticker" if bad else (sig if sig in ("BUY", "SELL") else "signal_is_hold")
        rows.append((s.session_id, s.run_at, t, s.signal_id, c, status))
    saved = {p.session_id: p for p in portfolios}
    out = {}
    for a in accounts:
        items = {x.strip().upper() for x in (a.tickers or "").split(",") if x.strip()}
        mine = [r for r in rows if r[0] == a.session_id and (not items or r[2] in items)]
        mine.sort(key=lambda r: (r[1], (0, "") if r[2] is None else (1, r[2]), r[3]))
        p = saved.get(a.session_id)
        cash = p.cash if p else a.initial_cash
        held = {q.ticker: (q.qty, q.avg_cost) for q in (p.positions if p else [])}
        trades = p.total_trades if p else 0
        last_run = None
        for sid, run_at, t, signal_id, c, status in mine:
            if last_run is not None and run_at != last_run:
                cash = round(cash, 8)
            last_run = run_at
            outcome = status
            if status == "BUY":
                spend = cash * a.position_size_pct
                if t in held:
                    outcome = "already_holding"
                elif spend < 1:
                    outcome = "insufficient_cash"
                else:
                    held[t] = (round(spend / c, 8), round(c, 8))
                    cash, trades, outcome = round(cash - spend, 2), trades + 1, "bought"
            elif status == "SELL":
                if t not in held:
                    outcome = "no_position_to_sell"
                else:
                    qty, _ = held.pop(t)
                    cash, trades, outcome = cash + qty * c, trades + 1, "sold"
            out[signal_id] = (outcome, cash)
        if last_run is not None:
            cash = round(cash, 8)
        out[a.session_id] = (cash, sorted(held), trades)
    return out


def test_ledger_matches_replay_by_hand(spark, sf001):
    sig = spark.read.parquet(f"{sf001}/trade_signals.parquet")
    acc = spark.read.parquet(f"{sf001}/accounts.parquet")
    pf = spark.read.parquet(f"{sf001}/portfolios.parquet")
    want = replay_by_hand(sig.collect(), acc.collect(), pf.collect())
    decisions = trading.trade_ledger(spark, sf001).collect()
    assert len(decisions) == sum(1 for k in want if isinstance(k, int))
    for d in decisions:
        outcome, cash = want[d.signal_id]
        assert d.outcome == outcome and d.cash_after == pytest.approx(cash, abs=1e-9), d.signal_id
    for c in trading.ledger_closing_state(spark, sf001).collect():
        cash, tickers, trades = want[c.session_id]
        assert c.cash == pytest.approx(cash, abs=1e-9) and [p.ticker for p in c.positions] == tickers
        assert c.total_trades == trades


def test_trade_log_append_is_idempotent(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    spark.read.parquet(f"{sf001}/trade_log.parquet").write.parquet(log)
    before = spark.read.parquet(log).count()
    first = trading.trade_log_append(spark, sf001, log).count()
    second = trading.trade_log_append(spark, sf001, log).count()
    fills = trading.trade_ledger(spark, sf001).where(F.col("outcome").isin("bought", "sold")).count()
    assert first == fills and second == 0
    assert spark.read.parquet(log).count() == before + fills


def test_equity_curve_last_run_matches_closing(spark, sf001):
    acc = spark.read.parquet(f"{sf001}/accounts.parquet")
    folded = ledger.foldable_signals(spark.read.parquet(f"{sf001}/trade_signals.parquet"), acc)
    state = ledger.starting_state(acc, spark.read.parquet(f"{sf001}/portfolios.parquet"))
    last = {r.session_id: r for r in ledger.equity_curve(folded, state).groupBy("session_id").agg(
        F.max_by(F.struct("cash", "total_value", "total_trades"), "run_at").alias("r")).select(
        "session_id", "r.*").collect()}
    for c in ledger.closing_state(folded, state).collect():
        if c.session_id in last:
            assert last[c.session_id].total_value == c.last_run_value
            assert last[c.session_id].total_trades == c.total_trades
