"""Trend strategy worked example against a step-by-step model."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.operators import strategy

PRICES = [10, 10, 12, 12, 9, 9, 11, 13]


def series(spark, prices, ticker="AAA"):
    # Made-up daily prices for the test.
    d0 = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(ticker, d0 + dt.timedelta(days=i), float(p)) for i, p in enumerate(prices)],
                                 "ticker string, date timestamp, price double")


def step_model(prices, window, initial=10000.0, fee=0.001):
    sma = [None if i + 1 < window else sum(prices[i + 1 - window:i + 1]) / window for i in range(len(prices))]
    kept = [(p, round(s, 8)) for p, s in zip(prices, sma) if s is not None]
    balance, position, trades, out = initial, 0, 0, []
    for i, (p, s) in enumerate(kept):
        if i == 0:
            out.append((0, balance, 0))
            continue
        prev_p = kept[i - 1][0]
        new = 1 if p > s else 0 if p < s else position
        if position == 1:
            balance *= 1 + (p / prev_p - 1)
        if new != position:
            balance *= 1 - fee
            trades += 1
        position = new
        out.append((position, balance, trades))
    return out


def test_worked_example(spark):
    kept = strategy.kept_rows(series(spark, PRICES), (2,))
    pos = strategy.strategy_positions(kept).orderBy("date").collect()
    assert [r.position for r in pos] == [0, 1, 1, 0, 0, 1, 1]
    eq = strategy.strategy_equity(strategy.strategy_positions(kept)).orderBy("date").collect()
    assert eq[-1].balance == pytest.approx(8837.0720366, abs=1e-6) and eq[-1].trades == 3


def test_matches_step_model_on_random_walk(spark):
    import random
    rnd = random.Random(7)
    prices = [100.0]
    for _ in range(300):
        prices.append(round(prices[-1] * (1 + rnd.uniform(-0.03, 0.03)), 4))
    df = series(spark, prices)
    for w in (7, 20, 50, 200):
        eq = strategy.strategy_equity(strategy.strategy_positions(strategy.kept_rows(df, (w,)))).orderBy("date")
        got = [(r.position, r.balance, r.trades) for r in eq.collect()]
        want = step_model(prices, w)
        assert len(got) == len(want)
        for g, e in zip(got, want):
            assert g[0] == e[0] and g[2] == e[2] and g[1] == pytest.approx(e[1], rel=1e-12)


def test_buy_and_hold_and_short_series_keep_a_row(spark):
    df = series(spark, PRICES)
    hold = strategy.buy_and_hold(df)
    assert hold.collect()[0].buy_and_hold == pytest.approx(13000.0)
    eq = strategy.strategy_equity(strategy.strategy_positions(strategy.kept_rows(df, (2, 20))))
    rows = {r.window: r for r in strategy.strategy_backtest(eq, hold, (2, 20)).collect()}
    assert rows[20].final_balance == 10000.0 and rows[20].trades == 0
    assert rows[2].final_balance == pytest.approx(8837.0720366, abs=1e-6) and rows[2].trades == 3
