"""Research and risk reports against SQL that states their results, and a month-by-month model."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from marketlake.operators import strategy
from marketlake.plans import research
from tests.compare import duck, mismatches
from tests.test_strategy import series

CASES = {
    "missing_hours": (research.missing_hours, research.MISSING_HOURS_SQL),
    "signal_forward_returns": (research.signal_forward_returns, research.SIGNAL_FORWARD_RETURNS_SQL),
    "portfolio_risk": (research.portfolio_risk, research.PORTFOLIO_RISK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, name, folder):
    fn, sql = CASES[name]
    df = fn(spark, f"{data_root}/{folder}")
    cols, expected = duck(f"{data_root}/{folder}", sql)
    assert df.columns == cols and expected
    bad = mismatches(df.collect(), expected, df.columns)
    assert not bad, bad[:5]


def walk(rows):
    """Month-by-month model of the walk-forward test over one ticker's equity rows."""
    ends = defaultdict(dict)
    for r in sorted(rows, key=lambda r: r["date"]):
        ends[r["window"]][r["date"].strftime("%Y-%m")] = (r["balance"], r["position"])
    balance, stood, out = 10000.0, 0, []
    for month in sorted({m for e in ends.values() for m in e}):
        rivals = []
        for window, own in ends.items():
            earlier = [m for m in own if m < month]
            if month in own and earlier:
                rivals.append((-round(own[max(earlier)][0], 4), window, own[max(earlier)], own[month]))
        if rivals:
            _, window, before, end = min(rivals)
            balance *= end[0] / before[0] * (0.999 if before[1] != stood else 1)
            stood = end[1]
            out.append((month, window, balance))
    return out


def test_walk_forward_equals_monthly_model(spark):
    rnd = random.Random(5)
    prices = [100.0]
    for _ in range(500):
        prices.append(round(prices[-1] * (1 + rnd.uniform(-0.03, 0.03)), 4))
    equity = strategy.strategy_equity(strategy.strategy_positions(strategy.kept_rows(series(spark, prices))))
    got = [(r.month.strftime("%Y-%m"), r.window, r.balance) for r in strategy.walk_forward_backtest(equity).orderBy("month").collect()]
    want = walk(equity.collect())
    assert [g[:2] for g in got] == [w[:2] for w in want] and len({w[1] for w in want}) > 1
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want])
