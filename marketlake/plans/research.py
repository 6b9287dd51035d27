"""Research and risk reports: gaps in the bar history, what signals were worth, and what holdings could lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import bars, ledger, portfolio, quality, signals, strategy
from marketlake.plans import daily
from marketlake.plans.common import bronze, gold_all, silver
from marketlake.plans.hourly import CLEAN_BARS_SQL, DEDUP_LATEST_SQL, GOLD_FEATURES_SQL
from marketlake.plans.trading import MARK_TO_MARKET_SQL, PORTFOLIO_STATE_SQL
from marketlake.session import run_folder
from marketlake.sources.tables import load


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to fetch again: every stretch of hours for which a ticker has no usable bar."""
    return quality.missing_hours(bars.dedup_latest(bronze(spark, data_dir)))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price change one hour, one day and one week after each vote of every signal."""
    folder = f"{run_folder(spark, 'forward_returns')}/gold"
    gold_all(spark, data_dir).select("ticker", "timestamp", "close", *signals.VOTES.values(), "signal_composite").write.parquet(folder)
    return signals.signal_forward_returns(spark.read.parquet(folder))


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss of every account's holdings on the worst days of the price history."""
    clean = silver(spark, data_dir)
    saved = load(spark, data_dir, "portfolios")
    state = ledger.starting_state(load(spark, data_dir, "accounts"), saved)
    valued = portfolio.mark_to_market(saved, portfolio.latest_closes(clean))
    return portfolio.portfolio_risk(state, valued, bars.daily_bars(clean))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly balance of trading the moving-average window that did best until then."""
    return strategy.walk_forward_backtest(daily.strategy_equity(spark, data_dir))


# Expected-result SQL (DuckDB, raw tables registered as views under their names), used by the tests.

MISSING_HOURS_SQL = f"""
WITH d AS ({DEDUP_LATEST_SQL}), c AS (SELECT DISTINCT ticker, date_trunc('hour', "timestamp") AS h FROM ({CLEAN_BARS_SQL})),
span AS (SELECT ticker, unnest(generate_series(date_trunc('hour', min("timestamp")),
                TIMESTAMPTZ '2025-12-31 23:00:00+00', INTERVAL 1 HOUR)) AS h FROM bronze_bars GROUP BY ticker),
o AS (SELECT ticker, h, h - row_number() OVER (PARTITION BY ticker ORDER BY h) * INTERVAL 1 HOUR AS run
      FROM span ANTI JOIN c USING (ticker, h)),
n AS (SELECT ticker, date_trunc('hour', "timestamp") AS h, count(*) AS n FROM d GROUP BY ALL)
SELECT ticker, min(h) AS gap_start, max(h) + INTERVAL 1 HOUR AS gap_end, count(*) AS missing_hours,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rejected_bars
FROM o LEFT JOIN n USING (ticker, h) GROUP BY ticker, run
"""

SIGNAL_FORWARD_RETURNS_SQL = f"""
WITH g AS MATERIALIZED (SELECT *, CASE signal_composite WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 ELSE 0 END AS composite
                        FROM ({GOLD_FEATURES_SQL})),
a AS (SELECT *, "timestamp" + to_hours(horizon_hours) AS due FROM g, (SELECT unnest([1, 24, 168]) AS horizon_hours)),
r AS (SELECT a.*, x.close / a.close - 1 AS change
      FROM a ASOF JOIN (SELECT ticker, "timestamp", close FROM g) x ON a.ticker = x.ticker AND a.due <= x."timestamp"),
s AS (SELECT horizon_hours, change, unnest([
        {{'signal': 'golden_cross', 'vote': CAST(signal_golden_cross AS INTEGER)}}, {{'signal': 'macd', 'vote': signal_macd}},
        {{'signal': 'rsi', 'vote': signal_rsi}}, {{'signal': 'bb', 'vote': signal_bb}}, {{'signal': 'composite', 'vote': composite}}]) AS s FROM r)
SELECT s.signal AS signal, s.vote AS vote, horizon_hours, count(*) AS bars, avg(change) AS mean_return,
       avg(CASE WHEN change > 0 THEN 1.0 ELSE 0.0 END) AS up_share
FROM s GROUP BY ALL
"""

PORTFOLIO_RISK_SQL = f"""
WITH s AS ({PORTFOLIO_STATE_SQL}), m AS ({MARK_TO_MARKET_SQL}),
d AS (SELECT ticker, date_trunc('day', "timestamp") AS day, arg_max(close, "timestamp") AS close FROM ({CLEAN_BARS_SQL}) GROUP BY ALL),
r AS (SELECT ticker, day, close / lag(close) OVER (PARTITION BY ticker ORDER BY day) - 1 AS ret,
             last_value(close) OVER (PARTITION BY ticker ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS newest FROM d),
h AS (SELECT session_id, unnest(positions) AS p FROM s),
x AS (SELECT session_id, day, sum(h.p.qty * newest * ret) AS result FROM h JOIN r ON r.ticker = h.p.ticker WHERE ret IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY result) AS rank, count(*) OVER (PARTITION BY session_id) AS days FROM x),
l AS (SELECT session_id, any_value(days) AS days, -max(result) AS var_95, -avg(result) AS expected_shortfall
      FROM k WHERE 20 * (rank - 1) < days GROUP BY session_id)
SELECT session_id, coalesce(positions_value, 0.0) AS positions_value, coalesce(days, 0) AS days,
       coalesce(var_95, 0.0) AS var_95, coalesce(expected_shortfall, 0.0) AS expected_shortfall
FROM s LEFT JOIN m USING (session_id) LEFT JOIN l USING (session_id)
"""
