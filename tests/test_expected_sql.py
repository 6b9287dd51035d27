"""Each query against DuckDB SQL stating its expected result, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from marketlake.plans import daily, hourly, logs, streams, tables, trading
from tests.compare import duck, mismatches

CASES = {
    "dedup_latest": (hourly.dedup_latest, hourly.DEDUP_LATEST_SQL),
    "clean_bars": (hourly.clean_bars, hourly.CLEAN_BARS_SQL),
    "daily_bars": (hourly.daily_bars, hourly.DAILY_BARS_SQL),
    "duplicate_count": (hourly.duplicate_count, hourly.DUPLICATE_COUNT_SQL),
    "dq_null_profile": (hourly.dq_null_profile, hourly.DQ_NULL_PROFILE_SQL),
    "late_bar_report": (hourly.late_bar_report, hourly.LATE_BAR_REPORT_SQL),
    "ticker_summary": (hourly.ticker_summary, hourly.TICKER_SUMMARY_SQL),
    "filter_lookback": (hourly.filter_lookback, hourly.FILTER_LOOKBACK_SQL),
    "ordered_preview": (hourly.ordered_preview, hourly.ORDERED_PREVIEW_SQL),
    "trend_averages": (hourly.trend_averages, hourly.TREND_AVERAGES_SQL),
    "rsi": (hourly.rsi, hourly.RSI_SQL),
    "volatility": (hourly.volatility, hourly.VOLATILITY_SQL),
    "volume_zscore": (hourly.volume_zscore, hourly.VOLUME_ZSCORE_SQL),
    "vwap": (hourly.vwap, hourly.VWAP_SQL),
    "gold_features": (hourly.gold_features, hourly.GOLD_FEATURES_SQL),
    "latest_signals": (hourly.latest_signals, hourly.LATEST_SIGNALS_SQL),
    "macd": (hourly.macd, hourly.MACD_SQL),
    "bollinger_bands": (hourly.bollinger_bands, hourly.BOLLINGER_BANDS_SQL),
    "golden_cross_votes": (hourly.golden_cross_votes, hourly.GOLDEN_CROSS_VOTES_SQL),
    "macd_cross_votes": (hourly.macd_cross_votes, hourly.MACD_CROSS_VOTES_SQL),
    "rsi_votes": (hourly.rsi_votes, hourly.RSI_VOTES_SQL),
    "band_votes": (hourly.band_votes, hourly.BAND_VOTES_SQL),
    "composite_signals": (hourly.composite_signals, hourly.COMPOSITE_SIGNALS_SQL),
    "signal_distribution": (hourly.signal_distribution, hourly.SIGNAL_DISTRIBUTION_SQL),
    "signal_breadth": (hourly.signal_breadth, hourly.SIGNAL_BREADTH_SQL),
    "signal_changes": (hourly.signal_changes, hourly.SIGNAL_CHANGES_SQL),
    "filter_by_signal": (hourly.filter_by_signal, hourly.FILTER_BY_SIGNAL_SQL),
    "lookup_ticker": (hourly.lookup_ticker, hourly.LOOKUP_TICKER_SQL),
    "signal_summary_view": (hourly.signal_summary_view, hourly.SIGNAL_SUMMARY_VIEW_SQL),
    "bad_bar_rows": (hourly.bad_bar_rows, hourly.BAD_BAR_ROWS_SQL),
    "dq_report": (hourly.dq_report, hourly.DQ_REPORT_SQL),
    "asof_signal_snapshots": (hourly.asof_signal_snapshots, hourly.ASOF_SIGNAL_SNAPSHOTS_SQL),
    "scan_bronze": (tables.scan_bronze, tables.SCAN_BRONZE_SQL),
    "write_partitioned": (tables.write_partitioned, tables.WRITE_PARTITIONED_SQL),
    "gold_refresh": (tables.gold_refresh, tables.GOLD_REFRESH_SQL),
    "publish_signal_snapshot": (tables.publish_signal_snapshot, tables.PUBLISH_SIGNAL_SNAPSHOT_SQL),
    "hourly_refresh": (tables.hourly_refresh, tables.HOURLY_REFRESH_SQL),
    "scan_table": (tables.scan_table, tables.SCAN_TABLE_SQL),
    "gold_backfill": (tables.gold_backfill, tables.GOLD_BACKFILL_SQL),
    "row_counts": (tables.row_counts, tables.ROW_COUNTS_SQL),
    "daily_features": (daily.daily_features, daily.DAILY_FEATURES_SQL),
    "period_returns": (daily.period_returns, daily.PERIOD_RETURNS_SQL),
    "strategy_positions": (daily.strategy_positions, daily.STRATEGY_POSITIONS_SQL),
    "quote_regime": (daily.quote_regime, daily.QUOTE_REGIME_SQL),
    "vendor_revisions": (daily.vendor_revisions, daily.VENDOR_REVISIONS_SQL),
    "actionable_signals": (trading.actionable_signals, trading.ACTIONABLE_SIGNALS_SQL),
    "mark_to_market": (trading.mark_to_market, trading.MARK_TO_MARKET_SQL),
    "portfolio_summary": (trading.portfolio_summary, trading.PORTFOLIO_SUMMARY_SQL),
    "compact_table": (tables.compact_table, tables.COMPACT_TABLE_SQL),
    "silver_backfill": (tables.silver_backfill, tables.SILVER_BACKFILL_SQL),
    "silver_refresh": (tables.silver_refresh, tables.SILVER_REFRESH_SQL),
    "signal_labels": (hourly.signal_labels, hourly.SIGNAL_LABELS_SQL),
    "regime_watch": (daily.regime_watch, daily.REGIME_WATCH_SQL),
    "strategy_equity": (daily.strategy_equity, daily.STRATEGY_EQUITY_SQL),
    "strategy_backtest": (daily.strategy_backtest, daily.STRATEGY_BACKTEST_SQL),
    "dry_run_signals": (trading.dry_run_signals, trading.DRY_RUN_SIGNALS_SQL),
    "stream_threshold_alerts": (streams.stream_threshold_alerts, logs.INGEST_ALERTS_SQL),
    "stream_vendor_normalize": (streams.stream_vendor_normalize, daily.NORMALIZE_VENDOR_SQL),
    "scan_vendor_files": (daily.scan_vendor_files, daily.SCAN_VENDOR_FILES_SQL),
    "vendor_clean": (daily.vendor_clean, daily.VENDOR_CLEAN_SQL),
    "normalize_vendor": (daily.normalize_vendor, daily.NORMALIZE_VENDOR_SQL),
    "daily_prices": (daily.daily_prices, daily.DAILY_PRICES_SQL),
    "sma_strict": (daily.sma_strict, daily.SMA_STRICT_SQL),
    "trend_regime": (daily.trend_regime, daily.TREND_REGIME_SQL),
    "regime_flips": (daily.regime_flips, daily.REGIME_FLIPS_SQL),
    "buy_and_hold": (daily.buy_and_hold, daily.BUY_AND_HOLD_SQL),
    "ingest_alerts": (logs.ingest_alerts, logs.INGEST_ALERTS_SQL),
    "service_log_summary": (logs.service_log_summary, logs.SERVICE_LOG_SUMMARY_SQL),
    "classify_signals": (trading.classify_signals, trading.CLASSIFY_SIGNALS_SQL),
    "filter_tickers": (trading.filter_tickers, trading.FILTER_TICKERS_SQL),
    "portfolio_state": (trading.portfolio_state, trading.PORTFOLIO_STATE_SQL),
    "lookup_portfolio": (trading.lookup_portfolio, trading.LOOKUP_PORTFOLIO_SQL),
    "recent_trades": (trading.recent_trades, trading.RECENT_TRADES_SQL),
    "account_trade_stats": (trading.account_trade_stats, trading.ACCOUNT_TRADE_STATS_SQL),
    "trade_log_check": (trading.trade_log_check, trading.TRADE_LOG_CHECK_SQL),
    "portfolio_reconcile": (trading.portfolio_reconcile, trading.PORTFOLIO_RECONCILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, name, folder):
    fn, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    df = fn(spark, data_dir)
    cols, expected = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    bad = mismatches(df.collect(), expected, df.columns)
    assert not bad, bad[:5]
