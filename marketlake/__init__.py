"""marketlake: a PySpark analytics library for market time series.

The library turns raw OHLCV deliveries into deduplicated, checked silver bars,
computes technical indicators and BUY/SELL/HOLD votes over them (gold), runs a
daily vendor-price lane with trend regimes and a moving-average backtest, and
replays trading signals as a paper-trading ledger for any number of accounts.
Every operator is a DataFrame -> DataFrame function; jobs in ``plans`` wire
them to tables and sinks, and ``streaming`` holds the Structured Streaming
versions of the incremental jobs.
"""

AS_OF = "2026-01-01 00:00:00"
