"""Daily-lane queries and jobs over vendor files and spot quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import daily, strategy
from marketlake.session import prepare, run_folder
from marketlake.sources import tables
from marketlake.sources.store import exists


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.load(spark, data_dir, "vendor_files")


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_prices(daily.normalize_vendor(_raw(spark, data_dir)))


def scan_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vendor row with the ticker and fetch time of its file."""
    return daily.scan_vendor_files(_raw(spark, data_dir))


def normalize_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of accepted vendor files with a numeric price and parsed day."""
    return daily.normalize_vendor(_raw(spark, data_dir))


def write_cleaned(normalized: DataFrame, accepted_files: DataFrame, folder: str) -> None:
    """Write each accepted file's normalized rows under its cleaned key (one folder per key)."""
    keyed = normalized.join(accepted_files.where("accepted").select("source_key", "cleaned_key"), "source_key")
    keyed.repartition("cleaned_key").write.mode("overwrite").partitionBy("cleaned_key").parquet(folder)


def vendor_clean(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    """Cleaning job: accept or reject each file whole, write accepted files under cleaned/, report every file."""
    raw = _raw(spark, data_dir)
    accepted_files = daily.file_acceptance(raw)
    folder = out_folder or run_folder(spark, "vendor_clean")
    write_cleaned(daily.normalize_vendor(raw), accepted_files, f"{folder}/cleaned")
    return accepted_files


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price per ticker and day, from the newest file holding the day."""
    return _prices(spark, data_dir)


def sma_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict 7- and 50-day moving averages of the daily price."""
    return daily.sma_strict(_prices(spark, data_dir), (7, 50))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series with its strict 7-day average (not written)."""
    return daily.daily_features(_prices(spark, data_dir))


def daily_features(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    """Feature job: the daily series with its strict 7-day average, written partitioned by ticker."""
    folder = out_folder or run_folder(spark, "daily_features")
    features = feature_rows(spark, data_dir)
    features.repartition("ticker").write.mode("overwrite").partitionBy("ticker").parquet(folder)
    back = spark.read.schema(features.schema).parquet(folder)
    return back.select(*features.columns)


def trend_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """BULLISH/BEARISH regime per ticker and day."""
    return daily.trend_regime(feature_rows(spark, data_dir))


def regime_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a ticker's regime changes."""
    return daily.regime_flips(daily.trend_regime(feature_rows(spark, data_dir)))


def regime_watch(spark: SparkSession, data_dir: str, state_folder: str | None = None) -> DataFrame:
    """Watchdog job: resume from the stored state, append an alert per flip, store the new state."""
    folder = state_folder or run_folder(spark, "regime_watch")
    state_path, alerts_path = f"{folder}/state", f"{folder}/alerts"
    state = spark.read.parquet(state_path) if exists(spark, state_path) else None
    alerts, new_state = daily.regime_watch(daily.trend_regime(feature_rows(spark, data_dir)), state)
    if exists(spark, alerts_path):
        # A run that stopped between the alerts and the state would repeat them.
        alerts = alerts.join(spark.read.parquet(alerts_path).select("ticker", "date"), ["ticker", "date"], "left_anti").select(*alerts.columns)
    alerts.write.mode("append").parquet(alerts_path)
    staged = f"{folder}/state_next"
    new_state.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(state_path)
    return spark.read.parquet(state_path)


def quote_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest spot quote against the latest strict 50-day average per ticker."""
    sma = daily.sma_strict(_prices(spark, data_dir), (50,))
    return daily.quote_regime(sma, tables.load(spark, data_dir, "spot_quotes"))


def vendor_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prices that later vendor files revised."""
    normalized = daily.normalize_vendor(_raw(spark, data_dir))
    return daily.vendor_revisions(normalized, daily.daily_prices(normalized))


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategy.kept_rows(strategy.price_series(_prices(spark, data_dir)))


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-to-day returns after warm-up per ticker and moving-average window."""
    return strategy.period_returns(_kept(spark, data_dir))


def strategy_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long/flat position of the moving-average trend strategy per day."""
    return strategy.strategy_positions(_kept(spark, data_dir))


def strategy_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance and trade count of the trend strategy."""
    return strategy.strategy_equity(strategy.strategy_positions(_kept(spark, data_dir)))


def buy_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-and-hold benchmark per ticker."""
    return strategy.buy_and_hold(strategy.price_series(_prices(spark, data_dir)))


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest sweep: final balance and trades for windows 7, 20, 50 and 200 beside buy-and-hold."""
    series = strategy.price_series(_prices(spark, data_dir))
    equity = strategy.strategy_equity(strategy.strategy_positions(strategy.kept_rows(series)))
    return strategy.strategy_backtest(equity, strategy.buy_and_hold(series))


# Expected-result SQL (DuckDB, raw tables registered as views under their names), used by the tests.


def _r(expr: str, digits: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,18)), {digits}) AS DOUBLE)"


SCAN_VENDOR_FILES_SQL = """
SELECT source_key,
       split_part(regexp_extract(source_key, '([^/]+)$', 1), '_', 1) AS ticker,
       try_strptime(regexp_extract(regexp_extract(source_key, '([^/]+)$', 1), '^[^_]*_([0-9]{8}_[0-9]{6})', 1),
                    '%Y%m%d_%H%M%S') AS fetched_at,
       "timestamp", open, high, low, close, volume
FROM vendor_files
"""

_VENDOR_VALID_SQL = f"""
SELECT *,
       coalesce(regexp_full_match("timestamp", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?')
                AND try_strptime(substr("timestamp", 1, 10), '%Y-%m-%d') IS NOT NULL
                AND (close IS NULL OR regexp_full_match(trim(close), '[+-]?[0-9]+(\\.[0-9]+)?')), FALSE) AS ok
FROM ({SCAN_VENDOR_FILES_SQL})
"""

VENDOR_CLEAN_SQL = f"""
SELECT source_key, any_value(ticker) AS ticker, any_value(fetched_at) AS fetched_at, count(*) AS rows,
       bool_and(ok) AS accepted,
       CASE WHEN bool_and(ok) THEN regexp_replace(source_key, '^raw/', 'cleaned/') END AS cleaned_key
FROM ({_VENDOR_VALID_SQL}) GROUP BY source_key
"""

NORMALIZE_VENDOR_SQL = f"""
WITH v AS ({_VENDOR_VALID_SQL}),
f AS (SELECT source_key FROM v GROUP BY source_key HAVING bool_and(ok))
SELECT source_key, ticker, fetched_at,
       CAST(strptime(substr("timestamp", 1, 10), '%Y-%m-%d') AS TIMESTAMP) AS "timestamp",
       open, high, low, CAST(trim(close) AS DOUBLE) AS price, volume
FROM v WHERE source_key IN (SELECT source_key FROM f)
"""

DAILY_PRICES_SQL = f"""
SELECT ticker, "timestamp" AS date, price, volume, source_key
FROM ({NORMALIZE_VENDOR_SQL})
QUALIFY row_number() OVER (PARTITION BY ticker, "timestamp" ORDER BY fetched_at DESC, source_key DESC) = 1
"""

SMA_STRICT_SQL = f"""
WITH p AS ({DAILY_PRICES_SQL}),
w AS (SELECT ticker, date, price,
             CASE WHEN count(price) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
                  THEN avg(price) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS s7,
             CASE WHEN count(price) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
                  THEN avg(price) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS s50
      FROM p)
SELECT ticker, date, 7 AS "window", price, s7 AS sma FROM w
UNION ALL
SELECT ticker, date, 50 AS "window", price, s50 AS sma FROM w
"""

TREND_REGIME_SQL = f"""
WITH p AS ({DAILY_PRICES_SQL}),
f AS (SELECT ticker, date, price,
             CASE WHEN count(price) OVER w = 7 THEN avg(price) OVER w END AS sma_7
      FROM p WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT ticker, date, price, sma_7,
       CASE WHEN coalesce(price > sma_7, FALSE) THEN 'BULLISH' ELSE 'BEARISH' END AS regime,
       CASE WHEN coalesce(price > sma_7, FALSE) THEN 'BUY/HOLD' ELSE 'SELL/STAY OUT' END AS action
FROM f
"""

REGIME_FLIPS_SQL = f"""
WITH t AS ({TREND_REGIME_SQL}),
l AS (SELECT *, coalesce(lag(regime) OVER (PARTITION BY ticker ORDER BY date), '') AS from_regime FROM t)
SELECT ticker, date, price, sma_7, from_regime, regime AS to_regime FROM l WHERE from_regime <> regime
"""

BUY_AND_HOLD_SQL = f"""
SELECT ticker, min(date) AS first_date, max(date) AS last_date,
       arg_min(price, date) AS first_price, arg_max(price, date) AS last_price,
       10000 * arg_max(price, date) / arg_min(price, date) AS buy_and_hold
FROM ({DAILY_PRICES_SQL}) WHERE price IS NOT NULL GROUP BY ticker
"""

DAILY_FEATURES_SQL = f"""
SELECT ticker, date AS "timestamp", price, volume, date,
       CASE WHEN count(price) OVER w = 7 THEN avg(price) OVER w END AS sma_7
FROM ({DAILY_PRICES_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

_KEPT_SQL = f"""
WITH p AS (SELECT ticker, date, price FROM ({DAILY_PRICES_SQL}) WHERE price IS NOT NULL),
m AS (SELECT ticker, date, price, row_number() OVER w AS rn,
             avg(price) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS a7,
             avg(price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS a20,
             avg(price) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS a50,
             avg(price) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS a200
      FROM p WINDOW w AS (PARTITION BY ticker ORDER BY date)),
k AS (SELECT ticker, 7 AS "window", date, price, CASE WHEN rn >= 7 THEN {_r("a7", 8)} END AS sma FROM m
      UNION ALL SELECT ticker, 20, date, price, CASE WHEN rn >= 20 THEN {_r("a20", 8)} END FROM m
      UNION ALL SELECT ticker, 50, date, price, CASE WHEN rn >= 50 THEN {_r("a50", 8)} END FROM m
      UNION ALL SELECT ticker, 200, date, price, CASE WHEN rn >= 200 THEN {_r("a200", 8)} END FROM m)
SELECT * FROM k WHERE sma IS NOT NULL
"""

PERIOD_RETURNS_SQL = f"""
SELECT ticker, "window", date, price, sma,
       price / lag(price) OVER (PARTITION BY ticker, "window" ORDER BY date) - 1 AS period_return
FROM ({_KEPT_SQL})
"""

STRATEGY_POSITIONS_SQL = f"""
WITH t AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY ticker, "window" ORDER BY date) = 1 THEN 0
                          WHEN price > sma THEN 1 WHEN price < sma THEN 0 END AS target
           FROM ({_KEPT_SQL}))
SELECT ticker, "window", date, price, sma,
       CAST(last_value(target IGNORE NULLS) OVER (PARTITION BY ticker, "window" ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS position
FROM t
"""

QUOTE_REGIME_SQL = f"""
WITH s AS (SELECT * FROM ({SMA_STRICT_SQL}) WHERE "window" = 50),
last AS (SELECT ticker, date, price, sma AS sma_50 FROM s
         QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1),
q AS (SELECT upper(trim(ticker)) AS ticker, price AS quote FROM spot_quotes
      QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)) ORDER BY quoted_at DESC, quote_id DESC) = 1),
j AS (SELECT l.ticker, l.date, l.sma_50, q.quote,
             CASE WHEN q.quote IS NULL OR q.quote = 0 THEN l.price ELSE q.quote END AS used_price
      FROM last l LEFT JOIN q USING (ticker))
SELECT *, CASE WHEN coalesce(used_price > sma_50, FALSE) THEN 'BULLISH' ELSE 'BEARISH' END AS regime FROM j
"""

VENDOR_REVISIONS_SQL = f"""
WITH n AS ({NORMALIZE_VENDOR_SQL}),
g AS (SELECT ticker, "timestamp" AS date, count(DISTINCT source_key) AS files, count(DISTINCT price) AS prices,
             min(price) AS min_price, max(price) AS max_price FROM n GROUP BY ALL)
SELECT g.ticker, g.date, g.files, g.min_price, g.max_price, p.price AS final_price
FROM g LEFT JOIN ({DAILY_PRICES_SQL}) p ON p.ticker = g.ticker AND p.date = g.date
WHERE g.files >= 2 AND g.prices >= 2
"""

REGIME_WATCH_SQL = f"""
WITH t AS ({TREND_REGIME_SQL}), f AS ({REGIME_FLIPS_SQL})
SELECT t.ticker, arg_max(t.regime, t.date) AS regime, (SELECT max(date) FROM f WHERE f.ticker = t.ticker) AS since,
       max(t.date) AS last_date, (SELECT count(*) FROM f WHERE f.ticker = t.ticker) AS alerts
FROM t GROUP BY t.ticker
"""

STRATEGY_EQUITY_SQL = f"""
WITH p AS ({STRATEGY_POSITIONS_SQL}),
l AS (SELECT *, lag(position) OVER w AS prev_pos, lag(price) OVER w AS prev_price FROM p
      WINDOW w AS (PARTITION BY ticker, "window" ORDER BY date)),
f AS (SELECT *, (CASE WHEN prev_pos = 1 THEN 1 + (price / prev_price - 1) ELSE 1.0 END)
                * (CASE WHEN coalesce(position <> prev_pos, FALSE) THEN 1 - 0.001 ELSE 1.0 END) AS factor,
             CASE WHEN coalesce(position <> prev_pos, FALSE) THEN 1 ELSE 0 END AS trade FROM l)
SELECT ticker, "window", date, position,
       10000 * product(factor) OVER w AS balance,
       CAST(sum(trade) OVER w AS INTEGER) AS trades
FROM f WINDOW w AS (PARTITION BY ticker, "window" ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STRATEGY_BACKTEST_SQL = f"""
WITH e AS ({STRATEGY_EQUITY_SQL}),
last AS (SELECT ticker, "window", arg_max(balance, date) AS bal, arg_max(trades, date) AS tr FROM e GROUP BY ALL),
h AS ({BUY_AND_HOLD_SQL}),
g AS (SELECT ticker, buy_and_hold, unnest([7, 20, 50, 200]) AS "window" FROM h)
SELECT g.ticker, g."window", coalesce(last.bal, 10000.0) AS final_balance,
       CAST(coalesce(last.tr, 0) AS INTEGER) AS trades, g.buy_and_hold
FROM g LEFT JOIN last USING (ticker, "window")
"""
