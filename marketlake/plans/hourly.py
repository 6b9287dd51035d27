"""Hourly-lane queries over bronze bars: cleaning, quality, indicators and signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import AS_OF
from marketlake.operators import bars, quality, reports, signals
from marketlake.plans.common import bronze, gold_all, gold_with_blocks, indicator_rows, silver
from marketlake.session import run_folder
from marketlake.sources import store


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bars over the whole bronze history."""
    return silver(spark, data_dir)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars per ticker from all clean bars."""
    return bars.daily_bars(silver(spark, data_dir))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bronze row per (ticker, bar time): the latest delivery, ties broken deterministically."""
    return bars.dedup_latest(bronze(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: bronze rows, distinct bar times and rows removed by deduplication."""
    return quality.duplicate_count(bronze(spark, data_dir))


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver quality checks over the whole deduplicated bronze history."""
    return quality.dq_report(bars.dedup_latest(bronze(spark, data_dir)))


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and checked column: NULL count and share among deduplicated bars."""
    return quality.dq_null_profile(bars.dedup_latest(bronze(spark, data_dir)))


def bad_bar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated bars failing at least one check, with the failed check names."""
    return bars.bad_bar_rows(bronze(spark, data_dir))


def late_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: unparsable delivery stamps and deliveries later than the 48-hour lookback."""
    return quality.late_bar_report(bronze(spark, data_dir))


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bars of the 48 hours before the run time."""
    return bars.filter_lookback(silver(spark, data_dir), AS_OF, hours=48)


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: silver bar count, first and last bar, average close and volume."""
    return reports.ticker_summary(silver(spark, data_dir))


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 silver bars in ticker and time order."""
    return reports.ordered_preview(silver(spark, data_dir), 20)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: approximate percentiles of the within-bar percent change."""
    return reports.return_quantiles(silver(spark, data_dir))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: exact bar count and approximate number of active tickers."""
    return reports.active_tickers_per_day(silver(spark, data_dir))


def _indicator_view(columns: list[str]):
    def view(spark: SparkSession, data_dir: str) -> DataFrame:
        return indicator_rows(spark, data_dir).select("ticker", "timestamp", *columns)
    return view


def trend_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """5/20/50-row moving averages and the 12/26-row MACD legs per bar."""
    return _indicator_view(["close", "sma_5", "sma_20", "sma_50", "ema_12", "ema_26"])(spark, data_dir)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, 9-row signal line and histogram per bar."""
    return _indicator_view(["macd_line", "macd_signal", "macd_hist"])(spark, data_dir)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row relative strength index per bar."""
    return _indicator_view(["close", "rsi_14"])(spark, data_dir)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row Bollinger bands, band width and position of the close in the band."""
    return _indicator_view(["close", "sma_20", "bb_upper", "bb_lower", "bb_width", "bb_pct_b"])(spark, data_dir)


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row sample standard deviation of the within-bar percent change."""
    return _indicator_view(["close_pct_change", "volatility_20"])(spark, data_dir)


def vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative volume-weighted average close per ticker."""
    return _indicator_view(["close", "volume", "vwap"])(spark, data_dir)


def volume_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row average volume and the z-score of each bar's volume."""
    return _indicator_view(["volume", "volume_avg_20", "volume_z_20"])(spark, data_dir)


def golden_cross_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden/death cross vote of the 5-row against the 20-row average."""
    return _indicator_view(["sma_5", "sma_20", "signal_golden_cross"])(spark, data_dir)


def macd_cross_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote of the MACD line crossing its signal line."""
    return _indicator_view(["macd_line", "macd_signal", "signal_macd"])(spark, data_dir)


def rsi_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversold/overbought RSI vote."""
    return _indicator_view(["rsi_14", "signal_rsi"])(spark, data_dir)


def band_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote of the close near the lower or upper Bollinger band."""
    return _indicator_view(["bb_pct_b", "signal_bb"])(spark, data_dir)


def composite_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the four votes and the BUY/SELL/HOLD composite per bar."""
    return _indicator_view(["signal_golden_cross", "signal_macd", "signal_rsi", "signal_bb",
                            "vote_sum", "signal_composite"])(spark, data_dir)


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34-column gold layout over the whole clean history."""
    return gold_all(spark, data_dir)


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest gold row per ticker, 12 snapshot columns, ordered by ticker."""
    return signals.latest_signals(gold_all(spark, data_dir))


def filter_by_signal(spark: SparkSession, data_dir: str, value: str = "sell") -> DataFrame:
    """Latest signals whose composite matches ``value`` (case-insensitive)."""
    return signals.filter_by_signal(signals.latest_signals(gold_all(spark, data_dir)), value)


def signal_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest signals without the band position column."""
    return signals.signal_summary_view(signals.latest_signals(gold_all(spark, data_dir)))


def lookup_ticker(spark: SparkSession, data_dir: str, ticker: str = " qvx ") -> DataFrame:
    """The latest signal of one ticker, matched case-insensitively."""
    return signals.lookup_ticker(signals.latest_signals(gold_all(spark, data_dir)), ticker)


def export_json(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Latest signals as JSON records, one per ticker, written as a JSON-lines file and read back."""
    folder = folder or f"{run_folder(spark, 'export')}/signals_json"
    records = reports.json_records(signals.latest_signals(gold_all(spark, data_dir)))
    store.write_json_lines(records.coalesce(1), folder)
    back = spark.read.text(folder).withColumnRenamed("value", "json")
    return back.select(F.get_json_object("json", "$.ticker").alias("ticker"), "json")


def signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose composite differs from the ticker's previous bar."""
    gold, blocks = gold_with_blocks(spark, data_dir)
    return signals.signal_changes(gold, blocks)


def signal_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: bars, tickers and bars by composite signal."""
    return signals.signal_breadth(gold_all(spark, data_dir))


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows per ticker and composite signal."""
    return signals.signal_distribution(gold_all(spark, data_dir))


def signal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels for each ticker's newest bar."""
    return signals.signal_labels(gold_all(spark, data_dir))


def asof_signal_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hourly run, each ticker's newest gold row of the preceding 48 hours."""
    gold, blocks = gold_with_blocks(spark, data_dir)
    return signals.asof_signal_snapshots(gold, block_rows=blocks)


# Expected-result SQL (DuckDB, raw tables registered as views under their names), used by the tests.

def parsed_bronze_sql(source: str = "bronze_bars") -> str:
    return f"""
SELECT *,
       try_strptime(processed_at, ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z',
                                   '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']) AS p_at,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS n_open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS n_high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS n_low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS n_close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS n_volume
FROM ({source})
"""


PARSED_BRONZE_SQL = parsed_bronze_sql()

DEDUP_LATEST_SQL = f"""
WITH b AS ({PARSED_BRONZE_SQL})
SELECT "timestamp", open, high, low, close, volume, ticker, processed_at
FROM b
QUALIFY row_number() OVER (PARTITION BY ticker, "timestamp"
    ORDER BY p_at DESC NULLS LAST, n_close DESC NULLS LAST, n_volume DESC NULLS LAST, n_open DESC NULLS LAST,
             n_high DESC NULLS LAST, n_low DESC NULLS LAST, processed_at DESC NULLS LAST) = 1
"""

def dedup_flags_sql(source: str = "bronze_bars") -> str:
    return f"""
WITH b AS ({parsed_bronze_sql(source)})
SELECT *
FROM b
QUALIFY row_number() OVER (PARTITION BY ticker, "timestamp"
    ORDER BY p_at DESC NULLS LAST, n_close DESC NULLS LAST, n_volume DESC NULLS LAST, n_open DESC NULLS LAST,
             n_high DESC NULLS LAST, n_low DESC NULLS LAST, processed_at DESC NULLS LAST) = 1
"""


_DEDUP_FLAGS_SQL = dedup_flags_sql()

CLEAN_BARS_SQL = f"""
WITH d AS ({_DEDUP_FLAGS_SQL})
SELECT ticker, "timestamp", n_open AS open, n_high AS high, n_low AS low, n_close AS close, n_volume AS volume,
       (CAST(round(n_high * 100000000) AS BIGINT) - CAST(round(n_low * 100000000) AS BIGINT)) / 100000000 AS bar_range,
       ((CAST(round(n_high * 100000000) AS BIGINT) + CAST(round(n_low * 100000000) AS BIGINT) + 1) // 2)
         / 100000000 AS mid_price,
       CAST(round(CAST((n_close - n_open) / n_open * 100 AS DECIMAL(38,18)), 4) AS DOUBLE) AS close_pct_change,
       p_at AS processed_at,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS silver_loaded_at,
       CAST(year(timezone('UTC', "timestamp")) AS SMALLINT) AS year,
       CAST(month(timezone('UTC', "timestamp")) AS TINYINT) AS month,
       CAST(day(timezone('UTC', "timestamp")) AS TINYINT) AS day
FROM d
WHERE n_open IS NOT NULL AND n_high IS NOT NULL AND n_low IS NOT NULL AND n_close IS NOT NULL
  AND NOT n_high < n_low AND n_open > 0 AND n_close > 0 AND coalesce(n_volume >= 0, TRUE)
"""

DUPLICATE_COUNT_SQL = """
SELECT ticker, count(*) AS rows, count(DISTINCT "timestamp") AS distinct_bars,
       count(*) - count(DISTINCT "timestamp") AS duplicates
FROM bronze_bars GROUP BY ticker
"""

DQ_NULL_PROFILE_SQL = f"""
WITH d AS ({_DEDUP_FLAGS_SQL}),
c AS (
  SELECT ticker, count(*) AS n,
         count(*) FILTER (WHERE "timestamp" IS NULL) AS "timestamp",
         count(*) FILTER (WHERE n_open IS NULL) AS open, count(*) FILTER (WHERE n_high IS NULL) AS high,
         count(*) FILTER (WHERE n_low IS NULL) AS low, count(*) FILTER (WHERE n_close IS NULL) AS close
  FROM d GROUP BY ticker)
SELECT ticker, "column", null_count, null_count / n AS null_share
FROM c UNPIVOT (null_count FOR "column" IN ("timestamp", open, high, low, close))
"""

LATE_BAR_REPORT_SQL = f"""
WITH b AS ({PARSED_BRONZE_SQL})
SELECT ticker, count(*) AS rows, count(*) FILTER (WHERE p_at IS NULL) AS unparsed_rows,
       count(*) FILTER (WHERE epoch_us(p_at) - epoch_us("timestamp") > CAST(172800000000 AS BIGINT)) AS late_rows,
       max((epoch_us(p_at) - epoch_us("timestamp")) / 3600000000.0) AS max_delay_hours
FROM b GROUP BY ticker
"""

TICKER_SUMMARY_SQL = f"""
WITH s AS ({CLEAN_BARS_SQL})
SELECT ticker, count(*) AS total_rows, min("timestamp") AS earliest, max("timestamp") AS latest,
       CAST(round(CAST(avg(close) AS DECIMAL(38,18)), 4) AS DOUBLE) AS avg_close, CAST(round(CAST(avg(volume) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_volume
FROM s GROUP BY ticker
"""

FILTER_LOOKBACK_SQL = f"""
WITH s AS ({CLEAN_BARS_SQL})
SELECT * FROM s WHERE "timestamp" >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 48 HOUR
"""

ORDERED_PREVIEW_SQL = f"""
WITH s AS ({CLEAN_BARS_SQL})
SELECT CAST(row_number() OVER (ORDER BY ticker, "timestamp") AS INTEGER) AS rank, ticker, "timestamp", close
FROM s ORDER BY ticker, "timestamp" LIMIT 20
"""

def _exact_mean_sql(units: str, frame: str) -> str:
    """Half-up mean in 1e-8 units of 1e-12 ones over a frame, in integer arithmetic."""
    total, n = f"sum({units}) OVER (w {frame})", f"(10000 * count({units}) OVER (w {frame}))"
    return f"((2 * abs({total}) + {n}) // (2 * {n}) * sign({total})) / 100000000"


TREND_AVERAGES_SQL = f"""
WITH s AS ({CLEAN_BARS_SQL}), u AS (SELECT *, CAST(CAST(replace(CAST(CAST(CAST(close AS VARCHAR) AS DECIMAL(28,12)) AS VARCHAR), '.', '') AS DECIMAL(38,0)) AS HUGEINT) AS uc FROM s)
SELECT ticker, "timestamp", close,
       {_exact_mean_sql("uc", "ROWS BETWEEN 4 PRECEDING AND CURRENT ROW")} AS sma_5,
       {_exact_mean_sql("uc", "ROWS BETWEEN 19 PRECEDING AND CURRENT ROW")} AS sma_20,
       {_exact_mean_sql("uc", "ROWS BETWEEN 49 PRECEDING AND CURRENT ROW")} AS sma_50,
       {_exact_mean_sql("uc", "ROWS BETWEEN 11 PRECEDING AND CURRENT ROW")} AS ema_12,
       {_exact_mean_sql("uc", "ROWS BETWEEN 25 PRECEDING AND CURRENT ROW")} AS ema_26
FROM u WINDOW w AS (PARTITION BY ticker ORDER BY "timestamp")
"""

RSI_SQL = f"""
WITH s AS ({CLEAN_BARS_SQL}), u AS (SELECT *, CAST(round(close * 100000000) AS BIGINT) AS uc FROM s),
d AS (SELECT ticker, "timestamp", close,
             coalesce(uc - lag(uc) OVER (PARTITION BY ticker ORDER BY "timestamp"), 0) AS delta FROM u),
m AS (SELECT ticker, "timestamp", close,
             sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) OVER w AS g,
             sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) OVER w AS l
      FROM d WINDOW w AS (PARTITION BY ticker ORDER BY "timestamp" ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT ticker, "timestamp", close,
       CASE WHEN l = 0 THEN 100.0
            ELSE CAST(round(CAST(100 - 100 / (1 + CAST(g AS DOUBLE) / CAST(l AS DOUBLE)) AS DECIMAL(38,18)), 4) AS DOUBLE)
       END AS rsi_14
FROM m
"""

VOLATILITY_SQL = f"""
WITH s AS ({CLEAN_BARS_SQL})
SELECT ticker, "timestamp", close_pct_change,
       CAST(round(CAST(stddev_samp(close_pct_change) OVER (PARTITION BY ticker ORDER BY "timestamp"
             ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS DECIMAL(38,18)), 6) AS DOUBLE) AS volatility_20
FROM s
"""

VOLUME_ZSCORE_SQL = f"""
WITH s AS ({CLEAN_BARS_SQL}),
m AS (SELECT ticker, "timestamp", volume, avg(volume) OVER w AS m, stddev_samp(volume) OVER w AS sd
      FROM s WINDOW w AS (PARTITION BY ticker ORDER BY "timestamp" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, "timestamp", volume, CAST(round(CAST(m AS DECIMAL(38,18)), 2) AS DOUBLE) AS volume_avg_20,
       CASE WHEN sd > 0 THEN CAST(round(CAST((volume - m) / sd AS DECIMAL(38,18)), 4) AS DOUBLE) ELSE 0.0 END AS volume_z_20
FROM m
"""

VWAP_SQL = f"""
WITH s AS ({CLEAN_BARS_SQL}),
c AS (SELECT ticker, "timestamp", close, volume,
             sum(close * volume) OVER w AS s1, sum(volume) OVER w AS s2
      FROM s WINDOW w AS (PARTITION BY ticker ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT ticker, "timestamp", close, volume, CASE WHEN s2 <> 0 THEN CAST(round(CAST(s1 / s2 AS DECIMAL(38,18)), 8) AS DOUBLE) END AS vwap
FROM c
"""


def _r(expr: str, digits: int) -> str:
    """Half-up rounding of a double through DECIMAL, as the bar and indicator rounding is defined."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,18)), {digits}) AS DOUBLE)"


def _mean_units_sql(units: str, n: int, finer: int = 1) -> str:
    total = f"sum({units}) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    count = f"({finer} * count({units}) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW))"
    return f"((2 * abs({total}) + {count}) // (2 * {count}) * sign({total}))"


def gold_sql(silver_sql: str) -> str:
    """Expected-result SQL of the gold layout over the rows of ``silver_sql``."""
    return f"""
WITH s AS ({silver_sql}),
u AS (SELECT *, CAST(round(close * 100000000) AS BIGINT) AS uc, CAST(CAST(replace(CAST(CAST(CAST(close AS VARCHAR) AS DECIMAL(28,12)) AS VARCHAR), '.', '') AS DECIMAL(38,0)) AS HUGEINT) AS xc FROM s),
a AS (
  SELECT *,
         {_mean_units_sql("xc", 5, 10000)} AS u5, {_mean_units_sql("xc", 20, 10000)} AS u20, {_mean_units_sql("xc", 50, 10000)} AS u50,
         {_mean_units_sql("xc", 12, 10000)} AS u12, {_mean_units_sql("xc", 26, 10000)} AS u26,
         stddev_samp(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd20,
         stddev_samp(close_pct_change) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol20,
         avg(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vm,
         stddev_samp(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vsd,
         sum(close * volume) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s1,
         sum(volume) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s2,
         coalesce(uc - lag(uc) OVER w, 0) AS delta
  FROM u WINDOW w AS (PARTITION BY ticker ORDER BY "timestamp")),
b AS (
  SELECT *, u12 - u26 AS ml,
         u20 / 100000000 AS sma_20,
         {_r("u20 / 100000000 + 2 * sd20", 8)} AS bb_upper,
         {_r("u20 / 100000000 - 2 * sd20", 8)} AS bb_lower,
         sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g,
         sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l
  FROM a WINDOW w AS (PARTITION BY ticker ORDER BY "timestamp")),
c AS (
  SELECT *, {_mean_units_sql("ml", 9)} AS ms FROM b WINDOW w AS (PARTITION BY ticker ORDER BY "timestamp")),
d AS (
  SELECT *,
         lag(u5) OVER w AS p5, lag(u20) OVER w AS p20, lag(ml) OVER w AS pml, lag(ms) OVER w AS pms,
         CASE WHEN l = 0 THEN 100.0 ELSE {_r("100 - 100 / (1 + CAST(g AS DOUBLE) / CAST(l AS DOUBLE))", 4)} END AS rsi_14,
         CASE WHEN bb_upper <> bb_lower THEN {_r("(close - bb_lower) / (bb_upper - bb_lower)", 4)} END AS bb_pct_b
  FROM c WINDOW w AS (PARTITION BY ticker ORDER BY "timestamp")),
e AS (
  SELECT *,
         CAST(CASE WHEN u5 > u20 AND p5 <= p20 THEN 1 WHEN u5 < u20 AND p5 >= p20 THEN -1 ELSE 0 END AS TINYINT) AS signal_golden_cross,
         CAST(CASE WHEN ml > ms AND pml <= pms THEN 1 WHEN ml < ms AND pml >= pms THEN -1 ELSE 0 END AS TINYINT) AS signal_macd,
         CAST(CASE WHEN rsi_14 < 30 THEN 1 WHEN rsi_14 > 70 THEN -1 ELSE 0 END AS TINYINT) AS signal_rsi,
         CAST(CASE WHEN bb_pct_b <= 0.05 THEN 1 WHEN bb_pct_b >= 0.95 THEN -1 ELSE 0 END AS TINYINT) AS signal_bb
  FROM d)
SELECT ticker, "timestamp", open, high, low, close, volume,
       u5 / 100000000 AS sma_5, sma_20, u50 / 100000000 AS sma_50, u12 / 100000000 AS ema_12, u26 / 100000000 AS ema_26,
       ml / 100000000 AS macd_line, ms / 100000000 AS macd_signal, (ml - ms) / 100000000 AS macd_hist, rsi_14,
       bb_upper, bb_lower,
       CASE WHEN sma_20 <> 0 THEN {_r("(bb_upper - bb_lower) / sma_20", 6)} END AS bb_width, bb_pct_b,
       {_r("vol20", 6)} AS volatility_20,
       CASE WHEN s2 <> 0 THEN {_r("s1 / s2", 8)} END AS vwap,
       {_r("vm", 2)} AS volume_avg_20,
       CASE WHEN vsd > 0 THEN {_r("(volume - vm) / vsd", 4)} ELSE 0.0 END AS volume_z_20,
       signal_golden_cross, signal_macd, signal_rsi, signal_bb,
       CASE WHEN CAST(signal_golden_cross AS INT) + signal_macd + signal_rsi + signal_bb >= 2 THEN 'BUY'
            WHEN CAST(signal_golden_cross AS INT) + signal_macd + signal_rsi + signal_bb <= -2 THEN 'SELL'
            ELSE 'HOLD' END AS signal_composite,
       silver_loaded_at, year, month, day, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS gold_loaded_at
FROM e
"""


GOLD_FEATURES_SQL = gold_sql(CLEAN_BARS_SQL)

SNAPSHOT_COLUMNS_SQL = ('ticker, "timestamp", close, rsi_14, macd_line, macd_signal, bb_pct_b, signal_golden_cross, '
                  'signal_macd, signal_rsi, signal_bb, signal_composite')

LATEST_SIGNALS_SQL = f"""
SELECT {SNAPSHOT_COLUMNS_SQL} FROM ({GOLD_FEATURES_SQL})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY "timestamp" DESC) = 1
"""

MACD_SQL = f'SELECT ticker, "timestamp", macd_line, macd_signal, macd_hist FROM ({GOLD_FEATURES_SQL})'

BOLLINGER_BANDS_SQL = (f'SELECT ticker, "timestamp", close, sma_20, bb_upper, bb_lower, bb_width, bb_pct_b '
                       f'FROM ({GOLD_FEATURES_SQL})')

GOLDEN_CROSS_VOTES_SQL = f'SELECT ticker, "timestamp", sma_5, sma_20, signal_golden_cross FROM ({GOLD_FEATURES_SQL})'

MACD_CROSS_VOTES_SQL = f'SELECT ticker, "timestamp", macd_line, macd_signal, signal_macd FROM ({GOLD_FEATURES_SQL})'

RSI_VOTES_SQL = f'SELECT ticker, "timestamp", rsi_14, signal_rsi FROM ({GOLD_FEATURES_SQL})'

BAND_VOTES_SQL = f'SELECT ticker, "timestamp", bb_pct_b, signal_bb FROM ({GOLD_FEATURES_SQL})'

COMPOSITE_SIGNALS_SQL = f"""
SELECT ticker, "timestamp", signal_golden_cross, signal_macd, signal_rsi, signal_bb,
       CAST(signal_golden_cross AS INT) + signal_macd + signal_rsi + signal_bb AS vote_sum, signal_composite
FROM ({GOLD_FEATURES_SQL})
"""

SIGNAL_DISTRIBUTION_SQL = f"""
SELECT ticker, signal_composite, count(*) AS rows FROM ({GOLD_FEATURES_SQL}) GROUP BY ALL
"""

SIGNAL_BREADTH_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour, count(*) AS bars,
       count(DISTINCT ticker) AS tickers,
       count(*) FILTER (WHERE signal_composite = 'BUY') AS buy,
       count(*) FILTER (WHERE signal_composite = 'SELL') AS sell,
       count(*) FILTER (WHERE signal_composite = 'HOLD') AS hold
FROM ({GOLD_FEATURES_SQL}) GROUP BY ALL
"""

SIGNAL_CHANGES_SQL = f"""
SELECT ticker, "timestamp", close, from_signal, to_signal FROM (
  SELECT ticker, "timestamp", close, lag(signal_composite) OVER (PARTITION BY ticker ORDER BY "timestamp") AS from_signal,
         signal_composite AS to_signal
  FROM ({GOLD_FEATURES_SQL}))
WHERE from_signal IS NOT NULL AND from_signal <> to_signal
"""

FILTER_BY_SIGNAL_SQL = f"SELECT * FROM ({LATEST_SIGNALS_SQL}) WHERE signal_composite = 'SELL'"

LOOKUP_TICKER_SQL = f"SELECT * FROM ({LATEST_SIGNALS_SQL}) WHERE upper(ticker) = 'QVX'"

SIGNAL_SUMMARY_VIEW_SQL = f"""
SELECT ticker, "timestamp", close, rsi_14, macd_line, macd_signal, signal_golden_cross, signal_macd, signal_rsi,
       signal_bb, signal_composite
FROM ({LATEST_SIGNALS_SQL})
"""

BAD_BAR_ROWS_SQL = f"""
WITH d AS ({_DEDUP_FLAGS_SQL}),
f AS (SELECT *, list_filter([
        CASE WHEN n_open IS NULL THEN 'null_open' END, CASE WHEN n_high IS NULL THEN 'null_high' END,
        CASE WHEN n_low IS NULL THEN 'null_low' END, CASE WHEN n_close IS NULL THEN 'null_close' END,
        CASE WHEN n_high < n_low THEN 'high_below_low' END,
        CASE WHEN n_open <= 0 OR n_close <= 0 THEN 'non_positive_price' END,
        CASE WHEN n_volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL) AS failed_checks FROM d)
SELECT "timestamp", open, high, low, close, volume, ticker, processed_at, failed_checks
FROM f WHERE len(failed_checks) > 0
"""

ASOF_SIGNAL_SNAPSHOTS_SQL = f"""
WITH g AS ({GOLD_FEATURES_SQL}),
runs AS (SELECT unnest(range(TIMESTAMPTZ '2025-01-01 01:00:00+00', TIMESTAMPTZ '2026-01-01 01:00:00+00',
                             INTERVAL 1 HOUR)) AS run_at)
SELECT r.run_at, g.ticker, g."timestamp", g.close, g.rsi_14, g.macd_line, g.macd_signal, g.bb_pct_b,
       g.signal_golden_cross, g.signal_macd, g.signal_rsi, g.signal_bb, g.signal_composite
FROM runs r JOIN g ON g."timestamp" < r.run_at AND g."timestamp" >= r.run_at - INTERVAL 48 HOUR
QUALIFY row_number() OVER (PARTITION BY r.run_at, g.ticker ORDER BY g."timestamp" DESC) = 1
"""

def dq_report_sql(source: str = "bronze_bars") -> str:
    return f"""
WITH d AS ({dedup_flags_sql(source)}),
c AS (SELECT count(*) AS n,
             CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS non_empty,
             count(*) FILTER (WHERE ticker IS NULL) AS null_ticker,
             count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
             count(*) FILTER (WHERE n_open IS NULL) AS null_open, count(*) FILTER (WHERE n_high IS NULL) AS null_high,
             count(*) FILTER (WHERE n_low IS NULL) AS null_low, count(*) FILTER (WHERE n_close IS NULL) AS null_close,
             count(*) FILTER (WHERE n_high < n_low) AS high_below_low,
             count(*) FILTER (WHERE n_open <= 0 OR n_close <= 0) AS non_positive_price,
             count(*) FILTER (WHERE n_volume < 0) AS negative_volume
      FROM d),
p AS (SELECT n, "check", CAST(violations AS BIGINT) AS violations FROM c
      UNPIVOT (violations FOR "check" IN (non_empty, null_ticker, null_timestamp, null_open, null_high, null_low,
                                          null_close, high_below_low, non_positive_price, negative_volume)))
SELECT "check", violations,
       CASE WHEN "check" = 'non_empty' THEN CAST(violations AS DOUBLE) WHEN n = 0 THEN 0.0
            ELSE violations / n END AS share,
       violations = 0 AS passed
FROM p
"""


DQ_REPORT_SQL = dq_report_sql()

SIGNAL_LABELS_SQL = f"""
WITH l AS (SELECT * FROM ({GOLD_FEATURES_SQL})
           QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY "timestamp" DESC) = 1),
r AS (SELECT *, coalesce(rsi_14, 0.0) AS rr FROM l)
SELECT ticker, "timestamp", coalesce(upper(signal_composite), 'HOLD') AS signal,
       CASE WHEN rr < 30 THEN 'oversold' WHEN rr > 70 THEN 'overbought' ELSE 'neutral' END AS rsi_zone,
       least(greatest(rr, 0.0), 100.0) AS rsi_bar,
       CASE WHEN bb_pct_b IS NULL THEN '—' WHEN bb_pct_b >= 0.9 THEN 'Near Upper' WHEN bb_pct_b <= 0.1 THEN 'Near Lower'
            ELSE 'Mid (' || CAST(CAST(round(CAST(bb_pct_b * 100 AS DECIMAL(38,18)), 0) AS BIGINT) AS VARCHAR) || '%)' END
         AS band_zone,
       coalesce(macd_line > macd_signal, FALSE) AS macd_up,
       CASE WHEN signal_golden_cross > 0 THEN 'up' WHEN signal_golden_cross < 0 THEN 'dn' ELSE 'flat' END AS cross_arrow,
       CASE WHEN signal_macd > 0 THEN 'up' WHEN signal_macd < 0 THEN 'dn' ELSE 'flat' END AS macd_arrow,
       CASE WHEN signal_rsi > 0 THEN 'up' WHEN signal_rsi < 0 THEN 'dn' ELSE 'flat' END AS rsi_arrow,
       CASE WHEN signal_bb > 0 THEN 'up' WHEN signal_bb < 0 THEN 'dn' ELSE 'flat' END AS bb_arrow,
       (close - open) / open * 100 AS change_pct
FROM r
"""

DAILY_BARS_SQL = f"""
SELECT ticker, date_trunc('day', "timestamp") AS date, arg_min(open, "timestamp") AS open, max(high) AS high,
       min(low) AS low, arg_max(close, "timestamp") AS close, sum(volume) AS volume, count(*) AS bars
FROM ({CLEAN_BARS_SQL}) GROUP BY ALL
"""
