"""Explicit schemas of the stored datasets."""

from pyspark.sql import types as T

BRONZE = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("processed_at", T.StringType()),
])

SILVER_COLUMNS = [
    "ticker", "timestamp", "open", "high", "low", "close", "volume",
    "bar_range", "mid_price", "close_pct_change", "processed_at",
    "silver_loaded_at", "year", "month", "day",
]

SILVER = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("bar_range", T.DoubleType()),
    T.StructField("mid_price", T.DoubleType()),
    T.StructField("close_pct_change", T.DoubleType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("silver_loaded_at", T.TimestampType()),
    T.StructField("year", T.ShortType()),
    T.StructField("month", T.ByteType()),
    T.StructField("day", T.ByteType()),
])

GOLD_COLUMNS = [
    "ticker", "timestamp", "open", "high", "low", "close", "volume",
    "sma_5", "sma_20", "sma_50", "ema_12", "ema_26",
    "macd_line", "macd_signal", "macd_hist", "rsi_14",
    "bb_upper", "bb_lower", "bb_width", "bb_pct_b", "volatility_20",
    "vwap", "volume_avg_20", "volume_z_20",
    "signal_golden_cross", "signal_macd", "signal_rsi", "signal_bb",
    "signal_composite", "silver_loaded_at", "year", "month", "day", "gold_loaded_at",
]

_GOLD_TYPES = {
    "ticker": T.StringType(), "timestamp": T.TimestampType(),
    "signal_golden_cross": T.ByteType(), "signal_macd": T.ByteType(),
    "signal_rsi": T.ByteType(), "signal_bb": T.ByteType(),
    "signal_composite": T.StringType(), "silver_loaded_at": T.TimestampType(),
    "year": T.ShortType(), "month": T.ByteType(), "day": T.ByteType(),
    "gold_loaded_at": T.TimestampType(),
}

GOLD = T.StructType([T.StructField(c, _GOLD_TYPES.get(c, T.DoubleType())) for c in GOLD_COLUMNS])

SNAPSHOT_COLUMNS = [
    "ticker", "timestamp", "close", "rsi_14", "macd_line", "macd_signal", "bb_pct_b",
    "signal_golden_cross", "signal_macd", "signal_rsi", "signal_bb", "signal_composite",
]

SNAPSHOT = T.StructType([GOLD[c] for c in SNAPSHOT_COLUMNS])

POSITION = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("avg_cost", T.DoubleType()),
])

PORTFOLIO = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("cash", T.DoubleType()),
    T.StructField("positions", T.ArrayType(POSITION)),
    T.StructField("total_trades", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

TRADE_LOG = T.StructType([
    T.StructField("trade_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("notional", T.DoubleType()),
    T.StructField("signal", T.StringType()),
    T.StructField("pnl", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
])

VENDOR_FILE = T.StructType([
    T.StructField(c, T.StringType())
    for c in ["source_key", "timestamp", "open", "high", "low", "close", "volume"]
])

SERVICE_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("function_name", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("message", T.StringType()),
])

TRADE_SIGNAL = T.StructType([
    T.StructField("signal_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("signal", T.StringType()),
    T.StructField("close", T.DoubleType()),
])
