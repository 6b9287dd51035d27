"""Daily lane: vendor files to daily prices, strict moving averages and trend regimes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import clean_ticker

# A vendor day: 'YYYY-MM-DD', optionally followed by ' 00:00:00'.
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"
# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def file_name(source_key: Column) -> Column:
    return F.regexp_extract(source_key, r"([^/]+)$", 1)


def file_ticker(source_key: Column) -> Column:
    """Symbol of a vendor file: the file name's text before the first '_'."""
    return F.substring_index(file_name(source_key), "_", 1)


def file_fetched_at(source_key: Column) -> Column:
    """Fetch time of a vendor file, from the YYYYMMDD_HHMMSS after the symbol (UTC)."""
    stamp = F.regexp_extract(file_name(source_key), r"^[^_]*_([0-9]{8}_[0-9]{6})", 1)
    return F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss"))


def scan_vendor_files(raw: DataFrame) -> DataFrame:
    """Every vendor row with the ticker and fetch time of its file; values stay as sent."""
    key = F.col("source_key")
    return raw.select("source_key", file_ticker(key).alias("ticker"), file_fetched_at(key).alias("fetched_at"),
                      "timestamp", "open", "high", "low", "close", "volume")


def valid_row() -> Column:
    """A row is valid when its day is a real calendar date and its close is NULL or a plain number."""
    ts = F.col("timestamp")
    day_ok = ts.rlike(DAY_TEXT) & F.try_to_date(F.substring(ts, 1, 10), "yyyy-MM-dd").isNotNull()
    close = F.trim(F.col("close"))
    close_ok = F.col("close").isNull() | close.rlike(DECIMAL_TEXT)
    return F.coalesce(day_ok & close_ok, F.lit(False))


def file_acceptance(raw: DataFrame) -> DataFrame:
    """One row per vendor file: rows, accepted (every row valid) and the cleaned key."""
    key = F.col("source_key")
    per_file = raw.groupBy("source_key").agg(F.count(F.lit(1)).alias("rows"),
                                             F.bool_and(valid_row()).alias("accepted"))
    return per_file.select(
        "source_key", file_ticker(key).alias("ticker"), file_fetched_at(key).alias("fetched_at"), "rows",
        "accepted",
        F.when(F.col("accepted"), F.regexp_replace(key, r"^raw/", "cleaned/")).alias("cleaned_key"))


def normalize_vendor(raw: DataFrame) -> DataFrame:
    """Rows of accepted files: numeric price from the close, day parsed to midnight UTC, volume as text.

    A file is accepted or rejected on all of its rows; the window over the file key keeps
    the rows of one file together without a join.
    """
    accepted = F.bool_and(valid_row()).over(Window.partitionBy("source_key"))
    key = F.col("source_key")
    return (raw.withColumn("_accepted", accepted).where(F.col("_accepted"))
            .select("source_key", file_ticker(key).alias("ticker"), file_fetched_at(key).alias("fetched_at"),
                    F.to_timestamp(F.substring("timestamp", 1, 10), "yyyy-MM-dd").alias("timestamp"),
                    "open", "high", "low",
                    F.trim(F.col("close")).try_cast("double").alias("price"),
                    "volume"))


def daily_prices(normalized: DataFrame) -> DataFrame:
    """One price per (ticker, day), from the newest file holding that day (later files revise)."""
    pick = F.max_by(F.struct("price", "volume", "source_key"), F.struct("fetched_at", "source_key"))
    return (normalized.groupBy("ticker", F.col("timestamp").alias("date")).agg(pick.alias("_r"))
            .select("ticker", "date", "_r.price", "_r.volume", "_r.source_key"))


def strict_mean(value: str, w: Window, n: int) -> Column:
    """Mean of the last ``n`` rows, NULL until ``n`` rows with non-NULL values fill the frame."""
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))


def sma_strict(prices: DataFrame, windows: tuple[int, ...] = (7, 50)) -> DataFrame:
    """Strict trailing means of the daily price, one row per (ticker, date, window)."""
    w = Window.partitionBy("ticker").orderBy("date")
    wide = prices.select("ticker", "date", "price",
                         *[strict_mean("price", w, n).alias(f"_sma_{n}") for n in windows])
    return wide.select("ticker", "date", F.explode(F.array(*[
        F.struct(F.lit(n).alias("window"), F.col(f"_sma_{n}").alias("sma")) for n in windows])).alias("s"),
        "price").select("ticker", "date", "s.window", "price", "s.sma")


def daily_features(prices: DataFrame, window: int = 7) -> DataFrame:
    """The daily feature table: price series with its strict 7-day average."""
    w = Window.partitionBy("ticker").orderBy("date")
    return prices.select("ticker", F.col("date").alias("timestamp"), "price", "volume", "date",
                         strict_mean("price", w, window).alias(f"sma_{window}"))


def trend_regime(features: DataFrame, sma: str = "sma_7") -> DataFrame:
    """BULLISH when price is above its average, else BEARISH (ties and NULLs included)."""
    bull = F.coalesce(F.col("price") > F.col(sma), F.lit(False))
    return features.select(
        "ticker", "date", "price", sma,
        F.when(bull, "BULLISH").otherwise("BEARISH").alias("regime"),
        F.when(bull, "BUY/HOLD").otherwise("SELL/STAY OUT").alias("action"))


def regime_flips(trend: DataFrame) -> DataFrame:
    """Days whose regime differs from the previous day's; a ticker's first day flips from ''."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("regime", 1, "").over(w)
    return (trend.select("ticker", "date", "price", "sma_7", prev.alias("from_regime"),
                         F.col("regime").alias("to_regime"))
            .where(F.col("from_regime") != F.col("to_regime")))


def regime_watch(trend: DataFrame, state: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Advance the watchdog over new daily rows; return (alerts, new state).

    ``state`` holds per ticker: regime, since (date of its last alert),
    last_date and alerts. Rows at or before a ticker's ``last_date`` are
    ignored, so replaying a day never repeats an alert.
    """
    spark = trend.sparkSession
    if state is None:
        state = spark.createDataFrame([], "ticker string, regime string, since timestamp, "
                                          "last_date timestamp, alerts bigint")
    s = state.select("ticker", F.col("regime").alias("_s_regime"), F.col("since").alias("_s_since"),
                     F.col("last_date").alias("_s_last"), F.col("alerts").alias("_s_alerts"))
    fresh = (trend.join(s, "ticker", "left")
             .where(F.col("_s_last").isNull() | (F.col("date") > F.col("_s_last"))))
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.coalesce(F.lag("regime").over(w), F.col("_s_regime"), F.lit(""))
    marked = fresh.withColumn("from_regime", prev).withColumn("_flip", F.col("from_regime") != F.col("regime"))
    alerts = marked.where("_flip").select("ticker", "date", "price", "sma_7", "from_regime",
                                          F.col("regime").alias("to_regime"))
    advanced = marked.groupBy("ticker").agg(
        F.max_by("regime", "date").alias("regime"),
        F.max(F.when(F.col("_flip"), F.col("date"))).alias("_since"),
        F.max("date").alias("last_date"),
        F.count_if("_flip").alias("_n"),
        F.first("_s_since").alias("_s_since"), F.first("_s_alerts").alias("_s_alerts"))
    advanced = advanced.select(
        "ticker", "regime", F.coalesce("_since", "_s_since").alias("since"), "last_date",
        (F.coalesce(F.col("_s_alerts"), F.lit(0)) + F.col("_n")).alias("alerts"))
    untouched = state.join(advanced.select("ticker"), "ticker", "left_anti")
    return alerts, untouched.unionByName(advanced)


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Per clean ticker, the price of its newest quote (ties: greatest quote_id)."""
    return (quotes.groupBy(clean_ticker("ticker").alias("ticker"))
            .agg(F.max_by("price", F.struct("quoted_at", "quote_id")).alias("quote")))


def quote_regime(sma50: DataFrame, quotes: DataFrame) -> DataFrame:
    """Latest quote against the latest strict 50-day average; a NULL or zero quote uses the last price."""
    last = (sma50.groupBy("ticker").agg(F.max_by(F.struct("date", "price", "sma"), "date").alias("_r"))
            .select("ticker", "_r.date", F.col("_r.price").alias("_price"), F.col("_r.sma").alias("sma_50")))
    joined = last.join(latest_quotes(quotes), "ticker", "left")
    used = F.when(F.col("quote").isNull() | (F.col("quote") == 0), F.col("_price")).otherwise(F.col("quote"))
    bull = F.coalesce(F.col("used_price") > F.col("sma_50"), F.lit(False))
    return (joined.withColumn("used_price", used)
            .select("ticker", "date", "sma_50", "quote", "used_price",
                    F.when(bull, "BULLISH").otherwise("BEARISH").alias("regime")))


def vendor_revisions(normalized: DataFrame, prices: DataFrame) -> DataFrame:
    """Days held by two or more files with two or more distinct prices, beside the price finally used."""
    per_day = normalized.groupBy("ticker", F.col("timestamp").alias("date")).agg(
        F.count_distinct("source_key").alias("files"),
        F.count_distinct("price").alias("_prices"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    revised = per_day.where((F.col("files") >= 2) & (F.col("_prices") >= 2)).drop("_prices")
    return revised.join(prices.select("ticker", "date", F.col("price").alias("final_price")),
                        ["ticker", "date"], "left")
