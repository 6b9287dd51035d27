"""Moving-average trend strategy over daily prices: positions, equity, buy-and-hold and the sweep.

Every (ticker, window) pair is one window partition; the row loop of a
single-series backtest becomes running aggregates (``last`` with
``ignorenulls`` for the held position, ``product`` for the balance).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOWS = (7, 20, 50, 200)


def price_series(prices: DataFrame) -> DataFrame:
    """The rows with a price, which the strategy trades on."""
    return prices.where(F.col("price").isNotNull()).select("ticker", "date", "price")


def kept_rows(series: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Per ticker, window and day after warm-up: price and the strict mean rounded to 8 places."""
    w = Window.partitionBy("ticker").orderBy("date")
    n = F.row_number().over(w)
    wide = series.select("ticker", "date", "price", *[
        F.when(n >= k, F.round(F.avg("price").over(w.rowsBetween(-(k - 1), 0)), 8)).alias(f"_sma_{k}")
        for k in windows])
    long = wide.select("ticker", "date", "price", F.explode(F.array(*[
        F.struct(F.lit(k).alias("window"), F.col(f"_sma_{k}").alias("sma")) for k in windows])).alias("s"))
    return (long.select("ticker", F.col("s.window").alias("window"), "date", "price", F.col("s.sma").alias("sma"))
            .where(F.col("sma").isNotNull()))


def _by_window() -> Window:
    return Window.partitionBy("ticker", "window").orderBy("date")


def period_returns(kept: DataFrame) -> DataFrame:
    """Return from one kept day to the next; NULL on the first kept day of a (ticker, window)."""
    prev = F.lag("price").over(_by_window())
    return kept.select("ticker", "window", "date", "price", "sma", (F.try_divide("price", prev) - 1).alias("period_return"))


def strategy_positions(kept: DataFrame) -> DataFrame:
    """Long (1) or flat (0): flat on the first kept day, then by price against the mean, ties hold."""
    w = _by_window()
    first = F.row_number().over(w) == 1
    target = (F.when(first, F.lit(0))
              .when(F.col("price") > F.col("sma"), F.lit(1))
              .when(F.col("price") < F.col("sma"), F.lit(0)))
    held = F.last(target, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return kept.select("ticker", "window", "date", "price", "sma", held.cast("int").alias("position"))


def strategy_equity(positions: DataFrame, initial: float = 10000.0, fee_rate: float = 0.001) -> DataFrame:
    """Running balance and trade count: a long day earns the price change, a position change pays the fee."""
    w = _by_window()
    prev_pos = F.lag("position").over(w)
    prev_price = F.lag("price").over(w)
    step = F.when(prev_pos == 1, 1 + (F.try_divide("price", prev_price) - 1)).otherwise(F.lit(1.0))
    changed = F.coalesce(F.col("position") != prev_pos, F.lit(False))
    factor = step * F.when(changed, F.lit(1 - fee_rate)).otherwise(F.lit(1.0))
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    staged = positions.select("ticker", "window", "date", "position",
                              factor.alias("_factor"), changed.cast("int").alias("_trade"))
    return staged.select("ticker", "window", "date", "position",
                         (F.lit(initial) * F.product("_factor").over(running)).alias("balance"),
                         F.sum("_trade").over(running).cast("int").alias("trades"))


def buy_and_hold(series: DataFrame, initial: float = 10000.0) -> DataFrame:
    """10,000 grown by last over first price of the whole series, without fees."""
    agg = series.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min_by("price", "date").alias("first_price"), F.max_by("price", "date").alias("last_price"))
    return agg.withColumn("buy_and_hold", F.try_divide(F.lit(initial) * F.col("last_price"), F.col("first_price")))


def strategy_backtest(equity: DataFrame, hold: DataFrame, windows: tuple[int, ...] = WINDOWS,
                      initial: float = 10000.0) -> DataFrame:
    """Final balance and trades per ticker and window beside buy-and-hold; short series keep a row."""
    final = (equity.groupBy("ticker", "window")
             .agg(F.max_by(F.struct("balance", "trades"), "date").alias("_r"))
             .select("ticker", "window", F.col("_r.balance").alias("_bal"), F.col("_r.trades").alias("_tr")))
    grid = hold.select("ticker", "buy_and_hold", F.explode(F.array(*[F.lit(k) for k in windows])).alias("window"))
    return (grid.join(final, ["ticker", "window"], "left")
            .select("ticker", "window", F.coalesce("_bal", F.lit(initial)).alias("final_balance"),
                    F.coalesce("_tr", F.lit(0)).cast("int").alias("trades"), "buy_and_hold"))


def walk_forward_backtest(equity: DataFrame, initial: float = 10000.0, fee_rate: float = 0.001) -> DataFrame:
    """Each month trade the window with the greatest balance until then; one row per ticker and traded month.

    Balances are compared at 4 places, ties go to the shortest window. Changing to a window that stands otherwise
    than the one traded before costs the fee. Only month ends reach the windows over a ticker's history.
    """
    month_ends = equity.groupBy("ticker", "window", F.trunc("date", "month").alias("month")).agg(
        F.max_by(F.struct("balance", "position"), "date").alias("end"))
    before = F.lag("end").over(Window.partitionBy("ticker", "window").orderBy("month"))
    rivals = month_ends.withColumn("before", before).where("before is not null")
    chosen = rivals.groupBy("ticker", "month").agg(
        F.max_by(F.struct("window", "before", "end"), F.struct(F.round("before.balance", 4), -F.col("window"))).alias("c")).select("ticker", "month", "c.*")
    by_month = Window.partitionBy("ticker").orderBy("month")
    stood = F.coalesce(F.lag("end.position").over(by_month), F.lit(0))
    fee = F.when(F.col("before.position") != stood, 1 - fee_rate).otherwise(1.0)
    factors = chosen.select("ticker", "month", "window", (F.col("end.balance") / F.col("before.balance") * fee).alias("factor"))
    total = F.product("factor").over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    return factors.select("ticker", "month", "window", (initial * total).alias("balance"))
