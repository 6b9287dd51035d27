"""Technical indicators over per-ticker trailing row windows (gold features).

Frames count rows, not time: a frame of n rows is the current row and up to
n - 1 preceding rows of the same ticker, fewer at its start, and gaps are
never filled. Later columns read the rounded earlier ones, as the stored
gold table does. All window expressions share one partitioning and order,
so the whole chain runs behind a single shuffle and sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import AS_OF, schemas
from marketlake.functions.columns import PRICE_UNITS
from marketlake.functions import as_of_literal, half_up_quotient, price_units, units_to_price
from marketlake.operators import series

# Rows of look-back the deepest column needs (the 50-row average); the MACD
# signal cross needs 34 and everything else less.
WARMUP_ROWS = 49


#: Closes are summed in units of 1e-12, so many times finer than price units.
FINER = 10_000
#: Price units in a hundredth.
HUNDREDTH = PRICE_UNITS // 100


class Frames:
    """Window specs for one partitioning of the bar series."""

    def __init__(self, partition: list[str], order: str = "timestamp"):
        self.partition = partition
        self.order = order
        self.w = Window.partitionBy(*partition).orderBy(order)

    def rows(self, n: int) -> Window:
        return self.w.rowsBetween(-(n - 1), 0)

    def running(self) -> Window:
        return self.w.rowsBetween(Window.unboundedPreceding, 0)


def trailing_count(n: int) -> Column:
    """Rows in a trailing frame of ``n``: fewer at the start of the partition."""
    return F.least(F.col("_rn"), F.lit(n).cast("long"))


def close_parts() -> dict[str, Column]:
    """A close as whole hundredths and the rest in units of 1e-12, both integers, so that sums of each stay exact."""
    exact = F.col("close").cast("decimal(28,12)")
    return {"_hundredths": (exact * F.lit(100).cast("decimal(3,0)")).cast("long"),
            "_rest": ((exact % F.lit("0.01").cast("decimal(3,2)")) * F.lit(PRICE_UNITS * FINER).cast("decimal(13,0)")).cast("long")}


def mean_close(n: int, f: Frames) -> Column:
    """Mean close over the last ``n`` rows in 1e-8 units: unrounded closes are summed and the mean is rounded once, half-up.

    Each sum is a running total less the total ``n`` rows back, which costs O(1) per row. Hundredths are divided
    first and what is left of them together with the rests, so that long integers hold every step.
    """
    whole, rest = (F.col(c) - F.coalesce(F.lag(c, n).over(f.w), F.lit(0).cast("long")) for c in ("_cum_hundredths", "_cum_rest"))
    count = trailing_count(n)
    left = (whole % count) * (HUNDREDTH * FINER) + rest
    return F.call_function("div", whole, count) * HUNDREDTH + half_up_quotient(left, count * FINER)


def _level_running(f: Frames) -> dict[str, Column]:
    c = F.col("close")
    return {
        "_rn": F.row_number().over(f.w).cast("long"),
        "_cum_hundredths": F.sum("_hundredths").over(f.running()),
        "_cum_rest": F.sum("_rest").over(f.running()),
        "_u_delta": F.coalesce(F.col("_u_close") - F.lag("_u_close").over(f.w), F.lit(0).cast("long")),
        "_sd_20": F.stddev_samp(c).over(f.rows(20)),
        "volatility_20": F.round(F.stddev_samp("close_pct_change").over(f.rows(20)), 6),
        "_vol_mean": F.avg("volume").over(f.rows(20)),
        "_vol_sd": F.stddev_samp("volume").over(f.rows(20)),
        "_pv_run": F.sum(c * F.col("volume")).over(f.running()),
        "_v_run": F.sum("volume").over(f.running()),
    }


def _level_moving_averages(f: Frames) -> dict[str, Column]:
    gain = F.when(F.col("_u_delta") > 0, F.col("_u_delta")).otherwise(F.lit(0).cast("long"))
    loss = F.when(F.col("_u_delta") < 0, -F.col("_u_delta")).otherwise(F.lit(0).cast("long"))
    return {
        "_u_sma_5": mean_close(5, f),
        "_u_sma_20": mean_close(20, f),
        "_u_sma_50": mean_close(50, f),
        # The 12- and 26-row MACD legs are simple means, as in the stored gold layout.
        "_u_ema_12": mean_close(12, f),
        "_u_ema_26": mean_close(26, f),
        # Sums of gains and losses over the same 14 rows: their ratio equals the ratio of the means.
        "_gain_sum": F.sum(gain).over(f.rows(14)),
        "_loss_sum": F.sum(loss).over(f.rows(14)),
    }


def _level_bands(pv_offset: Column, v_offset: Column) -> dict[str, Column]:
    s1 = pv_offset + F.coalesce(F.col("_pv_run"), F.lit(0.0))
    s2 = v_offset + F.coalesce(F.col("_v_run"), F.lit(0.0))
    averages = {name: units_to_price(F.col(f"_u_{name}")) for name in ("sma_5", "sma_20", "sma_50", "ema_12", "ema_26")}
    return {
        **averages,
        "_u_macd_line": F.col("_u_ema_12") - F.col("_u_ema_26"),
        "bb_upper": F.round(units_to_price(F.col("_u_sma_20")) + F.col("_sd_20") * 2, 8),
        "bb_lower": F.round(units_to_price(F.col("_u_sma_20")) - F.col("_sd_20") * 2, 8),
        "volume_avg_20": F.round(F.col("_vol_mean"), 2),
        "volume_z_20": F.when(F.col("_vol_sd") > 0,
                              F.round((F.col("volume") - F.col("_vol_mean")) / F.col("_vol_sd"), 4))
                        .otherwise(F.lit(0.0)),
        "vwap": F.when(s2 != 0, F.round(s1 / s2, 8)),
    }


def _level_signal_lines(f: Frames) -> dict[str, Column]:
    up, lo, sma = F.col("bb_upper"), F.col("bb_lower"), F.col("sma_20")
    return {
        "macd_line": units_to_price(F.col("_u_macd_line")),
        "_macd_sum": F.sum("_u_macd_line").over(f.rows(9)),
        "_prev_sma_5": F.lag("sma_5").over(f.w),
        "_prev_sma_20": F.lag("sma_20").over(f.w),
        "_prev_macd_line": units_to_price(F.lag("_u_macd_line").over(f.w)),
        "bb_width": F.when(sma != 0, F.round((up - lo) / sma, 6)),
        "bb_pct_b": F.when(up != lo, F.round((F.col("close") - lo) / (up - lo), 4)),
    }


def _level_macd_signal(f: Frames) -> dict[str, Column]:
    """The 9-row MACD signal line now and on the previous row, in price units."""
    return {
        "_u_macd_signal": half_up_quotient(F.col("_macd_sum"), trailing_count(9)),
        "_u_prev_macd_signal": F.when(F.col("_rn") > 1, half_up_quotient(F.lag("_macd_sum").over(f.w), F.least(F.col("_rn") - 1, F.lit(9).cast("long")))),
    }


def _level_oscillators(f: Frames) -> dict[str, Column]:
    g, lo = F.col("_gain_sum").cast("double"), F.col("_loss_sum").cast("double")
    return {
        "macd_signal": units_to_price(F.col("_u_macd_signal")),
        "macd_hist": units_to_price(F.col("_u_macd_line") - F.col("_u_macd_signal")),
        "rsi_14": F.when(lo == 0, F.lit(100.0)).otherwise(F.round(100 - 100 / (1 + g / lo), 4)),
        "_prev_macd_signal": units_to_price(F.col("_u_prev_macd_signal")),
    }


def crossover(fast: str, slow: str) -> Column:
    """+1 when ``fast`` crosses above ``slow`` on this row, -1 when below, else 0 (NULL gives 0)."""
    a, b = F.col(fast), F.col(slow)
    pa, pb = F.col(f"_prev_{fast}"), F.col(f"_prev_{slow}")
    return (F.when((a > b) & (pa <= pb), F.lit(1))
            .when((a < b) & (pa >= pb), F.lit(-1))
            .otherwise(F.lit(0))).cast("tinyint")


def vote_columns(rsi_low: float = 30.0, rsi_high: float = 70.0,
                 band_low: float = 0.05, band_high: float = 0.95) -> dict[str, Column]:
    """The four indicator votes and the composite signal."""
    rsi, pct = F.col("rsi_14"), F.col("bb_pct_b")
    return {
        "signal_golden_cross": crossover("sma_5", "sma_20"),
        "signal_macd": crossover("macd_line", "macd_signal"),
        "signal_rsi": F.when(rsi < rsi_low, 1).when(rsi > rsi_high, -1).otherwise(0).cast("tinyint"),
        "signal_bb": F.when(pct <= band_low, 1).when(pct >= band_high, -1).otherwise(0).cast("tinyint"),
    }


def composite(vote_sum: Column, buy_at: int = 2, sell_at: int = -2) -> Column:
    return (F.when(vote_sum >= buy_at, F.lit("BUY"))
            .when(vote_sum <= sell_at, F.lit("SELL"))
            .otherwise(F.lit("HOLD")))


def _chain(df: DataFrame, f: Frames, running: dict[str, Column] | None, pv_offset: Column,
           v_offset: Column) -> DataFrame:
    out = df.withColumns({"_u_close": price_units("close"), **close_parts()}).withColumns(_level_running(f))
    if running:
        out = out.withColumns(running)
    out = out.withColumns(_level_moving_averages(f))
    out = out.withColumns(_level_bands(pv_offset, v_offset))
    out = out.withColumns(_level_signal_lines(f))
    out = out.withColumns(_level_macd_signal(f))
    out = out.withColumns(_level_oscillators(f))
    out = out.withColumns(vote_columns())
    vote_sum = (F.col("signal_golden_cross").cast("int") + F.col("signal_macd").cast("int")
                + F.col("signal_rsi").cast("int") + F.col("signal_bb").cast("int"))
    return out.withColumn("vote_sum", vote_sum).withColumn("signal_composite", composite(F.col("vote_sum")))


def indicators(silver: DataFrame, block_rows: int | None = None) -> DataFrame:
    """All indicator, vote and composite columns per silver bar (plus helper columns).

    With ``block_rows`` unset, the frames partition by ticker. With it set, each
    ticker's series is cut into blocks of that many rows carrying the
    ``WARMUP_ROWS`` previous rows, so a ticker holding a large share of all
    bars still spreads over many tasks; VWAP then adds the running totals of
    the earlier blocks. Both give the same values.
    """
    if not block_rows:
        return _chain(silver, Frames(["ticker"]), None, F.lit(0.0), F.lit(0.0))
    pos = series.add_positions(silver, "ticker", "timestamp")
    blocked = series.with_halo(pos, block_rows, WARMUP_ROWS)
    own = blocked.where(~F.col(series.HALO))
    offsets = series.block_offsets(
        own.withColumn("_pv", F.col("close") * F.col("volume")),
        "ticker", {"_pv_off": "_pv", "_v_off": "volume"})
    staged = blocked.join(offsets, ["ticker", series.BLOCK], "left")
    f = Frames(["ticker", series.BLOCK])
    # Halo rows only warm up the frames; they add nothing to the block's VWAP totals.
    own_volume = F.when(F.col(series.HALO), F.lit(None)).otherwise(F.col("volume"))
    running = {"_pv_run": F.sum(F.col("close") * own_volume).over(f.running()),
               "_v_run": F.sum(own_volume).over(f.running())}
    chain = _chain(staged, f, running, F.coalesce(F.col("_pv_off"), F.lit(0.0)),
                   F.coalesce(F.col("_v_off"), F.lit(0.0)))
    return chain.where(~F.col(series.HALO))


def gold_features(silver: DataFrame, as_of: str = AS_OF, block_rows: int | None = None) -> DataFrame:
    """The 34-column gold layout per silver bar."""
    return (indicators(silver, block_rows)
            .withColumn("gold_loaded_at", as_of_literal(as_of))
            .select(*schemas.GOLD_COLUMNS))
