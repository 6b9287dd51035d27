"""Signal views over gold rows: snapshots, changes, breadth, labels and point-in-time snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import series


def latest_per_ticker(gold: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each ticker's row with the greatest timestamp, projected to ``columns``.

    ``max_by`` over a struct aggregates with map-side partial results, so a
    hot ticker never gathers in one task.
    """
    cols = columns or schemas.SNAPSHOT_COLUMNS
    rest = [c for c in cols if c != "ticker"]
    return (gold.groupBy("ticker")
            .agg(F.max_by(F.struct(*rest), "timestamp").alias("_r"))
            .select("ticker", *[F.col(f"_r.{c}").alias(c) for c in rest]))


def latest_signals(gold: DataFrame) -> DataFrame:
    """The 12-column latest-signal snapshot, ordered by ticker."""
    return latest_per_ticker(gold).orderBy("ticker")


def filter_by_signal(snapshot: DataFrame, value: str | None) -> DataFrame:
    """Rows whose composite equals ``value`` (case-insensitive); any other value keeps all rows."""
    wanted = (value or "").strip().upper()
    if wanted in ("BUY", "SELL", "HOLD"):
        snapshot = snapshot.where(F.col("signal_composite") == wanted)
    return snapshot.orderBy("ticker")


def signal_summary_view(snapshot: DataFrame, full: bool = False) -> DataFrame:
    """The snapshot without ``bb_pct_b`` unless ``full``; absent columns are skipped."""
    cols = [c for c in schemas.SNAPSHOT_COLUMNS if full or c != "bb_pct_b"]
    return snapshot.select(*[c for c in cols if c in snapshot.columns])


def lookup_ticker(snapshot: DataFrame, ticker: str) -> DataFrame:
    """The snapshot row of one ticker, matched case-insensitively."""
    return snapshot.where(F.upper(F.col("ticker")) == ticker.strip().upper())


def signal_changes(gold: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Bars whose composite differs from the ticker's previous bar (``block_rows`` splits hot tickers)."""
    rows = gold.select("ticker", "timestamp", "close", F.col("signal_composite").alias("to_signal"))
    with_prev = series.neighbours(rows, "ticker", "timestamp", {"from_signal": ("to_signal", 1)}, block_rows)
    return (with_prev.select("ticker", "timestamp", "close", "from_signal", "to_signal")
            .where(F.col("from_signal").isNotNull() & (F.col("from_signal") != F.col("to_signal"))))


def signal_breadth(gold: DataFrame) -> DataFrame:
    """Per UTC hour: bars, distinct tickers and bars by composite signal."""
    per_ticker = (gold.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "ticker")
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.count_if(F.col("signal_composite") == "BUY").alias("_b"),
                       F.count_if(F.col("signal_composite") == "SELL").alias("_s"),
                       F.count_if(F.col("signal_composite") == "HOLD").alias("_h")))
    return per_ticker.groupBy("hour").agg(
        F.sum("_n").alias("bars"), F.count(F.lit(1)).alias("tickers"),
        F.sum("_b").alias("buy"), F.sum("_s").alias("sell"), F.sum("_h").alias("hold"))


def signal_distribution(gold: DataFrame) -> DataFrame:
    """Row count per (ticker, composite signal) pair that occurs."""
    return gold.groupBy("ticker", "signal_composite").agg(F.count(F.lit(1)).alias("rows"))


def signal_counts(gold: DataFrame) -> DataFrame:
    """Per ticker: rows, rows by composite and the first and last bar time."""
    return gold.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("signal_composite") == "BUY").alias("buy_rows"),
        F.count_if(F.col("signal_composite") == "SELL").alias("sell_rows"),
        F.count_if(F.col("signal_composite") == "HOLD").alias("hold_rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def _arrow(col: str):
    return F.when(F.col(col) > 0, "up").when(F.col(col) < 0, "dn").otherwise("flat")


def signal_labels(gold: DataFrame) -> DataFrame:
    """Display labels for each ticker's newest bar (zones, direction, arrows, change %)."""
    latest = latest_per_ticker(gold, ["ticker", "timestamp", "open", "close", "rsi_14", "macd_line",
                                      "macd_signal", "bb_pct_b", "signal_golden_cross", "signal_macd",
                                      "signal_rsi", "signal_bb", "signal_composite"])
    r = F.coalesce(F.col("rsi_14"), F.lit(0.0))
    p = F.col("bb_pct_b")
    band = (F.when(p.isNull(), F.lit("—"))
            .when(p >= 0.9, "Near Upper").when(p <= 0.1, "Near Lower")
            .otherwise(F.concat(F.lit("Mid ("), F.round(p * 100).cast("bigint").cast("string"), F.lit("%)"))))
    return latest.select(
        "ticker", "timestamp",
        F.coalesce(F.upper("signal_composite"), F.lit("HOLD")).alias("signal"),
        F.when(r < 30, "oversold").when(r > 70, "overbought").otherwise("neutral").alias("rsi_zone"),
        F.least(F.greatest(r, F.lit(0.0)), F.lit(100.0)).alias("rsi_bar"),
        band.alias("band_zone"),
        F.coalesce(F.col("macd_line") > F.col("macd_signal"), F.lit(False)).alias("macd_up"),
        _arrow("signal_golden_cross").alias("cross_arrow"),
        _arrow("signal_macd").alias("macd_arrow"),
        _arrow("signal_rsi").alias("rsi_arrow"),
        _arrow("signal_bb").alias("bb_arrow"),
        ((F.col("close") - F.col("open")) / F.col("open") * 100).alias("change_pct"),
    )


def asof_signal_snapshots(gold: DataFrame, first_run: str = "2025-01-01 01:00:00",
                          last_run: str = "2026-01-01 00:00:00", lookback_hours: int = 48,
                          block_rows: int | None = None) -> DataFrame:
    """For every hourly run, each ticker's newest gold row of the preceding ``lookback_hours``.

    A row at time t is the newest for the runs R with t < R <= min(next row's
    time, t + lookback), so each row expands to exactly the runs it serves
    and no join or per-run scan is needed.
    """
    rest = [c for c in schemas.SNAPSHOT_COLUMNS if c != "ticker"]
    gold = series.neighbours(gold.select("ticker", *rest), "ticker", "timestamp",
                             {"_next_ts": ("timestamp", -1)}, block_rows)
    t = F.col("timestamp")
    horizon = t + F.make_dt_interval(F.lit(0), F.lit(lookback_hours))
    stop = F.least(F.coalesce(F.col("_next_ts"), horizon), horizon)
    start = F.greatest(F.date_trunc("hour", t) + F.expr("INTERVAL 1 HOUR"), F.to_timestamp(F.lit(first_run)))
    end = F.least(F.date_trunc("hour", stop), F.to_timestamp(F.lit(last_run)))
    runs = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 HOUR")))
    return (gold.select("ticker", *rest, runs.alias("_runs"))
            .select(F.explode("_runs").alias("run_at"), "ticker", *rest))


VOTES = {"golden_cross": "signal_golden_cross", "macd": "signal_macd", "rsi": "signal_rsi", "bb": "signal_bb"}


def signal_forward_returns(gold: DataFrame, horizons: tuple[int, ...] = (1, 24, 168)) -> DataFrame:
    """Mean price change after each vote of every signal, ``horizons`` hours later, and the share of rises.

    A bar is sold at the ticker's first bar at or after the horizon. Each bar asks for that price at its due time;
    the answer lies in the same day or is the first close of the next day with bars. So windows cover one ticker's
    day, and only one row a day is ordered over a ticker's whole history. ``gold`` is read twice.
    """
    composite = F.when(F.col("signal_composite") == "BUY", 1).when(F.col("signal_composite") == "SELL", -1).otherwise(0)
    votes = F.struct(*(F.col(column).cast("int").alias(name) for name, column in VOTES.items()), composite.alias("composite"))
    bar = F.struct(F.col("timestamp").alias("at"), F.lit(0).alias("horizon_hours"))
    due = [F.struct((F.col("timestamp") + F.make_dt_interval(F.lit(0), F.lit(h))).alias("at"), F.lit(h).alias("horizon_hours")) for h in horizons]
    events = gold.select("ticker", "close", votes.alias("votes"), F.explode(F.array(bar, *due)).alias("e")).select("ticker", "close", "votes", "e.*")
    events = events.withColumn("day", F.date_trunc("day", "at")).withColumn("offered", F.when(F.col("horizon_hours") == 0, F.col("close")))

    days = events.groupBy("ticker", "day").agg(F.min_by("offered", F.when(F.col("offered").isNotNull(), F.col("at"))).alias("opening"))
    # Read backwards in time, so that the windows are running ones: the last price met is the next one offered.
    after = Window.partitionBy("ticker").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    later = days.select("ticker", "day", F.last("opening", ignorenulls=True).over(after).alias("later"))
    rest = Window.partitionBy("ticker", "day").orderBy(F.desc("at"), F.col("offered").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    asked = events.withColumn("same_day", F.last("offered", ignorenulls=True).over(rest)).where("horizon_hours > 0")
    sold = asked.join(later, ["ticker", "day"]).withColumn("exit", F.coalesce("same_day", "later")).where("exit is not null")

    change = F.col("exit") / F.col("close") - 1
    each = F.explode(F.array(*(F.struct(F.lit(s).alias("signal"), F.col(f"votes.{s}").alias("vote")) for s in [*VOTES, "composite"])))
    return sold.select("horizon_hours", change.alias("change"), each.alias("s")).groupBy("s.signal", "s.vote", "horizon_hours").agg(
        F.count(F.lit(1)).alias("bars"), F.avg("change").alias("mean_return"), F.avg((F.col("change") > 0).cast("double")).alias("up_share"))
