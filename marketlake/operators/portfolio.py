"""Portfolio state and trade-log views: valuation, summaries, history, statistics and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import py_round
from marketlake.operators.signals import latest_per_ticker

LOG_VALUE_COLUMNS = ["session_id", "ticker", "action", "quantity", "price", "notional", "signal", "pnl", "timestamp"]


def latest_closes(silver: DataFrame) -> DataFrame:
    """Per ticker, the close of its newest clean bar (map-side partial aggregate)."""
    return latest_per_ticker(silver, ["ticker", "close"])


def mark_to_market(portfolios: DataFrame, closes: DataFrame) -> DataFrame:
    """Value each portfolio at the latest close of every held ticker, or at cost without one."""
    held = portfolios.select("session_id", "cash", F.explode_outer("positions").alias("p"))
    priced = held.join(closes.select(F.col("ticker").alias("_t"), F.col("close").alias("_close")),
                       F.col("p.ticker") == F.col("_t"), "left")
    price = F.coalesce(F.col("_close"), F.col("p.avg_cost"))
    agg = priced.groupBy("session_id").agg(
        F.first("cash").alias("cash"),
        F.coalesce(F.sum(F.col("p.qty") * price), F.lit(0.0)).alias("positions_value"),
        F.count_if(F.col("p.ticker").isNotNull() & F.col("_close").isNull()).cast("int").alias("positions_at_cost"))
    return agg.select("session_id", "cash", "positions_value",
                      py_round(F.col("cash") + F.col("positions_value"), 2).alias("total_value"),
                      "positions_at_cost")


def portfolio_summary(state: DataFrame, valued: DataFrame) -> DataFrame:
    """Dashboard figures per account: cash, total value, open positions, trades and total P&L."""
    joined = state.join(valued.select("session_id", F.col("total_value").alias("_mtm")), "session_id", "left")
    cash2 = py_round(F.col("cash"), 2)
    total = F.when(F.col("seeded"), cash2).otherwise(F.col("_mtm"))
    out = joined.select("session_id", cash2.alias("cash"), total.alias("total_value"),
                        F.size("positions").cast("int").alias("open_positions"), "total_trades", "initial_cash")
    return out.select("session_id", "cash", "total_value", "open_positions", "total_trades",
                      py_round(F.col("total_value") - F.col("initial_cash"), 2).alias("total_pnl"))


def lookup_portfolio(portfolios: DataFrame, session_id: str = "default") -> DataFrame:
    """The saved state of one account, compared exactly; no row when it was never saved."""
    return portfolios.where(F.col("session_id") == F.lit(session_id))


def recent_trades(log: DataFrame, limit: int = 50) -> DataFrame:
    """Each account's newest ``limit`` log rows, ranked newest first.

    A ``row_number() <= k`` filter plans as a per-task group limit before the
    shuffle, so a busy account sends only its local top rows.
    """
    k = max(1, int(limit))
    w = Window.partitionBy("session_id").orderBy(F.col("timestamp").desc(), F.col("trade_id").asc())
    ranked = log.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("session_id", "rank", "trade_id", "ticker", "action", "quantity", "price",
                         "notional", "signal", "pnl", "timestamp")


def distinct_fills(log: DataFrame) -> DataFrame:
    """Log rows equal in every column but trade_id collapse to one fill, with their row count."""
    return log.groupBy(*LOG_VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"),
                                                 F.max("trade_id").alias("trade_id"))


def account_trade_stats(log: DataFrame) -> DataFrame:
    """Per account: log rows, fills, buys, sells, realised P&L, winning sells and retried rows."""
    fills = distinct_fills(log)
    sell = F.col("action") == "SELL"
    return fills.groupBy("session_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("fills"),
        F.count_if(F.col("action") == "BUY").alias("buys"),
        F.count_if(sell).alias("sells"),
        F.round(F.coalesce(F.sum(F.when(sell, F.col("pnl"))), F.lit(0.0)), 2).alias("realized_pnl"),
        F.count_if(sell & (F.col("pnl") > 0)).alias("winning_sells"),
        F.min("timestamp").alias("first_trade"),
        F.max("timestamp").alias("last_trade"),
    ).select("session_id", "rows", "fills", "buys", "sells", "realized_pnl", "winning_sells",
             (F.col("rows") - F.col("fills")).alias("retried_rows"), "first_trade", "last_trade")


TRADE_LOG_CHECKS = ["retried_fill", "bad_action", "notional_mismatch", "buy_with_pnl",
                    "non_positive_amount", "signal_differs"]


def trade_log_check(log: DataFrame) -> DataFrame:
    """Six validation counts over the trade log, one row per check.

    Every check reads only columns other than trade_id, so one aggregate over
    the distinct fills (weighted by their copies) gives all six.
    """
    n = F.col("_copies")
    q, p, a = F.col("quantity"), F.col("price"), F.col("action")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

    totals = distinct_fills(log).agg(
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("retried_fill"),
        rows_where(~a.isin("BUY", "SELL")).alias("bad_action"),
        rows_where(F.abs(F.col("notional") - q * p) > 0.0051).alias("notional_mismatch"),
        rows_where((a == "BUY") & (F.col("pnl") != 0)).alias("buy_with_pnl"),
        rows_where((q <= 0) | (p <= 0)).alias("non_positive_amount"),
        rows_where(F.col("signal") != a).alias("signal_differs"))
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("check"), F.col(c).cast("bigint").alias("violations"))
        for i, c in enumerate(TRADE_LOG_CHECKS)])).alias("r")).select("r.*").orderBy("_pos").drop("_pos")


def portfolio_reconcile(portfolios: DataFrame, log: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Holdings where the saved positions and the trade log's latest fills disagree."""
    last = (log.groupBy("session_id", "ticker")
            .agg(F.max_by(F.struct("action", "quantity"), F.struct("timestamp", "trade_id")).alias("_r")))
    logged = last.select("session_id", "ticker",
                         F.when(F.col("_r.action") == "BUY", F.col("_r.quantity")).alias("logged_qty"))
    stored = portfolios.select("session_id", F.explode("positions").alias("p")).select(
        "session_id", F.col("p.ticker").alias("ticker"), F.col("p.qty").alias("stored_qty"))
    both = stored.join(logged, ["session_id", "ticker"], "full_outer")
    s, lg = F.col("stored_qty"), F.col("logged_qty")
    differs = ((s.isNull() & lg.isNotNull()) | (s.isNotNull() & lg.isNull())
               | (s.isNotNull() & lg.isNotNull() & (F.abs(s - lg) > tolerance)))
    return both.where(differs).select("session_id", "ticker", "stored_qty", "logged_qty")


def saved_state(closing: DataFrame, previous: DataFrame, as_of_col) -> DataFrame:
    """Portfolio rows to save: cash, qty and avg_cost at 8 places, one whole row per account."""
    positions = F.transform("positions", lambda p: F.struct(
        p["ticker"].alias("ticker"), F.round(p["qty"], 8).alias("qty"), F.round(p["avg_cost"], 8).alias("avg_cost")))
    prev = previous.select("session_id", F.col("created_at").alias("_created"))
    return closing.join(prev, "session_id", "left").select(
        "session_id", F.round(F.col("cash"), 8).alias("cash"), positions.alias("positions"), "total_trades",
        F.col("_created").alias("created_at"), as_of_col.alias("updated_at"))


def portfolio_risk(state: DataFrame, valued: DataFrame, daily: DataFrame) -> DataFrame:
    """What each account's holdings would have lost on the worst twentieth of the days in the price history.

    ``daily`` holds one ``close`` per ticker and ``date``. ``var_95`` is the mildest loss of those days and
    ``expected_shortfall`` their mean; both are 0 without history. Results are summed per account and day before
    an account's days meet, so a group holds one number a day.
    """
    by_day = Window.partitionBy("ticker").orderBy("date")
    newest = F.last("close").over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    moves = daily.select("ticker", "date", (newest * (F.col("close") / F.lag("close").over(by_day) - 1)).alias("move")).where("move is not null")
    held = state.select("session_id", F.explode("positions").alias("p")).select("session_id", "p.ticker", "p.qty")
    results = held.join(moves, "ticker").groupBy("session_id", "date").agg(F.sum(F.col("qty") * F.col("move")).alias("result"))
    ordered = results.groupBy("session_id").agg(F.array_sort(F.collect_list("result")).alias("results"))
    worst = ordered.select("session_id", F.size("results").cast("bigint").alias("days"), F.expr("slice(results, 1, cast(ceil(size(results) / 20) as int))").alias("worst"))
    mean = F.aggregate("worst", F.lit(0.0), lambda total, x: total + x) / F.size("worst")
    losses = worst.select("session_id", "days", (-F.element_at("worst", -1)).alias("var_95"), (-mean).alias("expected_shortfall"))
    return (state.select("session_id").join(valued.select("session_id", "positions_value"), "session_id", "left").join(losses, "session_id", "left")
            .na.fill(0).select("session_id", "positions_value", "days", "var_95", "expected_shortfall"))
