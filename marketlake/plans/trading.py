"""Trading queries and jobs: signal classification, the ledger replay, portfolios and the trade log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import AS_OF, schemas
from marketlake.functions import as_of_literal, py_round
from marketlake.operators import ledger, portfolio, signals
from marketlake.plans.common import gold_all, silver
from marketlake.plans.hourly import CLEAN_BARS_SQL, LATEST_SIGNALS_SQL
from marketlake.session import prepare, run_folder
from marketlake.sources import tables
from marketlake.sources.store import exists


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return tables.load(spark, data_dir, name)


def _fold_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    accounts = _t(spark, data_dir, "accounts")
    folded = ledger.foldable_signals(_t(spark, data_dir, "trade_signals"), accounts)
    state = ledger.starting_state(accounts, _t(spark, data_dir, "portfolios"))
    return folded, state


def classify_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered signals, cleaned and classified as BUY, SELL, hold or invalid."""
    return ledger.classify_signals(_t(spark, data_dir, "trade_signals"))


def filter_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's clean ticker list, or all tickers."""
    return ledger.filter_tickers(_t(spark, data_dir, "accounts"))


def actionable_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buys of tickers not held and sells of tickers held, against stored holdings."""
    return ledger.actionable_signals(_t(spark, data_dir, "trade_signals"), _t(spark, data_dir, "accounts"),
                                     _t(spark, data_dir, "portfolios"))


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of every account's signal feed: one decision row per signal."""
    return ledger.trade_ledger(*_fold_inputs(spark, data_dir))


def sale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proceeds and profit of every sale in the replayed feed."""
    return ledger.sale_results(*_fold_inputs(spark, data_dir))


def skipped_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every replayed signal that led to no trade, with the reason."""
    return ledger.skipped_signals(ledger.trade_ledger(*_fold_inputs(spark, data_dir)))


def ledger_closing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's cash, holdings and trade count after its feed."""
    return ledger.closing_state(*_fold_inputs(spark, data_dir)).select(
        "session_id", "cash", "positions", "total_trades")


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account value after every trading run."""
    return ledger.equity_curve(*_fold_inputs(spark, data_dir))


def portfolio_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's saved state, or a seeded one."""
    state = ledger.starting_state(_t(spark, data_dir, "accounts"), _t(spark, data_dir, "portfolios"))
    return state.select("session_id", "cash", "positions", "total_trades", "created_at", "updated_at", "seeded")


def mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved portfolios valued at the latest clean closes (or at cost)."""
    closes = portfolio.latest_closes(silver(spark, data_dir))
    return portfolio.mark_to_market(_t(spark, data_dir, "portfolios"), closes)


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account cash, total value, open positions, trades and total profit."""
    state = ledger.starting_state(_t(spark, data_dir, "accounts"), _t(spark, data_dir, "portfolios"))
    valued = portfolio.mark_to_market(_t(spark, data_dir, "portfolios"),
                                      portfolio.latest_closes(silver(spark, data_dir)))
    return portfolio.portfolio_summary(state, valued)


def lookup_portfolio(spark: SparkSession, data_dir: str, session_id: str = "default") -> DataFrame:
    """The saved state of one account, without seeding."""
    return portfolio.lookup_portfolio(_t(spark, data_dir, "portfolios"), session_id)


def recent_trades(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Each account's newest trade-log rows, newest first."""
    return portfolio.recent_trades(_t(spark, data_dir, "trade_log"), limit)


def account_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account fills, buys, sells, realised profit and retried writes."""
    return portfolio.account_trade_stats(_t(spark, data_dir, "trade_log"))


def trade_log_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six validation counts over the trade log."""
    return portfolio.trade_log_check(_t(spark, data_dir, "trade_log"))


def portfolio_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings where saved positions and the trade log disagree."""
    return portfolio.portfolio_reconcile(_t(spark, data_dir, "portfolios"), _t(spark, data_dir, "trade_log"))


def dry_run_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the latest signals it would trade; nothing is written."""
    snapshot = signals.latest_signals(gold_all(spark, data_dir))
    return ledger.dry_run_signals(snapshot, _t(spark, data_dir, "accounts"))


def append_trade_log(spark: SparkSession, fills: DataFrame, log_path: str) -> DataFrame:
    """Append fills whose trade_id is not in the log yet; earlier rows stay. Returns the appended rows."""
    fills = fills.select(*schemas.TRADE_LOG.fieldNames())
    if exists(spark, log_path):
        known = spark.read.schema(schemas.TRADE_LOG).parquet(log_path).select("trade_id")
        new = fills.join(known, "trade_id", "left_anti")
    else:
        new = fills
    staged = f"{log_path}_batch"
    new.write.mode("overwrite").parquet(staged)
    appended = spark.read.schema(schemas.TRADE_LOG).parquet(staged)
    appended.write.mode("append").parquet(log_path)
    return spark.read.schema(schemas.TRADE_LOG).parquet(staged)


def trade_log_append(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Append every fill of the ledger replay to the trade log (starting from the stored log)."""
    if log_path is None:
        log_path = f"{run_folder(spark, 'trade_log')}/trade_log"
        _t(spark, data_dir, "trade_log").select(*schemas.TRADE_LOG.fieldNames()).write.parquet(log_path)
    fills = ledger.fills_to_trade_log(ledger.trade_ledger(*_fold_inputs(spark, data_dir)))
    return append_trade_log(spark, fills, log_path)


def paper_trading_run(spark: SparkSession, data_dir: str, out_folder: str | None = None,
                      dry_run: bool = False, as_of: str = AS_OF) -> DataFrame:
    """Trading job for all accounts: trade the feed, append fills, save state, report account values.

    One replay per account produces both the decisions and the closing state;
    it is written once and every output is read from that copy. In dry-run
    mode it returns the would-be decisions and writes nothing.
    """
    folded, state = _fold_inputs(spark, data_dir)
    if dry_run:
        return ledger.trade_ledger(folded, state)
    folder = out_folder or run_folder(spark, "paper_trading")
    ledger.replay_all(folded, state).write.mode("overwrite").parquet(f"{folder}/replay")
    replayed = spark.read.parquet(f"{folder}/replay")
    decided = replayed.where(F.col("kind") == "decision").select(*ledger.DECISION_COLUMNS)
    closed = replayed.where(F.col("kind") == "closing").select(*ledger.CLOSING_COLUMNS)
    append_trade_log(spark, ledger.fills_to_trade_log(decided), f"{folder}/trade_log")
    decided.where(~F.col("outcome").isin("bought", "sold")).write.mode("overwrite").parquet(f"{folder}/skipped")
    portfolio.saved_state(closed, state, as_of_literal(as_of)).write.mode("overwrite").parquet(f"{folder}/portfolios")
    return closed.select(
        "session_id",
        py_round(F.col("cash"), 2).alias("cash"),
        F.col("last_run_value").alias("total_value"),
        F.size("positions").cast("int").alias("open_positions"),
        "total_trades",
        (F.col("last_run_value") - F.col("initial_cash")).alias("_pnl"),
    ).withColumn("total_pnl", py_round(F.col("_pnl"), 2)).drop("_pnl")


# Expected-result SQL (DuckDB, raw tables registered as views under their names), used by the tests.

CLASSIFY_SIGNALS_SQL = """
WITH u AS (SELECT DISTINCT ON (signal_id) * FROM trade_signals),
c AS (SELECT signal_id, session_id, run_at, upper(trim(ticker)) AS ticker, upper(trim(signal)) AS signal, close FROM u)
SELECT *, CASE WHEN ticker IS NULL OR ticker = '' OR close IS NULL OR isnan(close) OR close <= 0
               THEN 'invalid_price_or_ticker'
               WHEN signal IN ('BUY', 'SELL') THEN signal ELSE 'signal_is_hold' END AS status
FROM c
"""

FILTER_TICKERS_SQL = """
WITH items AS (
  SELECT DISTINCT session_id, upper(trim(t)) AS ticker
  FROM accounts, unnest(string_split(coalesce(tickers, ''), ',')) AS x(t)
  WHERE upper(trim(t)) <> '')
SELECT session_id, ticker, FALSE AS all_tickers FROM items
UNION ALL
SELECT session_id, NULL AS ticker, TRUE AS all_tickers FROM accounts
WHERE session_id NOT IN (SELECT session_id FROM items)
"""

PORTFOLIO_STATE_SQL = """
SELECT a.session_id,
       CASE WHEN p.session_id IS NULL THEN a.initial_cash ELSE p.cash END AS cash,
       CASE WHEN p.session_id IS NULL THEN [] ELSE p.positions END AS positions,
       CASE WHEN p.session_id IS NULL THEN 0 ELSE p.total_trades END AS total_trades,
       CASE WHEN p.session_id IS NULL THEN a.created_at ELSE p.created_at END AS created_at,
       CASE WHEN p.session_id IS NULL THEN NULL ELSE p.updated_at END AS updated_at,
       p.session_id IS NULL AS seeded
FROM accounts a LEFT JOIN portfolios p USING (session_id)
"""

LOOKUP_PORTFOLIO_SQL = "SELECT * FROM portfolios WHERE session_id = 'default'"

RECENT_TRADES_SQL = """
SELECT session_id, CAST(row_number() OVER (PARTITION BY session_id ORDER BY "timestamp" DESC, trade_id) AS INTEGER) AS rank,
       trade_id, ticker, action, quantity, price, notional, signal, pnl, "timestamp"
FROM trade_log
QUALIFY rank <= 50
"""

ACCOUNT_TRADE_STATS_SQL = """
WITH f AS (SELECT session_id, ticker, action, quantity, price, notional, signal, pnl, "timestamp", count(*) AS copies
           FROM trade_log GROUP BY ALL)
SELECT session_id, sum(copies) AS rows, count(*) AS fills,
       count(*) FILTER (WHERE action = 'BUY') AS buys, count(*) FILTER (WHERE action = 'SELL') AS sells,
       CAST(round(CAST(coalesce(sum(pnl) FILTER (WHERE action = 'SELL'), 0) AS DECIMAL(38,18)), 2) AS DOUBLE) AS realized_pnl,
       count(*) FILTER (WHERE action = 'SELL' AND pnl > 0) AS winning_sells,
       sum(copies) - count(*) AS retried_rows, min("timestamp") AS first_trade, max("timestamp") AS last_trade
FROM f GROUP BY session_id
"""

TRADE_LOG_CHECK_SQL = """
SELECT 'retried_fill' AS "check",
       (SELECT count(*) FROM trade_log) - (SELECT count(*) FROM (SELECT DISTINCT session_id, ticker, action, quantity,
        price, notional, signal, pnl, "timestamp" FROM trade_log)) AS violations
UNION ALL SELECT 'bad_action', count(*) FILTER (WHERE action NOT IN ('BUY', 'SELL')) FROM trade_log
UNION ALL SELECT 'notional_mismatch', count(*) FILTER (WHERE abs(notional - quantity * price) > 0.0051) FROM trade_log
UNION ALL SELECT 'buy_with_pnl', count(*) FILTER (WHERE action = 'BUY' AND pnl <> 0) FROM trade_log
UNION ALL SELECT 'non_positive_amount', count(*) FILTER (WHERE quantity <= 0 OR price <= 0) FROM trade_log
UNION ALL SELECT 'signal_differs', count(*) FILTER (WHERE signal <> action) FROM trade_log
"""

PORTFOLIO_RECONCILE_SQL = """
WITH last AS (
  SELECT session_id, ticker, action, quantity FROM trade_log
  QUALIFY row_number() OVER (PARTITION BY session_id, ticker ORDER BY "timestamp" DESC, trade_id DESC) = 1),
logged AS (SELECT session_id, ticker, CASE WHEN action = 'BUY' THEN quantity END AS logged_qty FROM last),
stored AS (SELECT session_id, p.ticker AS ticker, p.qty AS stored_qty
           FROM (SELECT session_id, unnest(positions) AS p FROM portfolios))
SELECT coalesce(s.session_id, l.session_id) AS session_id, coalesce(s.ticker, l.ticker) AS ticker,
       s.stored_qty, l.logged_qty
FROM stored s FULL OUTER JOIN logged l ON s.session_id = l.session_id AND s.ticker = l.ticker
WHERE (s.stored_qty IS NULL) <> (l.logged_qty IS NULL)
   OR (s.stored_qty IS NOT NULL AND l.logged_qty IS NOT NULL AND abs(s.stored_qty - l.logged_qty) > 1e-8)
"""

_PASSING_SQL = f"""
WITH c AS ({CLASSIFY_SIGNALS_SQL}), f AS ({FILTER_TICKERS_SQL})
SELECT c.* FROM c WHERE EXISTS (SELECT 1 FROM f WHERE f.session_id = c.session_id
                                AND (f.all_tickers OR f.ticker = c.ticker))
"""

ACTIONABLE_SIGNALS_SQL = f"""
WITH p AS ({_PASSING_SQL}),
held AS (SELECT session_id, unnest(positions).ticker AS ticker FROM portfolios)
SELECT signal_id, session_id, run_at, ticker, status AS action FROM p
WHERE (status = 'BUY' AND NOT EXISTS (SELECT 1 FROM held h WHERE h.session_id = p.session_id AND h.ticker = p.ticker))
   OR (status = 'SELL' AND EXISTS (SELECT 1 FROM held h WHERE h.session_id = p.session_id AND h.ticker = p.ticker))
"""

_LATEST_CLOSES_SQL = f"""
SELECT ticker, close FROM ({CLEAN_BARS_SQL})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY "timestamp" DESC) = 1
"""

MARK_TO_MARKET_SQL = f"""
WITH c AS ({_LATEST_CLOSES_SQL}),
x AS (SELECT session_id, unnest(positions) AS p FROM portfolios),
v AS (SELECT x.session_id, sum(x.p.qty * coalesce(c.close, x.p.avg_cost)) AS pv,
             count(*) FILTER (WHERE c.close IS NULL) AS at_cost
      FROM x LEFT JOIN c ON c.ticker = x.p.ticker GROUP BY x.session_id)
SELECT pf.session_id, pf.cash, coalesce(v.pv, 0.0) AS positions_value,
       CAST(printf('%.2f', pf.cash + coalesce(v.pv, 0.0)) AS DOUBLE) AS total_value,
       CAST(coalesce(v.at_cost, 0) AS INTEGER) AS positions_at_cost
FROM portfolios pf LEFT JOIN v USING (session_id)
"""

PORTFOLIO_SUMMARY_SQL = f"""
WITH s AS ({PORTFOLIO_STATE_SQL}), m AS ({MARK_TO_MARKET_SQL}),
j AS (SELECT s.session_id, CAST(printf('%.2f', s.cash) AS DOUBLE) AS cash,
             CASE WHEN s.seeded THEN CAST(printf('%.2f', s.cash) AS DOUBLE) ELSE m.total_value END AS total_value,
             CAST(len(s.positions) AS INTEGER) AS open_positions, s.total_trades, a.initial_cash
      FROM s LEFT JOIN m USING (session_id) JOIN accounts a USING (session_id))
SELECT session_id, cash, total_value, open_positions, total_trades,
       CAST(printf('%.2f', total_value - initial_cash) AS DOUBLE) AS total_pnl
FROM j
"""

DRY_RUN_SIGNALS_SQL = f"""
WITH l AS ({LATEST_SIGNALS_SQL}), f AS ({FILTER_TICKERS_SQL})
SELECT DISTINCT f.session_id, l.ticker, l.signal_composite
FROM f JOIN l ON f.all_tickers OR f.ticker = l.ticker
"""
