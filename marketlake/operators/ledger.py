"""Paper-trading ledger: classify signals, apply ticker filters, replay them per account.

The fold is sequential within an account (every buy spends a share of the
cash left by the trades before it, rounded at each step), so it runs as one
grouped pandas function per account, cogrouped with that account's starting
state; accounts spread over all tasks. Everything around it (cleaning,
filtering, starting state, trade-log rows, summaries) is built-in Spark.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import clean_ticker

INVALID = "invalid_price_or_ticker"
HOLD = "signal_is_hold"

DECISION_SCHEMA = ("session_id string, signal_id bigint, run_at timestamp, ticker string, signal string, "
                   "outcome string, quantity double, price double, notional double, pnl double, cash_after double")
RUN_SCHEMA = ("session_id string, run_at timestamp, cash double, total_value double, open_positions int, "
              "total_trades bigint")
CLOSING_SCHEMA = ("session_id string, cash double, "
                  "positions array<struct<ticker:string,qty:double,avg_cost:double>>, total_trades bigint, "
                  "last_run_value double, initial_cash double")
DECISION_COLUMNS = ["session_id", "signal_id", "run_at", "ticker", "signal", "outcome", "quantity", "price",
                    "notional", "pnl", "cash_after"]
CLOSING_COLUMNS = ["session_id", "cash", "positions", "total_trades", "last_run_value", "initial_cash"]
# One pass emitting both: decision rows (closing columns NULL) and one closing row per account.
REPLAY_SCHEMA = ("kind string, session_id string, signal_id bigint, run_at timestamp, ticker string, "
                 "signal string, outcome string, quantity double, price double, notional double, pnl double, "
                 "cash_after double, cash double, positions array<struct<ticker:string,qty:double,avg_cost:double>>, "
                 "total_trades bigint, last_run_value double, initial_cash double")

# One trading job's pass: decision rows, and one state row per account as of its last run.
JOB_SCHEMA = (f"kind string, {DECISION_SCHEMA}, cash double, "
              "positions array<struct<ticker:string,qty:double,avg_cost:double>>, total_trades bigint, "
              "run_cash double, total_value double, open_positions int")
SALE_SCHEMA = ("session_id string, signal_id bigint, run_at timestamp, ticker string, quantity double, price double, "
               "avg_cost double, proceeds double, pnl double, pnl_pct double")


def classify_signals(signals: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per signal_id with clean ticker and signal and a status.

    status is ``invalid_price_or_ticker`` for an empty ticker or a missing,
    NaN or non-positive close, ``signal_is_hold`` for anything but BUY or SELL,
    else the signal itself.
    """
    ticker, signal = clean_ticker("ticker"), clean_ticker("signal")
    close = F.col("close")
    invalid = (ticker.isNull() | (ticker == "") | close.isNull() | F.isnan(close) | (close <= 0))
    status = (F.when(invalid, F.lit(INVALID))
              .when(F.coalesce(signal.isin("BUY", "SELL"), F.lit(False)), signal)
              .otherwise(F.lit(HOLD)))
    unique = signals.dropDuplicates(["signal_id"]) if dedup else signals
    return (unique
            .select("signal_id", "session_id", "run_at", ticker.alias("ticker"), signal.alias("signal"),
                    "close", status.alias("status")))


def filter_tickers(accounts: DataFrame) -> DataFrame:
    """Each account's clean ticker list; an account without one trades every ticker."""
    items = F.array_distinct(F.filter(F.transform(F.split(F.coalesce(F.col("tickers"), F.lit("")), ","),
                                                  lambda x: F.upper(F.trim(x))), lambda x: x != ""))
    listed = F.when(F.size(items) > 0, items)
    return accounts.select("session_id", listed.alias("_items")).select(
        "session_id",
        F.explode_outer("_items").alias("ticker"),
    ).withColumn("all_tickers", F.col("ticker").isNull())


def passing(rows: DataFrame, ticker_filter: DataFrame) -> DataFrame:
    """Rows (with session_id and ticker) whose ticker passes their account's filter.

    Two equi semi-joins, so no account's list is ever paired with all rows.
    """
    listed = ticker_filter.where(~F.col("all_tickers")).select("session_id", "ticker")
    everyone = ticker_filter.where(F.col("all_tickers")).select("session_id")
    return (rows.join(listed, ["session_id", "ticker"], "left_semi")
            .unionByName(rows.join(everyone, "session_id", "left_semi")))


def starting_state(accounts: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Per account: its saved state, or a seeded one (initial cash, nothing held, 0 trades)."""
    saved = portfolios.select("session_id", F.col("cash").alias("_cash"), F.col("positions").alias("_pos"),
                              F.col("total_trades").alias("_tt"), F.col("created_at").alias("_created"),
                              "updated_at")
    empty = F.array().cast("array<struct<ticker:string,qty:double,avg_cost:double>>")
    seeded = F.col("_cash").isNull() & F.col("_tt").isNull()
    return accounts.join(saved, "session_id", "left").select(
        "session_id",
        F.when(seeded, F.col("initial_cash")).otherwise(F.col("_cash")).alias("cash"),
        F.when(seeded, empty).otherwise(F.coalesce(F.col("_pos"), empty)).alias("positions"),
        F.when(seeded, F.lit(0).cast("bigint")).otherwise(F.col("_tt")).alias("total_trades"),
        F.when(seeded, F.col("created_at")).otherwise(F.col("_created")).alias("created_at"),
        F.when(seeded, F.lit(None).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"),
        seeded.alias("seeded"),
        "initial_cash", "position_size_pct",
    )


def foldable_signals(signals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Classified signals of known accounts whose ticker passes the account's filter."""
    return passing(classify_signals(signals), filter_tickers(accounts))


def _positions_dict(value) -> dict:
    out: dict = {}
    if value is None:
        return out
    for p in list(value):
        if p is None:
            continue
        get = p.get if isinstance(p, dict) else (lambda k, _p=p: _p[k])
        out[get("ticker")] = (float(get("qty")), float(get("avg_cost")))
    return out


def replay(state: dict, rows: list[dict]) -> tuple[list[dict], list[dict], dict]:
    """Replay one account's signals in order; return (decisions, per-run values, closing state).

    ``rows`` are sorted by (run_at, ticker, signal_id). Rounding follows
    Python's ``round`` on doubles at each step, and the cash is rounded to 8
    places when a run ends, as a saved state would be.
    """
    cash = float(state["cash"])
    positions = dict(state["positions"])
    trades = int(state["total_trades"])
    pct = float(state["position_size_pct"])
    decisions: list[dict] = []
    runs: list[dict] = []
    sales: list[dict] = []
    last_prices: dict = {}

    def close_run(run_at, prices):
        nonlocal cash
        cash = round(cash, 8)
        value = round(cash + sum(q * prices.get(t, c) for t, (q, c) in positions.items()), 2)
        runs.append({"run_at": run_at, "cash": round(cash, 2), "total_value": value,
                     "open_positions": len(positions), "total_trades": trades})

    current_run, prices = None, {}
    for r in rows:
        if current_run is not None and r["run_at"] != current_run:
            close_run(current_run, prices)
            last_prices = prices
            prices = {}
        current_run = r["run_at"]
        status, ticker, close = r["status"], r["ticker"], r["close"]
        if status != INVALID:
            prices[ticker] = float(close)
        d = {"signal_id": r["signal_id"], "run_at": r["run_at"], "ticker": ticker, "signal": r["signal"],
             "outcome": status, "quantity": None, "price": None, "notional": None, "pnl": None}
        if status == "BUY":
            if ticker in positions:
                d["outcome"] = "already_holding"
            else:
                spend = cash * pct
                if spend < 1.0:
                    d["outcome"] = "insufficient_cash"
                else:
                    qty = round(spend / close, 8)
                    positions[ticker] = (qty, round(close, 8))
                    cash = round(cash - spend, 2)
                    trades += 1
                    d.update(outcome="bought", quantity=qty, price=round(close, 8),
                             notional=round(spend, 2), pnl=0.0)
        elif status == "SELL":
            if ticker not in positions:
                d["outcome"] = "no_position_to_sell"
            else:
                qty, cost = positions.pop(ticker)
                proceeds = qty * close
                pnl = proceeds - qty * cost
                cash = cash + proceeds
                trades += 1
                sales.append({"signal_id": r["signal_id"], "run_at": r["run_at"], "ticker": ticker,
                              "quantity": round(qty, 4), "price": float(close), "avg_cost": cost,
                              "proceeds": round(proceeds, 2), "pnl": round(pnl, 2),
                              "pnl_pct": round(pnl / (qty * cost) * 100, 2) if qty * cost else 0.0})
                d.update(outcome="sold", quantity=round(qty, 8), price=round(close, 8),
                         notional=round(proceeds, 2), pnl=round(pnl, 2))
        d["cash_after"] = cash
        decisions.append(d)
    if current_run is not None:
        close_run(current_run, prices)
        last_prices = prices
    last_value = round(cash + sum(q * last_prices.get(t, c) for t, (q, c) in positions.items()), 2)
    closing = {"cash": cash, "total_trades": trades, "last_run_value": last_value, "sales": sales,
               "positions": [{"ticker": t, "qty": q, "avg_cost": c} for t, (q, c) in sorted(positions.items())]}
    return decisions, runs, closing


def _grouped_replay(kind: str):
    def fn(key, sig: pd.DataFrame, st: pd.DataFrame) -> pd.DataFrame:
        if st.empty:
            return _empty(kind)
        s = st.iloc[0]
        state = {"cash": s["cash"], "positions": _positions_dict(s["positions"]),
                 "total_trades": s["total_trades"], "position_size_pct": s["position_size_pct"]}
        rows = sig.sort_values(["run_at", "ticker", "signal_id"], na_position="first").to_dict("records") if not sig.empty else []
        decisions, runs, closing = replay(state, rows)
        sid = s["session_id"]
        if kind == "decisions":
            out = pd.DataFrame(decisions, columns=["signal_id", "run_at", "ticker", "signal", "outcome",
                                                   "quantity", "price", "notional", "pnl", "cash_after"])
            out.insert(0, "session_id", sid)
            return out
        if kind == "both":
            out = pd.DataFrame(decisions, columns=["signal_id", "run_at", "ticker", "signal", "outcome",
                                                   "quantity", "price", "notional", "pnl", "cash_after"])
            out.insert(0, "session_id", sid)
            out.insert(0, "kind", "decision")
            out["positions"] = pd.Series([None] * len(out), dtype="object")
            out["signal_id"] = out["signal_id"].astype("Int64")
            close_row = pd.DataFrame([{"kind": "closing", "session_id": sid, "cash": closing["cash"],
                                       "positions": closing["positions"], "total_trades": closing["total_trades"],
                                       "last_run_value": closing["last_run_value"],
                                       "initial_cash": s["initial_cash"], "signal_id": pd.NA}]).astype({"signal_id": "Int64"})
            both = pd.concat([out, close_row], ignore_index=True)
            for col in ("signal_id", "total_trades"):
                both[col] = both[col].astype("Int64")
            return both[[c.strip().split(" ")[0] for c in _split_schema(REPLAY_SCHEMA)]]
        if kind == "runs":
            out = pd.DataFrame(runs, columns=["run_at", "cash", "total_value", "open_positions", "total_trades"])
            out.insert(0, "session_id", sid)
            return out
        return pd.DataFrame([{"session_id": sid, "cash": closing["cash"], "positions": closing["positions"],
                              "total_trades": closing["total_trades"], "last_run_value": closing["last_run_value"],
                              "initial_cash": s["initial_cash"]}])
    return fn


def _empty(kind: str) -> pd.DataFrame:
    cols = {"decisions": DECISION_SCHEMA, "runs": RUN_SCHEMA, "closing": CLOSING_SCHEMA, "both": REPLAY_SCHEMA}[kind]
    return pd.DataFrame(columns=[c.strip().split(" ")[0] for c in _split_schema(cols)])


def _split_schema(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    return parts


def _run(kind: str, folded: DataFrame, state: DataFrame) -> DataFrame:
    schema = {"decisions": DECISION_SCHEMA, "runs": RUN_SCHEMA, "closing": CLOSING_SCHEMA, "both": REPLAY_SCHEMA}[kind]
    sig = folded.select("session_id", "signal_id", "run_at", "ticker", "signal", "close", "status")
    st = state.select("session_id", "cash", "positions", "total_trades", "position_size_pct", "initial_cash")
    return sig.groupBy("session_id").cogroup(st.groupBy("session_id")).applyInPandas(_grouped_replay(kind), schema)


def trade_ledger(folded: DataFrame, state: DataFrame) -> DataFrame:
    """One decision row per folded signal: outcome, fill amounts and the cash after it."""
    return _run("decisions", folded, state)


def equity_curve(folded: DataFrame, state: DataFrame) -> DataFrame:
    """Per account and run: cash, marked value, open positions and trade count after the run."""
    return _run("runs", folded, state)


def closing_state(folded: DataFrame, state: DataFrame) -> DataFrame:
    """Per account: cash, held positions (by ticker), trade count and value at the last run's prices."""
    return _run("closing", folded, state)


def replay_all(folded: DataFrame, state: DataFrame) -> DataFrame:
    """Decision rows and closing rows from a single replay (``kind`` tells them apart)."""
    return _run("both", folded, state)


def _account(sig: pd.DataFrame, st: pd.DataFrame) -> tuple[str, dict, list[dict]]:
    """One account's name, starting state and signals in trading order."""
    s = st.iloc[0]
    state = {"cash": s["cash"], "positions": _positions_dict(s["positions"]),
             "total_trades": s["total_trades"], "position_size_pct": s["position_size_pct"]}
    rows = sig.sort_values(["run_at", "ticker", "signal_id"], na_position="first").to_dict("records")
    return s["session_id"], state, rows


def _frame(rows: list[dict], schema: str, **whole) -> pd.DataFrame:
    """Rows with the schema's columns; ``whole`` names those that may hold NULLs, with their types."""
    return pd.DataFrame(rows, columns=[c.strip().split(" ")[0] for c in _split_schema(schema)]).astype(whole)


def _sales(key, sig: pd.DataFrame, st: pd.DataFrame) -> pd.DataFrame:
    if st.empty:
        return _frame([], SALE_SCHEMA)
    session, state, rows = _account(sig, st)
    _, _, closing = replay(state, rows)
    return _frame([{"session_id": session, **sale} for sale in closing["sales"]], SALE_SCHEMA)


def _job(key, sig: pd.DataFrame, st: pd.DataFrame) -> pd.DataFrame:
    if st.empty:
        return _frame([], JOB_SCHEMA)
    session, state, rows = _account(sig, st)
    decisions, runs, closing = replay(state, rows)
    last = runs[-1] if runs else {}
    positions = [{"ticker": p["ticker"], "qty": round(p["qty"], 8), "avg_cost": round(p["avg_cost"], 8)}
                 for p in closing["positions"]]
    end = {**dict.fromkeys(DECISION_COLUMNS), "kind": "state", "session_id": session, "run_at": last.get("run_at"), "cash": round(closing["cash"], 8),
           "positions": positions, "total_trades": closing["total_trades"], "run_cash": last.get("cash"),
           "total_value": last.get("total_value"), "open_positions": last.get("open_positions")}
    whole = {"signal_id": "Int64", "total_trades": "Int64", "open_positions": "Int64", "run_at": "datetime64[ns]"}
    if not decisions:
        return _frame([end], JOB_SCHEMA, **whole)
    # Ids are converted before the two parts meet: with a NULL among them pandas would round them to doubles.
    made = [{"kind": "decision", "session_id": session, "positions": None, **d} for d in decisions]
    return pd.concat([_frame(made, JOB_SCHEMA, **whole), _frame([end], JOB_SCHEMA, **whole)], ignore_index=True)


def _fold(fn, schema: str, folded: DataFrame, state: DataFrame) -> DataFrame:
    sig = folded.select("session_id", "signal_id", "run_at", "ticker", "signal", "close", "status")
    st = state.select("session_id", "cash", "positions", "total_trades", "position_size_pct")
    return sig.groupBy("session_id").cogroup(st.groupBy("session_id")).applyInPandas(fn, schema)


def sale_results(folded: DataFrame, state: DataFrame) -> DataFrame:
    """Per sale: what was held, the proceeds, and the profit in money and in percent of the cost."""
    return _fold(_sales, SALE_SCHEMA, folded, state)


def job_replay(folded: DataFrame, state: DataFrame) -> DataFrame:
    """A trading job's decisions, and per account the state to save as of its last run (``kind`` tells them apart).

    An account without signals gives its starting state, with no ``run_at``.
    """
    return _fold(_job, JOB_SCHEMA, folded, state)


def skipped_signals(decisions: DataFrame) -> DataFrame:
    """Signals that led to no trade, with the reason and what the run reports for them."""
    reason = F.col("outcome")
    action = F.when(reason == HOLD, "HOLD").when(reason != INVALID, "SKIP")
    return decisions.where(~reason.isin("bought", "sold")).select(
        "session_id", "run_at", "signal_id", "ticker", action.alias("action"), reason.alias("reason"))


def fills_to_trade_log(decisions: DataFrame, by_signal: bool = False) -> DataFrame:
    """Trade-log rows for the fills, with an id derived from account, run, ticker and action.

    ``by_signal`` derives it from account and signal instead, for runs that may buy a ticker twice.
    """
    fills = decisions.where(F.col("outcome").isin("bought", "sold"))
    action = F.when(F.col("outcome") == "bought", "BUY").otherwise("SELL")
    with_action = fills.withColumn("action", action)
    trade_id = F.sha2(F.concat_ws("|", "session_id", F.date_format("run_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
                                  "ticker", "action"), 256)
    if by_signal:
        trade_id = F.sha2(F.concat_ws("|", "session_id", F.col("signal_id").cast("string")), 256)
    return with_action.select(trade_id.alias("trade_id"), "session_id", "ticker", "action", "quantity", "price",
                              "notional", F.col("action").alias("signal"), "pnl", F.col("run_at").alias("timestamp"))


def actionable_signals(signals: DataFrame, accounts: DataFrame, portfolios: DataFrame) -> DataFrame:
    """BUY signals of tickers an account does not hold and SELL signals of tickers it holds (stored state)."""
    trades = foldable_signals(signals, accounts).where(F.col("status").isin("BUY", "SELL"))
    held = portfolios.select("session_id", F.explode("positions").alias("p")).select(
        "session_id", F.col("p.ticker").alias("ticker"))
    buys = trades.where(F.col("status") == "BUY").join(held, ["session_id", "ticker"], "left_anti")
    sells = trades.where(F.col("status") == "SELL").join(held, ["session_id", "ticker"], "left_semi")
    return buys.unionByName(sells).select("signal_id", "session_id", "run_at", "ticker",
                                          F.col("status").alias("action"))


def dry_run_signals(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account, the snapshot rows it would trade; nothing is written.

    The snapshot holds one row per ticker, so it is broadcast to the accounts.
    """
    filt = filter_tickers(accounts)
    snap = F.broadcast(snapshot.select("ticker", "signal_composite"))
    listed = filt.where(~F.col("all_tickers")).join(snap, "ticker").select("session_id", "ticker", "signal_composite")
    everyone = (filt.where(F.col("all_tickers")).select("session_id", "all_tickers")
                .join(F.broadcast(snapshot.select("ticker", "signal_composite").withColumn("all_tickers", F.lit(True))),
                      "all_tickers")
                .select("session_id", "ticker", "signal_composite"))
    return listed.unionByName(everyone)
