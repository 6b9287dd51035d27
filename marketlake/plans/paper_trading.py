"""The paper-trading job that goes on where its last run stopped, for batches and for a stream of signals.

A job folder holds everything: ``state/run=<n>`` (all accounts after job run n, with the time up to which
each has traded), ``decisions/run=<n>`` and one ``trade_log``. The state is written last and completes a run.
A job run that was stopped midway is repeated from the state before it, and fills already logged are not
logged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import ledger
from marketlake.plans.trading import append_trade_log
from marketlake.session import prepare, run_folder
from marketlake.sources import tables
from marketlake.sources.store import exists, finished_runs
from marketlake.streaming.sources import raw_table_stream, run_to_end

REPORT_COLUMNS = ["session_id", "last_run_at", "trades_executed", "skipped", "cash", "total_value", "open_positions",
                  "total_trades"]


def saved_portfolios(spark: SparkSession, folder: str) -> DataFrame | None:
    """The accounts as the last finished job run saved them, or None before the first."""
    runs = finished_runs(spark, f"{folder}/state")
    return spark.read.parquet(f"{folder}/state/run={runs[-1]}") if runs else None


def all_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every decision of all finished job runs."""
    paths = [f"{folder}/decisions/run={n}" for n in finished_runs(spark, f"{folder}/state")]
    return spark.read.parquet(*paths).where("kind = 'decision'").select(*ledger.DECISION_COLUMNS)


def trading_job(spark: SparkSession, signals: DataFrame, accounts: DataFrame, portfolios: DataFrame, folder: str,
                until=None) -> DataFrame:
    """Trade every run (up to ``until``) that its account has not traded yet; log the fills and save all accounts.

    Accounts start from their saved state in ``folder``, else from ``portfolios``, else with their initial
    cash. Returns one row per account with at least one new run. Repeating a job run trades nothing.
    """
    prepare(spark)
    number = len(finished_runs(spark, f"{folder}/state"))
    saved = saved_portfolios(spark, folder)
    start = portfolios.select(*schemas.PORTFOLIO.fieldNames(), F.lit(None).cast("timestamp").alias("traded_until"))
    if saved is not None:
        start = saved.unionByName(start.join(saved.select("session_id"), "session_id", "left_anti"))
    traded = start.select("session_id", "traded_until")
    folded = ledger.foldable_signals(signals, accounts).join(traded, "session_id", "left")
    folded = folded.where(F.col("traded_until").isNull() | (F.col("run_at") > F.col("traded_until")))
    if until is not None:
        folded = folded.where(F.col("run_at") <= F.lit(until))
    state = ledger.starting_state(accounts, start)
    ledger.job_replay(folded, state).write.mode("overwrite").parquet(f"{folder}/decisions/run={number}")
    replayed = spark.read.parquet(f"{folder}/decisions/run={number}")
    decided = replayed.where("kind = 'decision'")
    append_trade_log(spark, ledger.fills_to_trade_log(decided, by_signal=True), f"{folder}/trade_log")
    ended = replayed.where("kind = 'state'")
    before = state.select("session_id", "created_at", "updated_at").join(traded, "session_id", "left")
    ended.join(before, "session_id").select(
        "session_id", "cash", "positions", "total_trades", "created_at",
        F.coalesce("run_at", "updated_at").alias("updated_at"),
        F.coalesce("run_at", "traded_until").alias("traded_until"),
    ).write.mode("overwrite").parquet(f"{folder}/state/run={number}")
    filled = F.col("outcome").isin("bought", "sold")
    counts = decided.groupBy("session_id").agg(F.count_if(filled).alias("trades_executed"), F.count_if(~filled).alias("skipped"))
    return (ended.drop("cash").withColumnsRenamed({"run_at": "last_run_at", "run_cash": "cash"})
            .join(counts, "session_id").select(*REPORT_COLUMNS))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.load(spark, data_dir, "accounts"), tables.load(spark, data_dir, "portfolios")


def portfolio_save(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every account's portfolio as the trading job saved it after the whole feed."""
    folder = folder or run_folder(prepare(spark), "portfolios")
    trading_job(spark, tables.load(spark, data_dir, "trade_signals"), *_inputs(spark, data_dir), folder)
    return saved_portfolios(spark, folder).drop("traded_until")


def trade_stream(spark: SparkSession, signal_stream: DataFrame, accounts: DataFrame, portfolios: DataFrame, folder: str,
                 hold_back: str = "1 hour", complete: bool = True) -> None:
    """Trade a stream of signals, each account's runs in order of time, until no more are waiting.

    Signals are stored as they arrive. A run is traded once ``hold_back`` has passed since, by the newest
    run seen, so that runs delivered out of order by less than that still take their turn. ``complete`` says that
    no signals will follow, so the runs held back are traded too. A run that comes later than all this is traded
    only if its account has traded none after it. A restart repeats the last batch at most, which stores the
    same signals and trades nothing twice.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/signals/batch={batch_id}")
        feed = spark.read.schema(schemas.TRADE_SIGNAL).parquet(f"{folder}/signals")
        settled = feed.agg((F.max("run_at") - F.expr(f"interval {hold_back}")).alias("t")).first()["t"]
        if settled is not None:
            trading_job(spark, feed, accounts, portfolios, folder, settled)

    run_to_end(signal_stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{folder}/checkpoint")
               .trigger(availableNow=True).start())
    if complete and exists(spark, f"{folder}/signals"):
        trading_job(spark, spark.read.schema(schemas.TRADE_SIGNAL).parquet(f"{folder}/signals"), accounts, portfolios, folder)


def stream_trade_log(spark: SparkSession, data_dir: str, folder: str | None = None, hold_back: str = "1 hour",
                     files_per_batch: int | None = None) -> DataFrame:
    """The stored trade log and every fill of the streamed signals, each logged once."""
    folder = folder or run_folder(prepare(spark), "stream_trade_log")
    if not exists(spark, f"{folder}/trade_log/_SUCCESS"):
        stored = tables.load(spark, data_dir, "trade_log").select(*schemas.TRADE_LOG.fieldNames())
        stored.write.mode("overwrite").parquet(f"{folder}/trade_log")
    stream = raw_table_stream(spark, data_dir, "trade_signals", schemas.TRADE_SIGNAL, files_per_batch)
    trade_stream(spark, stream, *_inputs(spark, data_dir), folder, hold_back)
    return spark.read.schema(schemas.TRADE_LOG).parquet(f"{folder}/trade_log")


def stream_ledger(spark: SparkSession, data_dir: str, folder: str | None = None, hold_back: str = "1 hour",
                  files_per_batch: int | None = None) -> DataFrame:
    """Every decision of the trading job over the streamed signal feed."""
    folder = folder or run_folder(prepare(spark), "stream_ledger")
    stream = raw_table_stream(spark, data_dir, "trade_signals", schemas.TRADE_SIGNAL, files_per_batch)
    trade_stream(spark, stream, *_inputs(spark, data_dir), folder, hold_back)
    return all_decisions(spark, folder)
