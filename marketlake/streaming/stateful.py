"""Keyed-state stream: the regime watchdog per ticker.

Rows of one key reach the state function unordered and possibly over several
micro-batches, so each call sorts its rows and skips anything at or before
the last applied time kept in the state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlake.streaming.sources import run_to_end

FLIP_SCHEMA = "ticker string, date timestamp, price double, sma_7 double, from_regime string, to_regime string"
FLIP_STATE = "last_regime string, last_date timestamp"


def _regime_step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values("date")
    last_regime, last_date = ("", None)
    if state.exists:
        last_regime, last_date = state.get
    out = []
    for r in rows.itertuples(index=False):
        if last_date is not None and r.date <= pd.Timestamp(last_date):
            continue
        if r.regime != last_regime:
            out.append({"ticker": r.ticker, "date": r.date, "price": r.price, "sma_7": r.sma_7,
                        "from_regime": last_regime, "to_regime": r.regime})
        last_regime, last_date = r.regime, r.date
    if last_date is not None:
        state.update((last_regime, pd.Timestamp(last_date).to_pydatetime()))
    yield pd.DataFrame(out, columns=["ticker", "date", "price", "sma_7", "from_regime", "to_regime"])


def regime_flip_stream(trend_stream: DataFrame) -> DataFrame:
    """Flips of each ticker's regime; the last regime and day are kept as state per ticker."""
    return (trend_stream.select("ticker", "date", "price", "sma_7", "regime").groupBy("ticker")
            .applyInPandasWithState(_regime_step, FLIP_SCHEMA, FLIP_STATE, "append", GroupStateTimeout.NoTimeout))


def run_regime_stream(spark: SparkSession, trend_stream: DataFrame, sink: str, checkpoint: str) -> None:
    query = (regime_flip_stream(trend_stream).writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint).option("path", sink)
             .trigger(availableNow=True).start())
    run_to_end(query)
