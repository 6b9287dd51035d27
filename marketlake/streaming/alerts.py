"""Streaming log alerts: 5-minute event-time windows per function with a lateness allowance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import logs
from marketlake.streaming.sources import run_to_end

KEY = ["function_name", "window_start"]


def alert_stream(stream: DataFrame, lateness: str = "3 hours", minutes: int = 5) -> DataFrame:
    """Per function and window, hit and error counts, emitted once when the window closes.

    A repeated log_id is dropped across micro-batches: copies share ``ts``, so
    deduplicating on (log_id, ts) under the watermark keeps bounded state.
    """
    deduped = stream.withWatermark("ts", lateness).dropDuplicates(["log_id", "ts"])
    return logs.period_counts(deduped, minutes)


def run_alert_stream(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str,
                     lateness: str = "3 hours") -> str | None:
    """Drain the stream into the append-only window sink; return the last watermark used."""
    query = (alert_stream(stream, lateness).writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint).option("path", sink)
             .trigger(availableNow=True).start())
    run_to_end(query)
    marks = [p.get("eventTime", {}).get("watermark") for p in query.recentProgress]
    marks = [m for m in marks if m]
    return max(marks) if marks else None


def final_alerts(spark: SparkSession, sink: str, remaining: DataFrame, watermark: str | None,
                 minutes: int = 5) -> DataFrame:
    """Closed windows from the sink plus, at end of input, the windows the watermark has not closed.

    ``remaining`` is the consumed input as a batch; only windows ending after
    the last watermark are taken from it, and windows already in the sink
    are never counted twice.
    """
    closed = spark.read.parquet(sink)
    tail = logs.unique_logs(remaining)
    if watermark:
        cut = F.to_timestamp(F.lit(watermark.replace("T", " ").replace("Z", "")))
        tail = tail.where(F.col("ts") >= cut - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes)))
        open_windows = logs.period_counts(tail, minutes).where(F.col("window_end") > cut)
    else:
        open_windows = logs.period_counts(tail, minutes)
    open_windows = open_windows.join(closed.select(*KEY), KEY, "left_anti")
    return logs.alerts(closed.unionByName(open_windows))
