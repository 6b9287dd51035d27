"""Service-log reports: per-function alert periods and daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATE_LIMIT_TOKEN = "[RATE_LIMIT]"


def unique_logs(logs: DataFrame) -> DataFrame:
    """Rows repeating a log_id are copies; keep one."""
    return logs.dropDuplicates(["log_id"])


def is_rate_limit() -> Column:
    return F.coalesce(F.col("message").contains(RATE_LIMIT_TOKEN), F.lit(False))


def is_error() -> Column:
    return F.coalesce(F.upper(F.trim(F.col("level"))) == "ERROR", F.lit(False))


def alarm_label(hits: Column, errors: Column, min_hits: int = 3, min_errors: int = 1) -> Column:
    h, e = hits >= min_hits, errors >= min_errors
    return F.when(h & e, "both").when(h, "rate_limit").when(e, "error")


def period_counts(logs: DataFrame, minutes: int = 5) -> DataFrame:
    """Rate-limit hits and errors per function and aligned period of ``minutes``."""
    period = F.window("ts", f"{minutes} minutes")
    return (logs.groupBy("function_name", period.alias("w"))
            .agg(F.count_if(is_rate_limit()).alias("rate_limit_hits"), F.count_if(is_error()).alias("errors"))
            .select("function_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "rate_limit_hits", "errors"))


def alerts(counts: DataFrame, min_hits: int = 3, min_errors: int = 1) -> DataFrame:
    """Periods that breach: at least ``min_hits`` rate-limit hits or ``min_errors`` errors."""
    label = alarm_label(F.col("rate_limit_hits"), F.col("errors"), min_hits, min_errors)
    return counts.withColumn("alarm", label).where(F.col("alarm").isNotNull())


def ingest_alerts(logs: DataFrame, minutes: int = 5) -> DataFrame:
    return alerts(period_counts(unique_logs(logs), minutes))


def service_log_summary(logs: DataFrame) -> DataFrame:
    """Per function and UTC day: invocations, log rows, errors, rate-limit hits and raw prints.

    Counted per request first, then per day, so distinct invocations need no
    exact distinct aggregate over a whole day.
    """
    per_request = (unique_logs(logs)
                   .groupBy("function_name", F.to_date("ts").alias("day"), "request_id")
                   .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(is_error()).alias("_err"),
                        F.count_if(is_rate_limit()).alias("_rl"), F.count_if(F.col("level").isNull()).alias("_raw")))
    return per_request.groupBy("function_name", "day").agg(
        F.count("request_id").alias("invocations"),
        F.sum("_rows").alias("log_rows"),
        F.sum("_err").alias("errors"),
        F.sum("_rl").alias("rate_limit_hits"),
        F.sum("_raw").alias("raw_prints"))
