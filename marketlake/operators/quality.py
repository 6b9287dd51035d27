"""Quality reports over bronze bars: the silver gate, null profile, duplicates and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import AS_OF
from marketlake.functions import as_of_literal, nan_to_null, parse_iso_instant
from marketlake.operators.bars import check_predicates, passes_checks

REPORT_CHECKS = ["non_empty", "null_ticker", "null_timestamp", "null_open", "null_high",
                 "null_low", "null_close", "high_below_low", "non_positive_price", "negative_volume"]


class QualityGateError(ValueError):
    """Raised when a batch fails the silver checks; carries every failing check."""

    def __init__(self, failures: list[tuple[str, int, float]]):
        self.failures = failures
        text = "; ".join(f"{name}: {n} rows ({share:.4%})" for name, n, share in failures)
        super().__init__(f"data quality checks failed: {text}")


def dq_report(deduped: DataFrame) -> DataFrame:
    """One row per check with violations, share and passed, from a single aggregate.

    The whole report is one pass over the data with map-side partial counts;
    only one small row reaches the unpivot.
    """
    preds = dict(check_predicates())
    aggs = [F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("ticker").isNull()).alias("null_ticker"),
            F.count_if(F.col("timestamp").isNull()).alias("null_timestamp")]
    aggs += [F.count_if(preds[name]).alias(name) for name in
             ["null_open", "null_high", "null_low", "null_close",
              "high_below_low", "non_positive_price", "negative_volume"]]
    totals = deduped.agg(*aggs).withColumn(
        "non_empty", F.when(F.col("n") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
    stacked = totals.select("n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(name).alias("check"), F.col(name).cast("bigint").alias("violations"))
        for i, name in enumerate(REPORT_CHECKS)])).alias("r")).select("n", "r.*")
    share = (F.when(F.col("check") == "non_empty", F.col("violations").cast("double"))
             .when(F.col("n") == 0, F.lit(0.0))
             .otherwise(F.col("violations") / F.col("n")))
    return stacked.select("check", "violations", share.alias("share"),
                          (F.col("violations") == 0).alias("passed"), "pos").orderBy("pos").drop("pos")


def gate(report: DataFrame) -> DataFrame:
    """Raise ``QualityGateError`` with every failing check; return the report when all pass."""
    rows = report.collect()  # at most one row per check
    failures = [(r["check"], r["violations"], r["share"]) for r in rows if not r["passed"]]
    if failures:
        raise QualityGateError(failures)
    return report


def dq_null_profile(deduped: DataFrame) -> DataFrame:
    """Per ticker and checked column, the NULL count and share (NaN counts as NULL)."""
    cols = ["timestamp", "open", "high", "low", "close"]
    agg = deduped.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if((nan_to_null(c) if c != "timestamp" else F.col(c)).isNull()).alias(c) for c in cols])
    return agg.select("ticker", "_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("null_count")) for c in cols
    ])).alias("r")).select(
        "ticker", "r.column", "r.null_count", (F.col("r.null_count") / F.col("_n")).alias("null_share"))


def duplicate_count(bronze: DataFrame) -> DataFrame:
    """Per ticker: bronze rows, distinct bar times and the rows deduplication removes.

    Two-level aggregation (per bar, then per ticker), both with partial
    aggregation, instead of an exact distinct count over a hot ticker.
    """
    per_bar = bronze.groupBy("ticker", "timestamp").agg(F.count(F.lit(1)).alias("_c"))
    return (per_bar.groupBy("ticker")
            .agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_bars"))
            .withColumn("duplicates", F.col("rows") - F.col("distinct_bars")))


def late_bar_report(bronze: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per ticker: deliveries with unparsable stamps and deliveries later than the lookback."""
    parsed = parse_iso_instant("processed_at")
    delay_us = F.unix_micros(parsed) - F.unix_micros(F.col("timestamp"))
    return bronze.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(parsed.isNull()).alias("unparsed_rows"),
        F.count_if(delay_us > F.lit(late_hours * 3600 * 1_000_000)).alias("late_rows"),
        F.max(delay_us / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"),
    )


def missing_hours(deduped: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Stretches of whole hours before ``as_of`` in which a ticker has no usable bar, from its first delivery on.

    ``rejected_bars`` counts the bars that were delivered in a stretch but failed a check. Bars are counted per
    ticker and hour first, so the windows hold at most one row an hour however many bars a ticker has.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    hours = deduped.where(F.col("timestamp") < as_of_literal(as_of)).groupBy("ticker", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.max(passes_checks()).alias("covered"), F.count_if(~passes_checks()).alias("failed"))
    by_hour = Window.partitionBy("ticker").orderBy("hour")
    # A covered hour opens a group that lasts until the next one.
    grouped = hours.withColumn("group", F.count_if("covered").over(by_hour.rowsBetween(Window.unboundedPreceding, 0)))
    groups = grouped.groupBy("ticker", "group").agg(
        F.min("hour").alias("first"), F.coalesce(F.sum(F.when(~F.col("covered"), F.col("failed"))), F.lit(0)).alias("rejected_bars"))
    start = F.when(F.col("group") == 0, F.col("first")).otherwise(F.col("first") + hour)
    end = F.coalesce(F.lead("first").over(Window.partitionBy("ticker").orderBy("group")), as_of_literal(as_of))
    gaps = groups.select("ticker", start.alias("gap_start"), end.alias("gap_end"), "rejected_bars").where("gap_start < gap_end")
    length = (F.unix_timestamp("gap_end") - F.unix_timestamp("gap_start")) / 3600
    return gaps.select("ticker", "gap_start", "gap_end", length.cast("bigint").alias("missing_hours"), "rejected_bars")
