"""Bronze to silver: deduplication, bar checks and the silver columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import AS_OF, schemas
from marketlake.functions import (as_of_literal, half_up_quotient, nan_to_null, parse_iso_instant, price_units,
                                  units_to_price)

BAR_KEYS = ["ticker", "timestamp"]

# Bar checks in report order: (name, predicate that marks a failing bar).
# Predicates read NaN as NULL; a NULL comparison never fails a check.
CHECK_NAMES = ["null_open", "null_high", "null_low", "null_close",
               "high_below_low", "non_positive_price", "negative_volume"]


def check_predicates() -> list[tuple[str, Column]]:
    o, h, lo, c, v = (nan_to_null(x) for x in ("open", "high", "low", "close", "volume"))
    return [
        ("null_open", o.isNull()),
        ("null_high", h.isNull()),
        ("null_low", lo.isNull()),
        ("null_close", c.isNull()),
        ("high_below_low", F.coalesce(h < lo, F.lit(False))),
        ("non_positive_price", F.coalesce(o <= 0, F.lit(False)) | F.coalesce(c <= 0, F.lit(False))),
        ("negative_volume", F.coalesce(v < 0, F.lit(False))),
    ]


def failed_checks() -> Column:
    """Names of the checks a bar fails, in report order; empty when it passes."""
    marks = [F.when(pred, F.lit(name)) for name, pred in check_predicates()]
    return F.array_compact(F.array(*marks))


def passes_checks() -> Column:
    cond = F.lit(True)
    for _, pred in check_predicates():
        cond = cond & ~pred
    return cond


def dedup_latest(bronze: DataFrame) -> DataFrame:
    """One row per (ticker, timestamp): the latest delivery by parsed ``processed_at``.

    NULL or unparsable stamps rank last. Remaining ties go to the greatest
    close, then volume, open, high, low and finally the stamp text, with NULL
    and NaN lowest, so the result does not depend on input order. The window
    is keyed by (ticker, timestamp), which spreads even a very hot ticker
    over many tasks.
    """
    order = [parse_iso_instant("processed_at").desc_nulls_last()]
    order += [nan_to_null(c).desc_nulls_last() for c in ("close", "volume", "open", "high", "low")]
    order += [F.col("processed_at").desc_nulls_last()]
    order += [F.isnan(c).asc() for c in ("close", "volume", "open", "high", "low")]
    w = Window.partitionBy(*BAR_KEYS).orderBy(*order)
    return (bronze.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select(*schemas.BRONZE.fieldNames()))


def silver_columns(bars: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Add the derived silver metrics and calendar parts, in the 15-column silver order."""
    return bars.select(
        "ticker", "timestamp",
        nan_to_null("open").alias("open"), nan_to_null("high").alias("high"),
        nan_to_null("low").alias("low"), nan_to_null("close").alias("close"),
        nan_to_null("volume").alias("volume"),
        # Exact 8-decimal arithmetic on price units: no binary error can cross a half-way tie.
        units_to_price(price_units("high") - price_units("low")).alias("bar_range"),
        units_to_price(half_up_quotient(price_units("high") + price_units("low"), F.lit(2).cast("long")))
        .alias("mid_price"),
        F.round(F.try_divide(F.col("close") - F.col("open"), F.col("open")) * 100, 4).alias("close_pct_change"),
        parse_iso_instant("processed_at").alias("processed_at"),
        as_of_literal(as_of).alias("silver_loaded_at"),
        F.year("timestamp").cast("smallint").alias("year"),
        F.month("timestamp").cast("tinyint").alias("month"),
        F.dayofmonth("timestamp").cast("tinyint").alias("day"),
    )


def clean_bars(bronze: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Silver bars: latest delivery per bar, failing bars removed, silver columns added.

    A dropped bar is not replaced by an older delivery: the checks run after
    deduplication.
    """
    return silver_columns(dedup_latest(bronze).where(passes_checks()), as_of)


def daily_bars(clean: DataFrame) -> DataFrame:
    """One bar per ticker and UTC day: first open, extremes, last close, summed volume and the number of bars.

    Days without bars give no row. First and last are found with partial results, so a hot ticker's day is
    never gathered in one task.
    """
    day = F.date_trunc("day", "timestamp")
    return clean.groupBy("ticker", day.alias("date")).agg(
        F.min_by("open", "timestamp").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"))


def bad_bar_rows(bronze: DataFrame) -> DataFrame:
    """Deduplicated bars failing at least one check, with the names of the failed checks."""
    return (dedup_latest(bronze)
            .withColumn("failed_checks", failed_checks())
            .where(F.size("failed_checks") > 0))


def split_clean_and_quarantine(deduped: DataFrame, as_of: str = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated bars into silver rows and quarantined rows (with failed check names)."""
    flagged = deduped.withColumn("failed_checks", failed_checks())
    good = silver_columns(flagged.where(F.size("failed_checks") == 0).drop("failed_checks"), as_of)
    bad = flagged.where(F.size("failed_checks") > 0)
    return good, bad


def filter_lookback(df: DataFrame, as_of: str = AS_OF, hours: int = 0, days: int = 0,
                    column: str = "timestamp") -> DataFrame:
    """Rows with ``column >= as_of - span`` (inclusive), with no upper bound."""
    cutoff = as_of_literal(as_of) - F.make_dt_interval(F.lit(days), F.lit(hours))
    return df.where(F.col(column) >= cutoff)
