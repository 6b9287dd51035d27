"""Summaries and previews over silver and gold bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas


def ticker_summary(silver: DataFrame) -> DataFrame:
    """Per ticker: bar count, first and last bar time, average close (4 places) and volume (2 places)."""
    return silver.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
        F.round(F.avg("close"), 4).alias("avg_close"),
        F.round(F.avg("volume"), 2).alias("avg_volume"),
    )


def ordered_preview(df: DataFrame, n: int = 20, columns: tuple[str, ...] = ("ticker", "timestamp", "close")) -> DataFrame:
    """The first ``n`` rows in ticker and time order, ranked 1..n (a top-k, no global sort)."""
    top = df.select(*columns).orderBy("ticker", "timestamp").limit(n)
    w = Window.orderBy("ticker", "timestamp")
    return top.select(F.row_number().over(w).alias("rank"), *columns)


def return_quantiles(silver: DataFrame, probabilities: tuple[float, ...] = (0.01, 0.05, 0.5, 0.95, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Per ticker: exact count and approximate percentiles of ``close_pct_change``.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot ticker is summarised map-side.
    """
    names = [f"q{int(round(p * 100)):02d}" for p in probabilities]
    agg = silver.groupBy("ticker").agg(
        F.count("close_pct_change").alias("n"),
        F.percentile_approx("close_pct_change", list(probabilities), accuracy).alias("_q"))
    return agg.select("ticker", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def active_tickers_per_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact bar count and the approximate number of distinct tickers."""
    return silver.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.approx_count_distinct("ticker", rsd).alias("active_tickers"))


def _iso_text(ts: Column) -> Column:
    """ISO-8601 text with a UTC offset; microseconds only when present."""
    micros = F.unix_micros(ts) % 1_000_000
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("+00:00")))


def json_records(df: DataFrame, key: str = "ticker") -> DataFrame:
    """Each row as a JSON object: numbers as numbers, NULL as null, timestamps as ISO text."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        fields.append((_iso_text(c) if f.dataType.typeName() == "timestamp" else c).alias(f.name))
    return df.select(key, F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))


def snapshot_columns(df: DataFrame) -> DataFrame:
    return df.select(*schemas.SNAPSHOT_COLUMNS)
