"""Shared inputs of the hourly-lane queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import AS_OF
from marketlake.operators import bars, indicators
from marketlake.session import BASE_CONF, prepare
from marketlake.sources import tables

# Largest ticker series, in rows, that the indicator windows take in one task;
# longer series are cut into blocks (see ``operators.series``).
DEFAULT_BLOCK_ROWS = 2_000_000


def bronze(spark: SparkSession, data_dir: str, tickers=None) -> DataFrame:
    prepare(spark)
    # The generated code of the indicator chain is longer than the JVM compiles; it ran interpreted.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", BASE_CONF["spark.sql.codegen.hugeMethodLimit"])
    return tables.read_bronze(spark, tables.table_path(data_dir, "bronze_bars"), tickers)


def silver(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return bars.clean_bars(bronze(spark, data_dir), as_of)


def block_rows_for(spark: SparkSession, rows: DataFrame) -> int | None:
    """Block size for the indicator windows, or None when every ticker fits one task.

    ``rows`` is any superset of the bars per ticker (raw bronze is enough: it
    holds at least as many rows as silver), so the check is one partial
    count over a column-pruned scan and never re-runs the cleaning. Setting
    ``marketlake.indicators.blockRows`` to 0 turns blocking off.
    """
    limit = int(spark.conf.get("marketlake.indicators.blockRows", str(DEFAULT_BLOCK_ROWS)))
    if limit <= 0:
        return None
    if limit < indicators.WARMUP_ROWS:
        raise ValueError(f"marketlake.indicators.blockRows must be 0 or at least {indicators.WARMUP_ROWS}")
    largest = (rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
               .agg(F.max("n").alias("m")).first()["m"])
    return limit if largest is not None and largest > limit else None


def gold_all(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Gold rows over the whole clean history."""
    return gold_with_blocks(spark, data_dir, as_of)[0]


def gold_with_blocks(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> tuple[DataFrame, int | None]:
    """Gold rows over the whole clean history, and the block size its per-ticker windows used."""
    raw = bronze(spark, data_dir)
    blocks = block_rows_for(spark, raw)
    return indicators.gold_features(bars.clean_bars(raw, as_of), as_of, blocks), blocks


def indicator_rows(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every indicator column (and vote_sum) per clean bar."""
    raw = bronze(spark, data_dir)
    return indicators.indicators(bars.clean_bars(raw, as_of), block_rows_for(spark, raw))
