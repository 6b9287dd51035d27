"""Reading the raw tables of the market-data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas
from marketlake.functions import ticker_list
from marketlake.sources import folders
from marketlake.sources.store import exists, folders_on_disk

RAW_SCHEMAS = {
    "bronze_bars": schemas.BRONZE,
    "vendor_files": schemas.VENDOR_FILE,
    "service_logs": schemas.SERVICE_LOG,
    "trade_signals": schemas.TRADE_SIGNAL,
    "trade_log": schemas.TRADE_LOG,
}


class SchemaMismatch(ValueError):
    """Raised when a stored table's columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (one Parquet file or folder named ``<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def check_schema(actual: T.StructType, expected: T.StructType) -> None:
    """Report missing, extra and retyped columns instead of filling them silently."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in expected.fields}
    missing = [c for c in want if c not in have]
    extra = [c for c in have if c not in want]
    retyped = [f"{c}: {have[c].simpleString()} != {want[c].simpleString()}"
               for c in want if c in have and have[c] != want[c]]
    if missing or extra or retyped:
        raise SchemaMismatch(f"schema drift: missing={missing} extra={extra} retyped={retyped}")


def read_bronze(spark: SparkSession, path: str, tickers: str | list[str] | None = None) -> DataFrame:
    """Raw bronze bars with the fixed bronze schema, optionally for some tickers.

    The file footer is checked against the declared schema first (a metadata
    read only), then the data is read with the declared schema so no
    inference runs. A listed ticker without rows simply adds nothing; the
    ticker filter is pushed into the Parquet scan.
    """
    check_schema(spark.read.parquet(path).schema, schemas.BRONZE)
    df = spark.read.schema(schemas.BRONZE).parquet(path)
    names = ticker_list(tickers)
    if names:
        df = df.where(F.col("ticker").isin(names))
    return df.select(*schemas.BRONZE.fieldNames())


def read_bronze_folders(spark: SparkSession, root: str, tickers: str | list[str] | None = None, since=None) -> DataFrame:
    """Raw bronze bars stored as ``ticker=<T>/year=<Y>/month=<M>/day=<D>`` folders, by the UTC day of the bar.

    Only folders of the listed tickers (empty: all) and of days from ``since`` on are read. Listed tickers are
    looked up as folders, so other tickers' folders are not even listed; one without a folder adds nothing.
    The declared types hold for folder names too, which keeps a ticker such as ``007`` or ``2025-01-01`` text.
    Files must have the bronze columns: those of the first wanted file are checked before any other is read.
    """
    root = root.rstrip("/")
    parts = [T.StructField(c, T.IntegerType()) for c in ("year", "month", "day")]
    names, disk = ticker_list(tickers), folders_on_disk(spark, root)
    stored = T.StructType([f for f in schemas.BRONZE if f.name != "ticker"])
    if disk is not None and folders.few_tickers(disk, names) is None:
        wanted = folders.list_folders(spark, disk, T.StructType([*schemas.BRONZE, *parts]), names)
        if since is not None:
            wanted = wanted.where(F.make_date("year", "month", "day") >= F.to_date(since))
        first = wanted.first()
        if first is not None:
            check_schema(spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/{first['folder']}").schema, stored)
        rows = folders.read_folders(wanted, disk, T.StructType([*schemas.BRONZE, *parts]))
        return (rows if since is None else rows.where(F.col("timestamp") >= since)).select(*schemas.BRONZE.fieldNames())
    found = [f for f in (f"{root}/ticker={name}" for name in names) if exists(spark, f)] if names else [root]
    if not found:
        return spark.createDataFrame([], schemas.BRONZE)
    rows = spark.read.schema(T.StructType([*schemas.BRONZE, *parts])).option("basePath", root).parquet(*found)
    if since is not None:
        rows = rows.where((F.make_date("year", "month", "day") >= F.to_date(since)) & (F.col("timestamp") >= since))
    first = rows.select(F.col("_metadata.file_path").alias("path")).first()
    if first is not None:
        check_schema(spark.read.option("recursiveFileLookup", "true").parquet(first["path"]).schema, stored)
    return rows.select(*schemas.BRONZE.fieldNames())


# Vendor column names as delivered, and the names the daily lane uses.
VENDOR_RENAMES = {"1. open": "open", "2. high": "high", "3. low": "low", "4. close": "close", "5. volume": "volume"}


def read_vendor_dir(spark: SparkSession, folder: str, key_root: str = "raw/") -> DataFrame:
    """Read a folder of vendor Parquet files as vendor rows: one ``source_key`` per file.

    The key is the file path from ``key_root`` on (for example
    ``raw/crypto_prices/BTC_20260304_022832.parquet``), taken from the scan's
    file metadata, so the symbol and fetch time stay in the key. Vendor column
    names with dots are renamed before anything else selects them, and values
    stay text, as sent.
    """
    raw = spark.read.option("recursiveFileLookup", "true").parquet(folder)
    renamed = raw.withColumnsRenamed({k: v for k, v in VENDOR_RENAMES.items() if k in raw.columns})
    path = F.col("_metadata.file_path")
    key = F.regexp_extract(path, f"({key_root}.*)$", 1)
    cols = [F.col(c).cast("string").alias(c) if c in renamed.columns else F.lit(None).cast("string").alias(c)
            for c in ["timestamp", "open", "high", "low", "close", "volume"]]
    return renamed.select(F.when(key != "", key).otherwise(path).alias("source_key"), *cols)
