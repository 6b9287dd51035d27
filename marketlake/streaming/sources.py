"""File-stream readers for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.sources.store import exists, is_folder


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def raw_table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                     files_per_batch: int | None = None) -> DataFrame:
    """Stream one raw table: a ``<name>.parquet`` file or a folder of that name holding part files."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if exists(spark, path) and is_folder(spark, path):
        return table_stream(spark, path, schema, files_per_batch=files_per_batch)
    return table_stream(spark, data_dir, schema, glob=f"{name}.parquet", files_per_batch=files_per_batch)


def run_to_end(query) -> None:
    """Block until an availableNow query has drained its source; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
