"""Streaming jobs run to the end of their input: log alerts, vendor cleaning and the hourly lane.

Each run gets its own checkpoint and sink folder under the shared root; a
rerun with the same folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.plans.tables import silver_backfill_job
from marketlake.session import prepare, run_folder
from marketlake.sources import tables
from marketlake.sources.store import read_snapshot
from marketlake.streaming import alerts, hourly, vendor
from marketlake.streaming.sources import raw_table_stream


def stream_threshold_alerts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Streaming log alerts; the final result adds the windows still open at the end of input."""
    prepare(spark)
    folder = folder or run_folder(spark, "stream_alerts")
    stream = raw_table_stream(spark, data_dir, "service_logs", schemas.SERVICE_LOG)
    mark = alerts.run_alert_stream(spark, stream, f"{folder}/windows", f"{folder}/checkpoint")
    consumed = spark.read.schema(schemas.SERVICE_LOG).parquet(tables.table_path(data_dir, "service_logs"))
    return alerts.final_alerts(spark, f"{folder}/windows", consumed, mark)


def stream_vendor_normalize(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Streaming vendor cleaning; returns every normalized row written under cleaned/."""
    prepare(spark)
    folder = folder or run_folder(spark, "stream_vendor")
    stream = raw_table_stream(spark, data_dir, "vendor_files", schemas.VENDOR_FILE)
    vendor.run_vendor_stream(spark, stream, folder, f"{folder}/checkpoint")
    return vendor.cleaned_rows(spark, folder)


def stream_hourly_refresh(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Streaming hourly lane over bronze deliveries; returns the latest-signal snapshot it published.

    Silver is first backfilled from the stored bronze history, as a deployment
    would start the stream on an existing table; each micro-batch then goes
    through the 48-hour lookback, the quality gate and the upserts. A batch
    failing the gate writes nothing, so the snapshot may stay empty.
    """
    prepare(spark)
    folder = folder or run_folder(spark, "stream_hourly")
    silver_backfill_job(spark, tables.read_bronze(spark, tables.table_path(data_dir, "bronze_bars")),
                        f"{folder}/silver", f"{folder}/quarantine")
    stream = raw_table_stream(spark, data_dir, "bronze_bars", schemas.BRONZE)
    hourly.run_hourly_stream(spark, stream, folder, f"{folder}/checkpoint")
    return read_snapshot(spark, f"{folder}/snapshot")
