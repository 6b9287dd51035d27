"""Service-log queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import logs
from marketlake.session import prepare
from marketlake.sources import tables


def ingest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert periods per function: 3+ rate-limit hits or 1+ error within 5 minutes."""
    prepare(spark)
    return logs.ingest_alerts(tables.load(spark, data_dir, "service_logs"))


def service_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per function and UTC day: invocations, log rows, errors, rate-limit hits, raw prints."""
    prepare(spark)
    return logs.service_log_summary(tables.load(spark, data_dir, "service_logs"))


# Expected-result SQL (DuckDB, raw tables registered as views under their names), used by the tests.

_UNIQUE_LOGS_SQL = "SELECT DISTINCT ON (log_id) * FROM service_logs"

INGEST_ALERTS_SQL = f"""
WITH u AS ({_UNIQUE_LOGS_SQL}),
c AS (SELECT function_name, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', ts)) AS ws,
             count(*) FILTER (WHERE contains(message, '[RATE_LIMIT]')) AS rate_limit_hits,
             count(*) FILTER (WHERE upper(trim(level)) = 'ERROR') AS errors
      FROM u GROUP BY ALL)
SELECT function_name, timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 5 MINUTE) AS window_end,
       rate_limit_hits, errors,
       CASE WHEN rate_limit_hits >= 3 AND errors >= 1 THEN 'both' WHEN rate_limit_hits >= 3 THEN 'rate_limit'
            ELSE 'error' END AS alarm
FROM c WHERE rate_limit_hits >= 3 OR errors >= 1
"""

SERVICE_LOG_SUMMARY_SQL = f"""
SELECT function_name, CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT request_id) AS invocations,
       count(DISTINCT log_id) AS log_rows,
       count(*) FILTER (WHERE upper(trim(level)) = 'ERROR') AS errors,
       count(*) FILTER (WHERE contains(message, '[RATE_LIMIT]')) AS rate_limit_hits,
       count(*) FILTER (WHERE level IS NULL) AS raw_prints
FROM ({_UNIQUE_LOGS_SQL}) GROUP BY ALL
"""
