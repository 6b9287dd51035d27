"""Jobs with state or gates: the regime watchdog resumes without repeating alerts, the silver gate blocks writes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import daily
from marketlake.plans import tables as table_jobs
from marketlake.sources import store


def trend(spark, sf001):
    prices = daily.daily_prices(daily.normalize_vendor(spark.read.parquet(f"{sf001}/vendor_files.parquet")))
    return daily.trend_regime(daily.daily_features(prices))


def test_watchdog_in_two_steps_equals_one(spark, sf001):
    t = trend(spark, sf001).persist()
    cut = F.to_timestamp(F.lit("2025-07-01 00:00:00"))
    alerts_1, state_1 = daily.regime_watch(t.where(F.col("date") < cut))
    state_1 = spark.createDataFrame(state_1.collect(), state_1.schema)
    alerts_2, state_2 = daily.regime_watch(t, state_1)  # replays the first half too
    once_alerts, once_state = daily.regime_watch(t)
    cols = ["ticker", "date", "from_regime", "to_regime"]
    both = sorted(tuple(r[c] for c in cols) for r in alerts_1.unionByName(alerts_2).collect())
    assert both == sorted(tuple(r[c] for c in cols) for r in once_alerts.collect())
    assert sorted(state_2.collect()) == sorted(once_state.collect())
    assert sorted((r.ticker, r.alerts) for r in once_state.collect()) == sorted(
        (r.ticker, r["count"]) for r in daily.regime_flips(t).groupBy("ticker").count().collect())
    t.unpersist()


def bronze_frame(spark, close):
    # Made-up bars near the run time, for the test only.
    t0 = dt.datetime(2025, 12, 31, 20, 0)
    rows = [(t0 + dt.timedelta(hours=i), 10.0, 11.0, 9.0, close if i == 1 else 10.5, 1.0, "AAA",
             f"2025-12-31T{20 + i:02d}:05:00Z") for i in range(3)]
    return spark.createDataFrame(rows, schemas.BRONZE)


def test_silver_gate_blocks_failing_batch_and_writes_passing_one(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "silver")
    report, passed = table_jobs.silver_refresh_job(spark, bronze_frame(spark, None), path)
    assert not passed and not store.exists(spark, path)
    assert {r["check"] for r in report.collect() if not r["passed"]} == {"null_close"}
    report, passed = table_jobs.silver_refresh_job(spark, bronze_frame(spark, 10.2), path)
    assert passed and store.read_table(spark, path, schemas.SILVER).count() == 3
    table_jobs.silver_refresh_job(spark, bronze_frame(spark, 10.2), path)
    assert store.read_table(spark, path, schemas.SILVER).count() == 3
