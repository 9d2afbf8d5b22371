"""Alerts on missed deliveries, raised and withdrawn while scans arrive.

An attempt to deliver has a deadline. When time, which is the latest ``received_at`` so far,
has passed it and no outcome is known, an alert is raised; an outcome that arrives later
withdraws it. Each batch reads only the days whose deadlines it passes, and those of the late
scans in it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import ts_lit, utc_day
from quarry.plans.scans import CLOCK_FLOOR
from quarry.session import output_path, prepare
from quarry.streaming.common import run_available
from quarry.streaming.daylog import advance, extent, instant, on_days, remember, stored, unseen_scans, write_batch
from quarry.streaming.scans import scan_stream

PATIENCE = dt.timedelta(hours=12)
ATTEMPT = "OUT_FOR_DELIVERY"
OUTCOMES = ["DELIVERED", "EXCEPTION"]

STEP_SCHEMA = ("scan_id bigint, parcel_id bigint, depot_id bigint, scan_type string, scanned_at timestamp, "
               "scan_day date, batch_id int")
NEWS_SCHEMA = ("scan_id bigint, parcel_id bigint, depot_id bigint, out_at timestamp, withdrawn boolean, "
               "scan_day date, batch_id int")
ALERT_COLUMNS = ["scan_id", "parcel_id", "depot_id", "out_at"]


def _settles(attempt: str, outcome: str) -> Column:
    """Whether an outcome belongs to an attempt."""
    late = F.unix_micros(F.col(f"{outcome}.scanned_at")) - F.unix_micros(F.col(f"{attempt}.out_at"))
    return (F.col(f"{attempt}.parcel_id") == F.col(f"{outcome}.parcel_id")) & late.between(0, PATIENCE // dt.timedelta(microseconds=1))


def _raised(steps: DataFrame, before: dt.datetime | None, now: dt.datetime, batch_id: int) -> DataFrame:
    """Attempts whose deadline passes with this batch, without an outcome so far."""
    old = F.lit(False)
    if before is not None:  # deadlines that earlier batches left open
        old = (F.col("batch_id") < batch_id) & on_days("scan_day", before - PATIENCE, now - PATIENCE) & (F.col("scanned_at") >= instant(before - PATIENCE))
    due = steps.where((F.col("scan_type") == ATTEMPT) & (F.col("scanned_at") < instant(now - PATIENCE)) & (old | (F.col("batch_id") == batch_id)))
    due = due.withColumnRenamed("scanned_at", "out_at")
    reach = extent(due, "out_at")
    if reach is None:
        return due
    outcomes = steps.where(F.col("scan_type").isin(OUTCOMES) & on_days("scan_day", reach[0], reach[1] + PATIENCE))
    return due.alias("a").join(outcomes.alias("o"), _settles("a", "o"), "left_anti")


def _withdrawn(steps: DataFrame, news: DataFrame, batch_id: int) -> DataFrame:
    """Standing alerts for which this batch brought an outcome."""
    outcomes = steps.where((F.col("batch_id") == batch_id) & F.col("scan_type").isin(OUTCOMES))
    reach = extent(outcomes, "scanned_at")
    if reach is None:
        return news.where("false")
    alerts = standing_alerts(news.where(on_days("scan_day", reach[0] - PATIENCE, reach[1])))
    return alerts.alias("a").join(outcomes.alias("o"), _settles("a", "o"), "left_semi")


def standing_alerts(news: DataFrame) -> DataFrame:
    """Alerts that were raised and not withdrawn."""
    return news.where("not withdrawn").join(news.where("withdrawn").select("scan_id"), "scan_id", "left_anti").select(*ALERT_COLUMNS)


def missed_delivery_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                           glob: str | None = "scans.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Raise an alert for every attempt that has had no outcome for PATIENCE, and withdraw it
    when one arrives after all. ``target/news`` lists both as they happen; returned are the
    alerts standing at the end. Copies of a scan count once, as received first, if they are
    received a few days apart at most. Scans from reset clocks are left out."""
    seen, steps_path, news_path, clock = (f"{target}/{t}" for t in ("seen", "steps", "news", "clock"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_scans(spark, batch, seen, batch_id).persist()
        remember(fresh, seen, batch_id)
        relevant = fresh.where(F.col("scan_type").isin(ATTEMPT, *OUTCOMES) & (F.col("scanned_at") >= ts_lit(CLOCK_FLOOR)))
        write_batch(relevant.select("scan_id", "parcel_id", "depot_id", "scan_type", "scanned_at", utc_day(F.col("scanned_at")).alias("scan_day")),
                    steps_path, batch_id, ["scan_day"])
        fresh.unpersist()
        received = extent(batch, "received_at")
        if received is None:
            return
        before, now = advance(spark, clock, received[1], batch_id)
        steps = stored(spark, steps_path, STEP_SCHEMA).where(F.col("batch_id") <= batch_id)
        raised = _raised(steps, before, now, batch_id).select(*ALERT_COLUMNS, F.lit(False).alias("withdrawn"))
        withdrawn = _withdrawn(steps, stored(spark, news_path, NEWS_SCHEMA, batch_id), batch_id).select(*ALERT_COLUMNS, F.lit(True).alias("withdrawn"))
        write_batch(raised.unionByName(withdrawn).withColumn("scan_day", utc_day(F.col("out_at"))), news_path, batch_id, ["scan_day"])

    run_available(scan_stream(spark, source_dir, glob, files_per_batch).writeStream
                  .foreachBatch(handle).option("checkpointLocation", checkpoint))
    return standing_alerts(stored(spark, news_path, NEWS_SCHEMA))


def missed_delivery_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standing alerts after all scans, and after a restart that finds no new ones."""
    prepare(spark)
    base = output_path(spark, "missed_delivery_alerts")
    missed_delivery_stream(spark, tables_dir, base, f"{base}/checkpoint")
    return missed_delivery_stream(spark, tables_dir, base, f"{base}/checkpoint")


# ---------------------------------------------------------------- result SQL (DuckDB)

MISSED_DELIVERY_ALERTS_SQL = """
WITH u AS (SELECT * FROM scans QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
t AS (SELECT * FROM u WHERE scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00')
SELECT a.scan_id, a.parcel_id, a.depot_id, a.scanned_at AS out_at FROM t a
WHERE a.scan_type = 'OUT_FOR_DELIVERY' AND a.scanned_at + INTERVAL 12 HOUR < (SELECT max(received_at) FROM scans)
  AND NOT EXISTS (SELECT 1 FROM t o WHERE o.parcel_id = a.parcel_id AND o.scan_type IN ('DELIVERED', 'EXCEPTION')
                  AND o.scanned_at BETWEEN a.scanned_at AND a.scanned_at + INTERVAL 12 HOUR)
"""
