"""Scans joined to their parcels' bookings while both arrive as streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import utc_day
from quarry.session import output_path, prepare
from quarry.sources.tables import schema
from quarry.streaming.common import file_stream, run_available
from quarry.streaming.daylog import CLOCK_SCHEMA, advance, extent, instant, on_days, stored, unseen_scans, write_batch

VALID = dt.timedelta(days=30)  # how long after its booking a parcel is scanned
DELAY = dt.timedelta(hours=24)  # how late a booking arrives

SCANS_SCHEMA = "scan_id bigint, parcel_id bigint, received_at timestamp, received_day date, batch_id int"
BOOKINGS_SCHEMA = "parcel_id bigint, shipper_id bigint, booked_at timestamp, booked_day date, batch_id int"
SETTLED_SCHEMA = ("scan_id bigint, parcel_id bigint, received_at timestamp, matched boolean, shipper_id bigint, booked_at timestamp, "
                  "received_day date, batch_id int")
RESULT_COLUMNS = ["scan_id", "parcel_id", "received_at", "matched", "shipper_id", "booked_at"]
EVENTS = ("scan_id", "parcel_id", "received_at", "shipper_id", "booked_at")


def _both(scans: DataFrame, parcels: DataFrame) -> DataFrame:
    """Scans and bookings as one stream of rows, so that one checkpoint covers both."""
    return scans.select("scan_id", "parcel_id", "received_at").unionByName(
        parcels.select("parcel_id", "shipper_id", F.col("created_at").alias("booked_at")), allowMissingColumns=True).select(*EVENTS)


def _open_scans(spark: SparkSession, scans: str, settled: str, latest: dt.datetime | None, batch_id: int | None = None) -> DataFrame:
    """Scans that no batch (before number ``batch_id``) has settled. When bookings up to
    ``latest`` were known, all scans received DELAY before it were settled, so only those of the
    batch itself can be older."""
    known, done = stored(spark, scans, SCANS_SCHEMA), stored(spark, settled, SETTLED_SCHEMA, batch_id)
    if latest is not None:
        recent = F.col("received_day") >= F.lit((latest - DELAY).date())
        own = F.lit(False) if batch_id is None else F.col("batch_id") == batch_id
        known, done = known.where(recent | own), done.where(recent)
    return known.join(done.select("scan_id"), "scan_id", "left_anti")


def match(scans: DataFrame, bookings: DataFrame) -> DataFrame:
    """Attach to each scan the booking of its parcel that it can belong to (the latest)."""
    age = F.unix_micros("received_at") - F.unix_micros("booked_at")
    fitting = scans.join(bookings.select("parcel_id", "shipper_id", "booked_at"), "parcel_id").where(age.between(0, VALID // dt.timedelta(microseconds=1)))
    found = fitting.groupBy("scan_id").agg(F.max(F.struct("booked_at", "shipper_id")).alias("b"))
    return scans.join(found, "scan_id", "left").select("scan_id", "parcel_id", "received_at", F.col("b").isNotNull().alias("matched"), "b.shipper_id", "b.booked_at", "received_day")


def _write_by_day(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows by received_day. Those of a day are brought together without ranges,
    which would compute the rows twice to find their bounds."""
    write_batch(rows.hint("rebalance", "received_day"), path, batch_id, ["received_day"], spread=None)


def scan_bookings_stream(spark: SparkSession, scans_dir: str, parcels_dir: str, target: str, checkpoint: str,
                         scans_glob: str | None = "scans.parquet", parcels_glob: str | None = "parcels.parquet",
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep ``target/settled`` up to date: each scan once, with its booking as soon as both are
    here, or without one when none can come any more. That is so when a booking was made more
    than DELAY after the scan was received.

    A batch looks only at scans that wait and at the bookings of the days they can belong
    to. Returned are the settled scans and, as unmatched, those that still wait."""
    scans, bookings, settled, clock = (f"{target}/{t}" for t in ("scans", "bookings", "settled", "clock"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        arrived = batch.where("scan_id is not null").select("scan_id", "parcel_id", "received_at")
        fresh = unseen_scans(spark, arrived, scans, batch_id)
        _write_by_day(fresh.withColumn("received_day", utc_day(F.col("received_at"))), scans, batch_id)
        booked = batch.where("scan_id is null").select("parcel_id", "shipper_id", "booked_at")
        write_batch(booked.withColumn("booked_day", utc_day(F.col("booked_at"))), bookings, batch_id, ["booked_day"], spread="parcel_id")
        made = extent(booked, "booked_at")
        batch.unpersist()
        if made:
            before, now = advance(spark, clock, made[1], batch_id)
        else:
            passed = extent(stored(spark, clock, CLOCK_SCHEMA, batch_id), "latest")
            before = now = passed[1] if passed else None

        waiting = _open_scans(spark, scans, settled, before, batch_id).where(F.col("batch_id") <= batch_id).persist()
        reach = extent(waiting, "received_at")
        if reach is not None and now is not None:
            known = stored(spark, bookings, BOOKINGS_SCHEMA).where((F.col("batch_id") <= batch_id) & on_days("booked_day", reach[0] - VALID, reach[1]))
            final = F.col("matched") | (F.col("received_at") < instant(now - DELAY))
            _write_by_day(match(waiting, known).where(final), settled, batch_id)
        waiting.unpersist()

    source = _both(file_stream(spark, scans_dir, schema("scans"), scans_glob, files_per_batch),
                   file_stream(spark, parcels_dir, schema("parcels"), parcels_glob, files_per_batch))
    run_available(source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    passed = extent(stored(spark, clock, CLOCK_SCHEMA), "latest")
    waiting = _open_scans(spark, scans, settled, passed[1] if passed else None)
    unmatched = waiting.select("scan_id", "parcel_id", "received_at", F.lit(False).alias("matched"),
                               F.lit(None).cast("bigint").alias("shipper_id"), F.lit(None).cast("timestamp").alias("booked_at"))
    return stored(spark, settled, SETTLED_SCHEMA).select(*RESULT_COLUMNS).unionByName(unmatched)


def stream_scan_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scans with their bookings, after a restart that finds nothing new."""
    prepare(spark)
    base = output_path(spark, "stream_scan_bookings")
    scan_bookings_stream(spark, tables_dir, tables_dir, base, f"{base}/checkpoint")
    return scan_bookings_stream(spark, tables_dir, tables_dir, base, f"{base}/checkpoint")


# ---------------------------------------------------------------- result SQL (DuckDB)

STREAM_SCAN_BOOKINGS_SQL = """
WITH u AS (SELECT * FROM scans QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1)
SELECT scan_id, u.parcel_id, received_at, p.parcel_id IS NOT NULL AS matched, p.shipper_id, p.created_at AS booked_at
FROM u LEFT JOIN parcels p ON p.parcel_id = u.parcel_id AND u.received_at BETWEEN p.created_at AND p.created_at + INTERVAL 30 DAY
"""
