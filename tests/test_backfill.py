"""Backfilling a range of scan days replaces exactly those day partitions and leaves
every file of other days untouched; running it again gives the same table. Scans are
made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from quarry.operators.compare import same_rows
from quarry.plans.scans import backfill_days, ingest_scans_df
from quarry.sources.store import write_table
from quarry.sources.tables import schema

UTC = dt.timezone.utc


def scan(sid, day, hour, received_hours=1, depot=7):
    t = dt.datetime(2025, 3, day, hour, tzinfo=UTC)
    return (sid, 100 + sid % 3, depot, "ARRIVE", t, t + dt.timedelta(hours=received_hours), "dv-1", '{"v":1,"battery":50}')


def fingerprint(root):
    out = {}
    for d, _, files in os.walk(root):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(d, f)
                out[os.path.relpath(p, root)] = (os.path.getmtime(p), hashlib.md5(open(p, "rb").read()).hexdigest())
    return out


def test_backfill_replaces_only_the_range(spark, scratch):
    parcels = spark.createDataFrame([(100,), (101,), (102,)], "parcel_id long")
    old = spark.createDataFrame([scan(i, d, 10) for i, d in enumerate([1, 2, 3, 4, 5, 3, 4])], schema("scans"))
    table = f"{scratch}/scans"
    for batch in (0, 1):  # two ingested batches
        part = ingest_scans_df(old, parcels).where(F.col("scan_id") % 2 == batch).withColumn("batch_id", F.lit(batch))
        write_table(part, table, partition_by=["scan_day", "batch_id"], mode="append")
    before = fingerprint(table)

    # a fix: day 3 gains a scan, day 4 loses one and changes another; a late copy arrives
    new_rows = [scan(i, d, 10) for i, d in enumerate([1, 2, 3, 4, 5, 3])]
    new_rows[3] = scan(3, 4, 11)
    new_rows += [scan(20, 3, 12), scan(20, 3, 12, received_hours=30)]
    new = spark.createDataFrame(new_rows, schema("scans"))
    first, last = dt.date(2025, 3, 3), dt.date(2025, 3, 4)
    got = backfill_days(spark, new, parcels, table, first, last)

    want = ingest_scans_df(new, parcels).where(F.col("scan_day").between(F.lit(first), F.lit(last)))
    assert same_rows(got, want)
    after = fingerprint(table)
    outside = {k: v for k, v in before.items() if "scan_day=2025-03-03" not in k and "scan_day=2025-03-04" not in k}
    assert outside and all(after.get(k) == v for k, v in outside.items())

    again = backfill_days(spark, new, parcels, table, first, last)
    assert same_rows(again, want)
    total = spark.read.parquet(table)
    assert total.where(~F.col("scan_day").between(F.lit(first), F.lit(last))).count() == 3

    # days 3 and 4 lose all their scans
    emptied = backfill_days(spark, new.where("scan_id in (0, 1, 4)"), parcels, table, first, last)
    assert emptied.count() == 0 and spark.read.parquet(table).count() == 3
    after = fingerprint(table)
    assert all(after.get(k) == v for k, v in outside.items())
