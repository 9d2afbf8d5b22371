"""Scans joined to bookings as both arrive: the same whatever order and batches they come in.
Scans and bookings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.sources.tables import schema
from quarry.streaming import bookings
from quarry.streaming.bookings import STREAM_SCAN_BOOKINGS_SQL, scan_bookings_stream, stream_scan_bookings
from tests.helpers import duck, rows

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def land(spark, folder, table, some):
    columns = {"scans": ["scan_id", "parcel_id", "received_at"], "parcels": ["parcel_id", "shipper_id", "created_at"]}[table]
    filled = spark.createDataFrame(some, ", ".join(f"{c} {schema(table)[c].dataType.simpleString()}" for c in columns))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema(table) if f.name not in columns]
    filled.select("*", *missing).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")


def run(spark, scratch):
    found = scan_bookings_stream(spark, f"{scratch}/scans", f"{scratch}/parcels", f"{scratch}/t", f"{scratch}/c", None, None)
    return {r.scan_id: (r.matched, r.shipper_id) for r in found.collect()}


def settled(spark, scratch):
    found = [r.scan_id for r in spark.read.parquet(f"{scratch}/t/settled").collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_scans_wait_for_their_bookings(spark, scratch):
    land(spark, scratch, "scans", [(1, 10, START), (2, 11, START), (3, 12, START + 30 * HOUR)])
    land(spark, scratch, "parcels", [(10, 7, START - HOUR)])
    assert run(spark, scratch) == {1: (True, 7), 2: (False, None), 3: (False, None)} and settled(spark, scratch) == {1}
    land(spark, scratch, "parcels", [(11, 8, START), (13, 9, START + 24 * HOUR)])  # booked as scanned, known later
    assert run(spark, scratch)[2] == (True, 8) and settled(spark, scratch) == {1, 2}
    land(spark, scratch, "parcels", [(12, 9, START + 31 * HOUR), (14, 9, START + 54 * HOUR)])
    assert run(spark, scratch)[3] == (False, None) and settled(spark, scratch) == {1, 2}  # until 24 hours have passed
    land(spark, scratch, "parcels", [(15, 9, START + 55 * HOUR)])
    land(spark, scratch, "scans", [(4, 10, START + 720 * HOUR), (5, 10, START + 719 * HOUR), (1, 10, START + 40 * HOUR), (6, 99, START + 2 * HOUR)])
    assert run(spark, scratch) == {1: (True, 7), 2: (True, 8), 3: (False, None), 4: (False, None), 5: (True, 7), 6: (False, None)}
    assert settled(spark, scratch) == {1, 2, 3, 5, 6}


@pytest.mark.parametrize("ahead", ["scans", "parcels", None])
def test_order_of_arrival_does_not_matter(spark, scratch, ahead):
    rng = random.Random(8)
    booked = [(p, p % 5, START + rng.randrange(900) * HOUR) for p in range(80)]
    scanned = sorted(((i, rng.randrange(90), START + rng.randrange(1500) * HOUR) for i in range(400)), key=lambda s: s[2])
    bookings = {p: (at, s) for p, s, at in booked}
    fits = lambda p, at: p in bookings and bookings[p][0] <= at <= bookings[p][0] + 720 * HOUR
    parts = {"scans": [scanned[:200], scanned[200:]], "parcels": [sorted(booked, key=lambda b: b[2])[a:a + 40] for a in (0, 40)]}
    order = [(ahead, 0), (ahead, 1)] if ahead else []
    order += [(t, k) for k in (0, 1) for t in parts if t != ahead]
    for table in parts:
        land(spark, scratch, table, [])
    for table, k in order:
        land(spark, scratch, table, parts[table][k])
        found = run(spark, scratch)
    assert found == {i: (True, bookings[p][1]) if fits(p, at) else (False, None) for i, p, at in scanned}


def test_waiting_scans_are_found_and_matched_once(spark, scratch, monkeypatch):
    found, matched = (spark.sparkContext.accumulator(0) for _ in range(2))

    def counted(counter, kind):
        def count(value):
            counter.add(1)
            return value
        return F.udf(count, kind)

    open_scans, match = bookings._open_scans, bookings.match
    monkeypatch.setattr(bookings, "_open_scans", lambda *a: open_scans(*a).withColumn("received_at", counted(found, "timestamp")("received_at")))
    monkeypatch.setattr(bookings, "match", lambda *a: match(*a).withColumn("shipper_id", counted(matched, "bigint")("shipper_id")))
    land(spark, scratch, "scans", [(i, i % 4, START + i * HOUR) for i in range(20)])
    land(spark, scratch, "parcels", [(p, 7, START) for p in range(4)])
    scan_bookings_stream(spark, f"{scratch}/scans", f"{scratch}/parcels", f"{scratch}/t", f"{scratch}/c", None, None)
    assert settled(spark, scratch) == set(range(20)) and (found.value, matched.value) == (20, 20)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_tables(spark, data_root, folder):
    expected = duck(f"{data_root}/{folder}").execute(STREAM_SCAN_BOOKINGS_SQL).fetchall()
    assert rows(stream_scan_bookings(spark, f"{data_root}/{folder}").collect()) == rows(expected)
