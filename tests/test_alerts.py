"""Missed delivery alerts: the same for any split of the input, and raised and withdrawn when
due. Scans are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry.sources.tables import schema
from quarry.streaming.alerts import MISSED_DELIVERY_ALERTS_SQL, missed_delivery_alerts, missed_delivery_stream
from tests.helpers import duck, rows

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def scan(scan_id, parcel, kind, scanned, received=None, depot=5):
    at = START + dt.timedelta(hours=scanned)
    return (scan_id, parcel, depot, kind, at, START + dt.timedelta(hours=scanned if received is None else received), "van-1", None)


def land(spark, folder, scans):
    spark.createDataFrame(scans, schema("scans")).coalesce(1).write.mode("append").parquet(folder)


def test_alerts_are_raised_when_due_and_withdrawn(spark, scratch):
    batches = [
        ([scan(1, 10, "OUT_FOR_DELIVERY", 0), scan(2, 11, "OUT_FOR_DELIVERY", 1), scan(3, 12, "OUT_FOR_DELIVERY", 2), scan(4, 12, "DELIVERED", 14)], {1, 2}),
        ([scan(5, 10, "DELIVERED", 12, 20), scan(6, 11, "EXCEPTION", 13.001, 20)], {2}),  # one in time but late to arrive, one too late
        ([scan(7, 13, "OUT_FOR_DELIVERY", 16), scan(8, 14, "OUT_FOR_DELIVERY", 3, 21, None), scan(1, 10, "OUT_FOR_DELIVERY", 0, 22)], {2, 8}),
        ([scan(9, 15, "PICKUP", 28)], {2, 8}),  # the deadline itself has not passed
        ([scan(10, 15, "DEPART", 28.001)], {2, 7, 8}),
        ([scan(11, 14, "DELIVERED", 3, 70)], {2, 7}),
    ]
    for scans, standing in batches:
        land(spark, f"{scratch}/in", scans)
        found = missed_delivery_stream(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/c", glob=None)
        assert {r.scan_id for r in found.collect()} == standing
    news = spark.read.parquet(f"{scratch}/t/news")
    assert sorted((r.batch_id, r.scan_id, r.withdrawn) for r in news.collect()) == [
        (0, 1, False), (0, 2, False), (1, 1, True), (2, 8, False), (4, 7, False), (5, 8, True)]


@pytest.mark.parametrize("cuts", [1, 4])
def test_alerts_do_not_depend_on_batches(spark, scratch, cuts):
    rng = random.Random(4)
    scans = [scan(i, rng.randrange(60), rng.choice(["OUT_FOR_DELIVERY", "DELIVERED", "EXCEPTION", "ARRIVE"]), h := rng.randrange(200), h + rng.choice([0, 0, 1, 30, 70]))
             for i in range(400)]
    scans = sorted(scans + [(*s[:5], s[5] + dt.timedelta(hours=9), *s[6:]) for s in scans[::7]], key=lambda s: s[5])
    step = -(-len(scans) // cuts)
    for k in range(0, len(scans), step):
        land(spark, f"{scratch}/in", scans[k:k + step])
        found = missed_delivery_stream(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/c", glob=None)
    first = {}
    for s in scans:
        first.setdefault(s[0], s)
    patience, now = dt.timedelta(hours=12), scans[-1][5]
    expected = {s[0] for s in first.values() if s[3] == "OUT_FOR_DELIVERY" and s[4] + patience < now and not any(
        o[1] == s[1] and o[3] in ("DELIVERED", "EXCEPTION") and s[4] <= o[4] <= s[4] + patience for o in first.values())}
    assert expected and {r.scan_id for r in found.collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_on_sample_tables(spark, data_root, folder):
    expected = duck(f"{data_root}/{folder}").execute(MISSED_DELIVERY_ALERTS_SQL).fetchall()
    assert expected and rows(missed_delivery_alerts(spark, f"{data_root}/{folder}").collect()) == rows(expected)
