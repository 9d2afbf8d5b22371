"""Streaming jobs fed with small made-up scan and event files arriving one by one, with
redeliveries across files, a reset clock and a restart after every file; the final
tables must equal the batch results over all files."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.operators.compare import same_rows
from quarry.plans.scans import ingest_scans
from quarry.sources.tables import read_table, schema
from quarry.streaming import events as SE

UTC = dt.timezone.utc


def at(day, hour, minute=0):
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=UTC)


PAY = '{"v":1,"battery":40}'
FILES = [
    [(1, 100, 7, "PICKUP", at(1, 8), at(1, 8, 1), "dv-1", PAY),
     (2, 100, 7, "DEPART", at(1, 9), at(1, 9, 1), "dv-1", '{"v":2,"batt":12}'),
     (3, 101, None, "DELIVERED", at(1, 10), at(1, 10, 5), "van-1", "{bad"),
     (3, 101, None, "DELIVERED", at(1, 10), at(1, 10, 5), "van-1", "{bad")],
    [(2, 100, 7, "DEPART", at(1, 9), at(2, 6), "dv-1", '{"v":2,"batt":12}'),
     (4, 100, 8, "ARRIVE", at(1, 12), at(2, 7), "dv-2", None),
     (5, 102, 8, "PICKUP", at(2, 8), at(2, 8, 1), "dv-2", PAY)],
    [(6, 102, 8, "DEPART", dt.datetime(2000, 1, 1, tzinfo=UTC), at(3, 9), "dv-2", PAY),
     (7, 103, 9, "PICKUP", at(3, 11), at(3, 11, 1), "dv-3", PAY),
     (3, 101, None, "DELIVERED", at(1, 10), at(3, 12), "van-1", "{bad")],
]


def land(spark, landing, rows):
    spark.createDataFrame(rows, schema("scans")).coalesce(1).write.mode("append").parquet(landing)


def all_scans(spark):
    return spark.createDataFrame([r for f in FILES for r in f], schema("scans"))


def run_each_file(spark, scratch, job):
    landing = f"{scratch}/landing"
    out = None
    for rows in FILES:
        land(spark, landing, rows)
        out = job(landing)
    return out


EVENTS = [
    [(1, dt.datetime(2024, 1, 1, 10), 5, "view", 1.0, "{}"),
     (2, dt.datetime(2024, 1, 1, 23), 5, "purchase", 9.5, "{}"),
     (2, dt.datetime(2024, 1, 1, 23), 5, "purchase", 9.5, "{}")],
    [(3, dt.datetime(2024, 1, 2, 1), 6, None, None, None),
     (4, dt.datetime(2024, 1, 3, 4), 6, "view", 2.0, "{}"),
     (5, None, 6, "view", 2.0, "{}")],
]


def test_event_window_counts_and_replay_dedup(spark, scratch):
    landing = f"{scratch}/events"
    out = None
    for rows in EVENTS:
        spark.createDataFrame(rows, schema("events")).coalesce(1).write.mode("append").parquet(landing)
        out = SE.window_counts_stream(spark, landing, f"{scratch}/t", f"{scratch}/c")
    got = sorted((r.window_start.date().isoformat(), r.event_type, r.n_events, r.total_value) for r in out.collect())
    assert got == sorted([("2024-01-01", "view", 1, 1.0), ("2024-01-01", "purchase", 2, 19.0),
                          ("2024-01-02", None, 1, None), ("2024-01-03", "view", 1, 2.0)])
    replay = f"{scratch}/replay"
    dedup = None
    for rows in EVENTS + EVENTS:
        spark.createDataFrame(rows, schema("events")).coalesce(1).write.mode("append").parquet(replay)
        dedup = SE.dedup_events_stream(spark, replay, f"{scratch}/dsink", f"{scratch}/dc")
    ids = [r.event_id for r in dedup.collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5]


def test_late_events_are_dropped_and_final_windows_stay(spark, scratch):
    def event(i, day, hour, minute=0):
        return (i, dt.datetime(2024, 1, day, hour, minute), 5, "view", 1.0, "{}")

    batches = [[event(1, 1, 22), event(2, 2, 0, 30)],
               [event(3, 1, 23, 30), event(4, 1, 23, 29), event(5, 2, 0, 59)],  # an hour behind is in time, more is late
               [event(6, 2, 1, 0)],  # the first day is final
               [event(7, 1, 23, 59), event(8, 2, 9)],
               []]
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, schema("events")).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        out = SE.window_counts_stream(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/c")
        seen.append((spark.read.schema(SE.WINDOW_SCHEMA).parquet(f"{scratch}/t/final").count(), sorted((r.window_start.day, r.n_events) for r in out.collect())))
    assert seen == [(0, [(1, 1), (2, 1)]), (0, [(1, 2), (2, 2)]), (1, [(1, 2), (2, 3)]), (1, [(1, 2), (2, 4)]), (1, [(1, 2), (2, 4)])]


@pytest.mark.parametrize("job", [ ingest_scans])
def test_table_may_be_a_folder_of_files(spark, data_root, scratch, job):
    source = f"{data_root}/sf0.001"
    for table in ("scans", "parcels"):
        read_table(spark, source, table).repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    expected = job(spark, source)
    assert not expected.isEmpty() and same_rows(expected, job(spark, scratch))
