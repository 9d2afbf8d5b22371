"""Costly steps run once for each row, and large tables are spread over more tasks. Rows are made
up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from quarry.plans.scans import ingest_scans_df, payload_keys_df
from quarry.sources.store import write_table
from quarry.sources.tables import schema


def plan(capsys, df):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_payloads_are_parsed_once(spark, capsys):
    scans = spark.createDataFrame([], schema("scans"))
    # Once to tell whether it is an object, once for its values.
    assert plan(capsys, ingest_scans_df(scans, spark.createDataFrame([], schema("parcels")))).count("from_json(") == 2


def test_payloads_are_parsed_before_their_keys_become_rows(spark, capsys):
    at = dt.datetime(2025, 3, 1, 12)
    payloads = ['{"v": 1, "a": 2, "a": 3}', '{"v": "2", "A": 1}', "{}", "{'v': 1}", "[1]", "", None]
    scans = spark.createDataFrame([(i, at, at, p) for i, p in enumerate(payloads)], "scan_id long, scanned_at timestamp, received_at timestamp, payload string")
    profile = payload_keys_df(scans)
    assert plan(capsys, profile).count("from_json(") == 2
    assert {(r.version, r.key, r.n_scans) for r in profile.collect()} == {
        (1, "v", 1), (1, "a", 1), (None, "v", 1), (None, "A", 1), (None, None, 3), (None, "<null>", 1)}


def test_partitioned_tables_are_computed_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        computed.add(1)
        return value % 5

    write_table(spark.range(100).withColumn("part", counted("id")), f"{scratch}/t", partition_by=["part"], clustered=True)
    assert computed.value == 100
    stored = spark.read.parquet(f"{scratch}/t")
    assert stored.count() == 100 and len(stored.inputFiles()) == 5
