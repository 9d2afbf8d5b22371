"""Edge cases on small made-up inputs: script splitting, profiling with NaN and nulls,
part standardization limits, and the bounded mode of the event de-duplication."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from quarry.operators.graph import ancestors
from quarry.plans.scans import payload_keys_df
from quarry.plans.sql_script import run_script
from quarry.plans.star import standardize_parts_df
from quarry.plans.tables import profile_df, read_csv, write_csv
from quarry.sources.tables import schema
from quarry.streaming.events import dedup_events_stream


def test_run_script_respects_quotes_and_comments(spark, scratch):
    script = r"""
    -- a comment; with a semicolon
    /* another; one */
    CREATE OR REPLACE TEMP VIEW v AS SELECT 'a;b' AS s, 'it\'s; fine' AS `c;d`;
    SELECT s, `c;d` AS t FROM v;
    """
    out = run_script(spark, script, "script_quotes_test", f"{scratch}/quotes")
    assert [tuple(r) for r in out.collect()] == [("a;b", "it's; fine")]


def test_run_script_saves_last_result(spark, scratch):
    out = run_script(spark, "CREATE OR REPLACE TEMP VIEW t AS SELECT 2 AS x; SELECT x * 21 AS y FROM t",
                     "script_result_test", f"{scratch}/result")
    assert [r.y for r in out.collect()] == [42]


def test_profile_counts_nan_as_a_value(spark):
    df = spark.createDataFrame([(1, float("nan"), "b"), (2, 1.5, None), (2, None, "a"), (None, 1.5, "é")],
                               "k int, v double, s string")
    got = {r.column_name: r for r in profile_df(df).collect()}
    assert (got["k"].position, got["k"].data_type, got["k"].n_rows, got["k"].n_nulls, got["k"].n_distinct) == (
        1, "int", 4, 1, 2)
    assert (got["k"].min_value, got["k"].max_value) == ("1", "2")
    assert (got["v"].n_nulls, got["v"].n_distinct, got["v"].min_value, got["v"].max_value) == (1, 2, "1.5", "NaN")
    assert (got["s"].min_value, got["s"].max_value) == ("a", "é")


def test_standardize_parts_limits(spark):
    rows = [(1, "  big \t bolt ", " brand#1 ", "small  plated", 5, 12.345),
            (2, "x", "y", "z", 0, float("nan")),
            (3, "x", "Y", "Z", -1, -3.0),
            (4, "   ", None, "Z", 3, float("inf")),
            (5, "x", "Y", "Z", 3, 1e12),
            (6, "x", "Y", "Z", 3, 7.5)]
    df = spark.createDataFrame(rows, schema("part"))
    got = {r.p_partkey: r for r in standardize_parts_df(df).collect()}
    assert (got[1].p_name, got[1].p_brand, got[1].p_type, got[1].retail_price, got[1].changed) == (
        "big bolt", "BRAND#1", "SMALL PLATED", Decimal("12.35"), True)
    assert got[2].p_size is None and got[2].retail_price is None and got[2].p_brand == "Y"
    assert got[3].p_size is None and got[3].retail_price is None
    assert got[4].p_name is None and got[4].retail_price is None
    assert got[5].retail_price is None
    assert got[6].retail_price == Decimal("7.50") and got[6].changed is False


def test_bounded_event_dedup_drops_late_replays(spark, scratch):
    base = dt.datetime(2024, 1, 1)
    first = [(i, base + dt.timedelta(hours=i), 1, "view", 1.0, "{}") for i in range(1, 50)]
    landing = f"{scratch}/events"
    spark.createDataFrame(first, schema("events")).coalesce(1).write.mode("append").parquet(landing)
    dedup_events_stream(spark, landing, f"{scratch}/sink", f"{scratch}/ck", horizon="1 day")
    spark.createDataFrame(first, schema("events")).coalesce(1).write.mode("append").parquet(landing)
    out = dedup_events_stream(spark, landing, f"{scratch}/sink", f"{scratch}/ck", horizon="1 day")
    ids = [r.event_id for r in out.collect()]
    assert sorted(ids) == list(range(1, 50))


def test_payload_keys_count_a_scan_once(spark):
    at = dt.datetime(2025, 3, 1, 10)
    payloads = ['{"v":1,"a":1,"a":2}', '{"v":1e20}', "{'v':1}", None]
    scans = spark.createDataFrame([(i, 1, 1, "ARRIVE", at, at, "dv", p) for i, p in enumerate(payloads)], schema("scans"))
    found = {(r.version, r.key): r.n_scans for r in payload_keys_df(scans).collect()}
    assert found == {(1, "v"): 1, (1, "a"): 1, (None, "v"): 1, (None, None): 1, (None, "<null>"): 1}


def test_csv_keeps_every_string(spark, scratch):
    rows = [(i, t) for i, t in enumerate(["", None, " x ", "a,b", 'say "hi"', "two\nlines", '""', "\\", "é", "\\N", "\\\\N", "N"])]
    df = spark.createDataFrame(rows, "i int, t string").coalesce(1)
    write_csv(df, f"{scratch}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/csv", df.schema).collect())) == rows


def test_a_cycle_in_a_tree_is_an_error(spark):
    with pytest.raises(ValueError, match="own ancestor"):
        ancestors(spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "n long, p long"), "n", "p")
