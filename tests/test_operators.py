"""Operators checked against brute-force Python on small built inputs, with ties,
nulls, repeated keys and one key holding most rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import deque

from pyspark.sql import functions as F

from quarry.operators.compare import multiset_diff
from quarry.operators.dedup import first_per_key
from quarry.operators.graph import ancestors, shortest_hops
from quarry.operators.percentiles import nearest_rank
from quarry.operators.sessions import assign_sessions
from quarry.operators.streaks import longest_streaks
from quarry.plans.quality import integrity_checks_df
from quarry.plans.tables import profile_df

UTC = dt.timezone.utc


def brute_sessions(events, gap):
    out = {}
    for key in {k for k, _ in events}:
        times = sorted(t for k, t in events if k == key)
        start, prev = None, None
        for t in times:
            if prev is None or (t - prev).total_seconds() > gap:
                start = t
            out.setdefault((key, start), []).append(t)
            prev = t
    return {(k, s): (max(v), len(v)) for (k, s), v in out.items()}


def test_sessions_match_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 3, 1, 22, 0, tzinfo=UTC)
    events = []
    # one busy key with activity every few minutes across two midnights, a gap, equal times
    t = base
    for _ in range(400):
        events.append(("busy", t))
        t += dt.timedelta(minutes=rnd.choice([1, 5, 10, 29, 30, 31, 90]))
    events += [("busy", base), ("quiet", base), ("quiet", base + dt.timedelta(minutes=30)),
               ("quiet", base + dt.timedelta(minutes=61)), ("quiet", base + dt.timedelta(days=2))]
    df = spark.createDataFrame(events, "k string, t timestamp")
    s = assign_sessions(df, "k", "t", 1800).groupBy("k", "session_start").agg(
        F.max("t").alias("end"), F.count("*").alias("n"))
    got = {(r.k, r.session_start.replace(tzinfo=UTC) if r.session_start.tzinfo is None else r.session_start):
           (r.end.replace(tzinfo=UTC), r.n) for r in s.collect()}
    want = brute_sessions(events, 1800)
    assert {(k, s.astimezone(UTC)): v for (k, s), v in got.items()} == want


def test_longest_streaks(spark):
    d = dt.date(2025, 1, 1)
    rows = [("a", d), ("a", d), ("a", d + dt.timedelta(1)), ("a", d + dt.timedelta(3)),
            ("a", d + dt.timedelta(4)), ("b", d + dt.timedelta(10)), ("b", None)]
    got = {r.k: (r.n_active_days, r.longest_streak_days, r.streak_start)
           for r in longest_streaks(spark.createDataFrame(rows, "k string, day date"), "k", "day").collect()}
    assert got == {"a": (4, 2, d), "b": (1, 1, d + dt.timedelta(10))}


def brute_nearest_rank(values, p):
    v = sorted(values)
    k = max(1, math.ceil(p * len(v) - 1e-12))
    return v[k - 1]


def test_nearest_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.expovariate(0.05)) for _ in range(3000)]
    rows += [("small", float(x)) for x in (5, 1, 3, 3, 2)]
    rows += [(None, rnd.uniform(0, 3)) for _ in range(17)] + [("one", 42.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for width in (1.0, 0.01, 50.0):
        got = {r.g: (r.n, r.p50, r.p90) for r in
               nearest_rank(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, width).collect()}
        for g in ("hot", "small", None, "one"):
            vals = [v for k, v in rows if k == g and v is not None]
            assert got[g] == (len(vals), brute_nearest_rank(vals, 0.5), brute_nearest_rank(vals, 0.9))


def test_shortest_hops_matches_bfs(spark, scratch):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 6), (2, 3), (6, None)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {(r.a, r.b): r.hops for r in shortest_hops(df, scratch, "a", "b").collect()}
    adj = {}
    for a, b in edges:
        if b is not None and a != b:
            adj.setdefault(a, set()).add(b)
    want = {}
    for s in adj:
        dist, q = {s: 0}, deque([s])
        while q:
            n = q.popleft()
            for m in adj.get(n, ()):
                if m not in dist:
                    dist[m] = dist[n] + 1
                    q.append(m)
        want.update({(s, t): h for t, h in dist.items() if t != s})
    assert got == want


def test_ancestors(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 2), (5, None)], "n long, p long")
    got = {(r.n, r.ancestor): r.distance for r in ancestors(nodes, "n", "p").collect()}
    assert got == {(1, 1): 0, (2, 2): 0, (3, 3): 0, (4, 4): 0, (5, 5): 0, (2, 1): 1, (3, 2): 1,
                   (3, 1): 2, (4, 2): 1, (4, 1): 2}


def test_multiset_diff_counts_repeats_and_nulls(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "y")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (4, "z")], "k int, v string")
    got = {(r.k, r.v): (r.side, r.n_a, r.n_b) for r in multiset_diff(a, b).collect()}
    assert got == {(1, "x"): ("both", 2, 1), (2, None): ("both", 1, 1), (3, "y"): ("only_a", 1, 0),
                   (4, "z"): ("only_b", 0, 1)}


def test_first_per_key(spark):
    df = spark.createDataFrame([(1, 5, "late"), (1, 2, "early"), (2, 9, "only"), (1, 2, "early")],
                               "k int, t int, v string")
    assert sorted(map(tuple, first_per_key(df, ["k"], ["t"]).collect())) == [(1, 2, "early"), (2, 9, "only")]


def same_rows_list(a, b):
    return sorted(map(tuple, a.select(*sorted(a.columns)).collect()), key=str) == sorted(
        map(tuple, b.select(*sorted(b.columns)).collect()), key=str)


def test_distinct_counts_do_not_repeat_every_row(spark):
    rows = [(1, "a", -0.5), (1, None, 2.0), (None, "b", None), (3, "b", 2.0)]
    profile = profile_df(spark.createDataFrame(rows, "id int, `a name` string, x double"))
    assert [tuple(r) for r in profile.orderBy("position").collect()] == [
        (1, "id", "int", 4, 1, 2, "1", "3"), (2, "a name", "string", 4, 1, 2, "a", "b"), (3, "x", "double", 4, 1, 2, "-0.5", "2.0")]
    ids = lambda name, *values: spark.createDataFrame([(v,) for v in values], f"{name} long")
    scans = spark.createDataFrame([(1, 1, 1), (1, 1, 1), (2, 9, 1), (2, 9, 1), (3, 1, 9), (4, 1, None), (5, 9, 9)], "scan_id long, parcel_id long, depot_id long")
    parcels = spark.createDataFrame([(1, 1, 1, None)], "parcel_id long, shipper_id long, origin_depot_id long, dest_depot_id long")
    shippers = spark.createDataFrame([(1, "a")], "shipper_id long, account_ref string")
    updates = spark.createDataFrame([(1, 1)], "change_id long, shipper_id long")
    checks = integrity_checks_df(ids("depot_id", 1), shippers, updates, parcels, scans)
    found = dict(map(tuple, checks.collect()))
    assert (found["scans_unknown_parcel"], found["scans_unknown_depot"], found["scan_rows_repeated"]) == (2, 2, 2)
    for df in (profile, checks):
        assert "Expand" not in df._jdf.queryExecution().optimizedPlan().toString()
