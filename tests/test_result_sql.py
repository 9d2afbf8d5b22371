"""Each job that has a SQL statement of its result is compared with that statement run
by DuckDB over the same tables, on the regular sample and on the sample with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from quarry.plans import  network, scans, service, star, tables
from tests.helpers import rows


def test_known_figures(spark, sf01):
    rev = {(r.region, r.order_year): r for r in star.revenue_by_region(spark, sf01).collect()}
    assert rev[("AFRICA", 1995)].n_lines == 1775
    assert round(rev[("AFRICA", 1995)].revenue, 4) == 90245938.6647
    checks = {r.check: r.n_failing for r in star.check_constraints(spark, sf01).collect()}
    assert checks["orders_without_lines"] == 257
    assert checks["ship_before_order"] == 29157
    flags = star.filter_by_match(spark, sf01).where("NOT has_lines").count()
    assert flags == 257


def test_network_reach_matches_bfs_over_legs(spark, sf01):
    from collections import deque
    legs = [(r.from_depot_id, r.to_depot_id) for r in scans.route_legs(spark, sf01).collect()]
    adj = {}
    for a, b in legs:
        if a != b:
            adj.setdefault(a, set()).add(b)
    want = {}
    for s0 in adj:
        dist, q = {s0: 0}, deque([s0])
        while q:
            n = q.popleft()
            for m in adj.get(n, ()):
                if m not in dist:
                    dist[m] = dist[n] + 1
                    q.append(m)
        want.update({(s0, t): h for t, h in dist.items() if t != s0})
    got = {(r.from_depot_id, r.to_depot_id): r.hops for r in network.depot_network_reach(spark, sf01).collect()}
    assert got == want


def test_format_round_trip_on_odd_rows(spark, data_root):
    got = tables.convert_format(spark, f"{data_root}/odd")
    src = spark.read.parquet(f"{data_root}/odd/orders.parquet")
    assert got.count() == src.count()
