"""Reports for planning, against plain versions: depot stock, frequent routes, lasting changes
in volume, and the volume forecast. Scans and counts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.plans import shifts
from quarry.plans.forecast import forecast_df
from quarry.plans.routes import frequent_routes, parcel_paths
from quarry.plans.stock import parcel_stock_df
from quarry.sources.store import Workspace
from quarry.sources.tables import read_table, schema

UTC = dt.timezone.utc
START = dt.datetime(2025, 3, 1, tzinfo=UTC)


def random_scans(n, parcels, depots, hours=96, seed=1):
    rng = random.Random(seed)
    kinds = ["PICKUP", "ARRIVE", "DEPART", "EXCEPTION", "DELIVERED"]
    found = []
    for i in range(n):
        at = START + dt.timedelta(hours=rng.randrange(-12, hours))
        found.append((i, rng.randrange(parcels), rng.choice([*depots, None]), rng.choice(kinds), at, at + dt.timedelta(minutes=i), "dv", None))
    found += [(*s[:5], s[5] + dt.timedelta(hours=1), *s[6:]) for s in found[::9]]
    return found + [(n, 1, depots[0], "ARRIVE", dt.datetime(2000, 1, 1, tzinfo=UTC), START, "dv", None)]


def by_parcel(scans):
    first = {}
    for s in sorted(scans, key=lambda s: s[5]):
        first.setdefault(s[0], s)
    ordered = sorted((s for s in first.values() if s[4].year > 2000), key=lambda s: (s[1], s[4], s[0]))
    return {p: list(g) for p, g in itertools.groupby(ordered, key=lambda s: s[1])}


def test_stock_of_depots(spark):
    scans = random_scans(500, 40, [1, 2, 3])
    first, last = START.date(), START.date() + dt.timedelta(days=2)
    stays = []
    for parcel, steps in by_parcel(scans).items():
        for s, following in zip(steps, [*steps[1:], None]):
            if parcel < 35 and s[2] and s[3] in ("PICKUP", "ARRIVE", "EXCEPTION") and not (following and following[4] == s[4]):
                stays.append((s[2], s[4], following[4] if following else None))
    expected = {}
    for depot in (1, 2, 3):
        for n in range(3):
            day = START + dt.timedelta(days=n)
            moments = [day] + sorted({t for _, *ends in stays for t in ends if t and day < t < day + dt.timedelta(days=1)})
            levels = [sum(d == depot and a <= t and (b is None or t < b) for d, a, b in stays) for t in moments]
            expected[depot, day.date()] = (levels[0], max(levels), moments[levels.index(max(levels))])
    found = parcel_stock_df(spark.createDataFrame(scans, schema("scans")), spark.range(35).withColumnRenamed("id", "parcel_id"), first, last)
    got = {(r.depot_id, r.day): (r.n_at_start, r.n_peak, r.peak_at) for r in found.withColumn("peak_at", F.unix_micros("peak_at")).collect()}
    assert got == {k: (a, b, int(t.timestamp()) * 1_000_000) for k, (a, b, t) in expected.items()}


def test_frequent_routes(spark):
    scans = random_scans(900, 70, [1, 2, 3], seed=2)
    counts = {}
    for steps in by_parcel(scans).values():
        path = [d for d, _ in itertools.groupby(s[2] for s in steps if s[2])]
        for route in {tuple(path[a:b]) for a in range(len(path)) for b in range(a + 3, len(path) + 1)}:
            counts[route] = counts.get(route, 0) + 1
    expected = {(">".join(map(str, r)), len(r), n) for r, n in counts.items() if n >= 5}
    with Workspace(spark, "test-routes") as work:
        found = frequent_routes(parcel_paths(spark.createDataFrame(scans, schema("scans"))), 5, work).collect()
    assert max(n for _, n, _ in expected) > 5 and set(map(tuple, found)) == expected and len(found) == len(expected)


def best_division(counts):
    """Tries all divisions."""
    weeks, tried = len(counts), []
    for k in range(weeks // 4):
        for cuts in itertools.combinations(range(4, weeks - 3), k):
            edges = [0, *cuts, weeks]
            if all(b - a >= 4 for a, b in itertools.pairwise(edges)):
                sums = [(sum(counts[a:b]), b - a) for a, b in itertools.pairwise(edges)]
                tried.append((sum(-n * math.log(n / w) for n, w in sums if n) + 6 * k, k, edges[:-1]))
    least = min(t[0] for t in tried)
    return min((k, starts) for cost, k, starts in tried if cost < least + 1e-6)[1]


def test_divisions_are_the_best(spark):
    rng = random.Random(6)
    counts = [[rng.choice([0, 1, 2, rng.randrange(20)]) for _ in range(18)] for _ in range(40)]
    counts += [[0] * 17 + [1], [3] * 18, [2] * 6 + [30] * 6 + [2] * 6, [9] * 9 + [0] * 9, [0] * 4 + [8] * 10 + [0] * 4]
    assert shifts.divide(np.array(counts, float)) == [best_division(c) for c in counts]


def test_planted_shifts_are_found(spark):
    weeks = {1: [5] * 25, 2: [3] * 10 + [12] * 15, 3: [20] * 8 + [4] * 8 + [20] * 9}
    at = lambda week: dt.datetime(2025, 1, 6, 12, tzinfo=UTC) + dt.timedelta(weeks=week)
    booked = [(s, at(w)) for s, counts in weeks.items() for w, n in enumerate(counts) for _ in range(n)] + [(4, at(-1)), (5, at(24))]
    found = shifts.volume_shifts_df(spark.createDataFrame(booked, "shipper_id long, created_at timestamp"))
    rows = sorted((r.shipper_id, r.from_week.isoformat(), r.to_week.isoformat(), r.n_parcels, r.change) for r in found.collect())
    assert rows == [(1, "2025-01-06", "2025-06-23", 125, None), (2, "2025-01-06", "2025-03-10", 30, None), (2, "2025-03-17", "2025-06-23", 180, 9.0),
                    (3, "2025-01-06", "2025-02-24", 160, None), (3, "2025-03-03", "2025-04-21", 32, -16.0), (3, "2025-04-28", "2025-06-23", 180, 16.0),
                    (5, "2025-01-06", "2025-06-23", 1, None)]


def test_forecast(spark, data_root):
    """Closer than last week's counts, and untouched by what arrives later."""
    first_day = dt.date(2025, 6, 23)
    scans = read_table(spark, f"{data_root}/sf0.01", "scans")
    found = {(r.depot_id, r.day): r.n_scans_forecast for r in forecast_df(scans, first_day).collect()}
    days = scans.where("depot_id is not null").dropDuplicates(["scan_id"]).groupBy("depot_id", F.to_date("scanned_at").alias("day")).count()
    actual = {(r.depot_id, r.day): r["count"] for r in days.where("day >= '2025-06-16'").collect()}
    week = dt.timedelta(days=7)
    error = sum((n - actual.get(k, 0)) ** 2 for k, n in found.items())
    repeated = sum((actual.get((d, day - week), 0) - actual.get((d, day), 0)) ** 2 for d, day in found)
    assert len({d for d, _ in found}) * 7 == len(found) and min(found.values()) >= 0 and error < 0.7 * repeated
    earlier = scans.where("received_at < '2025-06-23'")
    assert {(r.depot_id, r.day): r.n_scans_forecast for r in forecast_df(earlier, first_day).collect()} == found


def test_forecast_of_short_histories(spark):
    at = lambda day: dt.datetime(2025, 6, day, 9, tzinfo=UTC)
    days = {1: [16] * 4 + [9] * 2, 2: [22]}
    scans = [(i, 1, d, "ARRIVE", at(day), at(day), "dv", None) for i, (d, day) in enumerate((d, day) for d, some in days.items() for day in some)]
    found = {(r.depot_id, r.day.day): r.n_scans_forecast for r in forecast_df(spark.createDataFrame(scans, schema("scans")), dt.date(2025, 6, 23)).collect()}
    assert len(found) == 14 and found[2, 29] == 1 and found[2, 25] == 0 and 3 <= found[1, 23] <= 4 and found[1, 24] == 0
