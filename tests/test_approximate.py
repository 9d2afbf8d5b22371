"""Approximate and sampled results checked against exact answers within their stated
error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quarry.functions.codes import trim_lower
from quarry.functions.time import utc_day
from quarry.plans import scans
from quarry.sources.tables import read_table


def test_distinct_parcel_estimates(spark, sf01):
    sc = read_table(spark, sf01, "scans")
    est = scans.approx_parcels_per_depot_day_df(sc)
    exact = scans.trusted(sc).where(F.col("depot_id").isNotNull()).groupBy(
        "depot_id", utc_day(F.col("scanned_at")).alias("scan_day")).agg(F.count_distinct("parcel_id").alias("x"))
    j = est.join(exact, ["depot_id", "scan_day"], "full").collect()
    assert all(r.n_parcels_est is not None and r.x is not None for r in j)
    rel = [abs(r.n_parcels_est - r.x) / r.x for r in j]
    assert sum(e <= 0.05 for e in rel) >= 0.99 * len(rel)
    assert max(rel) <= 0.10
    assert all(abs(r.n_parcels_est - r.x) <= 2 for r in j if r.x < 100)


def test_transit_percentile_ranks(spark, sf01):
    p, sc = read_table(spark, sf01, "parcels"), read_table(spark, sf01, "scans")
    got = {r.service: r for r in scans.approx_transit_df(p, sc).collect()}
    values = scans.transit_values(p, sc).withColumn("service", trim_lower(F.col("service")))
    groups = {}
    for r in values.select("service", "transit_hours").collect():
        groups.setdefault(r.service, []).append(r.transit_hours)
    assert set(groups) == set(got)
    for service, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[service].n_parcels == n
        for p_, name in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            v = getattr(got[service], name)
            exact_rank = max(1, math.ceil(p_ * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "returned value must be one of the group's values"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1
