"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` columns (then the smallest
    remaining columns, so the pick is deterministic).

    Runs as one aggregation with a map-side partial step, so a key repeated many times
    is reduced before the shuffle and never gathered in one task.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = F.min(F.struct(*order, *rest)).alias("_first")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def unique_scans(scans: DataFrame, columns: Sequence[str] | None = None,
                 cluster_by: str | None = None) -> DataFrame:
    """Tracking scans once per ``scan_id``: the copy received first.

    ``columns`` limits the carried columns (selected before the shuffle). Without
    ``cluster_by`` copies are folded map-side before the shuffle by scan_id. With
    ``cluster_by`` (e.g. ``parcel_id``, which every copy of a scan shares) the rows are
    shuffled once by that column and folded after it (copies are a few percent of the
    rows), and later per-parcel windows, aggregations and joins reuse that
    partitioning instead of shuffling again.
    """
    cols = list(columns or scans.columns)
    need = list(dict.fromkeys(["scan_id", "received_at", *cols]))
    df = scans.select(*need)
    keys = ["scan_id"]
    if cluster_by:
        df = df.repartition(cluster_by)
        keys = [cluster_by, "scan_id"]
    return first_per_key(df, keys, ["received_at"]).select(*cols)
