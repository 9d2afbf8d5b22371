"""Splitting activity into sessions separated by idle gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.store import materialize

MICROS_PER_DAY = 86_400_000_000


def assign_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int,
                    out: str = "session_start") -> DataFrame:
    """Add column ``out``: the start time of the session each row belongs to.

    A session starts at a key's first row and at every row more than ``gap_seconds``
    after the previous row of the same key; equal times stay together.

    Rows are ordered within (key, UTC day) only, so a key with a huge share of the
    rows (one busy device, one busy user) is spread over one task per day instead of
    one task for all its history. Sessions crossing midnight are stitched through a
    small per-(key, day) summary: whether the day's first row continues the previous
    day's last session, and the latest session start before the day.
    """
    gap = gap_seconds * 1_000_000
    t_us = F.unix_micros(F.col(ts).cast("timestamp"))
    base = df.withColumn("_t", t_us).withColumn("_d", F.floor(F.col("_t") / MICROS_PER_DAY))

    in_day = Window.partitionBy(key, "_d").orderBy("_t")
    running = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("_t").over(in_day)
    rows = base.withColumn("_inner", F.when(prev.isNotNull() & (F.col("_t") - prev > gap), F.col("_t")))
    rows = rows.withColumn("_run", F.max("_inner").over(running))
    # Both the day summary and the final rows read this; keep one computed copy instead
    # of repeating the upstream shuffles for each.
    rows = materialize(rows, "sessions")

    days = rows.groupBy(key, "_d").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"),
                                       F.max("_inner").alias("_inner_max"))
    by_day = Window.partitionBy(key).orderBy("_d")
    prev_last = F.lag("_last").over(by_day)
    days = days.withColumn("_first_starts", prev_last.isNull() | (F.col("_first") - prev_last > gap))
    day_last_start = F.coalesce(F.col("_inner_max"), F.when(F.col("_first_starts"), F.col("_first")))
    days = days.withColumn("_carry", F.max(day_last_start).over(
        by_day.rowsBetween(Window.unboundedPreceding, -1)))
    days = days.select(key, "_d", "_first", "_first_starts", "_carry")

    joined = rows.join(days, [key, "_d"])
    start = F.coalesce(F.col("_run"), F.when(F.col("_first_starts"), F.col("_first")), F.col("_carry"))
    return joined.withColumn(out, F.timestamp_micros(start)).drop(
        "_t", "_d", "_inner", "_run", "_first", "_first_starts", "_carry")
