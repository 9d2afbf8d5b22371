"""Runs of consecutive active days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def longest_streaks(df: DataFrame, key: str, day: str) -> DataFrame:
    """Per ``key``: n_active_days, longest_streak_days and streak_start (earliest among
    equally long runs) over the distinct days in column ``day``.

    Classic gaps-and-islands: within a run, day minus its rank is constant. Each key's
    window holds at most one row per calendar day, so it stays small however many rows
    the key has.
    """
    days = df.select(key, day).where(F.col(day).isNotNull()).distinct()
    w = Window.partitionBy(key).orderBy(day)
    islands = days.withColumn("_island", F.date_sub(F.col(day), F.row_number().over(w)))
    runs = islands.groupBy(key, "_island").agg(
        F.count("*").alias("_len"), F.min(day).alias("_start")
    )
    best = runs.groupBy(key).agg(
        F.sum("_len").alias("n_active_days"),
        F.min(F.struct((-F.col("_len")).alias("neg"), F.col("_start").alias("s"))).alias("_b"),
    )
    return best.select(
        key,
        F.col("n_active_days").cast("bigint").alias("n_active_days"),
        (-F.col("_b.neg")).cast("int").alias("longest_streak_days"),
        F.col("_b.s").alias("streak_start"),
    )
