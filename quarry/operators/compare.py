"""Comparing tables as multisets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row per distinct row of ``a`` or ``b`` (null equals null) with its copies
    n_a and n_b in each, and side = only_a, only_b or both.

    A single union and aggregation: both inputs are shuffled once by their row
    values, and partial aggregation folds repeated rows before the shuffle.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    g = tagged.groupBy(*cols).agg(
        F.sum("_a").cast("bigint").alias("n_a"), F.sum("_b").cast("bigint").alias("n_b")
    )
    side = (F.when(F.col("n_b") == 0, "only_a").when(F.col("n_a") == 0, "only_b").otherwise("both"))
    return g.select(*cols, side.alias("side"), "n_a", "n_b")


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same rows with the same repeats."""
    d = multiset_diff(a, b.select(*a.columns))
    return d.where(F.col("n_a") != F.col("n_b")).isEmpty()
