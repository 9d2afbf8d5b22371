"""Turning the counts of one aggregation into a list of data quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_rows(*counted: tuple[DataFrame, dict[str, Column]]) -> DataFrame:
    """One row (check, n_failing) for each named count. Each DataFrame has a single row, and
    is computed once however many checks read it."""
    parts = [df.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("check"), F.coalesce(n, F.lit(0)).cast("bigint").alias("n_failing")) for name, n in checks.items()))))
        for df, checks in counted]
    return reduce(DataFrame.unionByName, parts)
