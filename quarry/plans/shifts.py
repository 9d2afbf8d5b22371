"""Lasting rises and drops in how much each shipper books."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import ts_lit, utc_day
from quarry.session import prepare
from quarry.sources.tables import read_table

SHIFT_FIRST_WEEK = dt.date(2025, 1, 6)
SHIFT_WEEKS = 25
SHORTEST = 4  # weeks in a period
PENALTY = 6.0  # for each period after the first
TIE = 1e-6


def divide(counts: np.ndarray) -> list[list[int]]:
    """First weeks of the periods into which each row of weekly counts is best divided.

    A period of n parcels in w weeks costs -n ln(n / w): the less even its weeks could be
    expected to be, the more a division gains. Ties go to fewer periods, then to the
    earlier first start that differs. All rows are solved together, from the last week back."""
    rows, weeks = counts.shape
    sums = np.concatenate([np.zeros((rows, 1)), np.cumsum(counts, axis=1)], axis=1)
    most = weeks // SHORTEST
    cost = np.full((weeks + 1, weeks + 1, rows), np.inf)
    for a in range(weeks):
        for b in range(a + SHORTEST, weeks + 1):
            n = sums[:, b] - sums[:, a]
            cost[a, b] = -n * np.log(np.maximum(n, 1) / (b - a))
    rest = np.full((most + 1, weeks + 1, rows), np.inf)  # least cost of the weeks from a on in k periods
    rest[0, weeks] = 0.0
    for k in range(1, most + 1):
        for a in range(weeks):
            rest[k, a] = (cost[a] + rest[k - 1]).min(axis=0)
    totals = rest[1:, 0] + PENALTY * np.arange(most)[:, None]
    limit = totals.min(axis=0) + TIE
    periods = 1 + (totals < limit).argmax(axis=0)
    found = []
    for row in range(rows):
        starts, spent, a = [0], PENALTY * (periods[row] - 1), 0
        for left in range(periods[row] - 1, 0, -1):
            b = int(np.argmax(spent + cost[a, :, row] + rest[left, :, row] < limit[row]))
            spent, a = spent + cost[a, b, row], b
            starts.append(b)
        found.append(starts)
    return found


def volume_shifts_df(parcels: DataFrame, first_week: dt.date = SHIFT_FIRST_WEEK, weeks: int = SHIFT_WEEKS) -> DataFrame:
    """The periods of steady bookings of each shipper, with their volume a week and its change.

    Parcels are counted per shipper and week first, so a shipper is one short row of counts
    whatever its size."""
    end = first_week + dt.timedelta(weeks=weeks)
    booked = parcels.where((F.col("created_at") >= ts_lit(f"{first_week} 00:00:00")) & (F.col("created_at") < ts_lit(f"{end} 00:00:00")))
    week = F.floor(F.date_diff(utc_day(F.col("created_at")), F.lit(first_week)) / 7)
    weekly = booked.groupBy("shipper_id", week.alias("week")).agg(F.count("*").alias("n"))
    by_week = F.map_from_entries(F.collect_list(F.struct("week", "n")))
    series = weekly.groupBy("shipper_id").agg(by_week.alias("n")).select(
        "shipper_id", F.transform(F.sequence(F.lit(0).cast("long"), F.lit(weeks - 1).cast("long")), lambda w: F.coalesce(F.col("n")[w], F.lit(0).cast("long"))).alias("counts"))

    @F.pandas_udf("array<int>")
    def starts(counts: pd.Series) -> pd.Series:
        return pd.Series(divide(np.stack(counts.to_numpy()).astype(float)) if len(counts) else [])

    divided = series.withColumn("starts", starts("counts")).select("shipper_id", "counts", F.explode(F.arrays_zip(
        F.col("starts").alias("start"), F.concat(F.slice("starts", 2, weeks), F.array(F.lit(weeks))).alias("end"))).alias("p")).select("shipper_id", "counts", "p.*")
    n = F.aggregate(F.slice("counts", F.col("start") + 1, F.col("end") - F.col("start")), F.lit(0).cast("long"), lambda total, c: total + c)
    divided = divided.select("shipper_id", "start", "end", n.alias("n_parcels")).withColumn("per_week", F.col("n_parcels") / (F.col("end") - F.col("start")))
    before = F.lag("per_week").over(Window.partitionBy("shipper_id").orderBy("start"))
    return divided.select("shipper_id", F.date_add(F.lit(first_week), 7 * F.col("start")).alias("from_week"), F.date_add(F.lit(first_week), 7 * (F.col("end") - 1)).alias("to_week"),
                          "n_parcels", "per_week", (F.col("per_week") - before).alias("change"))


def shipper_volume_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return volume_shifts_df(read_table(spark, tables_dir, "parcels"))
