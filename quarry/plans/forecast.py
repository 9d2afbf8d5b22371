"""Forecast of each depot's daily scan volume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import ts_lit, utc_day
from quarry.operators.dedup import unique_scans
from quarry.plans.scans import trusted
from quarry.session import prepare
from quarry.sources.tables import read_table

FORECAST_FIRST_DAY = dt.date(2025, 6, 23)
HORIZON_DAYS = 7
HISTORY_WEEKS = 16
TRIED_WEEKS = 6  # the last weeks, on which the forecasts of a depot are compared
# How much of the level so far stays when a week is added. Near 1, a long average; at 0, last
# week's count is repeated.
MEMORY = [0.0, 0.3, 0.5, 0.7, 0.8, 0.9]


def smoothed(counts: Column, memory: float) -> Column:
    """Level after the last of the weekly ``counts``, and the squared errors of having used the
    level before each of the last TRIED_WEEKS as its forecast. The weight of the first weeks
    is corrected, so that a short history is a plain average at first."""
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("error"), F.lit(0).alias("week"))

    def add(state: Column, count: Column) -> Column:
        forecast = F.when(state["weight"] > 0, state["sum"] / state["weight"])
        tried = (state["week"] >= F.size(counts) - TRIED_WEEKS) & forecast.isNotNull()
        return F.struct((memory * state["sum"] + count).alias("sum"), (memory * state["weight"] + 1.0).alias("weight"),
                        (state["error"] + F.when(tried, F.pow(forecast - count, F.lit(2.0))).otherwise(0.0)).alias("error"), (state["week"] + 1).alias("week"))

    return F.aggregate(counts, start, add, lambda s: F.struct((s["sum"] / s["weight"]).alias("level"), s["error"].alias("error")))


def arrival_shares(scans: DataFrame, first_day: dt.date) -> DataFrame:
    """(age, share): how much of a day's scans have arrived ``age`` days before its week is used,
    1 to 7 days after it. Judged by days that lie so far back that all have arrived."""
    settled = scans.where(F.col("day") < F.lit(first_day - dt.timedelta(days=14)))
    delay = F.date_diff(utc_day(F.col("received_at")), F.col("day"))
    ages = range(1, HORIZON_DAYS + 1)
    one = settled.agg(F.count("*").alias("n"), *(F.count_if(delay < age).alias(f"n{age}") for age in ages))
    return one.select(F.explode(F.array(*(F.struct(F.lit(age).alias("age"), F.when(F.col(f"n{age}") > 0, F.col(f"n{age}") / F.col("n")).otherwise(1.0).alias("share"))
                                          for age in ages))).alias("s")).select("s.*")


def forecast_df(scans: DataFrame, first_day: dt.date = FORECAST_FIRST_DAY) -> DataFrame:
    """Expected scans per depot for the seven days from ``first_day``, from what was received
    before it.

    Each weekday of a depot has a level, smoothed over its weeks. How fast old weeks fade is
    chosen for each depot: what would have forecast its last weeks best. The last days are
    scaled up for scans that are still to arrive. A depot has at most HISTORY_WEEKS counts for
    each weekday, so nothing here grows with the scans once they are counted."""
    known = scans.where(F.col("received_at") < ts_lit(f"{first_day} 00:00:00"))
    known = trusted(unique_scans(known, ["scan_id", "depot_id", "scanned_at", "received_at"])).where("depot_id is not null").select(
        "depot_id", "received_at", utc_day(F.col("scanned_at")).alias("day"))
    daily = known.groupBy("depot_id", "day").agg(F.count("*").alias("n"))
    age = F.date_diff(F.lit(first_day), F.col("day"))
    recent = daily.where((age >= 1) & (age <= 7 * HISTORY_WEEKS)).withColumn("age", age).join(F.broadcast(arrival_shares(known, first_day)), "age", "left")
    recent = recent.withColumns({"n": F.col("n") / F.coalesce("share", F.lit(1.0)), "week": F.floor((F.col("age") - 1) / 7), "slot": HORIZON_DAYS - 1 - (F.col("age") - 1) % 7})

    # Weeks without scans count as zero, from the depot's first week on.
    weeks = F.max("week").over(Window.partitionBy("depot_id"))
    by_slot = recent.withColumn("weeks", weeks).groupBy("depot_id", "slot").agg(
        F.max("weeks").alias("weeks"), F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("counts"))
    slots = known.select("depot_id").distinct().select("depot_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HORIZON_DAYS - 1).cast("long"))).alias("slot"))
    by_slot = slots.join(by_slot, ["depot_id", "slot"], "left")
    series = F.transform(F.sequence(F.coalesce("weeks", F.lit(0)).cast("long"), F.lit(0).cast("long")), lambda w: F.coalesce(F.col("counts")[w], F.lit(0.0)))
    tried = by_slot.withColumn("series", series).select("depot_id", "slot", F.array(*(smoothed(F.col("series"), m) for m in MEMORY)).alias("tried"))

    whole = Window.partitionBy("depot_id")
    errors = F.array(*(F.round(F.sum(F.col("tried")[i]["error"]).over(whole), 6) for i in range(len(MEMORY))))
    best = F.array_position("errors", F.array_min("errors"))
    return tried.withColumn("errors", errors).select(
        "depot_id", F.date_add(F.lit(first_day), F.col("slot").cast("int")).alias("day"), F.element_at("tried", best.cast("int"))["level"].alias("n_scans_forecast"))


def depot_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return forecast_df(read_table(spark, tables_dir, "scans"))
