"""How many parcels lie in each depot, from their scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import MICROS_PER_DAY, utc_day
from quarry.operators.dedup import unique_scans
from quarry.operators.joins import spread_over_tasks
from quarry.plans.scans import trusted
from quarry.session import prepare
from quarry.sources.tables import read_table

STOCK_FIRST_DAY = dt.date(2025, 1, 1)
STOCK_LAST_DAY = dt.date(2025, 6, 30)
ARRIVALS = ["PICKUP", "ARRIVE", "EXCEPTION"]  # scans after which a parcel is in the depot


def stays(scans: DataFrame, parcels: DataFrame) -> DataFrame:
    """(depot_id, since, until) in microseconds: each time a booked parcel is in a depot, until
    its next scan of any kind; ``until`` is null where none follows."""
    n = scans.count()
    known = trusted(unique_scans(spread_over_tasks(scans, n, "scan_id"), ["scan_id", "parcel_id", "depot_id", "scan_type", "scanned_at"]))
    known = spread_over_tasks(known, n, "parcel_id").join(parcels.select("parcel_id"), "parcel_id", "left_semi")
    at = F.unix_micros("scanned_at")
    following = F.lead(at).over(Window.partitionBy("parcel_id").orderBy("scanned_at", "scan_id"))
    found = known.select("depot_id", "scan_type", at.alias("since"), following.alias("until"))
    return found.where(F.col("scan_type").isin(ARRIVALS) & F.col("depot_id").isNotNull() & (F.col("until").isNull() | (F.col("until") > F.col("since")))).drop("scan_type")


def _start(day: Column) -> Column:
    return F.unix_date(day).cast("long") * MICROS_PER_DAY


def parcel_stock_df(scans: DataFrame, parcels: DataFrame, first_day: dt.date = STOCK_FIRST_DAY, last_day: dt.date = STOCK_LAST_DAY) -> DataFrame:
    """Stock of each depot that held a parcel in these days, for each of them: n_at_start at
    00:00, n_peak, and peak_at, the first moment of the peak.

    Comings and goings are added up per depot and moment, then in order within each depot
    and day, so the days of a busy hub are counted by different tasks. What a day leaves
    behind is carried over as one number."""
    opening, closing = _start(F.lit(first_day)), _start(F.date_add(F.lit(last_day), 1))
    present = stays(scans, parcels).where((F.col("since") < closing) & (F.col("until").isNull() | (F.col("until") > opening)))
    moves = present.select("depot_id", F.explode(F.array(
        F.struct(F.greatest("since", opening).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))).alias("m")).select("depot_id", "m.*").where(F.col("at") < closing).withColumn("day", utc_day(F.timestamp_micros("at")))
    moments = spread_over_tasks(moves, 2 * scans.count(), "depot_id", "day").groupBy("depot_id", "day", "at").agg(F.sum("change").alias("change"))

    level = F.sum("change").over(Window.partitionBy("depot_id", "day").orderBy("at"))
    by_day = moments.withColumn("level", level).groupBy("depot_id", "day").agg(
        F.sum("change").alias("net"), F.sum(F.when(F.col("at") == _start(F.col("day")), F.col("change")).otherwise(0)).alias("at_midnight"),
        F.max(F.struct("level", (-F.col("at")).alias("back"))).alias("top"))
    # The days of a depot are few, so they are looked up in a map, and the stays computed once.
    known = by_day.groupBy("depot_id").agg(F.map_from_entries(F.collect_list(F.struct("day", F.struct("net", "at_midnight", "top")))).alias("known"))
    days = known.select("depot_id", "known", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    days = days.select("depot_id", "day", F.try_element_at("known", F.col("day")).alias("d")).select("depot_id", "day", "d.*")
    before = F.coalesce(F.sum("net").over(Window.partitionBy("depot_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = days.withColumn("before", before)
    whole = whole.select("depot_id", "day", (F.col("before") + F.coalesce("at_midnight", F.lit(0))).alias("n_at_start"), (F.col("before") + F.col("top.level")).alias("top"), F.col("top.back").alias("back"))
    rises = F.coalesce(F.col("top") > F.col("n_at_start"), F.lit(False))
    return whole.select(
        "depot_id", "day", "n_at_start", F.when(rises, F.col("top")).otherwise(F.col("n_at_start")).alias("n_peak"),
        F.timestamp_micros(F.when(rises, -F.col("back")).otherwise(_start(F.col("day")))).alias("peak_at"))


def depot_parcel_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return parcel_stock_df(read_table(spark, tables_dir, "scans"), read_table(spark, tables_dir, "parcels"))
