"""Routes over several depots that many parcels take."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.dedup import unique_scans
from quarry.plans.scans import trusted
from quarry.session import prepare
from quarry.sources.store import Workspace
from quarry.sources.tables import read_table

MIN_PARCELS = 5
MIN_DEPOTS = 3


def parcel_paths(scans: DataFrame) -> DataFrame:
    """(path, n_parcels): the depots of each parcel in order of time, without repeats of one
    directly after itself. Parcels with the same path are counted together."""
    known = trusted(unique_scans(scans, ["scan_id", "parcel_id", "depot_id", "scanned_at"])).where("depot_id is not null")
    in_order = Window.partitionBy("parcel_id").orderBy("scanned_at", "scan_id")
    moved = known.withColumn("last", F.lag("depot_id").over(in_order)).where("last is null or last <> depot_id")
    steps = F.array_sort(F.collect_list(F.struct("scanned_at", "scan_id", "depot_id")))
    paths = moved.groupBy("parcel_id").agg(steps.alias("steps")).select(F.col("steps.depot_id").alias("path"))
    return paths.where(F.size("path") >= MIN_DEPOTS).groupBy("path").agg(F.count("*").alias("n_parcels"))


def frequent_routes(paths: DataFrame, min_parcels: int, work: Workspace) -> DataFrame:
    """Routes of MIN_DEPOTS or more depots that follow each other in the paths of at least
    ``min_parcels`` parcels: (route, n_depots, n_parcels).

    Grows routes by one depot at a time. A longer route can only be frequent if it is without
    its first and without its last depot, so only such places in the paths are looked at."""
    paths = work.keep(paths.withColumn("path_id", F.monotonically_increasing_id()), "paths")
    places = paths.select("path_id", "path", "n_parcels", F.explode(F.sequence(F.lit(0), F.size("path") - MIN_DEPOTS)).alias("place"))
    found, length = [], MIN_DEPOTS
    while True:
        routes = places.withColumn("route", F.array_join(F.slice("path", F.col("place") + 1, F.lit(length)), ">"))
        counts = routes.select("path_id", "route", "n_parcels").distinct().groupBy("route").agg(F.sum("n_parcels").alias("n_parcels"))
        frequent = work.keep(counts.where(F.col("n_parcels") >= min_parcels), "frequent")
        found.append(frequent.select("route", F.lit(length).alias("n_depots"), "n_parcels"))
        if frequent.isEmpty():
            return reduce(DataFrame.union, found)
        following = F.lead("place").over(Window.partitionBy("path_id").orderBy("place"))
        places = work.keep(routes.join(frequent.select("route"), "route", "left_semi").drop("route")
                           .withColumn("next", following).where("next = place + 1").drop("next"), "places")
        length += 1


def frequent_depot_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    with Workspace(spark, "frequent-depot-routes") as work:
        return work.result(frequent_routes(parcel_paths(read_table(spark, tables_dir, "scans")), MIN_PARCELS, work))
