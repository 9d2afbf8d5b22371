"""Data quality checks across the raw carrier tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.codes import trim_upper
from quarry.operators.checks import check_rows
from quarry.operators.joins import bounded_broadcast
from quarry.session import prepare
from quarry.sources.tables import read_table


def integrity_checks_df(depots: DataFrame, shippers: DataFrame, updates: DataFrame,
                        parcels: DataFrame, scans: DataFrame) -> DataFrame:
    """Seven fixed checks, one row (check, n_failing) each, 0 when clean. Scans and parcels
    are each joined with their references once, for all checks on them."""
    depot_ids = bounded_broadcast(depots.select(F.col("depot_id").alias("_id")).distinct())
    parcel_ids = parcels.select(F.col("parcel_id").alias("_parcel")).distinct()
    shipper_ids = shippers.select(F.col("shipper_id").alias("_shipper")).union(updates.select("shipper_id")).distinct()
    here, origin, dest = (depot_ids.select(F.col("_id").alias(k)) for k in ("_here", "_origin", "_dest"))

    # Only scans with a broken reference are gathered by scan id after the joins.
    no_parcel, no_here = F.col("_parcel").isNull(), F.col("depot_id").isNotNull() & F.col("_here").isNull()
    broken = scans.where("scan_id is not null").select("scan_id", "parcel_id", "depot_id").join(
        parcel_ids, F.col("parcel_id") == F.col("_parcel"), "left").join(here, F.col("depot_id") == F.col("_here"), "left").where(
        no_parcel | no_here).groupBy("scan_id").agg(F.max(no_parcel).alias("_no_parcel"), F.max(no_here).alias("_no_depot"))
    scan_refs = broken.agg(F.count_if("_no_parcel").alias("parcel"), F.count_if("_no_depot").alias("depot"))
    copies = scans.groupBy("scan_id").agg(F.count("*").alias("_rows")).agg((F.sum("_rows") - F.count("scan_id")).alias("n"))
    # Bookings are counted per shipper and depots first, so a dominant shipper is few rows.
    lanes = parcels.groupBy("shipper_id", "origin_depot_id", "dest_depot_id").agg(F.count("*").alias("_rows"))
    no_depot = F.col("_origin").isNull() | (F.col("dest_depot_id").isNotNull() & F.col("_dest").isNull())
    parcel_refs = lanes.join(shipper_ids, F.col("shipper_id") == F.col("_shipper"), "left").join(
        origin, F.col("origin_depot_id") == F.col("_origin"), "left").join(dest, F.col("dest_depot_id") == F.col("_dest"), "left").agg(
        F.sum(F.when(F.col("_shipper").isNull(), F.col("_rows"))).alias("shipper"), F.sum(F.when(no_depot, F.col("_rows"))).alias("depot"))
    changes = updates.groupBy("change_id").count().agg(F.sum(F.col("count") - 1).alias("n"))
    accounts = shippers.groupBy(trim_upper(F.col("account_ref"))).count().agg(F.sum(F.when(F.col("count") > 1, F.col("count"))).alias("n"))
    return check_rows(
        (scan_refs, {"scans_unknown_parcel": F.col("parcel"), "scans_unknown_depot": F.col("depot")}),
        (parcel_refs, {"parcels_unknown_shipper": F.col("shipper"), "parcels_unknown_depot": F.col("depot")}),
        (copies, {"scan_rows_repeated": F.col("n")}),
        (changes, {"change_rows_repeated": F.col("n")}),
        (accounts, {"shipper_accounts_repeated": F.col("n")}))


def reference_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return integrity_checks_df(*(read_table(spark, tables_dir, t) for t in
                                 ("depots", "shippers", "shipper_updates", "parcels", "scans")))


REFERENCE_INTEGRITY_SQL = r"""
SELECT 'scans_unknown_parcel' AS "check", (SELECT count(DISTINCT scan_id) FROM scans s
    WHERE NOT EXISTS (SELECT 1 FROM parcels p WHERE p.parcel_id = s.parcel_id)) AS n_failing
UNION ALL SELECT 'scans_unknown_depot', (SELECT count(DISTINCT scan_id) FROM scans s WHERE depot_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM depots d WHERE d.depot_id = s.depot_id))
UNION ALL SELECT 'parcels_unknown_shipper', (SELECT count(*) FROM parcels p
    WHERE NOT EXISTS (SELECT 1 FROM shippers s WHERE s.shipper_id = p.shipper_id)
      AND NOT EXISTS (SELECT 1 FROM shipper_updates u WHERE u.shipper_id = p.shipper_id))
UNION ALL SELECT 'parcels_unknown_depot', (SELECT count(*) FROM parcels p
    WHERE NOT EXISTS (SELECT 1 FROM depots d WHERE d.depot_id = p.origin_depot_id)
       OR (p.dest_depot_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM depots d WHERE d.depot_id = p.dest_depot_id)))
UNION ALL SELECT 'scan_rows_repeated', (SELECT count(*) - count(DISTINCT scan_id) FROM scans)
UNION ALL SELECT 'change_rows_repeated', (SELECT count(*) - count(DISTINCT change_id) FROM shipper_updates)
UNION ALL SELECT 'shipper_accounts_repeated', (SELECT coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM shippers GROUP BY upper(trim(account_ref)) HAVING count(*) > 1))
"""
