"""Reports on kept promises, depot load and revenue that combine several carrier tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.codes import trim_lower
from quarry.functions.time import iso_weekday, month_start, ts_lit, utc_day, utc_hour
from quarry.operators.dedup import unique_scans
from quarry.operators.joins import bounded_broadcast
from quarry.plans.parcels import PARCEL_BILLING_SQL, billing_df, with_zone
from quarry.plans.scans import LOAD_PROFILE_FIRST_DAY, LOAD_PROFILE_WEEKS, PARCEL_JOURNEYS_SQL, transit_values
from quarry.plans.shippers import SHIPPER_HISTORY_SQL, clean_shippers_df, history_df, unique_changes
from quarry.session import prepare
from quarry.sources.tables import read_tables

# ---------------------------------------------------------------- shipper_sla_breaches


def sla_breaches_df(parcels: DataFrame, scans: DataFrame, depots: DataFrame, promises: DataFrame) -> DataFrame:
    """Delivered parcels per shipper and month of delivery, and how many of them took longer
    than promised for their service and zone. Parcels without a promise are not judged."""
    t = with_zone(transit_values(parcels, scans).withColumn("service", trim_lower(F.col("service"))), depots)
    promised = bounded_broadcast(promises.select(trim_lower(F.col("service")).alias("service"), "zone", "promised_hours")
                                 .dropDuplicates(["service", "zone"]))
    late = F.col("transit_hours") - F.col("promised_hours")
    return t.join(promised, ["service", "zone"]).groupBy(
        "shipper_id", month_start(utc_day(F.col("delivered_at"))).alias("month")).agg(
        F.count("*").alias("n_judged"), F.count_if(late > 0).alias("n_breaches"),
        (F.count_if(late > 0) / F.count("*")).alias("breach_share"),
        F.max(F.when(late > 0, late)).alias("max_hours_late"))


def shipper_sla_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return sla_breaches_df(*read_tables(spark, tables_dir, "parcels", "scans", "depots", "transit_promises"))


SHIPPER_SLA_BREACHES_SQL = "WITH j AS (" + PARCEL_JOURNEYS_SQL + "), b AS (" + PARCEL_BILLING_SQL + r"""),
p AS (SELECT DISTINCT lower(trim(service)) AS service, zone, promised_hours FROM transit_promises),
l AS (SELECT j.shipper_id, CAST(date_trunc('month', timezone('UTC', delivered_at)) AS DATE) AS month,
             transit_hours - promised_hours AS late
      FROM j JOIN b USING (parcel_id) JOIN p ON p.service = b.service AND p.zone = b.zone WHERE transit_hours >= 0)
SELECT shipper_id, month, count(*) AS n_judged, count(*) FILTER (WHERE late > 0) AS n_breaches,
       count(*) FILTER (WHERE late > 0) / count(*) AS breach_share, max(late) FILTER (WHERE late > 0) AS max_hours_late
FROM l GROUP BY ALL
"""

# ---------------------------------------------------------------- depot_capacity_alerts

ALERT_MULTIPLE = 2.0


def capacity_alerts_df(scans: DataFrame, multiple: float = ALERT_MULTIPLE, first_day: dt.date = LOAD_PROFILE_FIRST_DAY,
                       weeks: int = LOAD_PROFILE_WEEKS) -> DataFrame:
    """Hours in which a depot had more than ``multiple`` times its average load for that weekday
    and hour. The average covers all weeks, also those without scans. Scans are reduced to
    hourly counts first, so the busy hub has no more rows than other depots."""
    lo = ts_lit(f"{first_day.isoformat()} 00:00:00")
    hi = ts_lit(f"{(first_day + dt.timedelta(weeks=weeks)).isoformat()} 00:00:00")
    s = unique_scans(scans.where((F.col("scanned_at") >= lo) & (F.col("scanned_at") < hi)), ["scan_id", "depot_id", "scanned_at"])
    hourly = s.where(F.col("depot_id").isNotNull()).groupBy("depot_id", F.date_trunc("hour", "scanned_at").alias("hour_start")).agg(
        F.count("*").alias("n_scans"))
    slot = Window.partitionBy("depot_id", iso_weekday(utc_day(F.col("hour_start"))), utc_hour(F.col("hour_start")))
    typical = hourly.withColumn("typical_scans", F.sum("n_scans").over(slot) / F.lit(float(weeks)))
    return typical.where(F.col("n_scans") > multiple * F.col("typical_scans")).withColumn(
        "ratio", F.col("n_scans") / F.col("typical_scans"))


def depot_capacity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return capacity_alerts_df(*read_tables(spark, tables_dir, "scans"))


DEPOT_CAPACITY_ALERTS_SQL = r"""
WITH u AS (SELECT * FROM scans QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
h AS (SELECT depot_id, time_bucket(INTERVAL 1 HOUR, scanned_at) AS hour_start, count(*) AS n_scans FROM u
      WHERE depot_id IS NOT NULL AND scanned_at >= TIMESTAMPTZ '2025-01-06 00:00:00+00'
        AND scanned_at < TIMESTAMPTZ '2025-06-30 00:00:00+00' GROUP BY ALL),
t AS (SELECT *, sum(n_scans) OVER (PARTITION BY depot_id, isodow(timezone('UTC', hour_start)),
                                   hour(timezone('UTC', hour_start))) / 25.0 AS typical_scans FROM h)
SELECT depot_id, hour_start, n_scans, typical_scans, n_scans / typical_scans AS ratio FROM t WHERE n_scans > 2 * typical_scans
"""

# ---------------------------------------------------------------- revenue_by_tier_at_booking


def tier_revenue_df(billing: DataFrame, history: DataFrame) -> DataFrame:
    """Billed amounts per booking month and the tier that the shipper held when booking. The
    tier is null where no version of the account was valid then."""
    v = history.select(F.col("shipper_id").alias("_shipper"), "version", "valid_from", "valid_to", "tier")
    valid = ((F.col("shipper_id") == F.col("_shipper"))
             & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("created_at")))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("created_at"))))
    booked = billing.select("parcel_id", "shipper_id", "created_at", "price_eur").join(v, valid, "left").groupBy(
        "parcel_id", "shipper_id", "created_at", "price_eur").agg(F.max_by("tier", "version").alias("tier"))
    return booked.groupBy(month_start(utc_day(F.col("created_at"))).alias("month"), "tier").agg(
        F.count("*").alias("n_parcels"), F.count_if(F.col("price_eur").isNull()).alias("n_unpriced"),
        F.count_distinct("shipper_id").alias("n_shippers"),
        F.coalesce(F.sum("price_eur"), F.lit(0)).cast("decimal(22,2)").alias("billed_eur"))


def revenue_by_tier_at_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    shippers, updates, *priced = read_tables(spark, tables_dir, "shippers", "shipper_updates", "parcels", "depots", "rate_cards", "fx_rates")
    return tier_revenue_df(billing_df(*priced), history_df(clean_shippers_df(shippers), unique_changes(updates)))


REVENUE_BY_TIER_AT_BOOKING_SQL = "WITH h AS (" + SHIPPER_HISTORY_SQL + "), b AS (" + PARCEL_BILLING_SQL + r"""),
t AS (SELECT p.parcel_id, arg_max({'t': h.tier}, h.version).t AS tier FROM parcels p JOIN h ON h.shipper_id = p.shipper_id
        AND (valid_from IS NULL OR valid_from <= created_at) AND (valid_to IS NULL OR valid_to > created_at) GROUP BY 1)
SELECT CAST(date_trunc('month', timezone('UTC', p.created_at)) AS DATE) AS month, t.tier, count(*) AS n_parcels,
       count(*) FILTER (WHERE b.price_eur IS NULL) AS n_unpriced, count(DISTINCT p.shipper_id) AS n_shippers,
       CAST(coalesce(sum(b.price_eur), 0) AS DECIMAL(22, 2)) AS billed_eur
FROM parcels p JOIN b USING (parcel_id) LEFT JOIN t USING (parcel_id) GROUP BY 1, 2
"""
