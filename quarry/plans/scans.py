"""Tracking scan analytics: ingestion, journeys, depot volumes, legs, dwell, devices,
payload drift, exceptions, percentiles, enrichment and anomaly reports.

Scans are the largest table. Copies of a scan (exact repeats and redeliveries with a
later ``received_at``) are folded to one row per ``scan_id`` before counting. Jobs
that look at one parcel's scans in order shuffle the scans once by ``parcel_id``; the
de-duplication, the per-parcel windows and the join with parcels then share that
partitioning. Depots are a bounded reference table and are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.codes import trim_lower
from quarry.functions.json import is_json_object
from quarry.functions.time import (hours_between, iso_weekday, minutes_between, month_start,
                                   ts_lit, utc_day, utc_hour, week_start)
from quarry.operators.dedup import unique_scans
from quarry.operators.joins import bounded_broadcast
from quarry.operators.percentiles import nearest_rank
from quarry.operators.sessions import assign_sessions
from quarry.plans.parcels import REFERENCE_ROWS, with_zone
from quarry.session import output_path, prepare
from quarry.sources.compaction import finish_compaction, replace_days
from quarry.sources.store import Workspace, read_back, write_csv_folders, write_table
from quarry.sources.tables import read_table

# Scans stamped before this instant come from device clocks that were reset.
CLOCK_FLOOR = "2024-12-01 00:00:00"
PAYLOAD_SCHEMA = "v int, battery int, batt int, temp_c double, reason string, sig boolean"
# Exception reasons reported in their own column, in column order.
EXCEPTION_REASONS = ["recipient_absent", "address_not_found", "damaged", "refused"]
SESSION_GAP_SECONDS = 30 * 60
LOW_BATTERY = 15


def floor_ts():
    return ts_lit(CLOCK_FLOOR)


def trusted(scans: DataFrame) -> DataFrame:
    """Scans whose device clock was not reset (all copies of a scan share scanned_at,
    so this filter may run before de-duplication and reaches the Parquet scan)."""
    return scans.where(F.col("scanned_at") >= floor_ts())


# ---------------------------------------------------------------- ingest_scans

INGEST_COLUMNS = ["scan_id", "parcel_id", "depot_id", "scan_type", "scanned_at", "received_at",
                  "scan_day", "device_id", "payload_ok", "payload_version", "battery", "temp_c",
                  "reason", "signed", "clock_ok", "known_parcel"]


def battery_of(payload):
    """Battery level of a payload: ``battery`` in version 1, ``batt`` in version 2."""
    p = F.from_json(payload, PAYLOAD_SCHEMA)
    level = F.when(p["v"] == 1, p["battery"]).when(p["v"] == 2, p["batt"])
    return F.when(is_json_object(payload), level)


def with_payload(scans: DataFrame) -> DataFrame:
    """Adds the parsed device payload: payload_ok, payload_version, battery, temp_c, reason, signed.
    The payload is parsed in a step of its own, once for all of them."""
    parsed = scans.withColumn("payload_ok", is_json_object(F.col("payload"))).withColumn("_p", F.from_json("payload", PAYLOAD_SCHEMA))
    p = F.when(F.col("payload_ok"), F.col("_p"))
    return parsed.withColumn("_p", p).withColumns({
        "payload_version": F.col("_p.v"),
        "battery": F.when(F.col("_p.v") == 1, F.col("_p.battery")).when(F.col("_p.v") == 2, F.col("_p.batt")),
        "temp_c": F.col("_p.temp_c"), "reason": F.col("_p.reason"), "signed": F.col("_p.sig")}).drop("_p")


def flag_scans(unique: DataFrame, parcels: DataFrame) -> DataFrame:
    """Parse payloads and flag bad clocks and unknown parcels on de-duplicated scans."""
    known = parcels.select("parcel_id", F.lit(True).alias("_known"))
    j = with_payload(unique).join(known, "parcel_id", "left")
    clock_ok = (F.col("scanned_at") >= floor_ts()) & (F.col("scanned_at") <= F.col("received_at"))
    return j.select(
        "scan_id", "parcel_id", "depot_id", "scan_type", "scanned_at", "received_at",
        utc_day(F.col("scanned_at")).alias("scan_day"), "device_id",
        "payload_ok", "payload_version", "battery", "temp_c", "reason", "signed",
        clock_ok.alias("clock_ok"), F.coalesce(F.col("_known"), F.lit(False)).alias("known_parcel"))


def ingest_scans_df(scans: DataFrame, parcels: DataFrame) -> DataFrame:
    return flag_scans(unique_scans(scans, cluster_by="parcel_id"), parcels).select(*INGEST_COLUMNS)


def quarantined(flagged: DataFrame) -> DataFrame:
    return flagged.where(~F.coalesce(F.col("payload_ok"), F.lit(True)) | ~F.col("clock_ok"))


# ---------------------------------------------------------------- backfill_scan_days

BACKFILL_FIRST_DAY = dt.date(2025, 3, 1)
BACKFILL_LAST_DAY = dt.date(2025, 3, 7)
# The clean scan table has a folder for each day, and in it one for each batch that brought
# scans. Recomputed days have a single batch, like merged ones.


def backfill_days(spark: SparkSession, scans: DataFrame, parcels: DataFrame, table: str,
                  first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Recompute the clean scans of [first_day, last_day] and replace only those
    scan_day partitions of the table at ``table``, also where a day has no scans any more;
    other partitions keep their files. Only scans of those days are read (copies share
    scanned_at, so the day filter is applied before de-duplication). Returns the rows now
    stored for those days."""
    finish_compaction(spark, table)
    lo = ts_lit(f"{first_day.isoformat()} 00:00:00")
    hi = ts_lit(f"{(last_day + dt.timedelta(days=1)).isoformat()} 00:00:00")
    window = scans.where((F.col("scanned_at") >= lo) & (F.col("scanned_at") < hi))
    with Workspace(spark, "backfill") as work:
        fresh = work.keep(ingest_scans_df(window, parcels), "days")
        replace_days(fresh, table, {first_day + dt.timedelta(days=n): None for n in range((last_day - first_day).days + 1)})
    stored = spark.read.parquet(table)
    return stored.where(F.col("scan_day").between(F.lit(first_day), F.lit(last_day))).select(*INGEST_COLUMNS)


def backfill_scan_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean scan table, then backfill one week of days twice (a rerun must
    leave the table as it was)."""
    prepare(spark)
    scans, parcels = read_table(spark, tables_dir, "scans"), read_table(spark, tables_dir, "parcels")
    table = output_path(spark, "backfill_scan_days")
    write_table(ingest_scans_df(scans, parcels).withColumn("batch_id", F.lit(0)), table, partition_by=["scan_day", "batch_id"], clustered=True)
    backfill_days(spark, scans, parcels, table, BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)
    return backfill_days(spark, scans, parcels, table, BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)


# ---------------------------------------------------------------- parcel_journeys

JOURNEY_COLUMNS = ["parcel_id", "shipper_id", "picked_up_at", "delivered_at", "transit_hours",
                   "n_scans", "n_exceptions", "n_depots", "status"]


def journeys_df(parcels: DataFrame, scans: DataFrame) -> DataFrame:
    """One row per booked parcel summarizing its trusted scans."""
    s = unique_scans(trusted(scans), ["parcel_id", "scan_id", "depot_id", "scan_type", "scanned_at"],
                     cluster_by="parcel_id")
    t = F.col("scan_type")
    agg = s.groupBy("parcel_id").agg(
        F.min(F.when(t == "PICKUP", F.col("scanned_at"))).alias("picked_up_at"),
        F.min(F.when(t == "DELIVERED", F.col("scanned_at"))).alias("delivered_at"),
        F.count("*").alias("n_scans"),
        F.count_if(t == "EXCEPTION").alias("n_exceptions"),
        F.count_distinct("depot_id").alias("n_depots"),
    )
    j = parcels.select("parcel_id", "shipper_id").join(agg, "parcel_id", "left")
    status = (F.when(F.col("delivered_at").isNotNull(), "delivered")
              .when(F.coalesce(F.col("n_scans"), F.lit(0)) == 0, "no_scans").otherwise("in_transit"))
    return j.select(
        "parcel_id", "shipper_id", "picked_up_at", "delivered_at",
        hours_between(F.col("delivered_at"), F.col("picked_up_at")).alias("transit_hours"),
        F.coalesce("n_scans", F.lit(0)).cast("bigint").alias("n_scans"),
        F.coalesce("n_exceptions", F.lit(0)).cast("bigint").alias("n_exceptions"),
        F.coalesce("n_depots", F.lit(0)).cast("bigint").alias("n_depots"),
        status.alias("status"))


def parcel_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    target = output_path(spark, "parcel_journeys")
    write_table(journeys_df(read_table(spark, tables_dir, "parcels"), read_table(spark, tables_dir, "scans")),
                target)
    return read_back(spark, target)


# ---------------------------------------------------------------- depot_daily_throughput


def daily_throughput_df(scans: DataFrame) -> DataFrame:
    s = unique_scans(trusted(scans), ["scan_id", "parcel_id", "depot_id", "scan_type", "scanned_at"])
    return s.groupBy("depot_id", utc_day(F.col("scanned_at")).alias("scan_day"), "scan_type").agg(
        F.count("*").alias("n_scans"), F.count_distinct("parcel_id").alias("n_parcels"))


def depot_daily_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return daily_throughput_df(read_table(spark, tables_dir, "scans"))


DEPOT_DAILY_THROUGHPUT_SQL = """
WITH s AS (SELECT * FROM scans WHERE scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1)
SELECT depot_id, CAST(timezone('UTC', scanned_at) AS DATE) AS scan_day, scan_type,
       count(*) AS n_scans, count(DISTINCT parcel_id) AS n_parcels
FROM s GROUP BY ALL
"""

# ---------------------------------------------------------------- late_scan_report


def late_scans_df(scans: DataFrame) -> DataFrame:
    first = F.min(F.struct("received_at", "scanned_at"))
    per_scan = trusted(scans).groupBy("scan_id").agg(first.alias("_f"), F.count("*").alias("_rows")).select(
        "_rows", F.col("_f.received_at").alias("received_at"), F.col("_f.scanned_at").alias("scanned_at"))
    late = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("scanned_at"))
    hour = 3_600_000_000
    return per_scan.groupBy(utc_day(F.col("scanned_at")).alias("scan_day")).agg(
        F.count("*").alias("n_scans"),
        F.count_if(late < 0).alias("n_negative"),
        F.count_if(late > hour).alias("n_over_1h"),
        F.count_if(late > 24 * hour).alias("n_over_1d"),
        (F.max(late) / hour).alias("max_lateness_hours"),
        F.count_if(F.col("_rows") > 1).alias("n_redelivered"))


def late_scan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return late_scans_df(read_table(spark, tables_dir, "scans"))


# ---------------------------------------------------------------- per-parcel sequences


def ordered_parcel_scans(scans: DataFrame) -> DataFrame:
    """Trusted unique scans with the next scan of the same parcel (by scanned_at, then
    scan_id) alongside: _next_type, _next_depot, _next_at."""
    s = unique_scans(trusted(scans), ["parcel_id", "scan_id", "depot_id", "scan_type", "scanned_at"],
                     cluster_by="parcel_id")
    w = Window.partitionBy("parcel_id").orderBy("scanned_at", "scan_id")
    return s.select("*", F.lead("scan_type").over(w).alias("_next_type"),
                    F.lead("depot_id").over(w).alias("_next_depot"),
                    F.lead("scanned_at").over(w).alias("_next_at"))


def route_legs_df(scans: DataFrame) -> DataFrame:
    """Trunk legs: a DEPART followed directly by an ARRIVE, both at known depots."""
    s = ordered_parcel_scans(scans)
    legs = s.where((F.col("scan_type") == "DEPART") & (F.col("_next_type") == "ARRIVE")
                   & F.col("depot_id").isNotNull() & F.col("_next_depot").isNotNull())
    h = hours_between(F.col("_next_at"), F.col("scanned_at"))
    return legs.groupBy(F.col("depot_id").alias("from_depot_id"), F.col("_next_depot").alias("to_depot_id")).agg(
        F.count("*").alias("n_legs"), F.avg(h).alias("avg_hours"), F.min(h).alias("min_hours"),
        F.max(h).alias("max_hours"))


def route_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return route_legs_df(read_table(spark, tables_dir, "scans"))


def dwell_times_df(scans: DataFrame) -> DataFrame:
    """Dwell: an ARRIVE followed directly by a DEPART at the same known depot."""
    s = ordered_parcel_scans(scans)
    d = s.where((F.col("scan_type") == "ARRIVE") & (F.col("_next_type") == "DEPART")
                & F.col("depot_id").isNotNull() & (F.col("_next_depot") == F.col("depot_id")))
    m = minutes_between(F.col("_next_at"), F.col("scanned_at"))
    return d.groupBy("depot_id").agg(
        F.count("*").alias("n_dwells"), F.count_distinct("parcel_id").alias("n_parcels"),
        F.avg(m).alias("avg_minutes"), F.max(m).alias("max_minutes"))


def depot_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return dwell_times_df(read_table(spark, tables_dir, "scans"))


# ---------------------------------------------------------------- device_sessions


def device_sessions_df(scans: DataFrame) -> DataFrame:
    s = unique_scans(trusted(scans), ["scan_id", "device_id", "parcel_id", "scanned_at"])
    s = assign_sessions(s, "device_id", "scanned_at", SESSION_GAP_SECONDS)
    return s.groupBy("device_id", "session_start").agg(
        F.max("scanned_at").alias("session_end"), F.count("*").alias("n_scans"),
        F.count_distinct("parcel_id").alias("n_parcels"))


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return device_sessions_df(read_table(spark, tables_dir, "scans"))


# ---------------------------------------------------------------- low_battery_devices


def low_battery_df(scans: DataFrame, threshold: int = LOW_BATTERY) -> DataFrame:
    """Devices whose latest battery reading is below ``threshold``. The latest reading
    per device is a max over a struct (partial aggregation), so a busy hub scanner is
    reduced map-side."""
    s = unique_scans(trusted(scans), ["scan_id", "device_id", "scanned_at", "depot_id", "payload"])
    s = s.select("scan_id", "device_id", "scanned_at", "depot_id", battery_of(F.col("payload")).alias("battery"))
    last = s.where(F.col("battery").isNotNull()).groupBy("device_id").agg(
        F.max(F.struct("scanned_at", "scan_id", "battery", "depot_id")).alias("_l"))
    out = last.select("device_id", F.col("_l.battery").alias("battery"),
                      F.col("_l.scanned_at").alias("last_scanned_at"),
                      F.col("_l.depot_id").alias("last_depot_id"))
    return out.where(F.col("battery") < threshold)


def low_battery_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return low_battery_df(read_table(spark, tables_dir, "scans"))


# ---------------------------------------------------------------- payload_key_profile


def payload_keys_df(scans: DataFrame) -> DataFrame:
    """Top-level payload keys per payload version with first and last scan day; one
    row for payloads that are not JSON objects and one (key '<null>') for null ones."""
    s = unique_scans(scans, ["scan_id", "scanned_at", "payload"]).withColumn("_ok", is_json_object(F.col("payload")))
    ok = F.col("_ok")
    version = F.from_json(F.col("payload"), "v double")["v"].try_cast("int")
    keys = F.when(ok, F.array_distinct(F.json_object_keys("payload"))).when(
        F.col("payload").isNull(), F.array(F.lit("<null>"))).otherwise(F.array(F.lit(None).cast("string")))
    # Payloads are parsed before there is a row for each key. For a plain explode, Spark would look
    # for empty lists of keys first, and parse all payloads once more for that.
    parsed = s.select("_ok", F.when(ok, version).alias("version"), keys.alias("_keys"), utc_day(F.col("scanned_at")).alias("_day"))
    e = parsed.select("_ok", "version", F.explode_outer("_keys").alias("key"), "_day")
    e = e.where(F.col("key").isNotNull() | ~ok)  # an object without keys has no row
    return e.groupBy("version", "key").agg(
        F.count("*").alias("n_scans"), F.min("_day").alias("first_day"), F.max("_day").alias("last_day"))


def payload_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return payload_keys_df(read_table(spark, tables_dir, "scans"))


# ---------------------------------------------------------------- exception_reasons_weekly


def exception_reasons_df(scans: DataFrame) -> DataFrame:
    s = unique_scans(trusted(scans).where(F.col("scan_type") == "EXCEPTION"),
                     ["scan_id", "scanned_at", "payload"])
    reason = F.when(is_json_object(F.col("payload")), F.from_json("payload", PAYLOAD_SCHEMA)["reason"])
    bucket = F.when(reason.isin(*EXCEPTION_REASONS), reason).otherwise("other")
    wide = s.select(week_start(utc_day(F.col("scanned_at"))).alias("week"), bucket.alias("_r")).groupBy(
        "week").pivot("_r", EXCEPTION_REASONS + ["other"]).count()
    cols = [F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(f"n_{r}") for r in EXCEPTION_REASONS + ["other"]]
    out = wide.select("week", *cols)
    return out.withColumn("n_total", sum(F.col(f"n_{r}") for r in EXCEPTION_REASONS + ["other"]).cast("bigint"))


def exception_reasons_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return exception_reasons_df(read_table(spark, tables_dir, "scans"))


# ---------------------------------------------------------------- depot_hourly_load_profile

LOAD_PROFILE_FIRST_DAY = dt.date(2025, 1, 6)
LOAD_PROFILE_WEEKS = 25


def hourly_load_profile_df(scans: DataFrame, first_day: dt.date = LOAD_PROFILE_FIRST_DAY,
                           weeks: int = LOAD_PROFILE_WEEKS) -> DataFrame:
    """Scan counts per depot, weekday and hour over whole weeks, with every one of the
    168 slots present for each depot that has scans."""
    lo = ts_lit(f"{first_day.isoformat()} 00:00:00")
    hi = ts_lit(f"{(first_day + dt.timedelta(weeks=weeks)).isoformat()} 00:00:00")
    s = unique_scans(scans.where((F.col("scanned_at") >= lo) & (F.col("scanned_at") < hi)
                                 & F.col("depot_id").isNotNull()), ["scan_id", "depot_id", "scanned_at"])
    counts = s.groupBy("depot_id", iso_weekday(utc_day(F.col("scanned_at"))).alias("weekday"),
                       utc_hour(F.col("scanned_at")).alias("hour")).agg(F.count("*").alias("n_scans"))
    slots = counts.select("depot_id").distinct().select(
        "depot_id", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("_slot")).select(
        "depot_id", (F.floor(F.col("_slot") / 24) + 1).cast("int").alias("weekday"),
        (F.col("_slot") % 24).cast("int").alias("hour"))
    full = slots.join(counts, ["depot_id", "weekday", "hour"], "left").withColumn(
        "n_scans", F.coalesce("n_scans", F.lit(0)).cast("bigint"))
    peak = F.max("n_scans").over(Window.partitionBy("depot_id"))
    return full.select("depot_id", "weekday", "hour", "n_scans",
                       (F.col("n_scans") / F.lit(float(weeks))).alias("avg_per_week"),
                       (F.col("n_scans") / peak).alias("peak_share"))


def depot_hourly_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return hourly_load_profile_df(read_table(spark, tables_dir, "scans"))


# ---------------------------------------------------------------- depot_weekly_trend

TREND_FIRST_WEEK = dt.date(2024, 12, 30)
TREND_WEEKS = 27


def weekly_trend_df(depots: DataFrame, scans: DataFrame, first_week: dt.date = TREND_FIRST_WEEK,
                    weeks: int = TREND_WEEKS) -> DataFrame:
    end = first_week + dt.timedelta(weeks=weeks)
    lo, hi = ts_lit(f"{first_week.isoformat()} 00:00:00"), ts_lit(f"{end.isoformat()} 00:00:00")
    s = unique_scans(scans.where((F.col("scanned_at") >= lo) & (F.col("scanned_at") < hi)
                                 & F.col("depot_id").isNotNull()), ["scan_id", "depot_id", "scanned_at"])
    counts = s.groupBy("depot_id", week_start(utc_day(F.col("scanned_at"))).alias("week")).agg(
        F.count("*").alias("n_scans"))
    last = first_week + dt.timedelta(weeks=weeks - 1)
    calendar = depots.select("depot_id", F.explode(F.sequence(
        F.lit(first_week), F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    full = calendar.join(counts, ["depot_id", "week"], "left").withColumn(
        "n_scans", F.coalesce("n_scans", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("depot_id").orderBy("week")
    prev = F.lag("n_scans").over(w)
    return full.select(
        "depot_id", "week", "n_scans", prev.alias("prev_n_scans"),
        F.when(prev != 0, 100.0 * (F.col("n_scans") - prev) / prev).alias("change_pct"),
        F.avg("n_scans").over(w.rowsBetween(-3, 0)).alias("avg_4w"))


def depot_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return weekly_trend_df(read_table(spark, tables_dir, "depots"), read_table(spark, tables_dir, "scans"))


# ---------------------------------------------------------------- approximate counts


def approx_parcels_per_depot_day_df(scans: DataFrame, lg_k: int = 13) -> DataFrame:
    """Estimated distinct parcels per depot and day from HyperLogLog sketches
    (Apache DataSketches, 2^lg_k buckets, about 1.2% relative standard error at 13).

    The sketch keeps exact lists of hashed parcel ids while a group is small and
    switches to fixed-size registers when it grows, so small depots are counted
    exactly and a busy hub still uses bounded memory. Sketches merge map-side before
    the shuffle (and can be stored and merged across days for dashboards). Copies of a
    scan name the same parcel, so no de-duplication pass is needed.
    """
    s = trusted(scans).where(F.col("depot_id").isNotNull())
    sketch = F.hll_sketch_agg("parcel_id", lg_k)
    return s.groupBy("depot_id", utc_day(F.col("scanned_at")).alias("scan_day")).agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("n_parcels_est"))


def approx_distinct_parcels_by_depot_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return approx_parcels_per_depot_day_df(read_table(spark, tables_dir, "scans"))


def transit_values(parcels: DataFrame, scans: DataFrame) -> DataFrame:
    """Parcels with a usable transit time (not null, not negative)."""
    j = journeys_df(parcels, scans).where(F.col("transit_hours") >= 0)
    return j.join(parcels.select("parcel_id", "service", "origin_depot_id", "dest_depot_id"), "parcel_id")


def approx_transit_df(parcels: DataFrame, scans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    t = transit_values(parcels, scans).withColumn("service", trim_lower(F.col("service")))
    q = F.percentile_approx("transit_hours", [0.5, 0.9, 0.99], accuracy)
    g = t.groupBy("service").agg(F.count("*").alias("n_parcels"), q.alias("_q"))
    return g.select("service", F.col("n_parcels").cast("bigint"), F.col("_q")[0].alias("p50_hours"),
                    F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"))


def approx_transit_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return approx_transit_df(read_table(spark, tables_dir, "parcels"), read_table(spark, tables_dir, "scans"))


def transit_percentiles_df(parcels: DataFrame, scans: DataFrame, depots: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile by service and zone."""
    t = transit_values(parcels, scans).withColumn("service", trim_lower(F.col("service")))
    t = with_zone(t, depots)
    p = nearest_rank(t, ["service", "zone"], "transit_hours", {"p50_hours": 0.5, "p90_hours": 0.9},
                     bucket_width=1.0)
    return p.select("service", "zone", F.col("n").cast("bigint").alias("n_parcels"), "p50_hours", "p90_hours")


def transit_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return transit_percentiles_df(*(read_table(spark, tables_dir, t) for t in ("parcels", "scans", "depots")))


# ---------------------------------------------------------------- enrich_scans


def enrich_scans_df(scans: DataFrame, parcels: DataFrame, depots: DataFrame) -> DataFrame:
    """Every unique scan with parcel, shipper and depot attributes.

    The busy central hub and the dominant shipper never become join keys of a
    shuffle: scans meet parcels on parcel_id (spread evenly, and shared with the
    de-duplication shuffle), and depot attributes come from a broadcast of the bounded
    depot table.
    """
    s = unique_scans(scans, ["scan_id", "parcel_id", "scan_type", "scanned_at", "depot_id"],
                     cluster_by="parcel_id")
    p = parcels.select("parcel_id", "shipper_id", "origin_depot_id", "dest_depot_id",
                       trim_lower(F.col("service")).alias("service"))
    j = s.join(p, "parcel_id", "left")
    dc = bounded_broadcast(depots.select("depot_id", "country"), REFERENCE_ROWS)
    here = dc.select(F.col("depot_id").alias("_h"), F.col("country").alias("depot_country"))
    orig = dc.select(F.col("depot_id").alias("_o"), F.col("country").alias("_oc"))
    dest = dc.select(F.col("depot_id").alias("_d"), F.col("country").alias("_dc"))
    j = (j.join(here, j["depot_id"] == here["_h"], "left")
         .join(orig, j["origin_depot_id"] == orig["_o"], "left")
         .join(dest, j["dest_depot_id"] == dest["_d"], "left"))
    lane = F.when(F.col("_oc").isNotNull() & F.col("_dc").isNotNull(), F.concat_ws("-", "_oc", "_dc"))
    return j.select("scan_id", "parcel_id", "scan_type", "scanned_at", "depot_id", "depot_country",
                    "shipper_id", "origin_depot_id", "dest_depot_id", "service", lane.alias("lane"))


def enrich_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return enrich_scans_df(*(read_table(spark, tables_dir, t) for t in ("scans", "parcels", "depots")))


# ---------------------------------------------------------------- first_attempt_delivery_rate


def first_attempt_df(parcels: DataFrame, scans: DataFrame) -> DataFrame:
    s = unique_scans(trusted(scans), ["parcel_id", "scan_id", "scan_type", "scanned_at"], cluster_by="parcel_id")
    t, at = F.col("scan_type"), F.col("scanned_at")
    per = s.groupBy("parcel_id").agg(F.min(F.when(t == "DELIVERED", at)).alias("_del"),
                                     F.min(F.when(t == "EXCEPTION", at)).alias("_exc"))
    per = per.where(F.col("_del").isNotNull())
    j = per.join(parcels.select("parcel_id", "dest_depot_id"), "parcel_id")
    first = F.col("_exc").isNull() | (F.col("_exc") > F.col("_del"))
    g = j.groupBy("dest_depot_id", month_start(utc_day(F.col("_del"))).alias("month")).agg(
        F.count("*").alias("n_delivered"), F.count_if(first).alias("n_first_attempt"))
    return g.withColumn("rate", F.col("n_first_attempt") / F.col("n_delivered"))


def first_attempt_delivery_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return first_attempt_df(read_table(spark, tables_dir, "parcels"), read_table(spark, tables_dir, "scans"))


# ---------------------------------------------------------------- stuck_parcels

STUCK_AS_OF = "2025-07-01 00:00:00"
STUCK_IDLE_HOURS = 72


def stuck_parcels_df(parcels: DataFrame, scans: DataFrame, as_of: str = STUCK_AS_OF,
                     idle_hours: int = STUCK_IDLE_HOURS) -> DataFrame:
    end = ts_lit(as_of)
    s = unique_scans(trusted(scans).where(F.col("scanned_at") <= end),
                     ["parcel_id", "scan_id", "scan_type", "depot_id", "scanned_at"], cluster_by="parcel_id")
    per = s.groupBy("parcel_id").agg(
        F.max(F.struct("scanned_at", "scan_id", "scan_type", "depot_id")).alias("_l"),
        F.count_if(F.col("scan_type") == "DELIVERED").alias("_ndel"))
    per = per.where(F.col("_ndel") == 0)
    j = per.join(parcels.select("parcel_id", "shipper_id"), "parcel_id")
    idle = hours_between(end, F.col("_l.scanned_at"))
    return j.where(idle > idle_hours).select(
        "parcel_id", "shipper_id", F.col("_l.scan_type").alias("last_scan_type"),
        F.col("_l.depot_id").alias("last_depot_id"), F.col("_l.scanned_at").alias("last_scanned_at"),
        idle.alias("hours_idle"))


def stuck_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return stuck_parcels_df(read_table(spark, tables_dir, "parcels"), read_table(spark, tables_dir, "scans"))


# ---------------------------------------------------------------- scan_order_anomalies


def scan_anomalies_df(parcels: DataFrame, scans: DataFrame) -> DataFrame:
    s = unique_scans(scans, ["parcel_id", "scan_id", "scan_type", "scanned_at"], cluster_by="parcel_id")
    s = s.join(parcels.select("parcel_id", "created_at"), "parcel_id")
    bad = F.col("scanned_at") < floor_ts()
    pos = F.struct("scanned_at", "scan_id")
    first_del = F.min(F.when(~bad & (F.col("scan_type") == "DELIVERED"), pos)).over(Window.partitionBy("parcel_id"))
    s = s.withColumn("_bad", bad).withColumn("_first_del", first_del)
    per = s.groupBy("parcel_id").agg(
        F.count_if("_bad").alias("n_bad_clock"),
        F.min(F.when(~F.col("_bad"), F.struct("scanned_at", "scan_id", "scan_type"))).alias("_first"),
        F.count_if(~F.col("_bad") & (F.col("scanned_at") < F.col("created_at"))).alias("n_before_created"),
        F.count_if(~F.col("_bad") & (pos > F.col("_first_del"))).alias("n_after_delivered"))
    out = per.select("parcel_id", F.col("_first.scan_type").alias("first_scan_type"),
                     "n_bad_clock", "n_before_created", "n_after_delivered")
    return out.where((F.col("n_bad_clock") > 0) | (F.col("n_before_created") > 0)
                     | (F.col("n_after_delivered") > 0)
                     | (F.col("first_scan_type").isNotNull() & (F.col("first_scan_type") != "PICKUP")))


def scan_order_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return scan_anomalies_df(read_table(spark, tables_dir, "parcels"), read_table(spark, tables_dir, "scans"))


# ---------------------------------------------------------------- shipper_tracking_extract

EXTRACT_AS_OF = dt.date(2025, 6, 30)
EXTRACT_DAYS = 30
EXTRACT_COLUMNS = ["shipper_id", "parcel_id", "tracking_no", "picked_up_at", "delivered_at",
                   "transit_hours", "n_scans", "n_exceptions", "status"]


def tracking_extract_df(parcels: DataFrame, scans: DataFrame, as_of: dt.date = EXTRACT_AS_OF,
                        days: int = EXTRACT_DAYS) -> DataFrame:
    first = as_of - dt.timedelta(days=days - 1)
    recent = parcels.where(utc_day(F.col("created_at")).between(F.lit(first), F.lit(as_of)))
    j = journeys_df(recent, scans).join(recent.select("parcel_id", "tracking_no"), "parcel_id")
    return j.select(*EXTRACT_COLUMNS)


def write_shipper_folders(df: DataFrame, target: str) -> None:
    """CSV with a header, one folder per shipper_id. Rows are range-partitioned by
    (shipper_id, parcel_id): small shippers share a task and get one file each, while
    a very large shipper is split over several tasks writing into its folder in
    parallel."""
    write_csv_folders(df, target, "shipper_id", "parcel_id", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def shipper_tracking_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    rows = tracking_extract_df(read_table(spark, tables_dir, "parcels"), read_table(spark, tables_dir, "scans"))
    target = output_path(spark, "shipper_tracking_extract")
    write_table(rows, f"{target}/rows")
    stored = read_back(spark, f"{target}/rows")
    write_shipper_folders(stored, f"{target}/extract")
    return stored.select(*EXTRACT_COLUMNS)


# ---------------------------------------------------------------- device_clock_drift


def clock_drift_df(scans: DataFrame) -> DataFrame:
    """Per scanning device: how often its clock was reset (scans stamped before the
    data floor) or ran ahead (scan time later than arrival at the carrier), and by how
    much at most, to find devices whose clocks need fixing before their scans mislead
    ordering and lateness reports. One aggregation keyed by device, combined map-side,
    so a busy hub scanner is reduced before the shuffle. Only devices with at least
    one reset or early clock are listed."""
    s = unique_scans(scans, ["scan_id", "device_id", "scanned_at", "received_at"])
    reset = F.col("scanned_at") < floor_ts()
    ahead = ~reset & (F.col("scanned_at") > F.col("received_at"))
    g = s.groupBy("device_id").agg(
        F.count("*").alias("n_scans"),
        F.count_if(reset).alias("n_reset"),
        F.count_if(ahead).alias("n_ahead"),
        F.max(F.when(ahead, minutes_between(F.col("scanned_at"), F.col("received_at")))).alias("max_ahead_minutes"),
        F.max(F.when(~reset, F.col("scanned_at"))).alias("last_trusted_scan_at"))
    return g.where((F.col("n_reset") > 0) | (F.col("n_ahead") > 0)).withColumn(
        "share_bad", (F.col("n_reset") + F.col("n_ahead")) / F.col("n_scans"))


def device_clock_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return clock_drift_df(read_table(spark, tables_dir, "scans"))


DEVICE_CLOCK_DRIFT_SQL = r"""
WITH u AS (SELECT * FROM scans QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
f AS (SELECT *, scanned_at < TIMESTAMPTZ '2024-12-01 00:00:00+00' AS reset FROM u),
g AS (SELECT device_id, count(*) AS n_scans, count(*) FILTER (WHERE reset) AS n_reset,
             count(*) FILTER (WHERE NOT reset AND scanned_at > received_at) AS n_ahead,
             max((epoch_us(scanned_at) - epoch_us(received_at)) / 60e6)
                 FILTER (WHERE NOT reset AND scanned_at > received_at) AS max_ahead_minutes,
             max(scanned_at) FILTER (WHERE NOT reset) AS last_trusted_scan_at
      FROM f GROUP BY device_id)
SELECT *, (n_reset + n_ahead) / n_scans AS share_bad FROM g WHERE n_reset > 0 OR n_ahead > 0
"""


def ingest_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all scan files with the stream of quarry.streaming."""
    from quarry.streaming.scans import ingest_scan_files
    prepare(spark)
    return ingest_scan_files(spark, tables_dir, output_path(spark, "ingest_scans"))


# ---------------------------------------------------------------- result SQL (DuckDB)

PARCEL_JOURNEYS_SQL = """
WITH first AS (SELECT * FROM scans WHERE scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
a AS (SELECT parcel_id,
             min(scanned_at) FILTER (WHERE scan_type = 'PICKUP') AS picked_up_at,
             min(scanned_at) FILTER (WHERE scan_type = 'DELIVERED') AS delivered_at,
             count(*) AS n_scans, count(*) FILTER (WHERE scan_type = 'EXCEPTION') AS n_exceptions,
             count(DISTINCT depot_id) AS n_depots
      FROM first GROUP BY parcel_id)
SELECT p.parcel_id, p.shipper_id, a.picked_up_at, a.delivered_at,
       (epoch_us(a.delivered_at) - epoch_us(a.picked_up_at)) / 3600e6 AS transit_hours,
       coalesce(a.n_scans, 0) AS n_scans, coalesce(a.n_exceptions, 0) AS n_exceptions,
       coalesce(a.n_depots, 0) AS n_depots,
       CASE WHEN a.delivered_at IS NOT NULL THEN 'delivered'
            WHEN coalesce(a.n_scans, 0) = 0 THEN 'no_scans' ELSE 'in_transit' END AS status
FROM parcels p LEFT JOIN a USING (parcel_id)
"""

LATE_SCAN_REPORT_SQL = """
WITH per AS (SELECT scan_id, arg_min(scanned_at, received_at) AS s, min(received_at) AS r, count(*) AS n
             FROM scans WHERE scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' GROUP BY scan_id),
l AS (SELECT *, epoch_us(r) - epoch_us(s) AS late FROM per)
SELECT CAST(timezone('UTC', s) AS DATE) AS scan_day, count(*) AS n_scans,
       count(*) FILTER (WHERE late < 0) AS n_negative, count(*) FILTER (WHERE late > 3600e6) AS n_over_1h,
       count(*) FILTER (WHERE late > 86400e6) AS n_over_1d, max(late) / 3600e6 AS max_lateness_hours,
       count(*) FILTER (WHERE n > 1) AS n_redelivered
FROM l GROUP BY 1
"""

ROUTE_LEGS_SQL = """
WITH first AS (SELECT * FROM scans WHERE scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
o AS (SELECT *, lead(scan_type) OVER w AS nt, lead(depot_id) OVER w AS nd, lead(scanned_at) OVER w AS na
      FROM first WINDOW w AS (PARTITION BY parcel_id ORDER BY scanned_at, scan_id)),
l AS (SELECT depot_id, nd, (epoch_us(na) - epoch_us(scanned_at)) / 3600e6 AS h FROM o
      WHERE scan_type = 'DEPART' AND nt = 'ARRIVE' AND depot_id IS NOT NULL AND nd IS NOT NULL)
SELECT depot_id AS from_depot_id, nd AS to_depot_id, count(*) AS n_legs, avg(h) AS avg_hours,
       min(h) AS min_hours, max(h) AS max_hours
FROM l GROUP BY 1, 2
"""

DEPOT_DWELL_TIMES_SQL = """
WITH first AS (SELECT * FROM scans WHERE scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
o AS (SELECT *, lead(scan_type) OVER w AS nt, lead(depot_id) OVER w AS nd, lead(scanned_at) OVER w AS na
      FROM first WINDOW w AS (PARTITION BY parcel_id ORDER BY scanned_at, scan_id)),
d AS (SELECT depot_id, parcel_id, (epoch_us(na) - epoch_us(scanned_at)) / 60e6 AS m FROM o
      WHERE scan_type = 'ARRIVE' AND nt = 'DEPART' AND depot_id IS NOT NULL AND nd = depot_id)
SELECT depot_id, count(*) AS n_dwells, count(DISTINCT parcel_id) AS n_parcels, avg(m) AS avg_minutes,
       max(m) AS max_minutes
FROM d GROUP BY depot_id
"""

DEVICE_SESSIONS_SQL = """
WITH first AS (SELECT * FROM scans WHERE scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
g AS (SELECT *, CASE WHEN lag(scanned_at) OVER w IS NULL
                       OR epoch_us(scanned_at) - epoch_us(lag(scanned_at) OVER w) > 1800e6
                     THEN 1 ELSE 0 END AS st
      FROM first WINDOW w AS (PARTITION BY device_id ORDER BY scanned_at, scan_id)),
n AS (SELECT *, sum(st) OVER (PARTITION BY device_id ORDER BY scanned_at, scan_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM g)
SELECT device_id, min(scanned_at) AS session_start, max(scanned_at) AS session_end, count(*) AS n_scans,
       count(DISTINCT parcel_id) AS n_parcels
FROM n GROUP BY device_id, sn
"""

STUCK_PARCELS_SQL = """
WITH first AS (SELECT * FROM scans WHERE scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
f AS (SELECT * FROM first WHERE scanned_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
a AS (SELECT parcel_id, arg_max({'t': scan_type, 'd': depot_id}, (scanned_at, scan_id)) AS l,
             max(scanned_at) AS last_scanned_at,
             count(*) FILTER (WHERE scan_type = 'DELIVERED') AS ndel
      FROM f GROUP BY parcel_id)
SELECT a.parcel_id, p.shipper_id, l.t AS last_scan_type, l.d AS last_depot_id, last_scanned_at,
       (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(last_scanned_at)) / 3600e6 AS hours_idle
FROM a JOIN parcels p USING (parcel_id)
WHERE ndel = 0 AND (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(last_scanned_at)) / 3600e6 > 72
"""

FIRST_ATTEMPT_DELIVERY_RATE_SQL = """
WITH first AS (SELECT * FROM scans WHERE scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
a AS (SELECT parcel_id, min(scanned_at) FILTER (WHERE scan_type = 'DELIVERED') AS d,
             min(scanned_at) FILTER (WHERE scan_type = 'EXCEPTION') AS e
      FROM first GROUP BY parcel_id)
SELECT p.dest_depot_id, CAST(date_trunc('month', timezone('UTC', a.d)) AS DATE) AS month,
       count(*) AS n_delivered, count(*) FILTER (WHERE a.e IS NULL OR a.e > a.d) AS n_first_attempt,
       count(*) FILTER (WHERE a.e IS NULL OR a.e > a.d) / count(*) AS rate
FROM a JOIN parcels p USING (parcel_id) WHERE a.d IS NOT NULL GROUP BY 1, 2
"""

EXCEPTION_REASONS_WEEKLY_SQL = r"""
WITH first AS (SELECT * FROM scans WHERE scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
e AS (SELECT CAST(date_trunc('week', timezone('UTC', scanned_at)) AS DATE) AS week,
             CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                  THEN json_extract_string(payload, '$.reason') END AS reason
      FROM first WHERE scan_type = 'EXCEPTION')
SELECT week, count(*) FILTER (WHERE reason = 'recipient_absent') AS n_recipient_absent,
       count(*) FILTER (WHERE reason = 'address_not_found') AS n_address_not_found,
       count(*) FILTER (WHERE reason = 'damaged') AS n_damaged,
       count(*) FILTER (WHERE reason = 'refused') AS n_refused,
       count(*) FILTER (WHERE reason IS NULL OR reason NOT IN
                        ('recipient_absent', 'address_not_found', 'damaged', 'refused')) AS n_other,
       count(*) AS n_total
FROM e GROUP BY week
"""

SCAN_ORDER_ANOMALIES_SQL = r"""
WITH u AS (SELECT s.*, p.created_at FROM scans s JOIN parcels p USING (parcel_id)
           QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
g AS (SELECT * FROM u WHERE scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'),
o AS (SELECT *, row_number() OVER (PARTITION BY parcel_id ORDER BY scanned_at, scan_id) AS pos FROM g),
fd AS (SELECT parcel_id, min(pos) FILTER (WHERE scan_type = 'DELIVERED') AS dpos,
              arg_min(scan_type, pos) AS first_scan_type,
              count(*) FILTER (WHERE scanned_at < created_at) AS n_before_created FROM o GROUP BY parcel_id),
na AS (SELECT o.parcel_id, count(*) FILTER (WHERE o.pos > fd.dpos) AS n_after FROM o JOIN fd USING (parcel_id)
       GROUP BY o.parcel_id),
bad AS (SELECT parcel_id, count(*) FILTER (WHERE scanned_at < TIMESTAMPTZ '2024-12-01 00:00:00+00') AS n_bad
        FROM u GROUP BY parcel_id),
r AS (SELECT bad.parcel_id, fd.first_scan_type, bad.n_bad AS n_bad_clock,
             coalesce(fd.n_before_created, 0) AS n_before_created, coalesce(na.n_after, 0) AS n_after_delivered
      FROM bad LEFT JOIN fd USING (parcel_id) LEFT JOIN na USING (parcel_id))
SELECT * FROM r WHERE n_bad_clock > 0 OR n_before_created > 0 OR n_after_delivered > 0
   OR (first_scan_type IS NOT NULL AND first_scan_type <> 'PICKUP')
"""

LOW_BATTERY_DEVICES_SQL = r"""
WITH first AS (SELECT * FROM scans WHERE scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
b AS (SELECT device_id, scanned_at, scan_id, depot_id,
             CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN
                  CASE TRY_CAST(json_extract(payload, '$.v') AS INT)
                       WHEN 1 THEN TRY_CAST(json_extract(payload, '$.battery') AS INT)
                       WHEN 2 THEN TRY_CAST(json_extract(payload, '$.batt') AS INT) END END AS battery
      FROM first),
l AS (SELECT * FROM b WHERE battery IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY scanned_at DESC, scan_id DESC) = 1)
SELECT device_id, battery, scanned_at AS last_scanned_at, depot_id AS last_depot_id FROM l WHERE battery < 15
"""

DEPOT_WEEKLY_TREND_SQL = r"""
WITH u AS (SELECT * FROM scans WHERE depot_id IS NOT NULL
             AND scanned_at >= TIMESTAMPTZ '2024-12-30 00:00:00+00' AND scanned_at < TIMESTAMPTZ '2025-07-07 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
c AS (SELECT depot_id, CAST(date_trunc('week', timezone('UTC', scanned_at)) AS DATE) AS week, count(*) AS n
      FROM u GROUP BY ALL),
cal AS (SELECT depot_id, CAST(unnest(generate_series(DATE '2024-12-30', DATE '2025-06-30', INTERVAL 7 DAY)) AS DATE)
               AS week FROM depots),
f AS (SELECT cal.depot_id, cal.week, coalesce(c.n, 0) AS n_scans FROM cal LEFT JOIN c USING (depot_id, week))
SELECT depot_id, week, n_scans, lag(n_scans) OVER w AS prev_n_scans,
       CASE WHEN lag(n_scans) OVER w <> 0 THEN 100.0 * (n_scans - lag(n_scans) OVER w) / lag(n_scans) OVER w END
           AS change_pct,
       avg(n_scans) OVER (PARTITION BY depot_id ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS avg_4w
FROM f WINDOW w AS (PARTITION BY depot_id ORDER BY week)
"""

ENRICH_SCANS_SQL = r"""
WITH u AS (SELECT * FROM scans QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1)
SELECT u.scan_id, u.parcel_id, u.scan_type, u.scanned_at, u.depot_id, h.country AS depot_country, p.shipper_id,
       p.origin_depot_id, p.dest_depot_id, lower(trim(p.service)) AS service,
       CASE WHEN o.country IS NOT NULL AND t.country IS NOT NULL THEN o.country || '-' || t.country END AS lane
FROM u LEFT JOIN parcels p USING (parcel_id) LEFT JOIN depots h ON u.depot_id = h.depot_id
LEFT JOIN depots o ON p.origin_depot_id = o.depot_id LEFT JOIN depots t ON p.dest_depot_id = t.depot_id
"""

TRANSIT_TIME_PERCENTILES_SQL = r"""
WITH first AS (SELECT * FROM scans WHERE scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
a AS (SELECT parcel_id, min(scanned_at) FILTER (WHERE scan_type = 'PICKUP') AS pu,
             min(scanned_at) FILTER (WHERE scan_type = 'DELIVERED') AS de FROM first GROUP BY parcel_id),
t AS (SELECT lower(trim(p.service)) AS service,
             CASE WHEN o.country IS NOT NULL AND d.country IS NOT NULL THEN
                  CASE WHEN o.country = d.country THEN 'domestic' ELSE 'international' END END AS zone,
             (epoch_us(a.de) - epoch_us(a.pu)) / 3600e6 AS h
      FROM parcels p JOIN a USING (parcel_id) LEFT JOIN depots o ON p.origin_depot_id = o.depot_id
      LEFT JOIN depots d ON p.dest_depot_id = d.depot_id),
r AS (SELECT *, row_number() OVER (PARTITION BY service, zone ORDER BY h) AS k,
             count(*) OVER (PARTITION BY service, zone) AS n FROM t WHERE h >= 0)
SELECT service, zone, any_value(n) AS n_parcels,
       min(h) FILTER (WHERE k >= ceil(0.5 * n)) AS p50_hours, min(h) FILTER (WHERE k >= ceil(0.9 * n)) AS p90_hours
FROM r GROUP BY service, zone
"""

PAYLOAD_OBJECT = "(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)"

INGEST_SCANS_SQL = r"""
WITH u AS (SELECT * FROM scans QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
o AS (SELECT *, """ + PAYLOAD_OBJECT + r""" AS ok,
             CASE WHEN """ + PAYLOAD_OBJECT + r""" THEN TRY_CAST(json_extract(payload, '$.v') AS INT) END AS v
      FROM u)
SELECT scan_id, parcel_id, depot_id, scan_type, scanned_at, received_at,
       CAST(timezone('UTC', scanned_at) AS DATE) AS scan_day, device_id,
       CASE WHEN payload IS NOT NULL THEN ok END AS payload_ok, v AS payload_version,
       CASE WHEN v = 1 THEN TRY_CAST(json_extract(payload, '$.battery') AS INT)
            WHEN v = 2 THEN TRY_CAST(json_extract(payload, '$.batt') AS INT) END AS battery,
       CASE WHEN ok THEN TRY_CAST(json_extract(payload, '$.temp_c') AS DOUBLE) END AS temp_c,
       CASE WHEN ok THEN json_extract_string(payload, '$.reason') END AS reason,
       CASE WHEN ok THEN TRY_CAST(json_extract(payload, '$.sig') AS BOOLEAN) END AS signed,
       scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND scanned_at <= received_at AS clock_ok,
       parcel_id IN (SELECT parcel_id FROM parcels) AS known_parcel
FROM o
"""

BACKFILL_SCAN_DAYS_SQL = ("SELECT * FROM (" + INGEST_SCANS_SQL +
                          ") WHERE scan_day BETWEEN DATE '2025-03-01' AND DATE '2025-03-07'")

PAYLOAD_KEY_PROFILE_SQL = r"""
WITH u AS (SELECT * FROM scans QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
o AS (SELECT *, """ + PAYLOAD_OBJECT + r""" AS ok, CAST(timezone('UTC', scanned_at) AS DATE) AS day FROM u),
k AS (SELECT CAST(trunc(TRY_CAST(json_extract(payload, '$.v') AS DOUBLE)) AS INT) AS version,
             unnest(json_keys(payload)) AS key, day FROM o WHERE ok
      UNION ALL SELECT NULL, NULL, day FROM o WHERE payload IS NOT NULL AND NOT ok
      UNION ALL SELECT NULL, '<null>', day FROM o WHERE payload IS NULL)
SELECT version, key, count(*) AS n_scans, min(day) AS first_day, max(day) AS last_day FROM k GROUP BY ALL
"""

DEPOT_HOURLY_LOAD_PROFILE_SQL = r"""
WITH u AS (SELECT * FROM scans WHERE depot_id IS NOT NULL AND scanned_at >= TIMESTAMPTZ '2025-01-06 00:00:00+00'
             AND scanned_at < TIMESTAMPTZ '2025-06-30 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY received_at) = 1),
c AS (SELECT depot_id, CAST(isodow(timezone('UTC', scanned_at)) AS INT) AS weekday,
             CAST(hour(timezone('UTC', scanned_at)) AS INT) AS hour, count(*) AS n FROM u GROUP BY ALL),
s AS (SELECT depot_id, unnest(generate_series(0, 167)) AS slot FROM (SELECT DISTINCT depot_id FROM c)),
f AS (SELECT s.depot_id, CAST(slot // 24 + 1 AS INT) AS weekday, CAST(slot % 24 AS INT) AS hour FROM s)
SELECT f.depot_id, f.weekday, f.hour, coalesce(c.n, 0) AS n_scans, coalesce(c.n, 0) / 25.0 AS avg_per_week,
       coalesce(c.n, 0) / max(coalesce(c.n, 0)) OVER (PARTITION BY f.depot_id) AS peak_share
FROM f LEFT JOIN c USING (depot_id, weekday, hour)
"""

SHIPPER_TRACKING_EXTRACT_SQL = "WITH j AS (" + PARCEL_JOURNEYS_SQL + r""")
SELECT j.shipper_id, j.parcel_id, p.tracking_no, j.picked_up_at, j.delivered_at, j.transit_hours, j.n_scans,
       j.n_exceptions, j.status
FROM j JOIN parcels p USING (parcel_id)
WHERE CAST(timezone('UTC', p.created_at) AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
"""
