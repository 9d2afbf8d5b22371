"""Declared schemas of the raw tables and a loader that applies them.

Reading with a declared schema (instead of inferring one) keeps jobs stable when a
file of a later delivery is missing a column or carries an extra one, and it lets
Spark skip schema discovery on large folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # star schema
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
    "c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
    "p_retailprice double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
    "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
    "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
    # product events and documents
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
    "value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # parcel carrier
    "depots": "depot_id bigint, depot_code string, name string, kind string, country string, "
    "parent_depot_id bigint, opened_on date, closed_on date, lat double, lon double",
    "rate_cards": "rate_id bigint, service string, zone string, max_weight_g int, "
    "price_eur decimal(10,2), valid_from date, valid_to date",
    "transit_promises": "service string, zone string, promised_hours int",
    "fx_rates": "currency string, rate_day date, eur_per_unit double",
    "shippers": "shipper_id bigint, account_ref string, name string, email string, "
    "country string, signup_day string, tier string, credit_limit string",
    "shipper_updates": "change_id bigint, shipper_id bigint, op string, changed_at timestamp, "
    "name string, email string, country string, tier string, credit_limit string",
    "parcels": "parcel_id bigint, tracking_no string, shipper_id bigint, origin_depot_id bigint, "
    "dest_depot_id bigint, service string, created_at timestamp, weight_g int, "
    "dims struct<length_cm:double,width_cm:double,height_cm:double>, "
    "declared_value decimal(12,2), currency string, tags array<string>",
    "scans": "scan_id bigint, parcel_id bigint, depot_id bigint, scan_type string, "
    "scanned_at timestamp, received_at timestamp, device_id string, payload string",
}


def schema(name: str) -> StructType:
    """The declared schema of table ``name``."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schema(name)).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def register_views(spark: SparkSession, tables_dir: str, *names: str) -> None:
    """Expose tables as temporary views under their own names for Spark SQL."""
    for n in names:
        read_table(spark, tables_dir, n).createOrReplaceTempView(n)
