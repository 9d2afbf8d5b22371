"""Running a user's SQL script over the registered tables."""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from quarry.session import output_path, prepare
from quarry.sources.tables import register_views

CARRIER_TABLES = ["depots", "rate_cards", "fx_rates", "shippers", "shipper_updates", "parcels", "scans"]

# An example analyst script: delivered share and median booking weight per origin country.
DELIVERY_BY_COUNTRY_SCRIPT = """
CREATE OR REPLACE TEMP VIEW delivered AS
SELECT parcel_id, min(scanned_at) AS delivered_at
FROM scans WHERE scan_type = 'DELIVERED' AND scanned_at >= TIMESTAMP '2024-12-01 00:00:00'
GROUP BY parcel_id;

-- one row per origin country; a ';' inside a string such as 'a;b' does not end a statement
SELECT d.country AS origin_country,
       count(*) AS n_parcels,
       count(v.parcel_id) AS n_delivered,
       count(v.parcel_id) / count(*) AS delivered_share,
       percentile_cont(0.5) WITHIN GROUP (ORDER BY p.weight_g) AS median_weight_g
FROM parcels p
JOIN depots d ON p.origin_depot_id = d.depot_id
LEFT JOIN delivered v ON v.parcel_id = p.parcel_id
GROUP BY d.country
"""


def run_script(spark: SparkSession, script: str, result_table: str, path: str) -> DataFrame:
    """Run ``script`` as one Spark SQL script and save the last statement's result as table
    ``result_table`` stored at ``path``. The last statement may lack its semicolon."""
    try:
        result = spark.sql(f"BEGIN\n{script}\nEND")
    except ParseException:  # nothing has run yet
        result = spark.sql(f"BEGIN\n{script}\n;\nEND")
    if not result.columns:
        raise ValueError("the script has no result")
    result.write.mode("overwrite").option("path", path).saveAsTable(result_table)
    return spark.table(result_table)


def run_sql_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    register_views(spark, tables_dir, *CARRIER_TABLES)
    return run_script(spark, DELIVERY_BY_COUNTRY_SCRIPT, "delivery_by_country",
                      output_path(spark, "run_sql_script"))


DELIVERY_BY_COUNTRY_SQL = r"""
WITH delivered AS (
    SELECT parcel_id, min(scanned_at) AS delivered_at FROM scans
    WHERE scan_type = 'DELIVERED' AND scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' GROUP BY parcel_id)
SELECT d.country AS origin_country, count(*) AS n_parcels, count(v.parcel_id) AS n_delivered,
       count(v.parcel_id) / count(*) AS delivered_share,
       quantile_cont(p.weight_g, 0.5) AS median_weight_g
FROM parcels p JOIN depots d ON p.origin_depot_id = d.depot_id
LEFT JOIN delivered v ON v.parcel_id = p.parcel_id
GROUP BY d.country
"""
