"""Reports over the order star schema: lineitem, orders, customer, part, nation, region."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import clean_code, clean_text
from quarry.operators.checks import check_rows
from quarry.operators.compare import multiset_diff
from quarry.session import prepare
from quarry.sources.tables import read_table, read_tables

# ---------------------------------------------------------------- revenue_by_region

REVENUE_BY_REGION_SQL = """
SELECT r_name AS region,
       CAST(year(o_orderdate) AS INT) AS order_year,
       count(*) AS n_lines,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2))))
            AS DOUBLE) AS revenue
FROM lineitem
JOIN orders   ON l_orderkey  = o_orderkey
JOIN customer ON o_custkey   = c_custkey
JOIN nation   ON c_nationkey = n_nationkey
JOIN region   ON n_regionkey = r_regionkey
GROUP BY 1, 2
"""


def revenue_by_region_df(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                         nation: DataFrame, region: DataFrame) -> DataFrame:
    """Discounted revenue and line count per customer region and order year.

    Line items are first reduced to one row per order (partial aggregation before the
    shuffle), so the large join to orders moves one row per order instead of per line.
    Amounts are exact two-decimal values summed as decimals and returned as double.
    """
    amount = F.col("l_extendedprice").cast("decimal(18,2)") * (
        F.lit(1) - F.col("l_discount").cast("decimal(18,2)")
    )
    per_order = lineitem.where(F.col("l_orderkey").isNotNull()).groupBy("l_orderkey").agg(
        F.count("*").alias("_lines"), F.sum(amount).alias("_rev")
    )
    geo = (
        customer.select("c_custkey", "c_nationkey")
        .join(nation.select("n_nationkey", "n_regionkey"), F.col("c_nationkey") == F.col("n_nationkey"))
        .join(region.select("r_regionkey", "r_name"), F.col("n_regionkey") == F.col("r_regionkey"))
        .select("c_custkey", "r_name")
    )
    o = orders.select("o_orderkey", "o_custkey", F.year("o_orderdate").cast("int").alias("order_year"))
    joined = (
        per_order.join(o, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(geo, F.col("o_custkey") == F.col("c_custkey"))
    )
    return joined.groupBy(F.col("r_name").alias("region"), "order_year").agg(
        F.sum("_lines").cast("bigint").alias("n_lines"),
        F.sum("_rev").cast("double").alias("revenue"),
    )


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return revenue_by_region_df(
        *read_tables(spark, tables_dir, "lineitem", "orders", "customer", "nation", "region")
    )


# ---------------------------------------------------------------- sql_query

SEGMENT_SPENDERS_SQL = """
WITH spend AS (
    SELECT c.c_custkey, c.c_name, c.c_mktsegment,
           count(*) AS n_orders,
           sum(o.o_totalprice) AS total_price
    FROM orders o
    JOIN customer c ON o.o_custkey = c.c_custkey
    WHERE o.o_orderdate >= :start AND o.o_orderdate < :end
    GROUP BY c.c_custkey, c.c_name, c.c_mktsegment
)
SELECT s.c_custkey, s.c_name, s.c_mktsegment, s.n_orders, s.total_price, a.segment_avg
FROM spend s
JOIN (SELECT c_mktsegment, avg(total_price) AS segment_avg
      FROM spend GROUP BY c_mktsegment) a
  ON s.c_mktsegment IS NOT DISTINCT FROM a.c_mktsegment
WHERE s.total_price > a.segment_avg
"""

SEGMENT_SPENDERS_DEFAULTS = {"start": dt.date(1996, 1, 1), "end": dt.date(1997, 1, 1)}


def segment_spenders(spark: SparkSession, orders: DataFrame, customer: DataFrame,
                     start: dt.date, end: dt.date) -> DataFrame:
    """Customers whose spend in [start, end) is above their market segment's average,
    answered with parameterized Spark SQL (a CTE and a derived-table subquery)."""
    orders.createOrReplaceTempView("orders")
    customer.createOrReplaceTempView("customer")
    return spark.sql(SEGMENT_SPENDERS_SQL, args={"start": start, "end": end}).selectExpr(
        "c_custkey", "c_name", "c_mktsegment", "CAST(n_orders AS BIGINT) AS n_orders",
        "total_price", "segment_avg")


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    orders, customer = read_tables(spark, tables_dir, "orders", "customer")
    return segment_spenders(spark, orders, customer, **SEGMENT_SPENDERS_DEFAULTS)


# ---------------------------------------------------------------- filter_project

FILTER_PROJECT_SQL = """
SELECT l_orderkey, l_linenumber, l_quantity, l_extendedprice, l_discount,
       l_extendedprice * (1 - l_discount) AS disc_price,
       CASE WHEN l_quantity < 10 THEN 'small' WHEN l_quantity < 20 THEN 'medium' ELSE 'large' END
           AS size_class
FROM lineitem
WHERE l_shipdate >= TIMESTAMP '1996-01-01' AND l_shipdate < TIMESTAMP '1997-01-01'
  AND l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24
"""


def filter_project_df(lineitem: DataFrame) -> DataFrame:
    """Discounted small-quantity lines shipped in 1996 with derived price and size class.
    All predicates reach the Parquet scan as pushed filters."""
    kept = lineitem.where(
        (F.col("l_shipdate") >= F.lit(dt.datetime(1996, 1, 1)).cast("timestamp_ntz"))
        & (F.col("l_shipdate") < F.lit(dt.datetime(1997, 1, 1)).cast("timestamp_ntz"))
        & F.col("l_discount").between(0.05, 0.07)
        & (F.col("l_quantity") < 24)
    )
    q = F.col("l_quantity")
    return kept.select(
        "l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount",
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("disc_price"),
        F.when(q < 10, "small").when(q < 20, "medium").otherwise("large").alias("size_class"),
    )


def filter_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return filter_project_df(read_table(spark, tables_dir, "lineitem"))


# ---------------------------------------------------------------- standardize_values

def standardize_parts_df(part: DataFrame) -> DataFrame:
    """Clean part names, brands, types, sizes and prices; flag rows that changed."""
    price = F.col("p_retailprice")
    usable = price.isNotNull() & ~F.isnan(price) & (price >= 0) & (F.abs(price) != float("inf"))
    retail = F.when(usable, price.try_cast("decimal(12,2)"))
    out = part.select(
        "p_partkey",
        clean_text(F.col("p_name")).alias("p_name"),
        clean_code(F.col("p_brand")).alias("p_brand"),
        clean_code(F.col("p_type")).alias("p_type"),
        F.when(F.col("p_size") > 0, F.col("p_size")).alias("p_size"),
        retail.alias("retail_price"),
        F.col("p_name").alias("_name0"), F.col("p_brand").alias("_brand0"),
        F.col("p_type").alias("_type0"), F.col("p_size").alias("_size0"),
        price.alias("_price0"),
    )
    same_price = F.col("retail_price").cast("double").eqNullSafe(F.col("_price0"))
    changed = ~(
        F.col("p_name").eqNullSafe(F.col("_name0"))
        & F.col("p_brand").eqNullSafe(F.col("_brand0"))
        & F.col("p_type").eqNullSafe(F.col("_type0"))
        & F.col("p_size").eqNullSafe(F.col("_size0"))
        & same_price
    )
    return out.select("p_partkey", "p_name", "p_brand", "p_type", "p_size", "retail_price",
                      changed.alias("changed"))


def standardize_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return standardize_parts_df(read_table(spark, tables_dir, "part"))


# ---------------------------------------------------------------- check_constraints

def order_line_checks_df(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """A fixed list of data quality checks between orders and their line items, one row
    (check, n_failing) each: single-table aggregates plus one full outer join of line
    items with orders for the cross-table checks; the union is planned as one job."""
    line_stats = lineitem.agg(
        F.count_if(F.col("l_discount").isNull() | F.isnan("l_discount")
                   | (F.col("l_discount") < 0) | (F.col("l_discount") > 1)).alias("bad_discount"),
        F.count_if(F.col("l_quantity").isNull() | F.isnan("l_quantity")
                   | (F.col("l_quantity") <= 0)).alias("bad_quantity"),
    )
    # rows beyond the first of every key value: sum over keys of (count - 1)
    line_repeats = lineitem.groupBy("l_orderkey", "l_linenumber").count().agg(F.sum(F.col("count") - 1).alias("n"))
    order_repeats = orders.groupBy("o_orderkey").count().agg(F.sum(F.col("count") - 1).alias("n"))
    lines = lineitem.select("l_orderkey", "l_shipdate", F.lit(True).alias("_line"))
    both = lines.join(orders.select("o_orderkey", "o_orderdate", F.lit(True).alias("_order")),
                      F.col("l_orderkey") == F.col("o_orderkey"), "full")
    cross = both.agg(
        F.count_if(F.col("_line") & F.col("_order").isNull()).alias("unknown"),
        F.count_if(F.col("_order") & F.col("_line").isNull()).alias("without"),
        F.count_if(F.col("l_shipdate") < F.col("o_orderdate")).alias("early"))
    return check_rows(
        (order_repeats, {"orders_key_repeated": F.col("n")}),
        (line_repeats, {"line_key_repeated": F.col("n")}),
        (cross, {"lines_unknown_order": F.col("unknown"), "orders_without_lines": F.col("without"), "ship_before_order": F.col("early")}),
        (line_stats, {"bad_discount": F.col("bad_discount"), "bad_quantity": F.col("bad_quantity")}))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return order_line_checks_df(*read_tables(spark, tables_dir, "lineitem", "orders"))


CHECK_CONSTRAINTS_SQL = """
SELECT 'orders_key_repeated' AS "check", (SELECT count(*) - count(DISTINCT o_orderkey) FROM orders) AS n_failing
UNION ALL SELECT 'line_key_repeated', (SELECT count(*) FROM lineitem)
    - (SELECT count(*) FROM (SELECT DISTINCT l_orderkey, l_linenumber FROM lineitem))
UNION ALL SELECT 'lines_unknown_order', (SELECT count(*) FROM lineitem l WHERE NOT EXISTS
    (SELECT 1 FROM orders o WHERE o.o_orderkey = l.l_orderkey))
UNION ALL SELECT 'orders_without_lines', (SELECT count(*) FROM orders o WHERE NOT EXISTS
    (SELECT 1 FROM lineitem l WHERE l.l_orderkey = o.o_orderkey))
UNION ALL SELECT 'ship_before_order', (SELECT count(*) FROM lineitem l JOIN orders o
    ON l.l_orderkey = o.o_orderkey WHERE l.l_shipdate < o.o_orderdate)
UNION ALL SELECT 'bad_discount', (SELECT count(*) FROM lineitem WHERE l_discount IS NULL
    OR isnan(l_discount) OR l_discount < 0 OR l_discount > 1)
UNION ALL SELECT 'bad_quantity', (SELECT count(*) FROM lineitem WHERE l_quantity IS NULL
    OR isnan(l_quantity) OR l_quantity <= 0)
"""

# ---------------------------------------------------------------- enrich_join

ENRICH_JOIN_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, l_extendedprice,
       p_name, p_brand, p_type, p_size, p_partkey IS NOT NULL AS matched
FROM lineitem LEFT JOIN part ON l_partkey = p_partkey
"""


def enrich_lines_df(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Every line item with its part's attributes (null when the part is unknown)."""
    p = part.select("p_partkey", "p_name", "p_brand", "p_type", "p_size")
    j = lineitem.select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice") \
        .join(p, F.col("l_partkey") == F.col("p_partkey"), "left")
    return j.select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice",
                    "p_name", "p_brand", "p_type", "p_size",
                    F.col("p_partkey").isNotNull().alias("matched"))


def enrich_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return enrich_lines_df(*read_tables(spark, tables_dir, "lineitem", "part"))


# ---------------------------------------------------------------- filter_by_match

FILTER_BY_MATCH_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice,
       EXISTS (SELECT 1 FROM lineitem l WHERE l.l_orderkey = o.o_orderkey) AS has_lines
FROM orders o
"""


def orders_with_lines_df(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Orders flagged by whether any line item refers to them. Line keys are reduced to
    distinct values (partial aggregation) before the join, so orders are never multiplied."""
    keys = lineitem.select(F.col("l_orderkey").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    j = orders.join(keys, F.col("o_orderkey") == F.col("_k"), "left")
    return j.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice",
                    F.col("_k").isNotNull().alias("has_lines"))


def filter_by_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return orders_with_lines_df(*read_tables(spark, tables_dir, "orders", "lineitem"))


# ---------------------------------------------------------------- compare_tables

COMPARE_TABLES_SQL = """
WITH a AS (SELECT * FROM orders WHERE o_orderdate < TIMESTAMP '1999-01-01'),
b AS (SELECT o_orderkey, o_custkey, o_orderstatus,
             CASE WHEN o_orderkey % 7 = 0 THEN o_totalprice + 1 ELSE o_totalprice END AS o_totalprice,
             o_orderdate, o_orderpriority
      FROM orders WHERE o_orderdate >= TIMESTAMP '1998-01-01' OR o_orderkey % 10 = 0),
t AS (SELECT *, 1 AS ia, 0 AS ib FROM a UNION ALL SELECT *, 0, 1 FROM b)
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority,
       CASE WHEN sum(ib) = 0 THEN 'only_a' WHEN sum(ia) = 0 THEN 'only_b' ELSE 'both' END AS side,
       CAST(sum(ia) AS BIGINT) AS n_a, CAST(sum(ib) AS BIGINT) AS n_b
FROM t GROUP BY ALL
"""


def order_slices(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two overlapping slices of orders; the second has prices of every seventh order
    raised by 1 to stand for changed rows."""
    a = orders.where(F.col("o_orderdate") < F.lit(dt.datetime(1999, 1, 1)).cast("timestamp_ntz"))
    b = orders.where(
        (F.col("o_orderdate") >= F.lit(dt.datetime(1998, 1, 1)).cast("timestamp_ntz"))
        | (F.col("o_orderkey") % 10 == 0)
    ).withColumn(
        "o_totalprice",
        F.when(F.col("o_orderkey") % 7 == 0, F.col("o_totalprice") + 1).otherwise(F.col("o_totalprice")),
    )
    return a, b.select(*orders.columns)


def compare_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    a, b = order_slices(read_table(spark, tables_dir, "orders"))
    return multiset_diff(a, b)


# ---------------------------------------------------------------- group_summary

GROUP_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus,
       CAST(grouping(l_returnflag) * 2 + grouping(l_linestatus) AS INT) AS grouping_level,
       count(*) AS n_lines, sum(l_quantity) AS sum_qty, sum(l_extendedprice) AS sum_base_price,
       sum(l_extendedprice * (1 - l_discount)) AS sum_disc_price, avg(l_discount) AS avg_disc
FROM lineitem GROUP BY CUBE (l_returnflag, l_linestatus)
"""


def line_totals_cube_df(lineitem: DataFrame) -> DataFrame:
    """Totals by return flag and line status with every subtotal (CUBE).
    grouping_level carries a bit per rolled-up column: 1 for status, 2 for flag."""
    g = lineitem.cube("l_returnflag", "l_linestatus").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.count("*").alias("n_lines"),
        F.sum("l_quantity").alias("sum_qty"),
        F.sum("l_extendedprice").alias("sum_base_price"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("sum_disc_price"),
        F.avg("l_discount").alias("avg_disc"),
    )
    return g.select("l_returnflag", "l_linestatus", "grouping_level", "n_lines", "sum_qty",
                    "sum_base_price", "sum_disc_price", "avg_disc")


def group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return line_totals_cube_df(read_table(spark, tables_dir, "lineitem"))


# ---------------------------------------------------------------- top_k

TOP_K_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY o_custkey
                                 ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS r_c,
              row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS r_all
    FROM orders)
SELECT 'customer' AS scope, o_custkey, CAST(r_c AS INT) AS rank, o_orderkey, o_totalprice, o_orderdate
FROM ranked WHERE r_c <= 3
UNION ALL
SELECT 'overall', o_custkey, CAST(r_all AS INT), o_orderkey, o_totalprice, o_orderdate
FROM ranked WHERE r_all <= 10
"""


def top_orders_df(orders: DataFrame, per_customer: int = 3, overall: int = 10) -> DataFrame:
    """Largest orders per customer and overall, ties broken by order key.

    The per-customer ranking filters row_number() <= k, which Spark plans with a
    partial per-partition group limit before the shuffle, so even a customer with a
    huge share of the orders sends only k rows per input partition. The overall top
    is a distributed take-ordered.
    """
    order = [F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc()]
    cols = ["o_custkey", "o_orderkey", "o_totalprice", "o_orderdate"]
    w = Window.partitionBy("o_custkey").orderBy(*order)
    per = orders.select(*cols).withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= per_customer
    ).withColumn("scope", F.lit("customer"))
    top = orders.select(*cols).orderBy(*order).limit(overall)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).withColumn(
        "scope", F.lit("overall"))
    out_cols = ["scope", "o_custkey", F.col("rank").cast("int").alias("rank"), "o_orderkey",
                "o_totalprice", "o_orderdate"]
    return per.select(*out_cols).unionByName(top.select(*out_cols))


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return top_orders_df(read_table(spark, tables_dir, "orders"))


# ---------------------------------------------------------------- running_metrics

def monthly_segment_metrics_df(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Monthly order value per market segment on a gap-free month calendar, with running
    total, three-month moving average, previous month and change.

    Orders are aggregated to (segment, month) first; the calendar and windows then work
    on that small table.
    """
    o = orders.where(F.col("o_orderdate").isNotNull()).select(
        "o_custkey", "o_totalprice", F.trunc(F.to_date("o_orderdate"), "month").alias("month"))
    c = customer.select("c_custkey", F.col("c_mktsegment").alias("segment"))
    monthly = o.join(c, F.col("o_custkey") == F.col("c_custkey")).groupBy("segment", "month").agg(
        F.coalesce(F.sum("o_totalprice"), F.lit(0.0)).alias("total"))
    span = monthly.groupBy("segment").agg(F.min("month").alias("m0"), F.max("month").alias("m1"))
    calendar = span.select("segment", F.explode(
        F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    m = monthly.select(F.col("segment").alias("_seg"), F.col("month").alias("_month"), "total")
    full = calendar.join(m, calendar["segment"].eqNullSafe(m["_seg"]) & (calendar["month"] == m["_month"]),
                         "left").select("segment", "month", F.coalesce("total", F.lit(0.0)).alias("total"))
    w = Window.partitionBy("segment").orderBy("month")
    return full.select(
        "segment", "month", "total",
        F.sum("total").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
        F.avg("total").over(w.rowsBetween(-2, 0)).alias("avg_3m"),
        F.lag("total").over(w).alias("prev_total"),
        (F.col("total") - F.lag("total").over(w)).alias("change"),
    )


def running_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return monthly_segment_metrics_df(*read_tables(spark, tables_dir, "orders", "customer"))


RUNNING_METRICS_SQL = """
WITH m AS (
    SELECT c_mktsegment AS segment, CAST(date_trunc('month', o_orderdate) AS DATE) AS month,
           coalesce(sum(o_totalprice), 0) AS total
    FROM orders JOIN customer ON o_custkey = c_custkey
    WHERE o_orderdate IS NOT NULL GROUP BY ALL),
span AS (SELECT segment, min(month) AS m0, max(month) AS m1 FROM m GROUP BY segment),
cal AS (SELECT segment, CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
f AS (SELECT cal.segment, cal.month, coalesce(m.total, 0) AS total
      FROM cal LEFT JOIN m ON cal.segment IS NOT DISTINCT FROM m.segment AND cal.month = m.month)
SELECT segment, month, total,
       sum(total) OVER (PARTITION BY segment ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       avg(total) OVER (PARTITION BY segment ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3m,
       lag(total) OVER (PARTITION BY segment ORDER BY month) AS prev_total,
       total - lag(total) OVER (PARTITION BY segment ORDER BY month) AS change
FROM f
"""


STANDARDIZE_VALUES_SQL = r"""
WITH c AS (
    SELECT *, nullif(nfc_normalize(regexp_replace(regexp_replace(p_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '')
                  AS n_name,
              nullif(upper(nfc_normalize(regexp_replace(regexp_replace(p_brand, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))), '')
                  AS n_brand,
              nullif(upper(nfc_normalize(regexp_replace(regexp_replace(p_type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))), '')
                  AS n_type,
              CASE WHEN p_size > 0 THEN p_size END AS n_size,
              CASE WHEN NOT isnan(p_retailprice) AND NOT isinf(p_retailprice) AND p_retailprice >= 0
                   THEN TRY_CAST(p_retailprice AS DECIMAL(12, 2)) END AS n_price
    FROM part)
SELECT p_partkey, n_name AS p_name, n_brand AS p_brand, n_type AS p_type, n_size AS p_size, n_price AS retail_price,
       NOT (n_name IS NOT DISTINCT FROM p_name AND n_brand IS NOT DISTINCT FROM p_brand
            AND n_type IS NOT DISTINCT FROM p_type AND n_size IS NOT DISTINCT FROM p_size
            AND CAST(n_price AS DOUBLE) IS NOT DISTINCT FROM p_retailprice) AS changed
FROM c
"""


# The analyst question with its default period bound, for checking the result.
SEGMENT_SPENDERS_RESULT_SQL = SEGMENT_SPENDERS_SQL.replace(":start", "TIMESTAMP '1996-01-01'").replace(
    ":end", "TIMESTAMP '1997-01-01'")
