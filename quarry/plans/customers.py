"""Scores of customers by their orders, for choosing whom to address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.percentiles import nearest_rank
from quarry.session import output_path, prepare
from quarry.sources.store import read_back, write_table
from quarry.sources.tables import read_table

SCORES = 5
# For each score the value that it rates, and the width of the steps in which the values are
# counted first. Any width gives the same scores.
RATED = {
    "recency_score": ("unix_micros(cast(last_order_at AS timestamp))", 86_400_000_000),
    "frequency_score": ("n_orders", 1),
    "value_score": ("total_price", 1000),
}


def customer_orders_df(orders: DataFrame) -> DataFrame:
    """Latest order, number of orders and their total price for each customer. Prices that are
    missing or no number add nothing."""
    return orders.where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL").groupBy("o_custkey").agg(
        F.max("o_orderdate").alias("last_order_at"), F.count("*").alias("n_orders"),
        F.coalesce(F.sum(F.expr("try_cast(o_totalprice AS decimal(18,2))")), F.lit(0)).cast("decimal(22,2)").alias("total_price"))


def scored_df(customers: DataFrame) -> DataFrame:
    """Add a score from 1 to 5 for each rated value: 1, and 1 more for each fifth of the
    customers that have a smaller value. Equal values have equal scores.

    A score goes up where the value passes the one that stands at the end of a fifth. So four
    percentiles tell all scores, and customers need not be sorted."""
    for score, (value, width) in RATED.items():
        ends = {f"end_{k}": k / SCORES for k in range(1, SCORES)}
        limits = nearest_rank(customers.select(F.lit(1).alias("all"), F.expr(value).alias("value")), ["all"], "value", ends, width)
        found = limits.first() or dict.fromkeys(ends)  # no row if there are no customers
        passed = sum((F.expr(value) > F.lit(found[end])).cast("int") for end in ends)
        customers = customers.withColumn(score, F.lit(1) + passed)
    return customers


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they ordered."""
    prepare(spark)
    target = output_path(spark, "customer_value_scores")
    write_table(customer_orders_df(read_table(spark, tables_dir, "orders")), f"{target}/customers")
    return scored_df(read_back(spark, f"{target}/customers"))


CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (
    SELECT o_custkey, max(o_orderdate) AS last_order_at, count(*) AS n_orders,
           coalesce(sum(CASE WHEN isfinite(o_totalprice) THEN CAST(o_totalprice AS DECIMAL(18, 2)) END), 0) AS total_price
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY o_custkey)
SELECT o_custkey, last_order_at, n_orders, CAST(total_price AS DECIMAL(22, 2)) AS total_price,
       CAST(1 + (5 * (rank() OVER (ORDER BY last_order_at) - 1)) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY n_orders) - 1)) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY total_price) - 1)) // count(*) OVER () AS INT) AS value_score
FROM c
"""
