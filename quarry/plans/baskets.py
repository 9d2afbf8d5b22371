"""Which parts customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import spread_over_tasks
from quarry.session import prepare
from quarry.sources.tables import read_table

MIN_ORDERS = 2


def bought_together_df(lineitem: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Pairs of parts found together in at least ``min_orders`` orders, and their lift: how
    much more often than by chance. Only parts with that many orders of their own are
    paired, since others cannot reach it."""
    n_lines = lineitem.count()
    items = lineitem.where("l_partkey is not null").select(F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("part"))
    items = spread_over_tasks(items, n_lines, "order").distinct()
    per_part = items.groupBy("part").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders)
    n = items.agg(F.count_distinct("order").alias("n_all"))
    kept = spread_over_tasks(spread_over_tasks(items, n_lines, "part").join(per_part, "part"), n_lines, "order")
    a, b = (kept.select("order", F.col("part").alias(f"part_{k}"), F.col("n").alias(f"n_orders_{k}")) for k in "ab")
    # An order of a few lines has about as many pairs as lines, or twice as many.
    pairs = spread_over_tasks(a.join(b, "order").where("part_a < part_b"), 2 * n_lines, "part_a", "part_b").groupBy("part_a", "part_b").agg(
        F.count("*").alias("n_orders"), F.min("n_orders_a").alias("n_orders_a"), F.min("n_orders_b").alias("n_orders_b"))
    lift = F.col("n_orders").cast("double") * F.col("n_all") / (F.col("n_orders_a").cast("double") * F.col("n_orders_b"))
    return pairs.where(F.col("n_orders") >= min_orders).join(F.broadcast(n)).select(  # n has one row
        "part_a", "part_b", "n_orders", "n_orders_a", "n_orders_b", lift.alias("lift"))


def parts_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return bought_together_df(read_table(spark, tables_dir, "lineitem"))


PARTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
c AS (SELECT p, count(*) AS n FROM i GROUP BY p),
pairs AS (SELECT a.p AS part_a, b.p AS part_b, count(*) AS n_orders FROM i a JOIN i b ON a.o = b.o AND a.p < b.p
          GROUP BY ALL HAVING count(*) >= 2)
SELECT part_a, part_b, n_orders, ca.n AS n_orders_a, cb.n AS n_orders_b,
       CAST(n_orders AS DOUBLE) * (SELECT count(DISTINCT o) FROM i) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM pairs JOIN c ca ON ca.p = part_a JOIN c cb ON cb.p = part_b
"""
