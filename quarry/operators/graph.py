"""Graph and tree operators expressed as iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shortest_hops(edges: DataFrame, work_dir: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """All pairs (src, dst) with dst reachable from src, src != dst, and ``hops``, the
    fewest edges on a path.

    Breadth-first search run for all sources at once: each round joins the newest
    frontier with the edges and keeps pairs not seen before. Rounds stop when the
    frontier is empty, so at most the graph's diameter. Every round is appended to a
    table under ``work_dir``, which both cuts the lineage and holds the result.
    """
    spark = edges.sparkSession
    e = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).where(
        F.col("_s").isNotNull() & F.col("_d").isNotNull() & (F.col("_s") != F.col("_d"))
    ).distinct()
    e.write.parquet(f"{work_dir}/edges")
    e = spark.read.parquet(f"{work_dir}/edges")
    e.withColumn("hops", F.lit(1)).write.partitionBy("hops").parquet(f"{work_dir}/reach")
    hops = 1
    while True:
        known = spark.read.parquet(f"{work_dir}/reach")
        frontier = known.where(F.col("hops") == hops)
        step = frontier.alias("f").join(e.alias("e"), F.col("f._d") == F.col("e._s")).select(
            F.col("f._s").alias("_s"), F.col("e._d").alias("_d")
        ).where(F.col("_s") != F.col("_d")).distinct()
        new = step.join(known.select("_s", "_d"), ["_s", "_d"], "left_anti")
        hops += 1
        new.withColumn("hops", F.lit(hops)).write.mode("append").partitionBy("hops").parquet(
            f"{work_dir}/reach")
        if spark.read.parquet(f"{work_dir}/reach").where(F.col("hops") == hops).isEmpty():
            break
    known = spark.read.parquet(f"{work_dir}/reach")
    return known.select(F.col("_s").alias(src), F.col("_d").alias(dst), F.col("hops").cast("int"))


def ancestors(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, ancestor, distance) for every node and each of its ancestors, distance 0
    being the node itself. Built by extending paths one parent per round until no path
    grows. Raises an error when a node is its own ancestor."""
    links = nodes.select(F.col(node).alias("_n"), F.col(parent).alias("_p"))
    paths = nodes.select(F.col(node).alias("_n"), F.col(node).alias("_a"), F.lit(0).alias("_dist"))
    frontier = paths
    while True:
        step = frontier.join(links, frontier["_a"] == links["_n"]).where(F.col("_p").isNotNull())
        step = step.select(frontier["_n"], F.col("_p").alias("_a"), (F.col("_dist") + 1).alias("_dist"))
        step = step.checkpoint()
        if step.isEmpty():
            break
        if cycle := step.where("_n = _a").first():
            raise ValueError(f"{node} {cycle['_n']} is its own ancestor")
        paths = paths.unionByName(step)
        frontier = step
    return paths.select(
        F.col("_n").alias(node), F.col("_a").alias("ancestor"), F.col("_dist").alias("distance")
    ).checkpoint()
