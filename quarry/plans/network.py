"""The depot network: reachability over observed legs and roll-ups along the depot tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedup import unique_scans
from quarry.operators.graph import ancestors, shortest_hops
from quarry.plans.scans import route_legs_df, trusted
from quarry.session import output_path, prepare
from quarry.sources.tables import read_table


def network_reach_df(scans: DataFrame, work_dir: str) -> DataFrame:
    """Depot pairs connected by observed trunk legs, with the fewest legs needed."""
    legs = route_legs_df(scans).select("from_depot_id", "to_depot_id")
    return shortest_hops(legs, work_dir, "from_depot_id", "to_depot_id")


def depot_network_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return network_reach_df(read_table(spark, tables_dir, "scans"), output_path(spark, "depot_network_reach"))


def hierarchy_rollup_df(depots: DataFrame, scans: DataFrame) -> DataFrame:
    """Each depot's own scan volume and that of its whole subtree, its depth and path.

    Scans are counted once per depot (one small row per depot) before meeting the
    tree, so the hub's volume never moves as rows; the tree itself is expanded into
    (depot, ancestor) pairs by iterated joins.
    """
    own = unique_scans(trusted(scans).where(F.col("depot_id").isNotNull()), ["scan_id", "depot_id"]).groupBy(
        "depot_id").agg(F.count("*").alias("n_scans_own"))
    anc = ancestors(depots.select("depot_id", "parent_depot_id"), "depot_id", "parent_depot_id")
    codes = depots.select(F.col("depot_id").alias("ancestor"), F.col("depot_code").alias("_code"))
    with_codes = anc.join(codes, "ancestor", "left")
    per_depot = with_codes.groupBy("depot_id").agg(
        F.max("distance").cast("int").alias("depth"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(
            (-F.col("distance")).alias("d"), F.col("_code").alias("c")))), lambda x: x["c"]), "/").alias("path"))
    sub = anc.join(own.withColumnRenamed("depot_id", "_src"), anc["depot_id"] == F.col("_src"), "left")
    tree = sub.groupBy(F.col("ancestor").alias("depot_id")).agg(
        (F.count("*") - 1).cast("bigint").alias("n_descendants"),
        F.coalesce(F.sum("n_scans_own"), F.lit(0)).cast("bigint").alias("n_scans_tree"))
    out = depots.select("depot_id").join(per_depot, "depot_id", "left").join(tree, "depot_id", "left").join(
        own, "depot_id", "left")
    return out.select("depot_id", "depth", "path", "n_descendants",
                      F.coalesce("n_scans_own", F.lit(0)).cast("bigint").alias("n_scans_own"), "n_scans_tree")


def depot_hierarchy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return hierarchy_rollup_df(read_table(spark, tables_dir, "depots"), read_table(spark, tables_dir, "scans"))


DEPOT_HIERARCHY_ROLLUP_SQL = r"""
WITH RECURSIVE anc(depot_id, ancestor, distance) AS (
    SELECT depot_id, depot_id, 0 FROM depots
    UNION ALL
    SELECT a.depot_id, d.parent_depot_id, a.distance + 1 FROM anc a JOIN depots d ON a.ancestor = d.depot_id
    WHERE d.parent_depot_id IS NOT NULL),
own AS (SELECT depot_id, count(DISTINCT scan_id) AS n FROM scans
        WHERE depot_id IS NOT NULL AND scanned_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' GROUP BY depot_id),
info AS (SELECT a.depot_id, max(a.distance) AS depth,
                string_agg(d.depot_code, '/' ORDER BY a.distance DESC) AS path
         FROM anc a JOIN depots d ON d.depot_id = a.ancestor GROUP BY a.depot_id),
tree AS (SELECT a.ancestor AS depot_id, count(*) - 1 AS n_descendants, coalesce(sum(own.n), 0) AS n_scans_tree
         FROM anc a LEFT JOIN own ON own.depot_id = a.depot_id GROUP BY a.ancestor)
SELECT d.depot_id, CAST(info.depth AS INT) AS depth, info.path, tree.n_descendants,
       coalesce(own.n, 0) AS n_scans_own, tree.n_scans_tree
FROM depots d JOIN info USING (depot_id) JOIN tree USING (depot_id) LEFT JOIN own USING (depot_id)
"""
