"""Connected components of a large graph, computed on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.store import Workspace


def _hang_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them. Groups are only
    aggregated and joined, so a node with very many neighbours stays splittable."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_only:
        both = both.where("b <= a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    hung = both.join(least, "a")
    if larger_only:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return hung.where("a <> b").distinct()


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b: long); the component is its
    smallest node. Alternates two steps that shorten paths (large star and small star)
    until the edges stay as they are: every node then hangs on its component."""
    edges = work.keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a <> b").distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.min("a"), F.max("a")).first()
        if now == state or not now[0]:
            break
        state = now
        edges = work.keep(_hang_on_smallest(_hang_on_smallest(edges, True), False), "edges")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select(F.col("b"), F.col("b")).distinct())
