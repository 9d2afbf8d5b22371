"""A Merkle tree over a dataset: one digest that vouches for every row, and for each row
the digests that prove it belongs.

Every FANOUT consecutive nodes become one. Their digests are spread into as many columns
(slots), one for each place below the parent. All slots joined and hashed make the parent;
all slots but a child's own are what the child needs as proof. Proofs are handed down from
the root: a parent's goes to its children, at most FANOUT rows, so no group grows with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.store import Workspace

FANOUT = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PROOF = "array<struct<left: string, right: string>>"


def field(column: Column) -> Column:
    """A value with its length in front, so that neighbouring values can't run together."""
    value = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, tree: str, order: list[Column], work: Workspace) -> DataFrame:
    """Adds each row's place within its tree (from 0) and the size of the tree.

    Rows are sorted over all tasks at once, so a tree may hold most of them. Only the number
    of rows for each task and tree is summed up before it."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("*", F.monotonically_increasing_id().alias("_row"))
    ordered = work.keep(ordered.withColumn("_task", F.shiftright("_row", 33)), "ordered")
    runs = ordered.groupBy(tree, "_task").agg(F.min("_row").alias("_least"), F.count("*").alias("_n"))
    whole = Window.partitionBy(tree)
    before = F.sum("_n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(tree, "_task", (F.coalesce(before, F.lit(0)) - F.col("_least")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    return ordered.join(runs, [tree, "_task"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift")


def grow(leaves: DataFrame, work: Workspace) -> list[DataFrame]:
    """Levels of all trees, leaves first: (tree, place, size, hash), and above the leaves the
    ``slots`` below each node. ``size`` is how many nodes the tree has on that level; a tree
    ends where it has one."""
    levels = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 0
    slots = [f"slot{i}" for i in range(FANOUT)]
    while most > 1:
        parents = levels[-1].where("size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.ceil(F.max("size") / FANOUT).alias("size"),
            *(F.max(F.when(F.col("place") % FANOUT == i, F.col("hash"))).alias(slot) for i, slot in enumerate(slots)))
        levels.append(work.keep(parents.select(
            "tree", "place", "size", F.sha2(F.concat_ws("", *slots), 256).alias("hash"), F.array(*slots).alias("slots")), "level"))
        most = -(-most // FANOUT)
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """(tree, hash): the last node of every tree."""
    return reduce(DataFrame.union, (level.where("size = 1").select("tree", "hash") for level in levels))


def prove(levels: list[DataFrame], trees: DataFrame, work: Workspace) -> DataFrame:
    """The leaves with their proofs: what lies ``left`` and ``right`` of the node on each level,
    from below. ``trees`` has a row for each tree, with the proof of its root and columns to
    hand down to all its leaves."""
    handed = [c for c in trees.columns if c != "tree"]
    own = F.col("place") % FANOUT
    sides = F.struct(F.array_join(F.slice("around", F.lit(1), own), "").alias("left"),
                     F.array_join(F.slice("around", own + 2, F.lit(FANOUT)), "").alias("right"))
    proven = None
    for depth in reversed(range(len(levels))):
        level = levels[depth]
        found = level.where("size = 1").join(trees, "tree")
        if proven is not None:
            parents = proven.select("tree", F.col("place").alias("parent"), F.col("slots").alias("around"), *handed)
            below = level.where("size > 1").withColumn("parent", F.floor(F.col("place") / FANOUT)).join(parents, ["tree", "parent"])
            found = found.unionByName(below.withColumn("proof", F.concat(F.array(sides), "proof")).drop("parent", "around"))
        proven = work.keep(found, "proven") if depth else found
    return proven


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda h, s: digest(s["left"], h, s["right"]))


def build_manifest(documents: DataFrame, presented: Column | None = None, with_proofs: bool = True) -> DataFrame:
    """A Merkle tree over ``documents``, and a check of every row against it.

    A leaf is the SHA-256 of the row's FIELDS, null marked apart from empty. The leaves of
    each source, by doc_id (null first, then by digest), grow into its subroot; the subroots,
    by source (null first), into the root. A tree of one leaf is that leaf. ``presented`` is
    the text to check instead of the one on record.

    Returns a row for each row of ``documents``: (doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified, proof). ``folded_root`` follows from the presented text and the
    proof; the row is ``verified`` when it equals the root. ``proof_sha256`` is the digest of
    the proof, which is left out without ``with_proofs``. Equal rows have a leaf each."""
    def leaf(text: Column) -> Column:
        return digest(*(field(F.col(c)) for c in FIELDS[:-1]), field(text))

    text = F.col("text")
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), field(F.col("source")).alias("tree"),
        leaf(text).alias("hash"), leaf(text if presented is None else presented).alias("presented"))
    with Workspace(documents.sparkSession, "manifest") as work:
        rows = work.keep(rows, "rows")
        by_source = grow(numbered(rows, "tree", [F.col("tree"), F.col("doc_id"), F.col("hash")], work), work)
        sources = rows.groupBy("tree").agg(F.min("source").alias("source")).join(roots(by_source), "tree")
        named = sources.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "source", "hash")
        top = grow(numbered(named, "tree", [F.col("source").asc_nulls_first()], work), work)

        whole = roots(top).select("tree", F.col("hash").alias("root"), F.array().cast(PROOF).alias("proof"))
        subroots = prove(top, whole, work).select(F.col("of").alias("tree"), F.col("hash").alias("subroot"), "root", "proof")
        leaves = prove(by_source, work.keep(subroots, "subroots"), work)
        joined = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
        found = leaves.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2(joined, 256).alias("proof_sha256"),
                              fold(F.col("presented"), F.col("proof")).alias("folded_root"), *(["proof"] if with_proofs else []))
        return work.result(found.withColumn("verified", F.col("folded_root") == F.col("root")))
