"""Similarity join of documents on their word shingles, by token-combination prefixes.

Two sets that share at least three quarters of their union miss at most a quarter of each
other. So when the tokens (shingles) of all sets are put in one order, the first quarter
or so of each set, its prefix, must hold a common token. Only prefixes are compared.

* Rare tokens come first in the order and are indexed one by one. Prefixes are a little
  longer than needed, so true partners share several tokens, and pairs that merely share
  a passage are dropped before any set is compared.
* Frequent tokens come last. A prefix that reaches them is extended, and combinations of
  two of its tokens are indexed, which are rarer than single ones. Combinations are
  formed within small subclasses of the tokens, so their number stays in proportion.

Pairs are not listed within a group of copies. Sets that share an index entry are first
compared with the most typical of them; then only sets that are still in different
components are compared with each other. So every link between components is found. A short
sketch of each set bounds how much two sets differ, so pairs that merely share a passage
are not listed either. A shared passage gives many index entries with the same sets; they
are folded into one, with their number as its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.filters import key_filter, maybe_member
from quarry.llm.shingles import distinct, mix, shingled
from quarry.sources.store import Workspace

SHINGLE_WORDS = 5
# A token is frequent when it makes up this share of all set members. So there are at
# most a million frequent tokens, whatever the size of the corpus.
FREQUENT_SHARE = 1e-6
EXTRA = 16  # prefixes are longer than needed by one token in so many of the set
SKETCH_BITS = 256, 8192  # least and most; between them, two or more for each token
COUNT_TOKENS = 2_000_000  # tokens that a task holds before it folds its counts


def _sets(batches: Iterator[pa.RecordBatch], repeats: bool) -> Iterator[tuple[object, np.ndarray, int]]:
    """(id, sorted distinct shingle hashes, fingerprint of the set) for each document;
    without ``repeats``, once for each distinct non-empty set that the task meets."""
    seen: set[int] = set()
    for batch in batches:
        ids = batch.column(0)
        for doc in shingled(batch.column(1), SHINGLE_WORDS):
            tokens = distinct(doc.hashes)
            cls = int(mix(tokens.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])
            if not repeats:
                if cls in seen or not len(tokens):
                    continue
                seen.add(cls)
            yield ids[doc.row], tokens, cls


def sketch(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of tokens falls on each bit. Two sets differ in at least as many
    tokens as their sketches differ in bits. Longer sets have longer sketches."""
    least, most = SKETCH_BITS
    size = min(most, max(least, 1 << (2 * len(tokens) - 1).bit_length()))
    return np.packbits((np.bincount((tokens % np.uint64(size)).astype(np.int64), minlength=size) & 1).astype(np.uint8)).view(np.int64)


_SURVEYED = ["id", "n", "key", "frequent", "sketch"]


def _survey(share: float):
    """A row (id, n, key, sketch) for each document with the size and fingerprint of its set, and a
    row (n, key, frequent) for each token that is frequent in the task, with its count.

    Lossy counting: tokens whose share within the task is far below ``share`` may be left
    out, so what a task holds and returns for them is bounded. Equal sets count once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, new, seen, held, known = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0, 0, set()

        def fold() -> tuple[np.ndarray, np.ndarray]:
            k, first = np.unique(np.concatenate([keys, *new]), return_inverse=True)
            c = np.bincount(first, np.concatenate([counts, np.ones(len(first) - len(keys), np.int64)]), len(k)).astype(np.int64)
            keep = c >= max(2, share * seen / 2)
            return k[keep], c[keep]

        for batch in batches:
            ids, sizes, classes, sketches = [], [], [], []
            for doc_id, tokens, cls in _sets(iter([batch]), True):
                ids.append(doc_id.as_py())
                sizes.append(len(tokens))
                classes.append(cls)
                sketches.append(sketch(tokens))
                if cls not in known:
                    known.add(cls)
                    new.append(tokens)
                    seen += len(tokens)
                    held += len(tokens)
                    if held >= COUNT_TOKENS:
                        keys, counts = fold()
                        new, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                                              pa.array(np.zeros(len(ids), bool)), pa.array(sketches, pa.list_(pa.int64()))], _SURVEYED)
        keys, counts = fold()
        yield pa.RecordBatch.from_arrays([pa.nulls(len(keys), pa.int64()), pa.array(counts), pa.array(keys.view(np.int64)), pa.array(np.ones(len(keys), bool)),
                                          pa.nulls(len(keys), pa.list_(pa.int64()))], _SURVEYED)
    return run


def _frequent_tokens(survey: DataFrame, n_tokens: int) -> np.ndarray:
    """Sorted hashes of the frequent tokens. Any set of tokens gives the right result; it
    only decides how well the index prunes."""
    found = survey.where("frequent").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= max(8.0, FREQUENT_SHARE * n_tokens)).select("key").toPandas()
    return np.sort(found["key"].to_numpy(np.int64).view(np.uint64))


def combinations(rare: int, tokens: np.ndarray, missing: int, level: int) -> np.ndarray:
    """Index entries of a prefix that reaches frequent tokens. ``tokens``: the set in the
    common order, its ``rare`` rare tokens first. ``missing``: how many of them a partner
    can lack. ``level``: the size class (a power of two) in which partners meet.

    In a subclass, all shared tokens but one count towards the prefix. So once it is long
    enough, a partner shares two tokens of some subclass, or a rare token."""
    frequent = tokens[rare:]
    if level < 8:  # too small for subclasses: single tokens
        return mix(frequent[:max(0, missing + 1 - rare)] + np.uint64(level))
    group = (frequent % np.uint64(level // 4)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    first = np.zeros(len(frequent), bool)
    first[order[np.flatnonzero(np.diff(group[order], prepend=-1))]] = True
    end = int(np.searchsorted(np.cumsum(~first), missing + 1 - rare)) + 1
    found = []
    order = order[order < end]
    for run in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        a, b = np.triu_indices(len(run), 1)
        found.append(mix(mix(frequent[run[a]]) + frequent[run[b]] + np.uint64(level)))
    return np.concatenate(found) if found else frequent[:0]


def _least_shared(n: int) -> int:
    return max(1, n // EXTRA)


def index_entries(tokens: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """Single tokens and token combinations under which a set (sorted) is indexed, and
    whether its prefix is plain: all rare, and long enough to count shared tokens."""
    n = len(tokens)
    missing = n // 4
    at = np.minimum(np.searchsorted(frequent, tokens), max(0, len(frequent) - 1))
    common = frequent[at] == tokens if len(frequent) else np.zeros(n, bool)
    rare = n - int(common.sum())
    length = missing + _least_shared(n)
    if rare >= length:
        return tokens[~common][:length], tokens[:0], True
    ordered = np.concatenate([tokens[~common], tokens[common]])
    levels = {1 << (m.bit_length() - 1) for m in (n, n - missing)}
    return ordered[:rare], np.concatenate([combinations(rare, ordered, missing, level) for level in sorted(levels)]), False


def _index(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([x[k] for x in held]) if held else np.zeros(0, t)) for k, t in enumerate((np.int64, np.int64, np.bool_, np.bool_))],
                ["entry", "cls", "combined", "plain"])

        for _, tokens, cls in _sets(batches, False):
            single, combined, plain = index_entries(tokens, frequent.value)
            n = len(single) + len(combined)
            held.append((np.concatenate([single, combined]).view(np.int64), np.full(n, cls), np.arange(n) >= len(single), np.full(n, plain)))
            size += n
            if size > 100_000:
                yield out()
                held, size = [], 0
        yield out()
    return run


def _sets_of(wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, cls in _sets(batches, False):
            if maybe_member(wanted.value, np.array([cls]))[0]:
                yield pa.RecordBatch.from_arrays([pa.array([cls]), pa.array([tokens.view(np.int64)], pa.list_(pa.int64()))], ["cls", "tokens"])
    return run


def _verify(pairs: DataFrame, docs: DataFrame, work: Workspace) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets reach the similarity."""
    spark = docs.sparkSession
    members = pairs.select(F.explode(F.array("a", "b")).alias("cls")).distinct()
    wanted = spark.sparkContext.broadcast(key_filter(members, "cls"))
    sets = work.keep(docs.mapInArrow(_sets_of(wanted), "cls long, tokens array<long>")
                     .join(members, "cls").dropDuplicates(["cls"]), "sets")
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("cls").alias("a"), F.col("tokens").alias("x")), "a")
            .join(sets.select(F.col("cls").alias("b"), F.col("tokens").alias("y")), "b")
            .where(100 * shared >= 75 * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def _traits(sizes: DataFrame, side: str) -> DataFrame:
    return sizes.select(F.col("cls").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("n", "plain", "sketch")))


def _close() -> Column:
    """Whether sizes and sketches of the sets a and b leave room for the similarity: similar
    sets differ in at most a seventh of their joint size."""
    words = F.least(F.size("sketch_a"), F.size("sketch_b"))

    def folded(side: str) -> Column:
        """The sketch as it would be with fewer bits. Sets of similar size have equally long
        sketches, or one is twice as long."""
        longer = F.col(f"sketch_{side}")
        return F.when(F.size(longer) == words, longer).otherwise(
            F.zip_with(F.slice(longer, 1, words), F.slice(longer, words + 1, words), lambda x, y: x.bitwiseXOR(y)))

    differing = F.aggregate(F.zip_with(folded("a"), folded("b"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return F.when(3 * F.greatest("n_a", "n_b") <= 4 * F.least("n_a", "n_b"), 7 * differing <= F.col("n_a") + F.col("n_b")).otherwise(False)


def _least_entries() -> Column:
    """How many entries a set of ``n`` tokens with a plain prefix shares with each partner, at least."""
    return F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * 0.75) / EXTRA))


def _between_components(placed: DataFrame) -> DataFrame:
    """Rows (entry, cls, label, ...) of entries with several labels, and the ``size`` of each entry."""
    mixed = placed.groupBy("entry").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.count("*").alias("size")).where("x <> y")
    return placed.join(mixed.select("entry", "size"), "entry")


def _telling(placed: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows (entry, cls, label) that are enough to bring all partners in different components together.

    A set with a plain prefix shares several entries with each partner. So it can leave out its
    largest ones, by one less than that number: as all sets go by the same order, partners
    still meet under a smaller entry. Sets that merely share a common passage no longer do."""
    largest_first = Window.partitionBy("cls").orderBy(F.desc("size"), "entry").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_between_components(placed).join(sizes.select("cls", "n", "plain"), "cls").withColumn("passed", F.sum("weight").over(largest_first))
            .where(~F.col("plain") | (F.col("passed") >= _least_entries())).select("entry", "cls", "label"))


def _promising(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pairs (a, b; with the weight of each shared entry) that may be similar by size and
    sketch and share as many entries as two similar sets must."""
    least = F.greatest(F.lit(1), F.floor(F.least("n_a", "n_b") / EXTRA))
    return (pairs.groupBy("a", "b").agg(F.sum("weight").alias("shared")).join(_traits(sizes, "a"), "a").join(_traits(sizes, "b"), "b")
            .where(_close()).where(~F.col("plain_a") | ~F.col("plain_b") | (F.col("shared") >= least)).select("a", "b"))


def _shared_entries(index: DataFrame, work: Workspace) -> DataFrame:
    """Groups of sets that stand together under index entries: (entry, cls, plain, weight), the
    weight being the number of entries that hold just this group.

    A single rare token has a bounded share of all rows, so its sets can meet in one task;
    a combination may belong to a very large group of copies and is only aggregated.
    Groups are told apart by sums over their fingerprints. Should two groups have the same,
    they are compared as one and no pair is lost; a weight may be too high, never too low."""
    whole = Window.partitionBy("entry")
    group = {"least": F.min("cls"), "most": F.max("cls"), "high": F.sum(F.shiftrightunsigned("cls", 32)), "low": F.sum(F.col("cls").bitwiseAND(0xFFFFFFFF))}
    single = index.where("not combined").withColumns({name: of.over(whole) for name, of in group.items()}).where("least <> most")
    combined = index.where("combined").distinct()
    groups = combined.groupBy("entry").agg(*(of.alias(name) for name, of in group.items())).where("least <> most")
    columns = [F.xxhash64("high", "low").alias("entry"), "cls", "plain"]
    together = single.select(*columns).union(combined.join(groups, "entry").select(*columns))
    return work.keep(together.groupBy("entry", "cls").agg(F.min("plain").alias("plain"), F.count("*").alias("weight")), "shared")


def link_similar(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by similar text: at least 75 % of the shingles of either
    text are in both. Returns (id, n_shingles, component_id), a row for each row of
    ``documents``; the component is the smallest id that links reach.

    Words are split at white space, with A-Z lower-cased. A shingle is five words; a
    shorter text has one shingle, all its words. Null texts and texts without words have
    no shingle and link with nothing. Equal texts under one id are separate rows with the
    same result. Rows without an id are returned with a component only if they link to a
    document that has one. Other columns are ignored. Sets are told apart by a 64-bit
    fingerprint, and shingles by a 64-bit hash."""
    spark: SparkSession = documents.sparkSession
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    with Workspace(spark, "similar-documents") as work:
        survey = work.keep(docs.mapInArrow(_survey(FREQUENT_SHARE), "id long, n long, key long, frequent boolean, sketch array<long>"), "survey")
        rows = survey.where("not frequent").select("id", "n", F.col("key").alias("cls"), "sketch")
        n_tokens = rows.agg(F.sum("n")).first()[0] or 0
        frequent = spark.sparkContext.broadcast(_frequent_tokens(survey, n_tokens))
        index = work.keep(docs.mapInArrow(_index(frequent), "entry long, cls long, combined boolean, plain boolean"), "index")
        shared = _shared_entries(index, work)

        # Sets that share too few entries with all others together have no partner.
        per_set = shared.groupBy("cls").agg(F.sum("weight").alias("entries"), F.min("plain").alias("plain"))
        sizes = rows.where("n > 0").groupBy("cls").agg(F.min("n").alias("n"), F.any_value("sketch").alias("sketch"))
        # A set is typical when much of its prefix is in other sets too. Ties: by fingerprint.
        oddity = F.shiftleft((1000 - 1000 * F.col("entries") / (F.col("entries") + F.col("n"))).cast("long"), 48) + F.shiftrightunsigned("cls", 16)
        sizes = work.keep(per_set.join(sizes, "cls").where(
            ~F.col("plain") | (F.col("entries") >= _least_entries())).select("cls", "n", "plain", "sketch", oddity.alias("oddity")), "sizes")
        shared = work.keep(shared.join(sizes.select("cls", "oddity"), "cls").select("entry", "cls", "weight", "oddity"), "shared")

        typical = shared.groupBy("entry").agg(F.min_by("cls", "oddity").alias("typical"))
        stars = shared.join(typical, "entry").where("cls <> typical").select(F.least("typical", "cls").alias("a"), F.greatest("typical", "cls").alias("b"), "weight")
        stars = work.keep(_promising(stars, sizes), "pairs")
        links = work.keep(_verify(stars, docs, work), "links")
        placed = components(links, work)

        # What is left to compare: sets under one entry in different components.
        label = F.coalesce("component", "cls")
        at = work.keep(shared.join(placed.withColumnRenamed("node", "cls"), "cls", "left").select("entry", "cls", "weight", label.alias("label")), "placed")
        at = work.keep(_telling(at, sizes), "telling")
        at = work.keep(_between_components(at).drop("size"), "mixed")
        a, b = (at.select("entry", F.col("cls").alias(k), F.col("label").alias(f"label_{k}")).join(_traits(sizes, k), k) for k in "ab")
        across = a.join(b, "entry").where("a < b and label_a <> label_b").where(_close()).select("a", "b").distinct()
        across = work.keep(across.join(stars, ["a", "b"], "left_anti"), "pairs")
        if not across.isEmpty():
            placed = components(links.union(_verify(across, docs, work)), work)

        # Back to documents: the smallest id of each set, then of each component.
        named = rows.where("n > 0").groupBy("cls").agg(F.min("id").alias("least")).join(placed.withColumnRenamed("node", "cls"), "cls", "left")
        named = work.keep(named.withColumn("component", F.coalesce("component", "cls")), "named")
        least = named.groupBy("component").agg(F.min("least").alias("component_id"))
        named = named.select("cls", "component").join(least, "component").select("cls", "component_id")
        return work.result(rows.join(named, "cls", "left").select(
            F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
