"""How text filters interact: what each removes, in every order they could be applied.

Documents are reduced to cells first: how many rows of a part fail exactly which filters.
A recursive query then starts with no filter applied and adds one unused filter at a time.
Each level carries the filters applied so far as bits, and derives what the new one removes
from the cells. So the documents are read once, however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.store import Workspace

SEPARATORS = " \t\n\x0b\f\r"
COPIES = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """Failure condition of each filter that looks at one text."""
    trimmed = F.btrim(text, F.lit(SEPARATORS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    distinct = F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * distinct < 80 * F.size(words),
        "C": 100 * capitals.cast("long") > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_cells(documents: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """(part, mask, n, good, toxic): documents by the filters they fail, a bit for each in
    the order of their letters. The last bit marks copies of a text with a smaller id.

    Equal texts fail alike but for that bit, so only counts and the smallest id of each
    text are brought together, never the documents of a large group of copies."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    failures = text_failures(text)
    mask = sum(F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values()))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")).groupBy("doc_id", "part", "mask", "digest").agg(F.count("*").alias("n"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(marks, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})

    kinds = ["part", "mask", "good", "toxic"]
    by_text = rows.groupBy("digest", *kinds).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("least"), F.min_by("n", "doc_id").alias("n_least"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_nameless"))
    is_first = F.col("least") == F.min("least").over(Window.partitionBy("digest"))
    by_text = by_text.withColumn("n_first", F.when(is_first, F.col("n_least")).otherwise(0) + F.col("n_nameless"))
    copies = 1 << len(failures)
    found = by_text.select(*kinds, F.explode(F.array(
        F.struct(F.lit(0).alias("copy"), F.col("n_first").alias("n")),
        F.struct(F.lit(copies).alias("copy"), (F.col("n") - F.col("n_first")).alias("n")))).alias("x"))
    return found.groupBy("part", (F.col("mask") + F.col("x.copy")).alias("mask")).agg(
        F.sum("x.n").alias("n"), F.sum(F.when(F.col("good"), F.col("x.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("x.n")).otherwise(0)).alias("toxic"))


def _total(column: str, condition: str) -> str:
    return f"aggregate(filter(cells, c -> {condition}), 0L, (total, c) -> total + c.{column})"


ORDERS_SQL = f"""
WITH RECURSIVE audit (part, cells, filter_order, applied, steps) AS (
    SELECT part, cells, '', 0, CAST(array() AS {{step_type}}) FROM {{cells}}
    UNION ALL
    SELECT part, cells, concat(filter_order, letter), applied | bit, concat(steps, array(named_struct(
        'step', length(filter_order) + 1,
        'letter', letter,
        'kept', {_total("n", "c.mask & (applied | bit) = 0")},
        'removed', {_total("n", "c.mask & applied = 0 AND c.mask & bit <> 0")},
        'redundant', {_total("n", "c.mask & applied <> 0 AND c.mask & bit <> 0")},
        'unique_fails', {_total("n", "c.mask = bit")},
        'good_lost', {_total("good", "c.mask & applied = 0 AND c.mask & bit <> 0")},
        'toxic_lost', {_total("toxic", "c.mask & applied = 0 AND c.mask & bit <> 0")})))
    FROM audit JOIN {{filters}} ON applied & bit = 0
)
SELECT part, filter_order, inline(steps) FROM audit WHERE length(filter_order) = {{n_filters}} LIMIT ALL
"""  # without LIMIT ALL, a recursion ends with an error at a million rows
METRICS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
STEP_TYPE = "array<struct<step: int, letter: string, " + ", ".join(f"{m}: bigint" for m in METRICS) + ">>"


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """Applies the filters in every order to the cells (see ``failure_cells``). The number of
    orders is the factorial of the number of letters."""
    spark = cells.sparkSession
    by_part = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    filters = spark.createDataFrame([(letter, 1 << i) for i, letter in enumerate(letters)], "letter string, bit int")
    steps = spark.sql(ORDERS_SQL.replace("{step_type}", STEP_TYPE).replace("{n_filters}", str(len(letters))), cells=by_part, filters=filters)
    # Over all orders, a filter removes so much in total.
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What five text filters do to ``documents`` (doc_id, text, and the column ``part``), in
    all 120 orders.

    A text fails A with fewer than 100 words, B when under 80 % of its words are distinct,
    C when over 10 % of its characters are A-Z, D when it holds one of #$%&*|, and E when a
    document with a smaller id has the same text. Null texts are empty; a null part is an
    empty string. A row without an id is no copy and has none. ``labels`` (doc_id, quality,
    toxic) may name a document several times: one mark is enough.

    Returns, for each part, order and step: how many documents are left (kept), go at this
    step (removed), or fail this filter but went before (redundant); how many fail this filter
    alone (unique_fails); the good and the toxic ones among the removed; and what the filter
    removes in all orders together (shapley). No documents: no rows."""
    with Workspace(documents.sparkSession, "filter-audit") as work:
        cells = work.keep(failure_cells(documents, labels, part), "cells")
        return work.result(audit_orders(cells, "ABCD" + COPIES))
