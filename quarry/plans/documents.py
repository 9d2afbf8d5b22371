"""Document collection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws
from quarry.session import prepare
from quarry.sources.tables import read_table


def exact_copies_df(documents: DataFrame) -> DataFrame:
    """One document per distinct trimmed text: the one with the smallest doc_id, with
    n_copies. Null texts are never copies.

    Texts are grouped by a SHA-256 digest of the trimmed text plus its length, so the
    shuffle for grouping moves 40 bytes per document instead of whole texts; the kept
    documents are then fetched by doc_id.
    """
    t = strip_ws(F.col("text"))
    key = F.when(F.col("text").isNotNull(), F.concat_ws(":", F.length(t).cast("string"), F.sha2(t, 256)))
    keyed = documents.select("doc_id", key.alias("_key"))
    groups = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.min("doc_id").alias("_keep"), F.count("*").alias("n_copies"))
    singles = keyed.where(F.col("_key").isNull()).select(
        F.col("doc_id").alias("_keep"), F.lit(1).cast("bigint").alias("n_copies"))
    keep = groups.select("_keep", "n_copies").unionByName(singles)
    out = documents.join(keep, F.col("doc_id") == F.col("_keep"))
    return out.select("doc_id", "text", "lang", "source", "n_chars",
                      F.col("n_copies").cast("bigint").alias("n_copies"))


def deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return exact_copies_df(read_table(spark, tables_dir, "documents"))


DEDUPLICATE_SQL = r"""
WITH k AS (SELECT *, regexp_replace(text, '^\s+|\s+$', '', 'g') AS key FROM documents WHERE text IS NOT NULL),
g AS (SELECT *, count(*) OVER (PARTITION BY key) AS n, row_number() OVER (PARTITION BY key ORDER BY doc_id) AS r FROM k)
SELECT doc_id, text, lang, source, n_chars, n AS n_copies FROM g WHERE r = 1
UNION ALL
SELECT doc_id, text, lang, source, n_chars, 1 FROM documents WHERE text IS NULL
"""
