"""Prepares a folder's documents for training: five stages, each a table of its own.

    python corpus_pipeline.py TABLES_DIR

Every stage but the last returns the columns of ``documents`` for the rows it keeps. Null
and empty texts have no language and go in the first stage.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import find_contamination
from quarry.llm.jaccard_join import link_similar
from quarry.llm.language import identify_language, learn_dictionaries
from quarry.llm.pack import pack
from quarry.llm.personal_data import mask_personal_data
from quarry.session import output_path
from quarry.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language can be told."""
    known = learn_dictionaries(docs, F.lit(True))
    return identify_language(docs, known).where("not lang_rejected").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies. Different texts
    under one id are different documents; rows that repeat both count as one."""
    keyed = docs.withColumn("_document", F.xxhash64("doc_id", "text"))
    groups = link_similar(keyed, "_document").join(keyed.select("_document", "doc_id").distinct(), "_document")
    kept = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "_document")).alias("least")).select("least._document")
    return keyed.join(kept, "_document", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that hold a benchmark item."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return docs.join(find_contamination(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts, and corrects their length in n_chars."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places all documents in training sequences."""
    return pack(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal data", masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages; each is written, and read again by the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = output_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).groupBy().count().show()
